"""Resolve root paths in a parent-child hierarchy of any depth, using pointer doubling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, isnull, zeroifnull

from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.runtime import written


def resolve_root_paths(nodes: DataFrame, separator: str = "/") -> DataFrame:
    """Return the root's info (``top``), ``depth`` and ``path`` for nodes ``(id, parent, name, info)``.

    A root's parent is null or doesn't exist. All three columns are null for nodes in or below a cycle.
    Each iteration doubles the distance covered, so depth d takes about log2(d) iterations. If an
    iteration resolves no nodes, all remaining ones must lead into cycles.
    """
    paths = nodes.selectExpr(
        "id", "parent", "1 AS depth", "name AS path", "info AS top"
    )
    resolved_batches = [paths.where("parent IS NULL")]
    pending = paths.where("parent IS NOT NULL")
    while True:
        all_paths = reduce(DataFrame.union, [*resolved_batches, pending])
        extended = sized(
            _extend_paths(pending, all_paths, separator),
            written,
            arrived=count_if(isnull("parent")),
        )
        resolved_batches.append(extended.rows.where("parent IS NULL"))
        pending = extended.rows.where("parent IS NOT NULL")
        if extended.measures["arrived"] in (0, extended.count):
            resolved = reduce(DataFrame.union, resolved_batches).drop("parent")
            return resolved.unionByName(pending.select("id"), allowMissingColumns=True)


def _extend_paths(
    pending: DataFrame, all_paths: DataFrame, separator: str
) -> DataFrame:
    """Prefix each unresolved path with the accumulated path of the ancestor it currently points to."""
    ancestor_ids = pending.selectExpr("parent AS id").distinct()
    ancestor_paths = all_paths.join(ancestor_ids, "id", "left_semi").selectExpr(
        "id AS parent", "struct(parent, depth, path, top) AS onward"
    )
    return lookup(pending, sized(ancestor_paths), "parent", spread_by="id").select(
        "id",
        "onward.parent",
        (col("depth") + zeroifnull("onward.depth")).alias("depth"),
        concat_ws(separator, "onward.path", "path").alias("path"),
        coalesce("onward.top", "top").alias("top"),
    )
