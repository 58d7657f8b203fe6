"""Compute the topological levels of a dependency graph using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    struct,
    when,
)

from clickloom.operators.ranking import top_per_key
from clickloom.runtime import materialize_with_metrics

# Path lengths around a cycle double on every iteration, so cap them above the length of any acyclic path.
_MAX_DEPTH = 2**60

# A node with at most this many unresolved dependencies propagates them to its dependents.
# No node's dependency count grows beyond the square of this limit.
_MAX_SUMMARY_DEPENDENCIES = 8


def compute_dependency_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, depth, ready, blocked`` for the graph of ``nodes(node, ready)`` and ``edges(node, needs)``.

    ``depth`` is the length of a node's longest dependency chain, and ``ready`` is the maximum over the node
    and its transitive dependencies, so sorting by both gives a topological order. A node in or downstream of
    a cycle is ``blocked``. Both endpoints of every edge must be in ``nodes``.

    Each iteration applies pointer jumping: an edge to a node with few unresolved dependencies is replaced by
    that node's summary. This halves the depth of chains, trees and ladder graphs, and removes at least one level
    from wider graphs. Only a bounded number of a node's dependencies, and never its dependents, are collected together.
    """
    base_paths = nodes.select("node", lit(0).cast("long").alias("steps"), "ready")
    paths = base_paths.unionByName(
        edges.select("node", "needs", lit(1).alias("steps")), allowMissingColumns=True
    )
    previous_unresolved = None
    while True:
        merged = paths.groupBy("node", "needs").agg(
            F.max("steps").alias("steps"), F.max("ready").alias("ready")
        )
        paths, metrics = materialize_with_metrics(merged, open=count("needs"))
        if not metrics["open"]:
            break
        # Materialize so that Spark can split the skewed join partition of a node with many dependents.
        summaries, metrics = materialize_with_metrics(
            _summarize_paths(paths), unsettled=count_if(col("open") > 0)
        )
        # Every iteration resolves at least one node while any is resolvable, so no progress means the rest are blocked.
        if metrics["unsettled"] == previous_unresolved:
            break
        paths = _compress_paths(paths, summaries)
        previous_unresolved = metrics["unsettled"]

    return paths.groupBy("node").agg(
        F.max("steps").alias("depth"),
        F.max("ready").alias("ready"),
        (count("needs") > 0).alias("blocked"),
    )


def _summarize_paths(paths: DataFrame) -> DataFrame:
    """Collect each node's paths as ``onward`` and count its unresolved dependencies as ``open``.

    Both may be truncated for nodes with more than ``_MAX_SUMMARY_DEPENDENCIES`` unresolved dependencies.
    """
    return (
        top_per_key(
            paths,
            ["node"],
            [asc_nulls_first("needs")],
            _MAX_SUMMARY_DEPENDENCIES + 2,
            "rank",
        )
        .groupBy("node")
        .agg(
            collect_list(struct("needs", "steps", "ready")).alias("onward"),
            count("needs").alias("open"),
        )
    )


def _compress_paths(paths: DataFrame, summaries: DataFrame) -> DataFrame:
    """Run one iteration of pointer jumping.

    A row with null ``needs`` holds a node's resolved state; its other rows are unresolved dependencies.
    """
    resolved = paths.where("needs IS NULL")
    unresolved = paths.where("needs IS NOT NULL")
    shortcuts = summaries.where(
        col("open") <= _MAX_SUMMARY_DEPENDENCIES
    ).withColumnRenamed("node", "needs")
    high_degree = summaries.where(col("open") > _MAX_SUMMARY_DEPENDENCIES).select(
        "node", lit(True).alias("has_many")
    )
    # A high-degree node only follows shortcuts that don't increase its dependency count.
    next_paths = when(isnull("has_many") | (col("open") <= 1), col("onward"))
    unchanged = array(struct("needs", lit(0).cast("long").alias("steps"), "ready"))
    expanded = (
        unresolved.join(high_degree, "node", "left")
        .join(shortcuts, "needs", "left")
        .withColumn("next", explode(coalesce(next_paths, unchanged)))
    )
    steps = least(col("steps") + col("next.steps"), lit(_MAX_DEPTH))
    return resolved.unionByName(
        expanded.select("node", "next.needs", steps.alias("steps"), "next.ready")
    )
