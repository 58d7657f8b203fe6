"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import written


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Label each node with its connected ``component``, given undirected edges ``(a, b)``.

    Node IDs are integers. Each iteration rehashes the nodes and maps each one to the lowest-hashed among
    itself and its neighbours. The graph shrinks by a constant factor regardless of topology, so even a long
    chain takes a logarithmic number of iterations, and no adjacency list is ever collected in one task.
    """
    merge_history: list[Sized] = []
    while (graph := sized(edges.where("a <> b"), written)).count:
        merges = sized(_select_merge_targets(graph.rows, seed=len(merge_history)))
        merge_history.append(merges)
        relabelled = graph.rows.withColumn("edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled = _relabel(relabelled, endpoint, merges, spread_by="edge")
        edges = relabelled.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()

    labelled = nodes.withColumn("component", col(node_col))
    if not merge_history:
        return labelled
    # Compose the mappings in reverse so that each iteration's merges are read only once.
    final_mapping = merge_history.pop()
    for merges in reversed(merge_history):
        final_mapping = merges.with_rows(
            _relabel(merges.rows, "merged", final_mapping, spread_by="node")
        )
    return _relabel(labelled, "component", final_mapping, spread_by=node_col)


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("first")
        )
        .groupBy("node")
        .agg(min_by("first", hash_node("first")).alias("merged"))
    )


def _relabel(df: DataFrame, node_col: str, merges: Sized, spread_by: str) -> DataFrame:
    mapping = merges.select(col("node").alias(node_col), col("merged").alias("_moved"))
    joined = lookup(df, mapping, node_col, spread_by=spread_by)
    return joined.withColumn(node_col, coalesce("_moved", node_col)).drop("_moved")
