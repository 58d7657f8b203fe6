"""Exact maximum inner-product search by branch and bound on ball trees (Ram and Gray, KDD 2012).

Vectors are hash-partitioned into shards of bounded size, with one tree per shard. Query blocks are searched
in rounds that cover a growing number of shards. After each round, every query's k-th best score is passed to
all shards in the next round, which prune the nodes whose upper bound is below it.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.arrays import (
    flatten_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from clickloom.operators.ranking import top_per_key
from clickloom.runtime import checkpointed, materialize_with_metrics

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_WAVE_GROWTH = 8
_TREE_SCHEMA = "shard int, ids array<long>, ranks array<long>, points array<long>, centres array<double>, radii array<double>"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index with one checkpointed ball tree per non-empty shard."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 16_384, leaf_rows: int = 128
    ) -> "VectorIndex":
        """Build an index over ``vectors(vec_id, vector)``, whose components must be integers.

        Rows with a null id, vector or component are ignored. Rows are deduplicated by id, keeping the
        lexicographically greatest vector. Shorter vectors are zero-padded.
        """
        sharded, num_shards = _partition_vectors(vectors, "vec_id", "shard", shard_rows)
        trees = sharded.groupBy("shard").applyInArrow(
            lambda rows: _build_shard(rows, leaf_rows), _TREE_SCHEMA
        )
        return cls(checkpointed(trees), num_shards)

    def search(self, queries: DataFrame, k: int, block_rows: int = 8_192) -> DataFrame:
        """Find up to ``k`` vectors with the highest inner product for each row of ``queries(query_id, vector)``.

        Returns ``query_id, rank, vec_id, score``, breaking ties by smaller ``vec_id``. The vector with the query's
        own id is excluded. Queries are cleaned as in ``build``. Scores that overflow 64 bits are clamped.
        """
        query_blocks, num_blocks = _partition_vectors(
            queries, "query_id", "block", block_rows
        )
        top_k = query_blocks.limit(0).selectExpr(
            "query_id", "0 AS rank", "0L AS vec_id", "0L AS score"
        )
        first, round_size = 0, 1
        while first < self.shards:
            last = min(first + round_size, self.shards) - 1
            kth_scores = top_k.where(col("rank") == k).select(
                "query_id", col("score").alias("floor")
            )
            probes = query_blocks.join(kth_scores, "query_id", "left").withColumn(
                "shard", _explode_range(first, last)
            )
            trees = self.trees.where(col("shard").between(first, last)).withColumn(
                "block", _explode_range(0, num_blocks - 1)
            )
            cogrouped = trees.groupBy("shard", "block").cogroup(
                probes.groupBy("shard", "block")
            )
            hits = cogrouped.applyInArrow(
                partial(_search_shard, k), "query_id long, vec_id long, score long"
            )
            merged = top_per_key(
                hits.union(top_k.drop("rank")),
                ["query_id"],
                [desc("score"), "vec_id"],
                k,
                "rank",
            )
            top_k = checkpointed(merged.select(*top_k.columns))
            first = last + 1
            round_size = round_size * _WAVE_GROWTH
        return top_k


def _partition_vectors(
    vectors: DataFrame, key: str, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their partition id in ``partition_col``, and the partition count."""
    valid = vectors.where(col(key).isNotNull() & forall("vector", isnotnull))
    typed = valid.select(col(key).cast("long"), col("vector").cast("array<long>"))
    rows, metrics = materialize_with_metrics(
        typed.groupBy(key).agg(F.max("vector").alias("vector")), count=count("*")
    )
    num_partitions = max(1, math.ceil(metrics["count"] / partition_rows))
    return (
        rows.withColumn(partition_col, pmod(xxhash64(key), num_partitions).cast("int")),
        num_partitions,
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


@dataclass(frozen=True)
class BallTree:
    """A ball tree stored as a complete binary tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Points are stored in leaf order, and ``ranks`` maps each point to its index in the sorted ``ids``.
    """

    ids: np.ndarray
    ranks: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(
        cls, sorted_ids: np.ndarray, points: np.ndarray, leaf_rows: int
    ) -> "BallTree":
        """Build a tree by splitting each node at the median along the axis between two distant points."""
        num_leaves = 1 << (math.ceil(len(points) / max(2, leaf_rows)) - 1).bit_length()
        ranks = np.arange(len(points))
        centres = []
        radii = []
        for node in range(2 * num_leaves - 1):
            span = _get_node_slice(node, len(points))
            node_points = points[ranks[span]].astype(np.float64)
            centre = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centre, axis=1)
            centres.append(centre)
            # Pad the radius by more than any rounding error in a bound, so no true neighbour is pruned.
            radii.append(
                distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centre))
            )
            if node < num_leaves - 1:
                pivot = node_points[distances.argmax()]
                axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                ranks[span] = ranks[span][np.argsort(node_points @ axis)]
        return cls(sorted_ids, ranks, points[ranks], np.array(centres), np.array(radii))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[pa.Table, int]:
        """Return each query's top ``k`` points that meet its minimum score, and the number of products computed."""
        best_scores = np.repeat(min_scores[:, None], k, axis=1)
        best_ranks = np.full((len(queries), k), len(self.ids))
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        num_products = 0
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[np.maximum(bounds, _LOWEST) >= best_scores[active, -1]]
            if not len(active):
                continue
            if node < len(self.radii) // 2:
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = (
                        float_queries[active] @ self.centres[child]
                        + norms[active] * self.radii[child]
                    )
                    heapq.heappush(heap, (-bounds.mean(), child, active, bounds))
                continue
            span = _get_node_slice(node, len(self.ids))
            scores = _inner_products(queries[active], self.points[span])
            ranks = self.ranks[span]
            kth_score = best_scores[active, -1:]
            kth_rank = best_ranks[active, -1:]
            is_better = (scores > kth_score) | (scores == kth_score) & (
                ranks < kth_rank
            )
            rows, columns = np.nonzero(
                is_better & (query_ids[active, None] != self.ids[ranks])
            )
            _merge_top_k(
                best_scores,
                best_ranks,
                active[rows],
                scores[rows, columns],
                ranks[columns],
            )
            num_products += scores.size
        is_hit = best_ranks < len(self.ids)
        hits = [
            np.repeat(query_ids, is_hit.sum(axis=1)),
            self.ids[best_ranks[is_hit]],
            best_scores[is_hit],
        ]
        return pa.table(hits, schema=_HIT_SCHEMA), num_products


def _get_node_slice(node: int, num_points: int) -> slice:
    """Return the slice of points in a node's subtree."""
    level = (node + 1).bit_length() - 1
    position = node + 1 - (1 << level)
    return slice(position * num_points >> level, (position + 1) * num_points >> level)


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 path when no sum can exceed 53 bits."""
    float_queries = queries.astype(np.float64)
    float_points = points.astype(np.float64)
    float_scores = float_queries @ float_points.T
    if (
        np.abs(float_queries).max() * np.abs(float_points).max() * points.shape[1]
        < 2**53
    ):
        return float_scores.astype(np.int64)
    return np.select(
        [float_scores >= 2.0**63, float_scores <= -(2.0**63)],
        [_HIGHEST, _LOWEST],
        queries @ points.T,
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_ranks: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ranks: np.ndarray,
) -> None:
    """Merge new hits into each query's top-k results, in place."""
    affected = np.unique(queries)
    k = best_scores.shape[1]
    queries = np.append(queries, np.repeat(affected, k))
    scores = np.append(scores, best_scores[affected])
    ranks = np.append(ranks, best_ranks[affected])
    order = np.lexsort((ranks, ~scores, queries))
    top_indices = order[
        np.searchsorted(queries[order], affected)[:, None] + np.arange(k)
    ]
    best_scores[affected], best_ranks[affected] = (
        scores[top_indices],
        ranks[top_indices],
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def _build_shard(rows: pa.Table, leaf_rows: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    tree = BallTree.of(rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), leaf_rows)
    return pa.table(
        {"shard": rows["shard"][:1]}
        | {name: [values.ravel()] for name, values in vars(tree).items()}
    )


def _search_shard(k: int, stored: pa.Table, queries: pa.Table) -> pa.Table:
    if not stored.num_rows or not queries.num_rows:
        return _HIT_SCHEMA.empty_table()
    ids, ranks, points, centres, radii = (
        flatten_list_array(column)[0]
        for column in stored.drop(["shard", "block"]).columns
    )
    tree = BallTree(
        ids, ranks, points.reshape(len(ids), -1), centres.reshape(len(radii), -1), radii
    )
    vectors = _to_matrix(queries["vector"], tree.points.shape[1])
    min_scores = queries["floor"].fill_null(_LOWEST)
    hits, _ = tree.search(
        queries["query_id"].to_numpy(), vectors, min_scores.to_numpy(), k
    )
    return hits
