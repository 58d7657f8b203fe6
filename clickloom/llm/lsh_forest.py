"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts the MinHash signatures after rotating them by a different offset. Texts are candidates if they
are neighbours by longest common prefix in any tree. The required prefix length grows with the density of their
region (LSH bucket), so a text has only a few candidates per tree regardless of how many texts are similar to it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    every,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import checkpointed

# Larger regions are salted into chunks of about this many rows to spread them across tasks.
_CHUNK_ROWS = 4096

_MAX_ROOT_DEPTH = 8


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters for finding sets with a Jaccard similarity of at least ``percent``.

    The probability that two such sets share no region in any tree is at most ``miss_rate``.
    """

    percent: int = 80
    trees: int = 32
    leaf_rows: int = 8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not self.root_depth:
            raise ValueError(
                f"{self.trees} trees can't find a similarity of {self.percent}% at this miss rate."
            )

    @property
    def root_depth(self) -> int:
        """The prefix length shared by all texts in a region: the longest that satisfies ``miss_rate``."""
        depths = range(1, _MAX_ROOT_DEPTH + 1)
        return sum(
            (1 - (self.percent / 100) ** depth) ** self.trees <= self.miss_rate
            for depth in depths
        )

    @property
    def hashes(self) -> int:
        return self.trees * self.root_depth

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching hashes: five standard deviations below the mean at the target similarity."""
        similarity = self.percent / 100
        return self.hashes * similarity - 5 * math.sqrt(
            self.hashes * similarity * (1 - similarity)
        )


def find_candidate_pairs(
    nodes: DataFrame, config: ForestConfig
) -> tuple[DataFrame, Sized]:
    """Return the candidate pairs among ``nodes(node, signature)`` and the ``node`` IDs in dense regions.

    Candidates are distinct rows of ``a, b, agreement, crowded``. A region that fits in one leaf yields all its pairs.
    A dense region yields only neighbouring pairs, flagged ``crowded`` unless a non-dense region also yields them.
    """
    start = col("tree") * config.root_depth + 1
    roots = nodes.withColumn(
        "tree", explode(sequence(lit(0), lit(config.trees - 1)))
    ).select(
        "node",
        "tree",
        xxhash64("tree", substring("signature", start, config.root_depth)).alias(
            "root"
        ),
    )
    shared_roots = sized(roots.groupBy("root").count().where("count > 1"))
    members = checkpointed(roots.join(shared_roots.for_join, "root"))

    salt = pmod(xxhash64("node", "tree"), ceil(col("count") / _CHUNK_ROWS))
    rotated_signature = substring(
        concat("signature", "signature"), start, config.hashes
    )
    candidates = (
        members.join(nodes.select("node", "signature"), "node")
        .select(
            xxhash64("root", salt).alias("region"),
            rotated_signature.alias("label"),
            "node",
        )
        .repartition("region")
        .sortWithinPartitions("region", "label", "node")
        .mapInArrow(
            lambda batches: (
                _pair_neighbours(table, config) for table in _rebatch_by_region(batches)
            ),
            "a long, b long, agreement long, crowded boolean",
        )
        .groupBy("a", "b")
        .agg(F.max("agreement").alias("agreement"), every("crowded").alias("crowded"))
    )
    return sized(candidates).rows, sized(
        members.where(col("count") > config.leaf_rows).select("node").distinct()
    )


def _rebatch_by_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no region is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        regions = batch["region"].to_numpy()
        if last_start := int(np.searchsorted(regions, regions[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pair_neighbours(table: pa.Table, config: ForestConfig) -> pa.RecordBatch:
    """Pair each text with the rest of its leaf, its successor, and in dense regions the text nearest the median."""
    regions = table["region"].to_numpy()
    nodes = table["node"].to_numpy()
    leaf_size = config.leaf_rows
    labels = np.frombuffer(b"".join(table["label"].to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )
    same_region = regions[1:] == regions[:-1]
    common_prefix = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
        * same_region
    )

    # A text's leaf is one level below the longest of its prefixes that is shared by more than leaf_size texts.
    window_prefix = sliding_window_view(
        np.pad(common_prefix, leaf_size), leaf_size
    ).min(axis=1)
    split_depth = sliding_window_view(window_prefix, leaf_size + 1).max(axis=1)
    leaves = np.cumsum(np.append(True, common_prefix <= split_depth[1:]))

    lefts = [
        np.flatnonzero(same_region),
        *(np.flatnonzero(leaves[lag:] == leaves[:-lag]) for lag in range(2, leaf_size)),
    ]
    rights = [indices + lag for lag, indices in enumerate(lefts, 1)]
    region_offsets = np.flatnonzero(np.concatenate([[True], ~same_region, [True]]))
    for dense_region in np.flatnonzero(np.diff(region_offsets) > leaf_size):
        indices = np.arange(
            region_offsets[dense_region], region_offsets[dense_region + 1]
        )
        representative = indices[
            (labels[indices] == np.median(labels[indices], axis=0)).sum(axis=1).argmax()
        ]
        lefts.append(indices[indices != representative])
        rights.append(np.full(len(indices) - 1, representative))

    left = np.concatenate(lefts)
    right = np.concatenate(rights)
    agreement = (labels[left] == labels[right]).sum(axis=1)
    pairs = {
        "a": np.minimum(nodes[left], nodes[right]),
        "b": np.maximum(nodes[left], nodes[right]),
        "agreement": agreement,
        "crowded": split_depth[left] > 0,
    }
    return pa.record_batch(pairs).filter(agreement >= config.min_agreement)
