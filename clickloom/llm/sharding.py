"""Assign rows to shards by descending a weighted hash tree of regions, racks and shards (Weil et al., SC 2006).

At each level, the row's key is hashed to an exponentially distributed score per child, divided by the child's
weight, and the lowest score is selected. For a given key, a child's score depends only on its own name and weight,
so changing weights moves rows only into or out of the subtrees that changed.

A position in a rack may be vacant. A row mapped to one is retried with an increased score for that region.
Filling a vacancy or adding a region thus moves rows only to the new shards, and vacating a shard moves only its rows.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from clickloom.llm.arrays import combine_hashes, mix64
from clickloom.operators.ordered import CountBefore, prepare_ordered_scan
from clickloom.runtime import written

_VACANT = -1


@dataclass(frozen=True)
class ShardPlacement:
    """A shard's position in the tree. Each shard in use receives rows in proportion to its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    in_use: bool = True


def build_uniform_layout(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[ShardPlacement]:
    """Build a layout of equal-weight shards numbered from 0, rack by rack. The last region may have vacancies."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        ShardPlacement(
            f"region-{shard // shards_per_region}",
            f"rack-{shard // shards_per_rack}",
            shard,
            in_use=shard < num_shards,
        )
        for shard in range(
            math.ceil(num_shards / shards_per_region) * shards_per_region
        )
    ]


def assign_shard(key: Column | str, layout: Sequence[ShardPlacement]) -> Column:
    """Return the shard for a key, determined only by its string value and the layout. Null is a valid key."""
    if not any(placement.in_use for placement in layout) or any(
        placement.weight <= 0 or placement.shard < 0 for placement in layout
    ):
        raise ValueError(
            "A layout needs a shard in use, positive weights and no negative shard numbers."
        )
    regions = _build_subtrees(layout, ("region", "rack", "shard"), "")

    @arrow_udf("int")
    def place_keys(hashes: pa.Array) -> pa.Array:
        return pa.array(_map_keys_to_shards(hashes.to_numpy().view(np.uint64), regions))

    return place_keys(
        xxhash64((col(key) if isinstance(key, str) else key).cast("string"))
    )


def with_slots(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Set ``slot`` to the zero-based row number within each ``shard``, sorted by ``order_by`` with nulls first.

    Duplicate rows get distinct slots. A shard too large for one task is numbered in slices.
    """
    sort_keys = {f"key_{index}": col(name) for index, name in enumerate(order_by)} | {
        "row": monotonically_increasing_id()
    }
    sort_columns = [key.alias(name) for name, key in sort_keys.items()]
    keyed = written(
        df.drop("slot").select("shard", *sort_columns, struct("*").alias("given"))
    )
    return (
        prepare_ordered_scan(keyed, ["shard"], list(sort_keys))
        .scan(slot=CountBefore())
        .rows.select("given.*", "slot")
    )


def write_shards(
    documents: DataFrame, layout: Sequence[ShardPlacement], folder: str
) -> None:
    """Shard rows by ``doc_id`` and write them as Parquet to ``shard=N`` partitions under a new folder.

    Large shards are split across tasks and files. An existing ``shard`` column is replaced.
    """
    sharded = documents.withColumn("shard", assign_shard("doc_id", layout))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


@dataclass(frozen=True)
class _Subtree:
    seed: np.uint64
    weight: float
    children: Sequence["_Subtree"]
    shard: int

    def draw(self, keys: np.ndarray) -> np.ndarray:
        uniform = ((combine_hashes(keys, self.seed) >> 12) + 0.5) / 2**52
        return -np.log(uniform) / self.weight

    def descend(self, keys: np.ndarray) -> np.ndarray:
        shards = np.full(len(keys), self.shard, np.int32)
        if self.children and len(keys):
            selected_children = np.argmin(
                [child.draw(keys) for child in self.children], axis=0
            )
            for index, child in enumerate(self.children):
                shards[selected_children == index] = child.descend(
                    keys[selected_children == index]
                )
        return shards


def _build_subtrees(
    placements: Sequence[ShardPlacement], levels: Sequence[str], path: str
) -> list[_Subtree]:
    branches = defaultdict(list)
    for placement in placements if levels else ():
        branches[f"{path}/{getattr(placement, levels[0])}"].append(placement)
    return [
        _Subtree(
            seed=np.frombuffer(
                hashlib.blake2b(name.encode(), digest_size=8).digest(), "<u8"
            )[0],
            weight=sum(placement.weight for placement in members),
            children=_build_subtrees(members, levels[1:], name),
            shard=members[0].shard if members[0].in_use else _VACANT,
        )
        for name, members in branches.items()
    ]


def _map_keys_to_shards(keys: np.ndarray, regions: Sequence[_Subtree]) -> np.ndarray:
    region_hashes = np.tile(keys, (len(regions), 1))
    scores = np.array([region.draw(keys) for region in regions])
    shards = np.full(len(keys), _VACANT, np.int32)
    while len(unassigned := np.flatnonzero(shards == _VACANT)):
        selected_regions = scores[:, unassigned].argmin(axis=0)
        for index, region in enumerate(regions):
            rows = unassigned[selected_regions == index]
            shards[rows] = region.descend(region_hashes[index, rows])
            region_hashes[index, rows] = mix64(region_hashes[index, rows])
            scores[index, rows] += region.draw(region_hashes[index, rows])
    return shards
