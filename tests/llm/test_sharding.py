"""Test shard balance and data movement when the layout changes."""

from collections import Counter
from dataclasses import replace

import pytest

from clickloom.llm.queries import assign_document_shards
from clickloom.llm.sharding import (
    build_uniform_layout,
    assign_shard,
    with_slots,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import collect_tuples

NUM_KEYS = 200_000


def count_shard_moves(spark, old_layout, new_layout):
    """Count the keys for each (old shard, new shard) pair."""
    assignments_df = spark.range(NUM_KEYS).select(
        assign_shard("id", old_layout).alias("old"),
        assign_shard("id", new_layout).alias("new"),
    )
    return {
        (old, new): key_count
        for old, new, key_count in assignments_df.groupBy("old", "new")
        .count()
        .collect()
    }


def assert_proportional(moves, layout):
    shard_sizes = Counter()
    for (_, new), key_count in moves.items():
        shard_sizes[new] += key_count
    weights = {
        placement.shard: placement.weight for placement in layout if placement.in_use
    }
    expected_sizes = {
        shard: NUM_KEYS * weight / sum(weights.values())
        for shard, weight in weights.items()
    }
    assert dict(shard_sizes) == pytest.approx(expected_sizes, rel=0.07)


@pytest.mark.parametrize("shards", [1, 4, 13, 40])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, shards):
    moves = count_shard_moves(
        spark, build_uniform_layout(shards), build_uniform_layout(shards + 1)
    )
    assert {new for old, new in moves if old != new} == {shards}
    assert_proportional(moves, build_uniform_layout(shards + 1))


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    old_layout = build_uniform_layout(24)
    new_layout = [
        replace(placement, weight=3) if placement.shard == 9 else placement
        for placement in old_layout
    ]
    moves = count_shard_moves(spark, old_layout, new_layout)
    for old, new in (
        (old_layout[old], old_layout[new]) for old, new in moves if old != new
    ):
        diverging_level = next(
            level
            for level in ("region", "rack", "shard")
            if getattr(old, level) != getattr(new, level)
        )
        assert getattr(new, diverging_level) == getattr(old_layout[9], diverging_level)
    assert_proportional(moves, new_layout)


def test_decommissioning_shard_moves_only_its_rows(spark):
    new_layout = [
        replace(placement, in_use=placement.shard != 5)
        for placement in reversed(build_uniform_layout(16))
    ]
    moves = count_shard_moves(spark, build_uniform_layout(16), new_layout)
    assert {old for old, new in moves if old != new} == {5}
    assert_proportional(moves, new_layout)


def test_slots_are_contiguous_with_duplicate_and_null_keys(either_session):
    docs_df = documents(
        either_session,
        EDGE_CASE_DOCUMENTS + [(7, "copy")] * 300 + [(key, "") for key in range(600)],
    )
    slotted_df = with_slots(
        docs_df.withColumn("shard", assign_shard("doc_id", build_uniform_layout(3))),
        ["doc_id"],
    )
    actual = collect_tuples(slotted_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in actual)
    assert sorted(actual) == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert collect_tuples(slotted_df.drop("shard", "slot")) == collect_tuples(
        docs_df.drop("shard", "slot")
    )
    assert with_slots(documents(either_session, []), ["doc_id"]).isEmpty()


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    layout = build_uniform_layout(5)
    write_shards(docs_df, layout, f"{tmp_path}/shards")
    actual = collect_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text", "shard"
    )
    assert actual == collect_tuples(
        docs_df, "doc_id", "text", assign_shard("doc_id", layout)
    )


def test_assign_shard_rejects_empty_layout():
    with pytest.raises(ValueError, match="layout"):
        assign_shard("doc_id", build_uniform_layout(0))


def test_assign_document_shards(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    joined_df = assign_document_shards(spark, small_dir).join(docs_df, "doc_id", "full")
    valid_condition = "size = octet_length(text) + 16 AND text_crc32 = crc32(text) AND shard < 40 AND grown_shard IN (shard, 40)"
    assert joined_df.where(f"({valid_condition}) IS NOT TRUE").isEmpty()
