"""A blocked Bloom filter stored as a table, so that it can exceed a single machine's memory.

Each key hashes to one block of eight 64-bit words and sets one bit per word. At 40 keys per block, the
filter uses 1.8 bytes per key, including block indexes, with a false positive rate of about 0.3 percent.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    coalesce,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import Sized

KEYS_PER_BLOCK = 40
WORDS_PER_BLOCK = 8


def build_filter(keys: Sized, key_col: str) -> DataFrame:
    """Build a Bloom filter ``(block, words)`` from distinct keys, with one row per block, including empty ones."""
    num_blocks = keys.count // KEYS_PER_BLOCK + 1
    populated_blocks = keys.rows.groupBy(
        _block_index(key_col, num_blocks).alias("block")
    ).agg(array(*map(bit_or, _bit_masks(key_col))).alias("words"))
    all_blocks = keys.rows.sparkSession.range(num_blocks).toDF("block")
    zero_words = array_repeat(lit(0).cast("bigint"), WORDS_PER_BLOCK)
    return all_blocks.join(populated_blocks, "block", "left").withColumn(
        "words", coalesce("words", zero_words)
    )


def probe_filter(
    df: DataFrame, key_col: str, bloom_filter: Sized, answer: str
) -> DataFrame:
    """Add a boolean column named by ``answer``, false if the key is definitely absent. Expects distinct keys."""
    with_block = df.withColumn("block", _block_index(key_col, bloom_filter.count))
    bit_checks = (
        get("words", i).bitwiseAND(mask) != 0
        for i, mask in enumerate(_bit_masks(key_col))
    )
    joined = lookup(with_block, bloom_filter, "block", spread_by=key_col)
    return joined.select(*df.columns, reduce(operator.and_, bit_checks).alias(answer))


def _block_index(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key_col), num_blocks)


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask for each word in the block, each derived from six bits of the key's hash."""
    return [
        expr(
            f"shiftleft(1L, int(shiftright(xxhash64('bits', {key_col}), {6 * i}) & 63))"
        )
        for i in range(WORDS_PER_BLOCK)
    ]
