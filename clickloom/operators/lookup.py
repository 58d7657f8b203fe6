"""Lookup joins that broadcast the dimension if its measured size allows, and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from clickloom.operators.sizing import Sized
from clickloom.operators.skew import HotKeys, key_hash


def lookup(
    facts: DataFrame,
    dimension: Sized,
    on: str | Sequence[str],
    *,
    spread_by: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``facts`` to a dimension with one row per join key. Null keys never match.

    A small dimension is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled:
    each hot key, including null, is salted across several tasks by hashing ``spread_by``, a column
    that varies within a key, and only those keys' dimension rows are replicated. Hot keys are
    detected from the facts, unless ``hot_keys`` provides a cheaper or precomputed alternative.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = hot_keys or HotKeys(facts, join_keys, [spread_by])
    if dimension.is_small or not hot_keys.pieces:
        return facts.join(dimension.for_join, join_keys, "left")

    # At most one row per split point, so this broadcast doesn't grow with the data.
    values_sql = ", ".join(
        f"({hash_value}L, {num_salts})"
        for hash_value, num_salts in hot_keys.pieces.items()
    )
    salt_counts = broadcast(
        facts.sparkSession.sql(f"VALUES {values_sql} AS hot(_key_hash, _pieces)")
    )
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            salt_counts, key_hash(join_keys) == col("_key_hash"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_pieces")

    salted_facts = add_salt(facts, pmod(xxhash64(spread_by), num_salts).cast("int"))
    salted_dimension = dimension.with_rows(
        add_salt(dimension.rows, explode(sequence(lit(0), num_salts - 1)))
    )
    return salted_facts.join(
        salted_dimension.for_join, [*join_keys, "_salt"], "left"
    ).drop("_salt")


def null_safe_semi_join(
    left: DataFrame, right: Sized, on: Sequence[str], *, unique_by: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` that match ``right`` in the ``on`` columns, using null-safe equality."""
    if right.is_small or set(unique_by) <= set(on):
        return null_safe_join(left, right.select(*on).for_join, on, "left_semi")
    # Any number of rows may share a join key, so use the skew-aware lookup.
    key = struct(*on).alias("_value")
    right_keys = right.with_rows(
        right.rows.select(key, lit(True).alias("_wanted")).distinct()
    )
    joined = lookup(
        left.select("*", key, xxhash64(*unique_by).alias("_row")),
        right_keys,
        "_value",
        spread_by="_row",
    )
    return joined.where("_wanted").select(*left.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
