"""Find every pair of sets that could still merge two components, using exact set-similarity filters.

Uses the prefix and position filters (Xiao et al., WWW 2008) and the bitmap filter (Sandes, Teodoro and
Melo, 2017).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.operators.skew import min_slice_rows, task_count

_BITMAP_WORDS = 16


def find_cross_component_candidates(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return pairs ``a, b`` covering all similar cross-component pairs in ``shingle_sets(node, component, shingles)``.

    With shingles ordered rarest first, two sets can overlap only from their first common shingle onwards. This
    gives each entry a ``reach``: the largest set size with which it can still meet ``threshold_pct``. Passages
    shared by many sets sort last and are pruned. Within a shingle's posting list, only entries outside the largest
    component probe for matches, so an already connected group generates no pairs.
    """
    prefixes = sized(_build_prefix_entries(shingle_sets, threshold_pct)).rows
    size_bounds = [
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    ]
    largest_component = max_by("component", struct("members", "component"))
    entry_counts = [
        F.sum("members").alias("entries"),
        (F.sum("members") - F.max("members")).alias("strays"),
    ]
    shingle_stats = sized(
        prefixes.withColumnsRenamed({"size": "smallest", "reach": "furthest"})
        .groupBy("shingle", "component")
        .agg(count("*").alias("members"), *size_bounds)
        .groupBy("shingle")
        .agg(
            largest_component.alias("main"),
            count("*").alias("parts"),
            *entry_counts,
            *size_bounds,
        )
        .where("parts > 1")
    )
    candidate_entries = lookup(
        prefixes, shingle_stats, "shingle", spread_by="node"
    ).where("reach >= smallest AND size <= furthest")
    hamming_distance = " + ".join(
        f"bit_count(stray.bitmap[{word}] ^ other.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return (
        _join_prefix_entries(candidate_entries)
        .where("other.component = other.main OR stray.component < other.component")
        .where("stray.size <= other.reach AND other.size <= stray.reach")
        .where(
            f"{100 + threshold_pct}L * ({hamming_distance}) <= {100 - threshold_pct}L * (stray.size + other.size)"
        )
        .selectExpr(
            "least(stray.node, other.node) AS a",
            "greatest(stray.node, other.node) AS b",
        )
    )


def _join_prefix_entries(entries: DataFrame) -> DataFrame:
    """Join entries outside a shingle's largest component (``stray``) to all entries for that shingle (``other``).

    If the ``stray`` side is too large to broadcast, both sides are salted so that each join key covers one
    slice of each side. This spreads a heavily skewed shingle across many tasks.
    """
    minority_entries = sized(entries.where("component <> main"))
    if minority_entries.is_small:
        return entries.alias("other").join(
            minority_entries.for_join.alias("stray"), "shingle"
        )

    spark = entries.sparkSession
    join_keys = ["shingle", "across", "down"]
    left_buckets, right_buckets = (
        ceil(col(count_col) / min_slice_rows(spark))
        for count_col in ("entries", "strays")
    )

    def salt_and_repartition(
        df: DataFrame, left_salt: Column, right_salt: Column
    ) -> DataFrame:
        return df.withColumns({"across": left_salt, "down": right_salt}).repartition(
            task_count(spark), *join_keys
        )

    node_hash = xxhash64("node")
    first_bucket = lit(0)
    left = salt_and_repartition(
        entries,
        pmod(node_hash, left_buckets),
        explode(sequence(first_bucket, right_buckets - 1)),
    )
    right = salt_and_repartition(
        minority_entries.rows,
        explode(sequence(first_bucket, left_buckets - 1)),
        pmod(node_hash, right_buckets),
    )
    return left.alias("other").join(right.hint("merge").alias("stray"), join_keys)


def _build_prefix_entries(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return an entry for each shingle that could be the first one a set shares with a similar set.

    Each shingle flips one bit of its set's ``bitmap``, so Hamming distance is a lower bound on differing shingles.
    """
    entries = shingle_sets.select(
        "node",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    word_index = pmod(shiftright("shingle", 6), _BITMAP_WORDS)
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap_words = (
        bit_xor(when(word_index == word, bit_mask).otherwise(0))
        for word in range(_BITMAP_WORDS)
    )
    bitmaps = entries.groupBy("node").agg(array(*bitmap_words).alias("bitmap"))
    shared_shingles = sized(entries.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    return (
        lookup(entries, shared_shingles, "shingle", spread_by="node")
        .where("count > 1")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .where(f"100 * remaining >= {threshold_pct}L * size")
        .withColumn(
            "reach",
            expr(f"{100 + threshold_pct} * remaining div {threshold_pct} - size"),
        )
        .drop("count", "remaining")
        .join(bitmaps, "node")
    )
