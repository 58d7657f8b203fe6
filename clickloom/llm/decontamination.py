"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.phrase_index import PhraseIndex, extract_terms
from clickloom.llm.selection import drop_matching_rows
from clickloom.runtime import checkpointed


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id, phrase_id, terms`` for each sliding window over ``benchmark(item_id, text)``.

    Windows are ``window_words`` words long. A shorter item yields one window, and an item with no words yields none.
    Identical windows share a ``phrase_id``.
    """
    last_start = greatest(size("terms") - window_words + 1, lit(1))
    windows = (
        benchmark.select("item_id", extract_terms("text").alias("terms"))
        .withColumn(
            "start", explode(when(size("terms") > 0, sequence(lit(1), last_start)))
        )
        .select("item_id", F.slice("terms", "start", window_words).alias("terms"))
    )
    return windows.select("item_id", xxhash64("terms").alias("phrase_id"), "terms")


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id, digest, n_words, n_hit, item_ids`` for each indexed row.

    ``n_hit`` counts the words covered by any benchmark window match, and ``item_ids`` lists the distinct,
    sorted IDs of the matching items. An item with a null ID counts towards ``n_hit`` but isn't listed.
    """
    windows = checkpointed(build_benchmark_windows(benchmark, window_words))
    matches = checkpointed(index.search(windows, slop))

    # A document has only a few matches per word, so its window partition fits in a task if its text does.
    preceding = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    hits = (
        matches.withColumn("newly_hit", newly_covered)
        .groupBy("document")
        .agg(F.sum("newly_hit").alias("n_hit"))
    )
    matched_items = (
        matches.join(windows.select("phrase_id", "item_id").distinct(), "phrase_id")
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.documents()
        .join(hits.join(matched_items, "document"), "document", "left")
        .withColumns(
            {"n_hit": zeroifnull("n_hit"), "item_ids": coalesce("item_ids", array())}
        )
        .drop("document")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``documents(doc_id, text)`` that match any benchmark window, preserving all columns."""
    index = PhraseIndex.build(documents)
    matches = index.search(build_benchmark_windows(benchmark, window_words), slop)
    return drop_matching_rows(
        documents,
        index.documents().join(matches.select("document").distinct(), "document"),
    )
