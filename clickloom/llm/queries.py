"""Queries that apply each corpus operator to a whole table. Each takes a Spark session and a folder of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from clickloom.llm.decontamination import measure_contamination
from clickloom.llm.interpolation import score_documents
from clickloom.llm.language_id import train_language_id
from clickloom.llm.lsh_forest import ForestConfig
from clickloom.llm.near_duplicates import find_duplicate_groups
from clickloom.llm.packing import BestFit, pack_pieces
from clickloom.llm.phrase_index import PhraseIndex
from clickloom.llm.sharding import build_uniform_layout, assign_shard, with_slots
from clickloom.llm.texts import limit_text_batches, to_utf8
from clickloom.llm.token_pieces import tokenize_into_pieces
from clickloom.llm.toxicity import train_toxicity
from clickloom.llm.vector_search import VectorIndex, quantize
from clickloom.llm.warc import read_records, write_archives
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.runtime import new_work_dir
from clickloom.sources.tables import Inputs


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from the folder and limit the session's batch sizes for text processing."""
    limit_text_batches(spark)
    return spark.read.parquet(Inputs(spark, folder).path(table_name))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantisation."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=256).alias("vector")
    )
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return VectorIndex.build(vectors).search(queries, k=5)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the documents from training."""
    documents = _read_documents(spark, folder)
    held_out = _is_held_out(folds=5, fold=0)
    model = train_toxicity(
        documents, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items, based on 10-gram overlap."""
    contamination = measure_contamination(
        PhraseIndex.build(_read_documents(spark, folder)),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity over three-word shingles and flag the one kept in each group."""
    groups = find_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, forest=ForestConfig(percent=85)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def assign_document_shards(
    spark: SparkSession, folder: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned if one more shard were added."""
    sharded = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (length(to_utf8("text")).cast("long") + 16).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
        assign_shard("doc_id", build_uniform_layout(num_shards)).alias("shard"),
        assign_shard("doc_id", build_uniform_layout(num_shards + 1)).alias(
            "grown_shard"
        ),
    )
    numbered = with_slots(sharded, ["doc_id", "text_crc32"])
    return numbered.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    documents = _read_documents(spark, folder)
    held_out = _is_held_out(folds=4, fold=2)
    prediction = train_language_id(documents.where(~held_out)).identify("text")
    identified = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return identified.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def score_document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out one seventh from training."""
    return score_documents(
        _read_documents(spark, folder), _is_held_out(folds=7, fold=2)
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 tokens and return the position of each piece."""
    return build_sequence_layout(_read_documents(spark, folder))


def build_sequence_layout(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    best_fit: BestFit = BestFit(),
) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with a checksum."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, best_fit.max_tokens, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), best_fit
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and read them back through the index."""
    archive_dir = new_work_dir(spark, "warc")
    index = write_archives(
        repartition_if_underparallelized(
            read_corpus_table(spark, folder, "pages"), "page_id"
        ),
        archive_dir,
    )
    return read_records(index, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_underparallelized(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Return true for ids that hash to ``fold`` out of ``folds``. Rows with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == fold, lit(True)
    )
