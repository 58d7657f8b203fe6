"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the remaining documents and the input table directory. All but the last
filter rows and preserve the input schema. Every stage handles null, empty and very long texts, null and
duplicate IDs, and empty tables as described in its docstring.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.language_id import filter_by_language, train_language_id
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.queries import read_corpus_table, build_sequence_layout
from clickloom.llm.toxicity import drop_toxic, train_toxicity
from clickloom.operators.skew import repartition_if_underparallelized
from clickloom.runtime import build_session, written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``.

    Null text is treated as empty. If there are no labels, nothing is dropped.
    """
    documents_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(documents_df, labels_df))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no confident language prediction.

    The model is trained on the language labels in ``docs``. If there are none, nothing is dropped.
    """
    model = train_language_id(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, one row per chunk. Null text yields only the end token."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written to the shared folder and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(
            stage(spark, repartition_if_underparallelized(docs, "doc_id"), sf_dir)
        )
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
