"""Test the pipeline end to end, with a test case injected for each stage. The insult is made up for the tests."""

from corpus_pipeline import STAGES, remove_unidentified, run
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
    write_table,
)
from tests.support import collect_tuples

CLEAN_DOCUMENTS = [(doc_id, random_text(doc_id, 80)) for doc_id in range(200)]
TOXIC_DOCUMENTS = [
    (doc_id, f"{random_text(doc_id, 40)} grobnik {random_text(-doc_id, 40)}")
    for doc_id in range(200, 260)
]
PASSAGE = random_text("passage", 15)
INJECTED_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[7][1]),
    (301, replace_random_words(CLEAN_DOCUMENTS[8][1], 1, 1)),
    (302, f"{random_text(302, 60)} {PASSAGE}"),
]


def write_corpus(spark, folder, rows):
    documents(spark, [(*row, "north") for row in rows]).write.parquet(
        f"{folder}/documents.parquet"
    )
    write_table(folder, "labels", doc_id=range(50, 250), toxic=[0] * 150 + [1] * 50)
    write_table(folder, "benchmark", item_id=[1], text=[PASSAGE])
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    folder = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
    )
    non_alpha_rows = [
        row for row in EDGE_CASE_DOCUMENTS if not any(map(str.isalpha, row[1] or ""))
    ]
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected_dropped in zip(
        STAGES,
        [
            TOXIC_DOCUMENTS,
            non_alpha_rows,
            [*INJECTED_DOCUMENTS[:2], EDGE_CASE_DOCUMENTS[8]],
            INJECTED_DOCUMENTS[2:],
        ],
    ):
        stage(spark, input_df, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert output_df.schema == input_df.schema
        assert sorted(
            collect_tuples(output_df, "doc_id", "text") + expected_dropped, key=repr
        ) == collect_tuples(input_df, "doc_id", "text"), name
        input_df = output_df


def test_only_clean_documents_are_packed(spark, tmp_path):
    packed_df = run(
        spark,
        write_corpus(
            spark, tmp_path, CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS
        ),
    )
    assert sorted(collect_tuples(packed_df, "doc_id", "piece")) == [
        (doc_id, 0) for doc_id, _ in CLEAN_DOCUMENTS
    ]


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, tmp_path):
    docs_df = documents(spark, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    assert collect_tuples(
        remove_unidentified(spark, docs_df, str(tmp_path))
    ) == collect_tuples(docs_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
