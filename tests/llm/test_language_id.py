"""Test language identification on synthetic languages against a reference naive Bayes classifier."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr

from clickloom.llm.language_id import (
    BUCKETS,
    MAX_LANGUAGES,
    filter_by_language,
    train_language_id,
)
from clickloom.llm.queries import detect_document_languages
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import collect_tuples

SYLLABLES = {
    "north": "ka lo mi ne ru",
    "south": "ka lo ña ré çu",
    "east": "山 水 の は 人",
}
TRAINING = [
    (doc_id, random_text(doc_id, 40, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for doc_id in range(10)
]


def predict_languages(spark, model, rows):
    return collect_tuples(
        documents(spark, rows).select("doc_id", model.identify("text").alias("found")),
        "doc_id",
        "found.*",
    )


def test_scores_match_naive_bayes_posteriors(spark):
    training_rows = [(1, "ab ab", "x"), (2, "Ab, c", "x"), (3, "bc abc", "y")]
    text = "ABC 7 c"

    def extract_ngrams(letters):
        return [
            f"^^ {letters} "[end - size : end]
            for end in range(3, len(letters) + 5)
            for size in (1, 2, 3)
        ]

    def compute_joint_likelihood(texts):
        counts = Counter(
            ngram for letters in texts for ngram in extract_ngrams(letters)
        )
        return len(texts) * math.prod(
            (counts[ngram] + 1) / (counts.total() + BUCKETS)
            for ngram in extract_ngrams("abc c")
        )

    x = compute_joint_likelihood(["ab ab", "ab c"])
    y = compute_joint_likelihood(["bc abc"])
    [(_, lang, score)] = predict_languages(
        spark,
        train_language_id(documents(spark, training_rows), smoothing=1),
        [(0, text)],
    )
    assert (lang, score) == (
        "x" if x > y else "y",
        pytest.approx(max(x, y) / (x + y), rel=1e-4),
    )


def test_handles_edge_case_documents(spark):
    model = train_language_id(
        documents(spark, [*TRAINING, *EDGE_CASE_DOCUMENTS, (1, None, "silent")])
    )
    assert model.languages == sorted(SYLLABLES)
    mixed_language_doc = (
        1,
        f"{random_text(1, 500)} {random_text(2, 5000, SYLLABLES['south'])}",
    )
    predictions = predict_languages(
        spark, model, [*EDGE_CASE_DOCUMENTS, mixed_language_doc, (2, "水は山の人")]
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    assert {row for row in predictions if row[1] == "und"} == {
        (doc_id, "und", 0) for doc_id in (9001, 9002, 9003, 9004, None)
    }
    assert {(1, "south", 1), (2, "east", 1), (9006, "north", 1)} <= set(predictions)
    assert (
        collect_tuples(
            filter_by_language(documents(spark, TRAINING), model, ["east"]), "lang"
        )
        == [("east",)] * 10
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = train_language_id(
        documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert predict_languages(spark, tied_model, [(1, "some")]) == [(1, "a", 0.5)]
    assert predict_languages(spark, tied_model, []) == []
    assert predict_languages(
        spark, train_language_id(documents(spark, [])), [(1, "some")]
    ) == [(1, "und", 0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_id(
            documents(
                spark,
                [(doc_id, "a", str(doc_id)) for doc_id in range(MAX_LANGUAGES + 1)],
            )
        )


def test_language_detection_accuracy_on_held_out_documents(spark, small_dir):
    predictions_df = detect_document_languages(spark, small_dir).where("held_out")
    labeled_df = predictions_df.join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    )
    assert labeled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
