"""Test the toxicity classifier on held-out texts. The insults are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from clickloom.llm.queries import score_document_toxicity
from clickloom.llm.toxicity import Ftrl, drop_toxic, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_extra_columns,
    documents,
    random_text,
)
from tests.support import collect_by_key, make_df, collect_tuples

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def make_labelled_texts(doc_ids, toxic_phrase="you grobnik", clean_phrase="you friend"):
    """Return document rows and their labels. Documents whose ID is divisible by four are toxic."""
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in doc_ids]
    phrases = [
        (toxic_phrase if toxic else clean_phrase).format(random_text(doc_id, 1))
        for doc_id, toxic in labels
    ]
    return [
        (doc_id, f"{random_text(doc_id, 20)} {phrase} {random_text(-doc_id, 20)}")
        for doc_id, phrase in zip(doc_ids, phrases)
    ], labels


def train_model(spark, rows, labels, num_partitions=3, **kwargs):
    return train_toxicity(
        documents(spark, rows, num_partitions),
        with_extra_columns(make_df(spark, LABEL_SCHEMA, labels)),
        **kwargs,
    )


def test_ftrl_step_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1, l1=1, l2=2)
    z, n = np.array([-7.0, 0.5]), np.array([1.0, 0.0])
    assert learner.weights(z, n).tolist() == [1, 0]
    gradient = (1 / (1 + np.exp(-2)) - 1) * np.array([2, 1])
    new_z, new_n = learner.step(z, n, np.array([2.0, 1.0]), label=1)
    assert new_n == pytest.approx(n + gradient**2)
    assert new_z == pytest.approx(z + gradient - [(np.sqrt(new_n[0]) - 1) / 0.5, 0])


@pytest.mark.parametrize(
    "phrases",
    [
        ("you “GRÖBNIK”", "you friend"),
        ("eat mud", "mud eat"),
        ("eat {} mud", "mud {} eat"),
    ],
    ids=["word", "bigram", "skip-gram"],
)
def test_trains_sparse_model_across_multiple_shards(spark, phrases):
    model = train_model(
        spark, *make_labelled_texts(range(1, 900), *phrases), shard_examples=300
    )
    rows, labels = make_labelled_texts(range(1000, 1200), *phrases)
    predictions_df = documents(spark, rows).withColumn(
        "toxic", (model.score("text") >= 0.5).cast("int")
    )
    assert collect_by_key(predictions_df, "doc_id", "toxic") == dict(labels)
    assert model.size < 500


def test_edge_case_scores_are_independent_of_row_order_and_partitioning(spark):
    rows, labels = make_labelled_texts(range(1, 40))
    rows, labels = rows + EDGE_CASE_DOCUMENTS, labels + [
        (9001, 0),
        (9002, None),
        (9009, 0),
        (9009, 0),
        (None, 1),
        (777, 1),
    ]
    scores, reordered_scores = (
        collect_tuples(
            documents(spark, input_rows, num_partitions),
            "doc_id",
            train_model(spark, input_rows, labels, num_partitions).score("text"),
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert (
        scores == reordered_scores
        and len(scores) == len(rows)
        and dict(scores)[9001] == dict(scores)[9002]
    )
    assert {doc_id for doc_id, score in scores if not 0 <= score < 0.5} == set(
        range(4, 40, 4)
    )


def test_model_trained_on_empty_data_drops_no_rows(spark):
    model = train_model(spark, [], [])
    edge_cases_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert collect_tuples(drop_toxic(edge_cases_df, model)) == collect_tuples(
        edge_cases_df
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


def test_training_respects_max_examples(spark):
    rows = [(doc_id, f"insult{doc_id} " * 50) for doc_id in range(40)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    capped_model, full_model = (
        train_model(spark, rows, labels, learner=Ftrl(l1=0), max_examples=limit)
        for limit in (4, 40)
    )
    assert 0 < capped_model.size < full_model.size / 5


def test_document_toxicity_on_held_out_labels(spark, large_dir):
    scored_df = score_document_toxicity(spark, large_dir).where("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = collect_by_key(
        labelled_df.groupBy("toxic").agg(avg("predicted").alias("flagged")),
        "toxic",
        "flagged",
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
