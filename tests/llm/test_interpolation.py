"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from clickloom.llm.interpolation import learn_weights, score_corpus, score_documents
from clickloom.llm.ngram_counts import DELETED, RETAINED, UNSEEN, count_ngrams
from clickloom.llm.queries import score_document_likelihoods
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, spaced_words
from tests.support import collect_by_key, collect_tuples


def chained_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(80)):
        words.append(
            (3 * words[-1] + words[-2]) % 23
            if rng.random() < 0.7
            else rng.randrange(40)
        )
    return " ".join(f"W{word}" for word in words)


def events(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [" start", " start", *spaced_words(text), " end"]
    return [
        [tuple(tokens[end - size : end]) for size in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


class NgramCounts:
    def __init__(self, texts):
        self.ngrams = Counter(
            ngram for text in texts for event in events(text) for ngram in event
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def bucket(self, event):
        context_counts = [
            self.contexts[ngram[:-1]] for ngram in event if self.contexts[ngram[:-1]]
        ]
        return len(context_counts), context_counts[-1].bit_length()

    def estimates(self, event, vocab_size):
        return [
            1 / (vocab_size + 1),
            *(
                self.ngrams[ngram] / max(1, self.contexts[ngram[:-1]])
                for ngram in event
            ),
        ]


def build_corpus_counts(spark, rows, fanout=100):
    """Count n-grams in many small blocks, assigning each row to a split by ``doc_id`` modulo 3."""
    split_col = expr("pmod(nvl(doc_id, 0), 3)")
    return count_ngrams(
        documents(spark, rows),
        split_col,
        order=3,
        block_bytes=4000,
        owner_tokens=5000,
        fanout=fanout,
    )


def texts_in_splits(rows, *splits):
    return [text for doc_id, text in rows if (doc_id or 0) % 3 in splits]


@pytest.mark.parametrize("fanout", [100, 3], ids=["direct", "through relays"])
def test_scores_match_reference_implementation(spark, fanout):
    rows = [
        (doc_id, chained_text(doc_id)) for doc_id in range(300)
    ] + EDGE_CASE_DOCUMENTS
    corpus = build_corpus_counts(spark, rows, fanout)
    counts = NgramCounts(texts_in_splits(rows, RETAINED, DELETED))
    weights = learn_weights(corpus)
    total_tokens = counts.contexts[()]
    vocab_size = counts.vocabulary

    def compute_expected_row(doc_id, doc_events):
        unigram_counts = [counts.ngrams[event[0]] for event in doc_events]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(
                weights[counts.bucket(event)] @ counts.estimates(event, vocab_size)
            )
            for event in doc_events
        )
        return (
            doc_id,
            (doc_id or 0) % 3 == UNSEEN,
            len(doc_events),
            sum(map(bool, unigram_counts)),
            total_tokens,
            base_score,
            score,
        )

    expected = sorted(
        (compute_expected_row(doc_id, events(text)) for doc_id, text in rows), key=repr
    )
    actual = collect_tuples(score_corpus(corpus, weights))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.array([row[5:] for row in actual]) == pytest.approx(
        np.array([row[5:] for row in expected])
    )


def test_weights_maximize_likelihood_of_deleted_split(spark):
    rows = [(doc_id, chained_text(doc_id)) for doc_id in range(600)]
    corpus = build_corpus_counts(spark, rows)
    counts = NgramCounts(texts_in_splits(rows, RETAINED))
    weights = learn_weights(corpus)
    deleted_events = [
        event for text in texts_in_splits(rows, DELETED) for event in events(text)
    ]
    assert weights.sum(axis=2) == pytest.approx(1) and not weights[1, :, 2:].any()
    for bucket, _ in Counter(map(counts.bucket, deleted_events)).most_common(4):
        bucket_events = (
            event for event in deleted_events if counts.bucket(event) == bucket
        )
        estimates = np.array(
            [counts.estimates(event, corpus.vocabulary) for event in bucket_events]
        )
        random_weights = np.random.default_rng(1).dirichlet([0.5] * 4, 500)
        assert (
            np.log(estimates @ weights[bucket]).mean()
            > np.log(estimates @ random_weights.T).mean(axis=0).max() - 0.01
        )


def test_held_out_text_scores_higher_than_reversed_text(spark):
    text = max(map(chained_text, range(1000, 1010)), key=len)
    rows = [(doc_id, chained_text(doc_id)) for doc_id in range(400)] + [
        (-1, text),
        (-2, " ".join(text.split()[::-1])),
    ]
    scores = collect_by_key(
        score_documents(documents(spark, rows), col("doc_id") < 0), "doc_id", "score"
    )
    assert scores[-1] > scores[-2] + 20


def test_handles_empty_training_set_and_empty_corpus(spark):
    assert collect_tuples(
        score_documents(documents(spark, [(1, "a b")]), lit(True))
    ) == [(1, True, 3, 0, 0, 0, 0)]
    assert score_documents(documents(spark, []), lit(False)).isEmpty()


def test_document_likelihoods_beat_unigram_baseline_on_held_out_documents(
    spark, small_dir
):
    score, base_score = (
        score_document_likelihoods(spark, small_dir)
        .where("held_out")
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert base_score < score < 0
