"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability mixes a uniform estimate with the maximum-likelihood estimates of each order. Tokens are
bucketed by the length and frequency of their longest context seen in training. Each bucket's weights
are fitted by expectation-maximisation on a validation fold that is deleted from the training counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, when

from clickloom.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedBlock,
    CountedCorpus,
    CorpusTotals,
    count_ngrams,
)
from clickloom.llm.texts import to_utf8

# Contexts of the same length share a bucket if their counts have the same bit length.
_BUCKETS_PER_ORDER = 64

# For tuning, estimates are quantized to this many steps per power of two, which bounds each bucket's histogram size.
_STEPS = 3

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    documents: DataFrame, held_out: Column, order: int = 3, folds: int = 10
) -> DataFrame:
    """Train on the rows of ``documents(doc_id, text)`` that aren't ``held_out``, and score every row.

    The training texts are split into ``folds`` folds. One is excluded from the counts for tuning and included
    again for scoring. Identical texts share a fold, so duplicates don't inflate the weights of long contexts.
    See ``score_corpus`` for the output columns.
    """
    is_deleted = crc32(to_utf8("text")) % folds == 0
    corpus = count_ngrams(
        documents,
        when(held_out, UNSEEN).when(is_deleted, DELETED).otherwise(RETAINED),
        order,
    )
    return score_corpus(corpus, learn_weights(corpus))


def learn_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights, indexed by number of orders with a seen context, context count bit length, and estimate.

    A bucket with no tokens in the deleted fold falls back to the next lower-count bucket, or else to uniform weights.
    """
    step_columns = [f"step_{order}" for order in range(corpus.order + 1)]
    schema = ", ".join(f"{name} long" for name in ["bucket", *step_columns, "tokens"])
    partial_counts = corpus.map_deleted(
        partial(_count_tokens_by_estimate, corpus.retained, corpus.vocabulary), schema
    )
    counts = partial_counts.groupBy("bucket", *step_columns).agg(
        F.sum("tokens").alias("tokens")
    )
    fitted = dict(
        counts.groupBy("bucket")
        .applyInArrow(_fit_bucket_weights, "bucket long, weights array<double>")
        .collect()
    )

    weights = np.zeros((corpus.order + 1, _BUCKETS_PER_ORDER, corpus.order + 1))
    for seen_order in range(corpus.order + 1):
        fallback = (np.arange(corpus.order + 1) <= seen_order) / (seen_order + 1)
        for num_bits in range(_BUCKETS_PER_ORDER):
            weights[seen_order, num_bits] = fallback = fitted.get(
                seen_order * _BUCKETS_PER_ORDER + num_bits, fallback
            )
    return weights


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Return one row of scores per document, including documents with null or duplicate IDs.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under an add-one
    unigram model. ``n_known`` counts how many of the ``n_tokens`` tokens occur among the ``train_tokens``.
    A null text is treated as empty and has only its end token. With no training documents, both scores are 0.
    """
    return corpus.map_all(
        partial(_score_block, corpus.training, corpus.vocabulary, weights),
        _SCORE_SCHEMA,
    )


def _compute_estimates(
    block: CountedBlock, totals: CorpusTotals, vocabulary: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and per-order probability estimates, uniform first. An unseen context gives 0."""
    context_counts = np.full(block.offsets[-1], float(totals.tokens))
    estimates = [np.full(len(context_counts), 1 / (vocabulary + 1))]
    buckets = np.zeros(len(context_counts), np.int64)
    for order, counts in enumerate(block.counts, 1):
        estimates.append(counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        # Every word is followed by a token, so an n-gram's count is also the next token's context count.
        context_counts = np.roll(counts, 1)
        context_counts[block.offsets[:-1]] = totals.documents
    return buckets, estimates


def _count_tokens_by_estimate(
    totals: CorpusTotals, vocabulary: int, block: CountedBlock
) -> pa.Table:
    """Count a block's tokens by bucket and quantized estimates. Step -1 encodes a probability of 0."""
    buckets, estimates = _compute_estimates(block, totals, vocabulary)
    columns = {"bucket": buckets}
    for order, estimate in enumerate(estimates):
        steps = np.rint(-_STEPS * np.log2(np.where(estimate > 0, estimate, 1)))
        columns[f"step_{order}"] = np.where(estimate > 0, steps, -1).astype(np.int64)
    histogram = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return histogram.rename_columns({"count_all": "tokens"})


def _fit_bucket_weights(tally: pa.Table) -> pa.Table:
    """Fit one bucket's weights by EM. A pseudocount of 1 keeps each usable estimate's weight positive."""
    step_columns = [name for name in tally.column_names if name.startswith("step_")]
    tally = tally.sort_by([(name, "ascending") for name in step_columns])
    steps = np.array([tally[name].to_numpy() for name in step_columns])
    token_counts = tally["tokens"].to_numpy()
    estimates = np.where(steps < 0, 0, np.exp2(-steps / _STEPS))
    is_usable = (
        np.arange(len(step_columns)) <= tally["bucket"][0].as_py() // _BUCKETS_PER_ORDER
    )
    weights = is_usable / is_usable.sum()
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + is_usable
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return pa.table({"bucket": tally["bucket"][:1], "weights": [weights]})


def _score_block(
    totals: CorpusTotals, vocabulary: int, weights: np.ndarray, block: CountedBlock
) -> pa.Table:
    buckets, estimates = _compute_estimates(block, totals, vocabulary)
    interpolated = sum(
        weights[..., order].ravel()[buckets] * estimate
        for order, estimate in enumerate(estimates)
    )
    add_one = (block.counts[0] + 1) / (totals.tokens + vocabulary + 1)
    starts = block.offsets[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(starts), block.part == UNSEEN),
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(block.counts[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(add_one), starts),
            "score": np.add.reduceat(np.log10(interpolated), starts),
        }
    )
