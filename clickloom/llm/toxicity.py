"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013), which uses per-feature learning rates and
produces sparse weights. Shards of the examples are trained in parallel, and their states are averaged after
each epoch (McDonald, Hall and Mann, NAACL 2010).
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickloom.llm.arrays import combine_hashes, mix64, lengths_to_parent_indices
from clickloom.llm.texts import (
    NOT_PUNCTUATION,
    map_texts,
    split_words,
    chunk_texts,
    to_utf8,
)
from clickloom.runtime import checkpointed, materialize_with_metrics

# Words and word pairs are hashed into separate index ranges. The last feature is the intercept.
_HASH_BITS = 22
_PAIR_FEATURE_OFFSET = 1 << _HASH_BITS
_INTERCEPT_INDEX = 2 << _HASH_BITS
NUM_FEATURES = _INTERCEPT_INDEX + 1

# Prefix lengths, in bytes, used as stems so that inflections of a word share features.
_STEM_BYTES = (4, 6)

# Word distances for bigrams and for skip-grams over one and two words. Pairs are numerous, so they are downweighted.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_VALUE = 0.5

# A feature's value is the fourth root of its frequency per this many words.
_RATE_WORDS = 100

# Smaller training sets are repeated within an epoch; otherwise no feature could overcome the L1 penalty.
_MIN_STEPS = 256

# Matches UTF-8 encoded Latin-1 symbols and general punctuation, such as curly quotes and dashes.
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer: ``alpha`` and ``beta`` control the learning rates, ``l1`` and ``l2`` the regularization.

    The per-feature state is ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 1.5
    beta: float = 0.1
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, label: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on one example and return the updated ``z`` and ``n`` of its features."""
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient * gradient
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model, broadcast as feature indices and their nonzero weights (at most ``NUM_FEATURES``)."""

    sparse_weights: Broadcast

    @property
    def size(self) -> int:
        return len(self.sparse_weights.value[0])

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the intercept alone."""
        return map_texts(self._score_portion, "double", text)

    @cached_property
    def _weights(self) -> np.ndarray:
        return _to_dense(*self.sparse_weights.value)

    def _score_portion(self, texts: list[bytes]) -> pa.Array:
        rows, features, values = _build_feature_matrix(texts, self._weights)
        return pa.array(
            _sigmoid(np.bincount(rows, self._weights[features] * values, len(texts)))
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 30_000,
    shard_examples: int = 5_000,
) -> ToxicityModel:
    """Train on ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``, in shards of about ``shard_examples``.

    At most ``max_examples`` labelled documents are sampled by id hash. Null labels and null ids are ignored.
    Duplicate texts are merged into one example with their mean label. With no examples, every score is 0.5.
    The model doesn't depend on row order or partitioning.
    """
    spark = documents.sparkSession
    sampled_labels, metrics = materialize_with_metrics(
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("toxic").cast("boolean").cast("int")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples),
        count=count("*"),
    )
    num_shards = max(1, math.ceil(metrics["count"] / shard_examples))
    num_repeats = math.ceil(_MIN_STEPS / max(1, metrics["count"]))
    examples = checkpointed(
        documents.select("doc_id", to_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(avg("label").alias("label"))
        .withColumn("repeat", explode(sequence(lit(1), lit(num_repeats))))
        .repartitionById(num_shards, pmod(F.hash("text"), num_shards))
        .sortWithinPartitions("repeat", xxhash64("text"))
    )

    features = np.empty(0, np.int64)
    z = np.empty(0)
    n = np.empty(0)
    for _ in range(learner.epochs):
        train = partial(
            _train_shard, learner, spark.sparkContext.broadcast((features, z, n))
        )
        states = examples.mapInArrow(train, "feature long, z float, n float")
        averaged = states.groupBy("feature").agg(
            F.sum("z") / num_shards, F.sum("n") / num_shards
        )
        features, z, n = (column.to_numpy() for column in averaged.toArrow().columns)
    weights = learner.weights(z, n)
    return ToxicityModel(
        spark.sparkContext.broadcast((features[weights != 0], weights[weights != 0]))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores at most ``max_score``. Preserves all columns and needs no shuffle."""
    return documents.where(model.score("text") <= max_score)


def _train_shard(
    learner: Ftrl, start: Broadcast, examples: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on a shard. Only features with nonzero weights are kept, so rare ones don't accumulate."""
    initial_features, initial_z, initial_n = start.value
    z = _to_dense(initial_features, initial_z)
    n = _to_dense(initial_features, initial_n)
    for batch in examples:
        for chunk in chunk_texts(batch["text"]):
            labels = batch["label"][chunk].to_pylist()
            rows, features, values = _build_feature_matrix(
                batch["text"][chunk].to_pylist()
            )
            for label, (row_start, row_end) in zip(
                labels, pairwise(np.searchsorted(rows, range(len(labels) + 1)))
            ):
                indices = features[row_start:row_end]
                z[indices], n[indices] = learner.step(
                    z[indices], n[indices], values[row_start:row_end], label
                )
    active = np.append(np.flatnonzero(z > learner.l1), np.flatnonzero(z < -learner.l1))
    yield pa.record_batch({"feature": active, "z": z[active], "n": n[active]})


def _build_feature_matrix(
    texts: list[bytes], weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return a row-sorted COO matrix ``(rows, features, values)``. Given ``weights``, skip zero-weight features."""
    texts = [text if text.isascii() else _normalize_text(text) for text in texts]
    words = split_words(texts, NOT_PUNCTUATION)
    unigrams = [
        words.values,
        *(
            mix64(split_words(texts, NOT_PUNCTUATION, size).values)
            for size in _STEM_BYTES
        ),
    ]
    pairs = [
        combine_hashes(words.values + np.uint64(distance), words.before(distance))
        for distance in _PAIR_DISTANCES
    ]

    row_starts = lengths_to_parent_indices(words.lengths) * NUM_FEATURES
    flat_indices = [np.arange(len(texts)) * NUM_FEATURES + _INTERCEPT_INDEX]
    for feature_offset, hash_arrays in ((0, unigrams), (_PAIR_FEATURE_OFFSET, pairs)):
        for hashes in hash_arrays:
            features = (hashes >> (64 - _HASH_BITS)).view(np.int64) + feature_offset
            selected = (
                slice(None)
                if weights is None
                else np.flatnonzero(weights[features] != 0)
            )
            flat_indices.append(row_starts[selected] + features[selected])

    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(unique_indices, NUM_FEATURES)
    rates = counts * _RATE_WORDS / np.maximum(words.lengths, _RATE_WORDS)[rows]
    values = np.sqrt(np.sqrt(rates)) * np.where(
        features < _PAIR_FEATURE_OFFSET, 1, _PAIR_VALUE
    )
    return (
        rows,
        features,
        np.where(features == _INTERCEPT_INDEX, 1, values).astype(np.float32),
    )


def _normalize_text(text: bytes) -> bytes:
    return _UNICODE_PUNCTUATION.sub(
        b" ", text.decode(errors="replace").lower().encode()
    )


def _to_dense(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(NUM_FEATURES, np.float32)
    dense[features] = values
    return dense


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
