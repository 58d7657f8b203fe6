"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from clickloom.llm.arrays import lengths_to_offsets
from clickloom.llm.texts import Tokens, map_texts, chunk_texts, to_utf8
from clickloom.runtime import materialize_with_metrics

UNDETERMINED = "und"

_BUCKET_BITS = 16
BUCKETS = 1 << _BUCKET_BITS

# Limits the broadcast matrix to 128 MiB.
MAX_LANGUAGES = 512

# Multiplier for 32-bit Fibonacci hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)

# Translation table that maps non-letter ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a broadcast matrix with one row of log-probabilities per language.

    Each row has one entry per n-gram bucket, followed by the language's prior.
    """

    languages: Sequence[str]
    log_probabilities: Broadcast
    max_order: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` for the whole text and its ``score``.

        The score is the language's posterior probability, and ties are broken alphabetically. A text that is null
        or has no letters gets ``und`` and 0, as does every text if the model has no languages.
        """
        return map_texts(self._identify_portion, "lang string, score double", text)

    def _identify_portion(self, texts: list[bytes]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i
            for i, text in enumerate(texts)
            if any(map(str.isalpha, text.decode(errors="replace")))
        ]
        if valid_indices and self.languages:
            buckets, offsets = _compute_ngram_buckets(
                [texts[i] for i in valid_indices], self.max_order
            )
            log_joint = np.array(
                [
                    row[BUCKETS]
                    + np.add.reduceat(
                        row.take(buckets).sum(axis=0), offsets[:-1], dtype=np.float64
                    )
                    for row in self.log_probabilities.value
                ]
            )
            labels[valid_indices] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[valid_indices] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def train_language_id(
    documents: DataFrame, max_order: int = 3, smoothing: float = 0.05
) -> LanguageModel:
    """Train a model on the n-grams of up to ``max_order`` characters in all of ``documents(text, lang)``.

    Rows with a null text or language are skipped, and rows are not deduplicated. Each task pre-aggregates its
    counts, so a dominant language causes no skew. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select(
        to_utf8("text").alias("text"), "lang"
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, max_order), "lang string, bucket long, count long"
    )
    totals, metrics = materialize_with_metrics(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")),
        languages=count_if(col("bucket") == BUCKETS),
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(
            f"The documents name {metrics['languages']} languages; at most {MAX_LANGUAGES} fit a model."
        )

    table = totals.toArrow()
    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[
        pc.index_in(table["lang"], languages).to_numpy(), table["bucket"].to_numpy()
    ] = table["count"].to_numpy()
    ngrams = counts[:, :BUCKETS] + smoothing
    n_docs = counts[:, BUCKETS:]
    matrix = np.log(
        np.hstack([ngrams / ngrams.sum(axis=1, keepdims=True), n_docs / n_docs.sum()]),
        dtype=np.float32,
    )
    return LanguageModel(
        languages.to_pylist(),
        documents.sparkSession.sparkContext.broadcast(matrix),
        max_order,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``languages`` (default: all model languages), preserving all columns."""
    prediction = model.identify("text")
    allowed_languages = model.languages if languages is None else languages
    return documents.where(
        prediction["lang"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )


def _count_ngrams(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts per language. The extra bucket at ``BUCKETS`` holds the document count."""
    ngram_counts = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    doc_counts = Counter()
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            doc_counts[language] += len(texts)
            for chunk in chunk_texts(texts):
                buckets, _ = _compute_ngram_buckets(texts[chunk].to_pylist(), max_order)
                ngram_counts[language] += np.bincount(
                    buckets.ravel(), minlength=BUCKETS
                )
    for language in doc_counts:
        counts = np.append(ngram_counts[language], doc_counts[language])
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def _compute_ngram_buckets(
    texts: list[bytes], max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each character (one row per order) and the per-text offsets.

    Texts are lower-cased and padded with spaces, and each run of ASCII non-letters collapses to one space.
    """
    padded = [
        f" {text.translate(_LETTERS_ONLY).decode(errors='replace').lower()} "
        for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    tokens = Tokens(code_points, lengths_to_offsets([len(text) for text in padded]))
    keep_indices = np.flatnonzero(
        (code_points != ord(" ")) | (tokens.before(1) != ord(" "))
    )
    normalized = Tokens(
        code_points[keep_indices], np.searchsorted(keep_indices, tokens.offsets)
    )

    buckets = np.empty((max_order, len(keep_indices)), np.intp)
    hashes = np.uint32(1)
    for lag in range(max_order):
        hashes = (hashes + normalized.before(lag)) * _GOLDEN_RATIO_MULTIPLIER
        buckets[lag] = hashes >> (32 - _BUCKET_BITS)
    return buckets, normalized.offsets
