"""For every token in a corpus, count how often the n-grams ending at that token occur in the training split.

Counts are not pruned, so the count table is as large as the corpus and too expensive to broadcast or join
row by row. Instead, the corpus is divided into blocks, which exchange the counts of their distinct n-grams,
one n-gram order at a time.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from clickloom.llm.arrays import lengths_to_offsets
from clickloom.llm.count_exchange import (
    REQUEST_SCHEMA,
    Exchange,
    KeyCounts,
    resolve_count_requests,
    pack_integers,
    extract_totals,
    unpack_integers,
)
from clickloom.llm.texts import (
    NOT_SPACE,
    CHUNK_BYTES,
    ROW_BYTES,
    Tokens,
    split_words,
    chunk_texts,
    to_utf8,
)
from clickloom.operators.skew import task_count
from clickloom.runtime import checkpointed

# Corpus splits. Training uses RETAINED and DELETED, and mixture weights are tuned on DELETED.
UNSEEN, RETAINED, DELETED = range(3)

_END_TOKEN = 1
_BLOCK_SCHEMA = "block long, part int, doc_ids array<long>, tokens long, lengths binary, vocabulary binary, words binary"


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents from one split. ``counts[n - 1]`` holds the count of the n-gram ending at each token."""

    part: int
    doc_ids: pa.Array
    offsets: np.ndarray
    counts: list[np.ndarray]


@dataclass(frozen=True)
class CorpusTotals:
    """The number of documents and tokens that the counts were computed from."""

    documents: int
    tokens: int


@dataclass(frozen=True)
class CountedCorpus:
    """Checkpointed blocks, the responses to their count requests, and the training vocabulary size."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    training: CorpusTotals
    retained: CorpusTotals
    vocabulary: int

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from all training documents."""
        return _map_blocks(self.blocks, self.answers, "training", func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block of the deleted split, using counts from the retained split only."""
        deleted_blocks = self.blocks.where(col("part") == DELETED)
        return _map_blocks(
            deleted_blocks,
            self.answers.where("wants_retained"),
            "retained",
            func,
            schema,
        )


def count_ngrams(
    documents: DataFrame,
    split: Column,
    order: int,
    block_bytes: int = 4 << 20,
    owner_tokens: int = 1_500_000,
    fanout: int = 8192,
) -> CountedCorpus:
    """Count n-grams of up to ``order`` tokens in ``documents(doc_id, text)``. ``split`` gives each row's corpus split.

    Text is split at ASCII whitespace, A-Z is lower-cased, and one end token is appended. N-grams are identified
    by 64-bit hashes. One owner partition is allocated per ``owner_tokens`` tokens, which bounds its memory use.
    """
    rows = documents.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        to_utf8("text").alias("text"),
        split.cast("int").alias("part"),
    )

    def sum_totals(condition: Column) -> Column:
        return array(
            *(
                zeroifnull(F.sum(when(condition, size)))
                for size in (F.size("doc_ids"), col("tokens"))
            )
        )

    blocks = checkpointed(
        rows.mapInArrow(partial(_build_blocks, block_bytes), _BLOCK_SCHEMA)
    )
    totals = blocks.select(
        sum_totals(lit(True)),
        sum_totals(col("part") != UNSEEN),
        sum_totals(col("part") == RETAINED),
    )
    overall, training, retained = (CorpusTotals(*values) for values in totals.first())
    num_tasks = task_count(documents.sparkSession)
    exchange = Exchange(
        num_tasks * max(1, math.ceil(overall.tokens / owner_tokens / num_tasks)), fanout
    )

    responses, distinct_counts = [], []
    for size in range(1, order + 1):
        requests = blocks.drop("doc_ids").mapInArrow(
            partial(_ask, size, exchange), REQUEST_SCHEMA
        )
        resolved, num_distinct = resolve_count_requests(requests, exchange)
        responses.append(resolved.withColumn("size", lit(size)))
        distinct_counts.append(num_distinct)
    return CountedCorpus(
        blocks,
        reduce(DataFrame.union, responses),
        order,
        training,
        retained,
        distinct_counts[0],
    )


def _map_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    count_col: str,
    func: Callable[[CountedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    """Group each block with its responses and apply ``func``. Range partitioning balances blocks across tasks."""
    block_responses = responses.select(
        col("sender").alias("block"), "target", "size", count_col
    )
    grouped = (
        blocks.unionByName(block_responses, allowMissingColumns=True)
        .repartitionByRange("block")
        .groupBy("block")
    )
    return grouped.applyInArrow(
        lambda rows: func(_build_counted_block(rows, count_col)), schema
    )


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows by split, emitting a block when a buffer reaches ``block_bytes`` or the input ends."""
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for batch in batches:
        for chunk in chunk_texts(batch["text"], min(block_bytes, CHUNK_BYTES)):
            for split in pc.unique(batch["part"][chunk]).to_pylist():
                rows = batch[chunk].filter(pc.equal(batch["part"][chunk], split))
                buffers[split].append(rows)
                buffered_bytes[split] += rows["text"].nbytes + ROW_BYTES * len(rows)
                if buffered_bytes[split] >= block_bytes:
                    del buffered_bytes[split]
                    yield _encode_block(pa.concat_batches(buffers.pop(split)))
    yield from (
        _encode_block(pa.concat_batches(remaining)) for remaining in buffers.values()
    )


def _encode_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"].to_pylist(), NOT_SPACE)
    encoded = pc.dictionary_encode(
        pa.array(np.insert(words.values, words.offsets[1:], _END_TOKEN))
    )
    return pa.record_batch(
        {
            "block": rows["row"][:1],
            "part": rows["part"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "tokens": [len(encoded)],
            "lengths": [pack_integers(words.lengths + 1)],
            "vocabulary": [pack_integers(encoded.dictionary.to_numpy())],
            "words": [pack_integers(encoded.indices.to_numpy())],
        }
    )


def _decode_block(block: pa.RecordBatch | pa.Table) -> Tokens:
    vocabulary, word_indices, lengths = (
        unpack_integers(block[name][0]) for name in ("vocabulary", "words", "lengths")
    )
    return Tokens(vocabulary[word_indices.view(np.int64)], lengths_to_offsets(lengths))


def _ask(
    size: int, exchange: Exchange, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        ngrams, counts = np.unique(
            _decode_block(block).ngrams(size), return_counts=True
        )
        split = block["part"][0].as_py()
        key_counts = KeyCounts(
            ngrams,
            training=counts * (split != UNSEEN),
            retained=counts * (split == RETAINED),
        )
        yield from exchange.questions(
            block["block"][0].as_py(), key_counts, wants_retained=split == DELETED
        ).to_batches()


def _build_counted_block(rows: pa.Table, count_col: str) -> CountedBlock:
    """Map the response counts, which are in sorted n-gram order, back to the block's token positions."""
    block = rows.filter(rows["size"].is_null())
    tokens, counts = _decode_block(block), []
    for size in range(1, pc.max(rows["size"]).as_py() + 1):
        _, inverse_indices = np.unique(tokens.ngrams(size), return_inverse=True)
        counts.append(
            extract_totals(rows.filter(pc.equal(rows["size"], size)), count_col)[
                inverse_indices
            ]
        )
    return CountedBlock(
        block["part"][0].as_py(), block["doc_ids"][0].values, tokens.offsets, counts
    )
