"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from clickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary_array,
)
from clickloom.llm.caching_encoder import CachingEncoder
from clickloom.llm.texts import chunk_texts, to_utf8

_CHUNK_BYTES = 1 << 20


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` and return ``doc_id, piece, start, length, ids`` for each piece.

    Each text is encoded without added special tokens, then ``end_id`` is appended. Null text is treated as empty.
    Only documents longer than ``max_tokens`` are split: the first piece holds the remainder and all others are
    full. ``ids`` holds little-endian 32-bit integers. ``tokenizer_file`` only needs to exist on the driver.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(
        col("doc_id").cast("long"), to_utf8(make_valid_utf8("text")).alias("text")
    )
    tokenize = partial(_tokenize_batches, definition, max_tokens, end_id)
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batches(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(definition.value)
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk].to_pylist())
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_indices = lengths_to_parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )
