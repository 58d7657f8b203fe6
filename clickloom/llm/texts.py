"""Tokenize texts into arrays of word hashes, processing them in cache-sized chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, md5, unhex

from clickloom.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)

CHUNK_BYTES = 256 * 1024

# Per-row overhead added to the text size. It bounds the number of empty texts in a chunk.
ROW_BYTES = 32

# Lookup tables that map each byte of lowercased UTF-8 text to 1 if it can be part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def limit_text_batches(spark: SparkSession, batch_bytes: int = 8_000_000) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already configures a limit.

    Several copies of a batch are held off-heap, which strains small executors at Spark's default of 64 MiB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(batch_bytes))


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def text_digest(text: Column | str) -> Column:
    """Return the 16-byte MD5 digest of a text, for use as a join key."""
    return unhex(md5(to_utf8(text)))


def chunk_texts(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array of texts into chunks of about ``target_bytes``. Individual texts are never split.

    Python workers are reused across tasks, so memory freed by earlier batches is first released to the OS.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return chunk_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes)


def map_texts(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one ``return_type`` value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in chunk_texts(texts)]
        )

    return apply_in_chunks(to_utf8(text))


@dataclass(frozen=True)
class Tokens:
    """Numeric word or character tokens for several texts. Text ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def before(self, distance: int) -> np.ndarray:
        """Return the tokens lagged by ``distance`` positions within each text, padded with 0."""
        lagged = np.roll(self.values, distance)
        lagged[concat_ranges(self.offsets[:-1], np.minimum(self.lengths, distance))] = 0
        return lagged

    def ngrams(self, size: int) -> np.ndarray:
        """Return the 64-bit hash of the ``size``-gram ending at each token, padded at the start of each text."""
        hashes = self.values
        for distance in range(1, size):
            hashes = combine_hashes(hashes, self.before(distance))
        return hashes


def split_words(
    texts: list[bytes], alphabet: bytes, stem_bytes: int | None = None
) -> Tokens:
    """Lowercase A-Z and hash each word (a maximal run of ``alphabet`` bytes), or its stem, to 64 bits."""
    sizes = np.array([len(text) for text in texts]) + ROW_BYTES
    parts = [
        _tokenize_chunk(texts[chunk], alphabet, stem_bytes)
        for chunk in chunk_by_size(sizes, CHUNK_BYTES)
    ]
    lengths = np.concatenate([part.lengths for part in parts])
    return Tokens(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def _tokenize_chunk(
    texts: list[bytes], alphabet: bytes, stem_bytes: int | None
) -> Tokens:
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    in_word = np.frombuffer(joined.translate(alphabet), bool)
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Tokens(
        _hash_spans(joined, starts, (ends - starts).clip(0, stem_bytes)), offsets
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` must have at least 7 bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return combine_hashes(
            remaining, blocks[positions] << (64 - 8 * np.minimum(remaining, 8))
        )

    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(1, n_extra)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_idx], n_extra) + offsets,
        np.repeat(lengths[long_idx], n_extra) - offsets,
    )
    hashes[long_idx] += np.add.reduceat(tail_hashes, lengths_to_offsets(n_extra)[:-1])
    return hashes
