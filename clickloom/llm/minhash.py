"""Word shingle sets and b-bit MinHash signatures with one byte per hash (Li and König, WWW 2010)."""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from clickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from clickloom.llm.texts import NOT_SPACE, map_texts, split_words

# Hash shingles in batches of this size so that the hashes stay in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles of ``shingle_words`` words.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A shorter text yields one shingle, and
    a text that is null or has no words yields none.
    """

    def hash_shingles(texts: list[bytes]) -> pa.Array:
        sets = _compute_shingle_sets(texts, shingle_words)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    return map_texts(hash_shingles, "array<long>", text)


def minhash(text: Column | str, shingle_words: int, num_hashes: int) -> Column:
    """Return a struct with the ``size`` of a text's shingle set and its ``signature`` of ``num_hashes`` bytes."""
    multipliers = mix64(np.arange(num_hashes, dtype=np.uint64)).astype(np.uint32) | 1

    def compute_min_hashes(shingles: np.ndarray) -> np.ndarray:
        column = shingles.astype(np.uint32)[:, None]
        batches = (
            column[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(column), _SHINGLE_BATCH_SIZE)
        )
        initial = np.full(num_hashes, np.iinfo(np.uint32).max, np.uint32)
        return reduce(
            np.minimum,
            ((batch * multipliers).min(axis=0) for batch in batches),
            initial,
        )

    def compute_signatures(texts: list[bytes]) -> pa.Array:
        sets = _compute_shingle_sets(texts, shingle_words)
        min_hashes = np.concatenate(
            [compute_min_hashes(shingles) for shingles in sets]
        ).astype(np.uint64)
        signatures = to_binary_array(
            mix64(min_hashes).astype(np.uint8), np.arange(len(sets) + 1) * num_hashes
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets)), signatures], ["size", "signature"]
        )

    return map_texts(compute_signatures, "size long, signature binary", text)


def _compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    words = split_words(texts, NOT_SPACE)
    ngrams, sets = words.ngrams(shingle_words), []
    for start, end in pairwise(words.offsets.tolist()):
        shingles = np.sort(
            ngrams[max(start, min(start + shingle_words, end) - 1) : end]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets
