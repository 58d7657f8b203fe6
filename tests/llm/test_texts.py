"""Test word splitting and hashing."""

import random
from itertools import pairwise

import numpy as np
import pytest

from clickloom.llm.arrays import chunk_by_size
from clickloom.llm.texts import NOT_PUNCTUATION, NOT_SPACE, split_words
from tests.llm.corpus import plain_words, spaced_words


@pytest.mark.parametrize(
    "alphabet, split",
    [(NOT_SPACE, spaced_words), (NOT_PUNCTUATION, plain_words)],
    ids=[1, 2],
)
def test_hashes_match_if_and_only_if_words_are_equal(alphabet, split):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaaAAbb\x00\x1c.é É\n", k=rng.randrange(60)))
        for _ in range(3000)
    ]
    texts += [
        "abcdefgh12345678 12345678abcdefgh xxxxxxxxabcdefgh12345678 xxxxxxxx12345678abcdefgh"
    ]
    word_hashes = split_words([text.encode() for text in texts], alphabet)
    assert word_hashes.lengths.tolist() == [len(split(text)) for text in texts]
    pairs = set(
        zip(
            (word for text in texts for word in split(text)),
            word_hashes.values.tolist(),
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_ngrams_respect_text_boundaries_and_word_order():
    words = split_words([b"a b", b"", b"a b", b"b a"], NOT_SPACE)
    original, _, duplicate, reordered = (
        words.ngrams(3)[start:end].tolist() for start, end in pairwise(words.offsets)
    )
    assert original == duplicate and not set(original) & set(reordered)


def test_oversized_item_gets_its_own_chunk():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([2, 3, 9, 1, 1]), 5)
    ] == [(0, 2), (2, 3), (3, 5)]
