"""Speed up tokenization by caching token IDs per word. The output matches the underlying tokenizer."""

import json
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickloom.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 500
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Byte classes. Multi-byte whitespace starts with one of the listed lead bytes; no other byte above 32 starts whitespace.
_BLANK, _SIGN, _ALPHANUMERIC, _WIDE, _MAYBE_WIDE_SPACE = range(5)
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class CachingEncoder:
    """Encodes valid UTF-8 texts using a per-word token ID cache.

    A plain byte-level tokenizer never merges across the boundaries of its pre-tokenizer regex, so texts can be split
    wherever a boundary is guaranteed. Other tokenizers, and texts containing an added token, bypass the cache.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = _is_plain_byte_level(config)
        if self._may_cut and hasattr(self._tokenizer.model, "_resize_cache"):
            # Disable the model's own cache: it would never be hit, and its memory outlives the tokenizer.
            self._tokenizer.model._resize_cache(0)
        self._added = [token["content"].encode() for token in config["added_tokens"]]

        # A byte-level vocabulary uses one character per byte, so a token's length is its size in bytes.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        bypass_cache = [
            not self._may_cut or any(token in text for token in self._added)
            for text in texts
        ]
        ids, offsets = self._encode_by_words(
            [b"" if bypass else text for text, bypass in zip(texts, bypass_cache)]
        )
        if not any(bypass_cache):
            return ids, offsets
        cached_ids = np.split(ids, offsets[1:-1])
        encoded = [
            self._ask(text) if bypass else cached
            for text, bypass, cached in zip(texts, bypass_cache, cached_ids)
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(text_ids) for text_ids in encoded]
        )

    def _encode_by_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        classes = _classify_bytes(data + b"  ")
        is_boundary = _is_word_start(classes[:-1], classes[1:])
        # Clear each text's last byte, whose lookahead was the first byte of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:] |= (classes[:-2] == _ALPHANUMERIC) & (
            classes[1:-1] < _ALPHANUMERIC
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(
            to_binary_array(np.frombuffer(data, np.uint8), word_offsets)
        )
        ids, lengths = flatten_list_array(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Build the hash table on the smaller side: this chunk's words rather than the whole cache.
        matches = pc.index_in(self._words, words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = self._learn(words.take(miss_indices))
        token_ids = pa.concat_arrays(
            [*self._ids.filter(matches.is_valid()).chunks, new_ids]
        )
        self._words = pa.chunked_array([*self._words.chunks, words.take(miss_indices)])
        self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches, appending a word to a batch only if it starts at a guaranteed boundary."""
        data = b"".join(words.to_numpy(zero_copy_only=False))
        offsets = lengths_to_offsets(pc.binary_length(words))
        classes = _classify_bytes(data + b"  ")
        can_append = _is_word_start(classes[offsets], classes[offsets + 1]) & (
            np.diff(offsets, append=0) > 1
        )
        can_append[::_WORDS_PER_CALL] = False
        batch_starts = offsets[~can_append].tolist()
        ids = np.concatenate(
            [
                self._ask(data[start:end])
                for start, end in zip(batch_starts, [*batch_starts[1:], None])
            ]
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._words, self._ids = pa.chunked_array([], pa.binary()), pa.chunked_array(
            [], _TOKEN_IDS_TYPE
        )


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    """Return True if text is split only by the default ByteLevel regex and its tokens reproduce its bytes exactly."""
    model = config["model"]
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        expected.items() <= (config["pre_tokenizer"] or {}).items()
        and not (
            config["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and not any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )


def _is_word_start(classes: np.ndarray, next_classes: np.ndarray) -> np.ndarray:
    """Flag word starts. The pre-tokenizer regex always starts a match at the last space or newline of a run."""
    return (classes == _BLANK) & (
        (next_classes == _ALPHANUMERIC) | (next_classes == _WIDE)
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(map(_classify_byte, range(256)))), np.uint8
    )


def _classify_byte(byte: int) -> int:
    if byte > 127:
        return _MAYBE_WIDE_SPACE if byte in _UNICODE_SPACE_LEAD_BYTES else _WIDE
    return (
        _ALPHANUMERIC
        if bytes([byte]).isalnum()
        else _BLANK if byte in b" \n" else _SIGN
    )
