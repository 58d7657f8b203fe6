"""Test token IDs against the reference tokenizer and packed sequences against their capacity limits."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm.caching_encoder import CachingEncoder
from clickloom.llm.packing import BestFit, assemble_sequences, pack_pieces
from clickloom.llm.queries import pack_documents, build_sequence_layout
from clickloom.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_extra_columns,
    documents,
    random_text,
)
from tests.support import collect_tuples


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, max_tokens):
    """Return the expected ``(doc_id, piece, start, length, ids)`` tuples by tokenizing each full text."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            start = max(0, end - max_tokens)
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return pieces


def sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    fragments = [
        *"   \n\n\t\r\x1c\x85  　''.,_-07aSsé汉😀",
        "the",
        "ll",
        "re",
        "́",
        "<|",
        "endoftext",
        "|>",
    ]
    rng = random.Random(1)
    encoder = CachingEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
        ] + ["a  <|endoftext|> b"]
        ids, offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_all_capacity_limits(rule):
    lengths = np.sort(np.random.default_rng(1).geometric(0.04, 2000).clip(1, 100))[::-1]
    sequence_ids, _ = BestFit(
        100, max_documents=5, max_attention=4000, rule=rule, weights=(1, 1, 1)
    ).place(lengths)
    token_counts, doc_counts, attention_costs = (
        np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)
    )
    assert (
        token_counts.max() <= 100
        and doc_counts.max() <= 5
        and attention_costs[doc_counts > 1].max() <= 4000
    )
    assert len(token_counts) < 1.35 * lengths.sum() / 100


def test_placement_depends_on_rule_and_attention_limit():
    lengths = np.array([7, 6, 2])
    assert BestFit(10).place(lengths)[0].tolist() == [0, 1, 0]
    assert BestFit(10, rule="dot").place(lengths)[0].tolist() == [0, 1, 1]
    assert BestFit(10, max_attention=50).place(lengths)[0].tolist() == [0, 1, 1]


def test_edge_case_documents_round_trip_through_packing(either_session):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, random_text(doc_id, doc_id % 90)) for doc_id in range(600)
    ]
    rows += [(-num_words, " a" * num_words) for num_words in (254, 255, 256, 511)] + [
        (7, "")
    ] * 300
    pieces_df = tokenize_into_pieces(
        documents(either_session, rows), tokenizer_file(), 256, end_id=0
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df), BestFit(256), group_pieces=500
    ).cache()
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    unpacked_pieces = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    ]
    assert sorted(unpacked_pieces, key=repr) == sorted(
        expected_pieces(rows, 256), key=repr
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 256 and len(lengths) < 1.01 * sum(lengths) / 256


def test_empty_input_returns_no_sequences(spark):
    assert build_sequence_layout(documents(spark, [])).isEmpty()


def test_pack_documents(spark, small_dir):
    packed_df = pack_documents(spark, small_dir)
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(
            collect_tuples(docs_df, "doc_id", "text"), 2048
        )
    ]
    assert collect_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected, key=repr)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) < 1.01 * sum(lengths) / 2048
