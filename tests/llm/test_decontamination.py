"""Test phrase search and contamination counts against a brute-force scan."""

import random

import pytest

from clickloom.llm.decontamination import measure_contamination, drop_contaminated
from clickloom.llm.phrase_index import PhraseIndex, extract_terms
from clickloom.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    with_extra_columns,
    documents,
    plain_words,
    random_text,
)
from tests.support import make_df, collect_tuples

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}

PASSAGE = random_text("passage", 25)
BENCHMARK = [
    (1, PASSAGE),
    (10, PASSAGE),
    (10, PASSAGE),
    (2, "Short, item!"),
    (3, None),
    (4, "?!"),
    (None, "no name"),
]
CONTAMINATED_DOCUMENTS = [
    (
        1,
        f"{random_text(1, 5)} {PASSAGE.upper().replace(' ', ' - ')} {random_text(2, 5)}",
    ),
    (2, " ".join(PASSAGE.split()[3:13]) + " x short item short item"),
    (2, " ".join(PASSAGE.split()[3:12]) + " x short"),
    (None, "item with no name"),
    (3, f"{random_text('long', 60_000)} {PASSAGE}"),
]


def find_occurrences(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in window if word == term), None) for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_finds_all_matches_with_high_frequency_terms(
    cramped, tmp_path, slop
):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcd", k=rng.randrange(30))))
        for doc_id in range(60)
    ]
    phrases = [
        (phrase_id, " ".join(rng.choices("abcde", k=rng.randint(1, 5))))
        for phrase_id in range(60)
    ]
    PhraseIndex.build(documents(cramped, rows), f"{tmp_path}/index", segment_bytes=400)
    phrases_df = (
        make_df(cramped, ITEM_SCHEMA, phrases)
        .select("item_id", extract_terms("text"))
        .toDF("phrase_id", "terms")
    )
    matches_df = PhraseIndex.open(cramped, f"{tmp_path}/index").search(
        phrases_df, slop, block_phrases=25
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, phrase in phrases
        for span in find_occurrences(text.split(), phrase.split(), slop)
    ]
    assert collect_tuples(matches_df, "doc_id", "phrase_id", "start", "end") == sorted(
        expected, key=repr
    )


def test_reports_hit_counts_and_item_ids_for_edge_cases(spark):
    index = PhraseIndex.build(
        documents(spark, CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    )
    actual_df = measure_contamination(
        index, with_extra_columns(make_df(spark, ITEM_SCHEMA, BENCHMARK))
    )
    expected = [
        (1, 35, 25, [1, 10]),
        (2, 15, 14, [1, 2, 10]),
        (2, 11, 0, []),
        (3, 60_025, 25, [1, 10]),
    ]
    expected += [
        (None, 4, 2, []),
        *(
            (doc_id, len(plain_words(text)), 0, [])
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ),
    ]
    assert collect_tuples(
        actual_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sorted(expected, key=repr)


def test_drops_only_contaminated_rows(either_session):
    clean_df = drop_contaminated(
        documents(either_session, CONTAMINATED_DOCUMENTS + EDGE_CASE_DOCUMENTS),
        make_df(either_session, ITEM_SCHEMA, BENCHMARK),
    )
    assert collect_tuples(clean_df) == collect_tuples(
        documents(either_session, [CONTAMINATED_DOCUMENTS[2], *EDGE_CASE_DOCUMENTS])
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK), (CONTAMINATED_DOCUMENTS[:2], []), ([(1, None)], BENCHMARK)],
    ids=[1, 2, 3],
)
def test_reports_no_hits_for_empty_tables_or_null_text(spark, rows, items):
    actual_df = measure_contamination(
        PhraseIndex.build(documents(spark, rows)), make_df(spark, ITEM_SCHEMA, items)
    )
    assert collect_tuples(actual_df, "n_hit") == [(0,)] * len(rows)


def test_benchmark_contamination(spark, small_dir):
    assert_matches_sql(spark, benchmark_contamination, small_dir)
