"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from clickloom.llm.lsh_forest import ForestConfig, find_candidate_pairs
from clickloom.llm.minhash import minhash
from clickloom.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from clickloom.llm.prefix_filter import find_cross_component_candidates
from clickloom.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    documents,
    replace_random_words,
    random_text,
    spaced_words,
)
from tests.support import get_executed_plan, collect_tuples


def shingles(text, size):
    words = spaced_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
        if words
    }


def is_similar(left, right, percent):
    return (
        left
        and right
        and 100 * len(left & right)
        >= percent * (len(left) + len(right) - len(left & right))
    )


def brute_force_components(rows, size, percent):
    shingle_sets, groups = [shingles(text, size) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for left, right in combinations(range(len(rows)), 2):
        if groups[left] is not groups[right] and is_similar(
            shingle_sets[left], shingle_sets[right], percent
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sorted(
        (
            (row[0], len(shingle_set), min_id)
            for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
        ),
        key=repr,
    )


def assert_exact_groups(spark, rows, size=3, percent=85):
    groups_df = find_duplicate_groups(
        documents(spark, rows), size, ForestConfig(percent)
    )
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(rows, size, percent)


def test_groups_edge_cases_and_pairs_at_threshold(either_session):
    words = [f"w{i}" for i in range(102)]
    at_threshold = [
        (1, " ".join(words)),
        (2, " ".join(words[:87])),
        (3, " ".join(words[16:])),
    ]
    same_shingles = [
        (4, "One\tTWO"),
        (5, "one two"),
        (6, "two one"),
        (7, "ONE"),
        (8, random_text("no id", 30)),
        (10, ""),
    ]
    long_duplicate = [(11, replace_random_words(random_text("long", 60_000), 1, 100))]
    assert_exact_groups(
        either_session,
        at_threshold + same_shingles + long_duplicate + EDGE_CASE_DOCUMENTS,
    )


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, size, percent
):
    base = random_text("base", 150)
    passage = random_text("passage", 80)
    chain = [random_text("chain", 150)]
    while len(chain) < 60:
        chain.append(replace_random_words(chain[-1], len(chain), 3))
    cluster = [replace_random_words(base, i, 1 + i % 7) for i in range(300)]
    shared_passage_texts = [
        f"{passage} {random_text(i, 3 + i % 40)}" for i in range(150)
    ]
    texts = chain + cluster + shared_passage_texts + [random_text("copy", 50)] * 200
    random.Random(1).shuffle(texts)
    assert_exact_groups(spark, list(enumerate(texts)), size, percent)


def test_dense_cluster_yields_bounded_candidates_per_document(spark):
    config = ForestConfig()
    rows = [
        (i, replace_random_words(random_text("base", 200), i, 1)) for i in range(5000)
    ]
    signature = minhash("text", 5, config.hashes)["signature"]
    nodes_df = (
        documents(spark, rows).select("doc_id", signature).toDF("node", "signature")
    )
    candidates_df, dense_nodes = find_candidate_pairs(nodes_df, config)
    assert dense_nodes.count == len(rows) and candidates_df.count() < 60 * len(rows)


def overlapping_sets():
    rng = random.Random(3)
    return [set(rng.sample(range(14), rng.randint(6, 12))) for _ in range(120)]


def find_candidate_bridges(spark, shingle_sets):
    rows = [
        (node, node % 3, list(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    return find_cross_component_candidates(
        spark.createDataFrame(rows, "node long, component long, shingles array<long>"),
        80,
    )


def test_prefix_filter_keeps_all_similar_cross_component_pairs(spark):
    shingle_sets = overlapping_sets()
    candidates_df = find_candidate_bridges(spark, shingle_sets)
    cross_pairs = {
        (a, b) for a, b in combinations(range(len(shingle_sets)), 2) if a % 3 != b % 3
    }
    assert (
        {
            (a, b)
            for a, b in cross_pairs
            if is_similar(shingle_sets[a], shingle_sets[b], 80)
        }
        <= set(collect_tuples(candidates_df, "a", "b"))
        < cross_pairs
    )


def test_tiled_join_of_long_posting_lists_matches_untiled_join(spark, cramped):
    untiled_df, tiled_df = (
        find_candidate_bridges(session, overlapping_sets())
        for session in (spark, cramped)
    )
    assert re.search(
        r"SortMergeJoin \[shingle#\w+, across#\w+, down#\w+\]",
        get_executed_plan(tiled_df),
    )
    assert collect_tuples(tiled_df) == collect_tuples(untiled_df)


def test_deduplication_keeps_one_row_per_group(either_session):
    text = random_text("text", 200)
    duplicates = [
        (3, text, "third"),
        (1, replace_random_words(text, 1, 1), "first"),
        (2, text, "second"),
        (None, text, "nameless"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(either_session, duplicates + EDGE_CASE_DOCUMENTS)
    )
    assert collect_tuples(deduplicated_df) == collect_tuples(
        documents(either_session, [duplicates[1], *set(EDGE_CASE_DOCUMENTS)])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_forest_config_rejects_too_few_trees_for_threshold():
    with pytest.raises(ValueError, match="similarity"):
        ForestConfig(percent=20, trees=4)


def test_near_duplicate_documents(spark, small_dir):
    assert_matches_sql(spark, near_duplicate_documents, small_dir)
