"""Find near-duplicate documents using MinHash candidates from an LSH forest, verified on full shingle sets.

Identical texts share one graph node. Each node's top candidates are verified first, which connects most of a
group; the remaining candidates are verified only if they would merge two groups. Where a region of the forest is
too dense to enumerate all pairs, an exact filter generates the pairs that the neighbour search may have missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
)

from clickloom.llm.lsh_forest import ForestConfig, find_candidate_pairs
from clickloom.llm.minhash import minhash, shingle_set
from clickloom.llm.prefix_filter import find_cross_component_candidates
from clickloom.llm.selection import keep_matching_rows, drop_matching_rows
from clickloom.llm.texts import text_digest
from clickloom.operators.components import with_components
from clickloom.operators.lookup import lookup
from clickloom.operators.ranking import top_per_key
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import checkpointed

_TOP_CANDIDATES = 2


def find_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, component_id, leads`` for each row of ``documents(doc_id, text)``.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``forest.percent`` percent, and
    ``component_id`` is the smallest id in the connected component. Null texts and texts without words are never
    linked. A null id is chosen only if the group has no other id. ``leads`` marks the representative rows: those
    with that id and, if their texts differ, the lowest ``digest``. Duplicate rows get identical results.
    """
    documents = documents.select("doc_id", "text")
    signatures = checkpointed(
        documents.select(
            "doc_id",
            text_digest("text").alias("digest"),
            minhash("text", shingle_words, forest.hashes).alias("minhash"),
        ).select(
            "doc_id", "digest", "minhash.*", monotonically_increasing_id().alias("row")
        )
    )
    nodes = checkpointed(
        signatures.where("size > 0")
        .groupBy("digest", "signature")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
        )
    )
    group_members = sized(
        nodes.drop("signature")
        .join(
            _find_components(documents, nodes, shingle_words, forest).for_join,
            "node",
            "left",
        )
        .where("component IS NOT NULL OR copies > 1")
        .select("doc_id", "digest", coalesce("component", "node").alias("component"))
    ).rows

    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
    leaders = sized(
        group_members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    leader_by_digest = sized(
        lookup(group_members, leaders, "component", spread_by="digest").select(
            "digest", "leader"
        )
    )
    leader = coalesce("leader", sort_key)
    return lookup(
        signatures.drop("signature"), leader_by_digest, "digest", spread_by="row"
    ).select(
        "doc_id",
        "digest",
        col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        (leader == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep one row per group from ``find_duplicate_groups``, choosing the smallest id and preserving all columns."""
    row_counts = (
        find_duplicate_groups(documents, shingle_words, forest)
        .groupBy("doc_id", "digest", "leads")
        .count()
    )
    duplicates = checkpointed(row_counts.where("NOT leads OR count > 1"))
    deduplicated_leaders = keep_matching_rows(
        documents, duplicates.where("leads")
    ).dropDuplicates(["doc_id", "text"])
    return drop_matching_rows(documents, duplicates).union(deduplicated_leaders)


def _find_components(
    documents: DataFrame, nodes: DataFrame, shingle_words: int, forest: ForestConfig
) -> Sized:
    """Return ``node, component`` for candidate nodes. Shingle sets are materialised only for these nodes."""
    candidates, dense_nodes = find_candidate_pairs(nodes, forest)
    candidate_nodes = sized(
        _explode_pair_nodes(candidates).union(dense_nodes.rows).distinct()
    )
    document_keys = sized(
        nodes.join(candidate_nodes.for_join, "node").select("node", "doc_id", "digest")
    )
    shingle_sets = checkpointed(
        keep_matching_rows(documents, document_keys.rows)
        .select(text_digest("text").alias("digest"), "text")
        .dropDuplicates(["digest"])
        .join(document_keys.select("digest", "node").for_join, "digest")
        .select("node", shingle_set("text", shingle_words).alias("shingles"))
    )

    pairs_by_node = candidates.withColumn("node", explode(array("a", "b")))
    top_pairs = top_per_key(
        pairs_by_node, ["node"], [desc("agreement"), "a", "b"], _TOP_CANDIDATES, "rank"
    )
    groups = sized(
        with_components(
            candidate_nodes.rows,
            "node",
            _verify_pairs(top_pairs, shingle_sets, forest.percent),
        )
    )

    pending_pairs = _filter_cross_group_pairs(
        candidates.where("NOT crowded"), groups
    ).select("a", "b")
    if dense_nodes.count:
        dense_node_sets = shingle_sets.join(dense_nodes.for_join, "node").join(
            groups.for_join, "node"
        )
        pending_pairs = pending_pairs.union(
            find_cross_component_candidates(dense_node_sets, forest.percent)
        )
    group_edges = _filter_cross_group_pairs(
        _verify_pairs(pending_pairs, shingle_sets, forest.percent), groups
    ).select("group_a", "group_b")
    merged = with_components(
        groups.rows.withColumnRenamed("component", "group"),
        "group",
        group_edges.toDF("a", "b"),
    )
    return groups.with_rows(merged.select("node", "component"))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node"))


def _filter_cross_group_pairs(pairs: DataFrame, groups: Sized) -> DataFrame:
    """Keep pairs whose nodes are in different groups, adding the groups as ``group_a`` and ``group_b``."""
    for endpoint in "ab":
        endpoint_groups = groups.select(
            col("node").alias(endpoint), col("component").alias(f"group_{endpoint}")
        )
        pairs = pairs.join(endpoint_groups.for_join, endpoint)
    return pairs.where("group_a <> group_b")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the pairs ``a, b`` whose full shingle sets meet the Jaccard similarity threshold."""
    distinct_pairs = sized(pairs.select("a", "b").distinct())
    left = shingle_sets.toDF("a", "first").join(distinct_pairs.for_join, "a")
    right = shingle_sets.toDF("b", "second").join(
        distinct_pairs.select("b").for_join, "b", "left_semi"
    )
    total_size = size("first").cast("long") + size("second")
    overlap = size(array_intersect("first", "second")).cast("long")
    return (
        left.join(right.hint("merge"), "b")
        .where((100 + threshold_pct) * overlap >= threshold_pct * total_size)
        .select("a", "b")
    )
