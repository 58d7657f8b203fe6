"""Recommend products from members' view and add-to-cart events.

This is a mixture model: categories are weighted by the member's past interactions, and products within
a category by popularity. A product's category (the ``shelf`` column) is its most common URL folder. An
extra global category contains every product, so members with little history get the most popular ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from clickloom.dimensions.widening import PAGE, enrich_events
from clickloom.functions.clock import utc_timestamp_literal
from clickloom.functions.text import url_path
from clickloom.operators.lookup import lookup
from clickloom.operators.ordered import CountBefore, prepare_ordered_scan
from clickloom.operators.ranking import top_per_key
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import run_in_parallel
from clickloom.sources.tables import Inputs

# Cannot collide with a URL folder, which is always empty or ends in a slash.
_GLOBAL_CATEGORY = "*"

# Pseudo-count for the global category, equivalent to this many products seen in one category.
GLOBAL_CATEGORY_WEIGHT = 3


def recommend(interactions: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each member's ``top_k`` unseen products, given interactions ``(user_id, sku, folder)``.

    Avoids member-product and product-product cross joins. Scores decrease with rank within a category,
    so for a member who has seen n of its products, only the first n + ``top_k`` need scoring. The result
    is exact, and the work is linear in the number of interactions.
    """
    seen = sized(
        interactions.groupBy("user_id", "sku")
        .agg(F.min("folder").alias("shelf"))
        .fillna("", "shelf")
    )
    most_common_category = min_by("shelf", struct(-col("count"), "shelf")).alias(
        "shelf"
    )
    sku_category_counts = seen.rows.groupBy("sku", "shelf").count()
    products = sized(
        sku_category_counts.groupBy("sku").agg(
            most_common_category, F.sum("count").alias("members")
        )
    )
    product_ranks, category_totals = _rank_products_by_category(products)

    user_category_counts = (
        lookup(seen.rows.drop("shelf"), products, "sku", spread_by="user_id")
        .withColumn("shelf", _explode_categories())
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen"))
    )
    affinity = when(col("shelf") == _GLOBAL_CATEGORY, 0.0).otherwise(
        col("seen") / col("shelf_members")
    )
    candidates = (
        lookup(user_category_counts, category_totals, "shelf", spread_by="user_id")
        .withColumn("pull", affinity + GLOBAL_CATEGORY_WEIGHT / max(seen.count, 1))
        .withColumn(
            "place",
            explode(sequence(lit(0), least(col("seen") + top_k, "stocked") - 1)),
        )
    )
    unseen = (
        lookup(candidates, product_ranks, ["shelf", "place"], spread_by="user_id")
        .groupBy("user_id", "sku")
        .agg(F.max(col("pull") * col("members")).alias("score"))
        .join(seen.for_join, ["user_id", "sku"], "left_anti")
    )
    recommendations = top_per_key(
        unseen, ["user_id"], [desc("score"), "sku"], top_k, rank="rec_rank"
    )
    return recommendations.select("user_id", "rec_rank", "sku", "score")


def _explode_categories() -> Column:
    return explode(array("shelf", lit(_GLOBAL_CATEGORY)))


def _rank_products_by_category(products: Sized) -> list[Sized]:
    """Return each product's popularity rank (``place``) in its own and the global category, plus category totals."""
    exploded = products.rows.withColumn("shelf", _explode_categories()).withColumn(
        "rarity", -col("members")
    )
    ranks = (
        prepare_ordered_scan(exploded, ["shelf"], ["rarity", "sku"])
        .scan(place=CountBefore())
        .rows
    )
    totals = exploded.groupBy("shelf").agg(
        F.sum("members").alias("shelf_members"), count("*").alias("stocked")
    )
    return run_in_parallel(exploded.sparkSession, sized, [ranks, totals])


def sku_recommendations(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 3, 3)
) -> DataFrame:
    """Recommend ten unseen products per member from the view and add-to-cart events before ``learn_before``."""
    interactions = (
        enrich_events(Inputs(spark, data_dir), "user_id")
        .where(
            col("event_id").isin("item_view", "add_cart")
            & (col("received_at") < utc_timestamp_literal(learn_before))
        )
        .select(
            "user_id",
            col("properties")["sku"].alias("sku"),
            url_path(PAGE.event_key()).alias("folder"),
        )
        .where("user_id IS NOT NULL AND sku IS NOT NULL")
    )
    return recommend(interactions)
