"""Predict labels missing from the dimension tables: member gender and page type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    lit,
    log1p,
    lower,
    split,
    struct,
    transform,
    when,
)

from clickloom.dimensions.widening import PAGE, enrich_events
from clickloom.functions.text import url_path
from clickloom.models.naive_bayes import class_probabilities
from clickloom.operators.ranking import first_per_key
from clickloom.runtime import checkpointed
from clickloom.sources.tables import Inputs


def member_gender_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of gender code 2 from service usage, for each member who used a service.

    Usage counts are log-scaled because repeated use of a service adds little evidence.
    """
    stated_gender = when(col("register_gender").isin(1, 2), col("register_gender"))
    usage = struct(
        concat(lit("uses "), "page_service").alias("feature"),
        (log1p("count") / 2).alias("weight"),
    )
    members = checkpointed(
        enrich_events(
            Inputs(spark, data_dir), "user_id", "register_gender", "page_service"
        )
        .where("user_id IS NOT NULL AND page_service IS NOT NULL")
        .groupBy(
            col("user_id").alias("id"), stated_gender.alias("label"), "page_service"
        )
        .count()
        .groupBy("id", "label")
        .agg(collect_list(usage).alias("features"))
    )
    score = F.sum(when(col("candidate") == 2, col("probability")).otherwise(0.0))
    scores = class_probabilities(members).groupBy("id").agg(score.alias("score"))
    scored_members = members.join(scores, "id", "left").fillna(0.5, "score")
    return scored_members.selectExpr("id AS user_id", "label AS stated_gender", "score")


def page_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a page type for each visited URL prefix, training on the path segments of labelled pages."""
    inputs = Inputs(spark, data_dir)
    visited_pages = (
        PAGE.keyed(inputs.events())
        .selectExpr("url_prefix AS id", "true AS visited")
        .distinct()
    )
    labelled_pages = inputs.page_info().selectExpr("url_prefix AS id", "f.pt AS label")
    pages = visited_pages.join(labelled_pages, "id", "full").where("id IS NOT NULL")
    pages = checkpointed(pages.withColumn("features", _path_features("id")))
    probabilities = class_probabilities(pages, smoothing=0.1)
    top_labels = first_per_key(
        probabilities, ["id"], [desc("probability"), "candidate"]
    )
    predictions = (
        pages.where("visited").join(top_labels, "id", "left").fillna(0.0, "probability")
    )
    return predictions.selectExpr(
        "id AS url_prefix",
        "label AS listed_type",
        "candidate AS predicted_type",
        "probability AS confidence",
    )


def _path_features(url_col: str) -> Column:
    """Build one weighted feature per URL path segment, tagged with its depth.

    Paths are hierarchical, so deeper segments get lower weights. A trailing slash is appended as an
    end marker to distinguish a path from longer paths with the same prefix.
    """

    def to_feature(segment: Column, depth: Column) -> Column:
        return struct(
            concat_ws(" ", depth, segment).alias("feature"),
            (1 / (depth + 1)).alias("weight"),
        )

    segments = array_remove(split(lower(url_path(url_col)), "[/?&= ]"), "")
    return transform(array_append(segments, "/"), to_feature)
