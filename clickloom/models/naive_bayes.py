"""Multinomial naive Bayes with leave-one-out predictions, using two aggregations and two lookup joins.

The model is a table of sums, so an example can be held out by subtracting its contribution. Every
labelled example is therefore scored without label leakage, at the cost of a single fit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    equal_null,
    exp,
    inline,
    isnotnull,
    lit,
    ln,
    log1p,
    struct,
    when,
)

from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import Sized, sized
from clickloom.runtime import run_in_parallel


def class_probabilities(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Return the ``probability`` of each ``candidate`` label for examples ``(id, label, features)``.

    ``features`` is an array of distinct ``(feature, weight)`` structs and ``label`` may be null. The
    candidates are the labels of the other examples; an example with no candidates is omitted.
    """
    # Add a zero-weight feature to every example so that every label becomes a candidate.
    dummy_feature = struct(lit("").alias("feature"), lit(0.0).alias("weight"))
    total_weight = aggregate(
        "features.weight", lit(0.0), lambda acc, weight: acc + weight
    )
    tokens = examples.withColumn("length", total_weight).select(
        "id", "label", "length", inline(array_append("features", dummy_feature))
    )
    feature_stats, class_stats = _fit(tokens)

    is_own_label = equal_null("label", "candidate").cast("int")
    loo_feature_weight = col("seen") - is_own_label * col("weight")
    feature_scores = (
        lookup(tokens, feature_stats, "feature", spread_by="id")
        .select("id", "label", "length", "weight", inline("per_label"))
        .groupBy("id", "label", "length", "candidate")
        .agg(
            F.sum(col("weight") * log1p(loo_feature_weight / smoothing)).alias(
                "support"
            )
        )
    )
    loo_class_count = col("examples") - is_own_label
    loo_class_weight = (
        col("mass") - is_own_label * col("length") + smoothing * feature_stats.count
    )
    example_window = Window.partitionBy("id")
    return (
        lookup(feature_scores, class_stats, "candidate", spread_by="id")
        .where(loo_class_count > 0)
        .withColumn(
            "log_joint",
            ln(loo_class_count) + col("support") - col("length") * ln(loo_class_weight),
        )
        .withColumn(
            "odds", exp(col("log_joint") - F.max("log_joint").over(example_window))
        )
        .select(
            "id",
            "candidate",
            (col("odds") / F.sum("odds").over(example_window)).alias("probability"),
        )
    )


def _fit(tokens: DataFrame) -> list[Sized]:
    """Compute each feature's total weight per label, and each class's example count and total weight."""
    tokens = tokens.withColumnRenamed("label", "candidate")
    feature_stats = (
        tokens.groupBy("feature", "candidate")
        .agg(F.sum("weight").alias("seen"))
        .groupBy("feature")
        .agg(
            collect_list(
                when(isnotnull("candidate"), struct("candidate", "seen"))
            ).alias("per_label")
        )
    )
    class_stats = (
        tokens.where("feature = '' AND candidate IS NOT NULL")
        .groupBy("candidate")
        .agg(count("*").alias("examples"), F.sum("length").alias("mass"))
    )
    return run_in_parallel(tokens.sparkSession, sized, [feature_stats, class_stats])
