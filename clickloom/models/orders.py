"""Predict from a session's first events (its prefix) whether it will convert to an order."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_if,
    flatten,
    floor,
    lit,
    log,
    when,
)

from clickloom.dimensions.widening import enrich_events
from clickloom.functions.clock import SECOND_MS, event_day
from clickloom.functions.events import is_event_type
from clickloom.operators.ordered import CountBefore, PreviousValue
from clickloom.plans.sessions import order_session_events
from clickloom.runtime import materialize_with_metrics, new_work_dir
from clickloom.sources.tables import Inputs

SESSION_PREFIX_EVENTS = 3

_HASHED_FEATURES = 4096


def build_session_prefix_features(inputs: Inputs) -> DataFrame:
    """Build features (``traits``) and a label (``ordered``) for sessions whose prefix is complete and has no order."""
    in_prefix = col("step") < SESSION_PREFIX_EVENTS
    return (
        order_session_events(
            inputs,
            enrich_events(inputs, "page_type"),
            "event_id",
            "page_type",
            "release_channel",
        )
        .scan(step=CountBefore(), last_time=PreviousValue("event_time"))
        .rows.where(in_prefix | is_event_type("order"))
        .groupBy("session_id")
        .agg(
            F.min(event_day("event_time")).alias("start_day"),
            flatten(collect_list(when(in_prefix, _event_features()))).alias("traits"),
            count_if(~is_event_type("order")).alias("opening_events"),
            bool_or(is_event_type("order")).alias("ordered"),
        )
        .where(col("opening_events") == SESSION_PREFIX_EVENTS)
    )


def _event_features() -> Column:
    """Build the categorical feature tokens for one event in the session prefix."""
    gap_seconds = (col("event_time") - col("last_time")) / SECOND_MS
    features = {
        "event": col("event_id"),
        "step": concat_ws(" ", "step", "event_id"),
        "page": col("page_type"),
        "channel": col("release_channel"),
        "pause": floor(log(4.0, 1 + gap_seconds)),
    }
    return array(
        *(concat_ws(" ", lit(name), value) for name, value in features.items())
    )


def _learn(examples: DataFrame, num_examples: int) -> LogisticRegressionModel:
    """Fit, save and reload the model. Reloading drops the training summary, making it cheap to serialise."""
    # Use a fixed prior on the weights, so regularisation weakens as the training set grows.
    estimator = LogisticRegression(
        regParam=10 / num_examples, standardization=False, maxIter=30, tol=1e-4
    )
    model_dir = new_work_dir(examples.sparkSession, "order-model")
    estimator.fit(
        examples.select("features", col("ordered").cast("double").alias("label"))
    ).save(model_dir)
    return LogisticRegressionModel.load(model_dir)


def session_order_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 3, 3)
) -> DataFrame:
    """Train on sessions that start before ``learn_before`` and predict the order probability of the rest."""
    is_train = col("start_day") < learn_before
    prefixes, train_counts = materialize_with_metrics(
        build_session_prefix_features(Inputs(spark, data_dir)),
        sessions=count_if(is_train),
        orders=count_if(is_train & col("ordered")),
    )
    examples = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_HASHED_FEATURES
    ).transform(prefixes)
    holdout = examples.where(~is_train)
    if train_counts["orders"] in (0, train_counts["sessions"]):
        # The training set has at most one class, so fall back to the smoothed base rate.
        score = lit((train_counts["orders"] + 1) / (train_counts["sessions"] + 2))
    else:
        model = _learn(examples.where(is_train), train_counts["sessions"])
        holdout = model.transform(holdout)
        score = vector_to_array("probability")[1]
    return holdout.select("session_id", "ordered", score.alias("score"))
