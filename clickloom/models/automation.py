"""Score sessions and accounts for shared or automated use, so that reports can exclude them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    get,
    greatest,
    inline,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.clock import MINUTE_MS, epoch_millis
from clickloom.functions.geohash import is_valid_coordinate
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.runtime import checkpointed
from clickloom.sources.tables import Inputs

SIGNALS = [
    "events",
    "companions",
    "devices",
    "places",
    "active_hours",
    "peak_per_minute",
]

# Normalized deviation above the median at which the score reaches 0.5.
_OUTLIER_THRESHOLD = 2.5


def compute_usage_signals(events: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for every session and account, using arrival times, which clients can't forge.

    ``companions`` counts a session's usernames or an account's sessions; ``places`` counts one-degree grid cells.
    """

    def hash_nonempty(column: str) -> Column:
        return when(col(column) != "", xxhash64(column))

    def build_subject(kind: str, id_col: str, peer_col: str) -> Column:
        return struct(
            lit(kind).alias("subject_type"),
            col(id_col).alias("subject"),
            hash_nonempty(peer_col).alias("peer"),
        )

    subjects = array(
        build_subject("session", "session_id", "username"),
        build_subject("account", "username", "session_id"),
    )
    # Distinct counts that stay low for one person. Their columns are unpivoted into facets; facet 0 is the minute.
    distinct_cols = {
        "companions": "peer",
        "devices": "device",
        "places": "place",
        "active_hours": "hour",
    }
    events_per_minute = when(col("facet") == 0, col("count"))
    return (
        events.withColumn("device", hash_nonempty("device_type"))
        .withColumn(
            "place",
            when(is_valid_coordinate("lat", "lng"), floor("lat") * 361 + floor("lng")),
        )
        .withColumn("minute", floor(epoch_millis("received_at") / MINUTE_MS))
        .withColumn("hour", floor(col("minute") / 60))
        .select("*", inline(subjects))
        .where("subject <> ''")
        .select(
            "subject_type",
            "subject",
            posexplode(array("minute", *distinct_cols.values())).alias(
                "facet", "value"
            ),
        )
        .where("value IS NOT NULL")
        .groupBy("subject_type", "subject", "facet", "value")
        .count()
        .groupBy("subject_type", "subject")
        .agg(
            F.sum(events_per_minute).alias("events"),
            *(
                count_if(col("facet") == facet).alias(signal)
                for facet, signal in enumerate(distinct_cols, start=1)
            ),
            F.max(events_per_minute).alias("peak_per_minute"),
        )
    )


def _outlier_score(signal: str) -> Column:
    """Return a struct of the signal's normalized deviation above its subject type's median, and the signal name."""
    median = get(f"usual_{signal}", 0)
    p90 = get(f"usual_{signal}", 1)
    deviation = greatest(log1p(signal) - median, lit(0.0)) / greatest(
        p90 - median, lit(math.log(2))
    )
    return struct(deviation.alias("spreads"), lit(signal).alias("signal"))


def automated_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session and account with its usage signals, an anomaly score from 0 to 1 and its main signal.

    There are no labels, so the score measures how far the most anomalous signal lies above the median for its
    subject type, on a log scale. The deviation is normalized by the distance from the median to the 90th
    percentile, with a minimum of log(2). Rows with a score of 0.5 or more are ``flagged``.
    """
    signals = checkpointed(compute_usage_signals(Inputs(spark, data_dir).events()))
    baselines = signals.groupBy("subject_type").agg(
        *(
            percentile_approx(log1p(signal), [0.5, 0.9], 1000).alias(f"usual_{signal}")
            for signal in SIGNALS
        )
    )
    max_deviation = col("worst.spreads")
    return (
        lookup(signals, sized(baselines), "subject_type", spread_by="subject")
        .withColumn("worst", greatest(*map(_outlier_score, SIGNALS)))
        .select(
            *signals.columns,
            (1 - 0.5 ** ((max_deviation / _OUTLIER_THRESHOLD) ** 2)).alias("score"),
            when(max_deviation > 0, col("worst.signal")).alias("main_signal"),
            (max_deviation >= _OUTLIER_THRESHOLD).alias("flagged"),
        )
    )
