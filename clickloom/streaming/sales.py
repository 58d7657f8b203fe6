"""Aggregate live traffic and sales per day, province and channel from the wide topic."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.dimensions.arrival import DEFAULT_RETRY, QUICK_RETRY, RetryPolicy
from clickloom.dimensions.stored import (
    DimensionPaths,
    StoredDimensions,
    store_dimensions,
)
from clickloom.functions.clock import event_day
from clickloom.functions.events import is_event_type
from clickloom.operators.lookup import null_safe_join
from clickloom.operators.ranking import first_per_key
from clickloom.operators.sizing import sized
from clickloom.runtime import checkpointed, new_work_dir
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.tables import Inputs
from clickloom.sources.topics import StartPosition, Topic
from clickloom.storage.tables import KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    DRAIN,
    JobState,
    TriggerConfig,
    await_any,
    running,
)
from clickloom.streaming.consuming import start_consumer
from clickloom.streaming.counters import increment_counts
from clickloom.streaming.enrichment import drain_enrichment, start_enrichment

_GROUP = {"dt": "date", "gps_province": "string", "release_channel": "string"}
_MEMBER = {**_GROUP, "user_id": "bigint"}
_PAYMENT = {
    "order_id": "string",
    "event_time": "bigint",
    "msg_id": "bigint",
    **_GROUP,
    "cents": "bigint",
}

SALES = {
    **_GROUP,
    **dict.fromkeys(["events", "members", "payments", "revenue_cents"], "bigint"),
}

_FIELDS = [
    "user_id",
    "event_id",
    "event_time",
    "release_channel",
    "properties",
    "gps_province",
]
_AMOUNT_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,2})?\z"


def sales_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SALES, list(_GROUP))


def start_sales(
    spark: SparkSession,
    topic: Topic,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
) -> StreamingQuery:
    """Aggregate events, distinct members, payments and revenue per UTC day, GPS province and channel.

    Payments are deduplicated to the earliest pay event per order. If an earlier one arrives late, the payment
    is reassigned to that event's group. Missing or malformed amounts count as zero revenue.
    """
    sales = sales_table(spark, target)
    members = KeyedTable(spark, f"{checkpoint}/members", _MEMBER, list(_MEMBER))
    payments = KeyedTable(spark, f"{checkpoint}/payments", _PAYMENT, ["order_id"])

    def process_batch(events: DataFrame, _: JobState) -> list[TableWrite]:
        events = events.withColumn("dt", event_day("event_time"))
        batch_members = sized(
            events.where("user_id IS NOT NULL").select(*_MEMBER).distinct()
        )
        new_members = null_safe_join(
            batch_members.rows,
            members.read_keys(batch_members),
            members.keys,
            "left_anti",
        )
        batch_payments = sized(_deduplicate_payments(_extract_payments(events)))
        existing_payments = checkpointed(
            payments.read_keys(batch_payments).select(*_PAYMENT)
        )
        merged_payments = _deduplicate_payments(
            existing_payments.union(batch_payments.rows)
        )
        deltas = [
            events.selectExpr(*_GROUP, "1 AS events"),
            new_members.selectExpr(*_GROUP, "1 AS members"),
            existing_payments.selectExpr(
                *_GROUP, "-1 AS payments", "-cents AS revenue_cents"
            ),
            merged_payments.selectExpr(
                *_GROUP, "1 AS payments", "cents AS revenue_cents"
            ),
        ]
        all_deltas = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), deltas
        ).fillna(0)
        return [
            increment_counts(sales, all_deltas),
            members.upserting(batch_members.rows),
            payments.upserting(merged_payments),
        ]

    return start_consumer(spark, topic, process_batch, checkpoint, pace, _FIELDS)


def run_live_sales(
    spark: SparkSession,
    source: Topic,
    dimensions: DimensionPaths,
    log: str,
    quarantine: str,
    topic: Topic,
    target: str,
    checkpoint: str,
    start: StartPosition = "latest",
    retry: RetryPolicy = DEFAULT_RETRY,
    pace: TriggerConfig = CONTINUOUS,
) -> None:
    """Populate the typed log and the wide topic from raw messages, and consume that topic to update the sales table.

    The producer and consumer are separate streaming queries. They run concurrently, or sequentially in drain mode.
    """
    producer_args = (
        source,
        StoredDimensions(spark, dimensions),
        [WideTopicOutput(topic)],
        quarantine,
        f"{checkpoint}/producer",
    )
    produce = partial(
        start_enrichment,
        spark,
        *producer_args,
        log=log,
        start=start,
        retry=retry,
        pace=pace,
    )
    consume = partial(start_sales, spark, topic, target, f"{checkpoint}/consumer", pace)
    if pace.drain:
        drain_enrichment(spark, produce, f"{checkpoint}/producer")
        consume().awaitTermination()
    else:
        with running(produce, consume) as queries:
            await_any(queries)


def _extract_payments(events: DataFrame) -> DataFrame:
    amount = col("properties")["amount"]
    cents = when(
        amount.rlike(_AMOUNT_PATTERN),
        (amount.try_cast("decimal(11, 2)") * 100).cast("bigint"),
    ).otherwise(0)
    pay_events = events.where(is_event_type("pay")).withColumns(
        {"order_id": col("properties")["order_id"], "cents": cents}
    )
    return pay_events.where("order_id IS NOT NULL").select(*_PAYMENT)


def _deduplicate_payments(payments: DataFrame) -> DataFrame:
    return first_per_key(
        payments, ["order_id"], [asc_nulls_last("event_time"), "msg_id"]
    )


def live_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and sales per day, province and channel, computed from raw messages via the wide topic."""
    inputs = Inputs(spark, data_dir)
    work_dir = new_work_dir(spark, "sales")
    paths = {
        name: f"{work_dir}/{name}"
        for name in ("log", "quarantine", "topic", "target", "checkpoint")
    }
    source = inputs.path("event_messages")
    dimensions = store_dimensions(inputs, work_dir)
    run_live_sales(
        spark,
        source,
        dimensions,
        **paths,
        start="earliest",
        retry=QUICK_RETRY,
        pace=DRAIN,
    )
    return sales_table(spark, paths["target"]).read()
