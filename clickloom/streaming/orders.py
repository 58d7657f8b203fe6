"""Match orders with their payments, regardless of which arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import MINUTE_MS
from clickloom.functions.events import is_event_type
from clickloom.operators.lookup import lookup
from clickloom.operators.ranking import first_per_key
from clickloom.operators.sizing import Sized, sized
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import KeyedTable, TableWrite
from clickloom.streaming.batches import (
    CONTINUOUS,
    JobState,
    TriggerConfig,
    start_batch_handler,
)
from clickloom.streaming.event_log import drain_event_log, timed_events

_PLACEMENT = {
    "order_id": "string",
    "username": "string",
    "order_time": "bigint",
    "msg_id": "bigint",
}
_PAYMENT = {"order_id": "string", "pay_time": "bigint"}

ORDER = {**_PLACEMENT, "pay_time": "bigint", "paid": "boolean"}


def orders_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ORDER, ["order_id"])


def start_order_payments(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = CONTINUOUS,
    deadline_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Upsert each order with its first payment within ``deadline_ms``, if there is one.

    Payments are kept in a state table because a payment may arrive before its order, and a late order
    event may change the order time.
    """
    orders = orders_table(spark, target)
    payments = KeyedTable(spark, f"{checkpoint}/payments", _PAYMENT, list(_PAYMENT))

    def process_batch(events: DataFrame, _: JobState) -> list[TableWrite]:
        batch = sized(events)
        if not batch.count:
            return []
        order_ids = batch.with_rows(batch.rows.select("order_id").distinct())
        new_orders = (
            batch.rows.where(is_event_type("order"))
            .withColumnRenamed("event_time", "order_time")
            .select(*_PLACEMENT)
        )
        new_payments = (
            batch.rows.where(is_event_type("pay"))
            .selectExpr("order_id", "event_time AS pay_time")
            .distinct()
        )
        candidate_orders = new_orders.union(
            orders.read_keys(order_ids).select(*_PLACEMENT)
        )
        deduped_orders = sized(
            first_per_key(candidate_orders, ["order_id"], ["order_time", "msg_id"])
        )
        upserts = _with_payment(
            deduped_orders,
            new_payments.union(payments.read_keys(order_ids, ["order_id"])),
            deadline_ms,
        )
        return [orders.upserting(upserts), payments.upserting(new_payments)]

    events = (
        timed_events(spark, source, pace)
        .select(
            "msg_id",
            "username",
            "event_id",
            "event_time",
            col("properties")["order_id"].alias("order_id"),
        )
        .where("event_id IN ('order', 'pay') AND order_id IS NOT NULL")
    )
    return start_batch_handler(events, process_batch, checkpoint, pace)


def _with_payment(orders: Sized, payments: DataFrame, deadline_ms: int) -> DataFrame:
    on_time_payments = (
        lookup(payments, orders, "order_id", spread_by="pay_time")
        .where((col("pay_time") - col("order_time")).between(0, deadline_ms))
        .groupBy("order_id")
        .agg(F.min("pay_time").alias("pay_time"))
    )
    return orders.rows.join(on_time_payments, "order_id", "left").withColumn(
        "paid", isnotnull("pay_time")
    )


def order_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its payment, or marked unpaid if none was made within thirty minutes."""
    return (
        orders_table(
            spark, drain_event_log(start_order_payments, Inputs(spark, data_dir))
        )
        .read()
        .drop("msg_id")
    )
