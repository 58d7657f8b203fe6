"""Test that each streaming job matches its SQL spec with incremental input and replayed micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pytest

from clickloom import schemas
from clickloom.dimensions.arrival import NO_RETRY
from clickloom.dimensions.widening import USER, flatten_wide_events
from clickloom.sinks.analytic import analytic_table, find_length_violations
from clickloom.sinks.outputs import WideParquetOutput
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.tables import normalize_event_columns
from clickloom.specs import sql_spec
from clickloom.storage.tables import AppendTable
from clickloom.streaming.arrivals import (
    MARKED_EVENT,
    start_deduplication,
    start_lateness_marking,
)
from clickloom.streaming.batches import DRAIN
from clickloom.streaming.enrichment import start_enrichment
from clickloom.streaming.member_sync import (
    member_counts_table,
    start_member_counts,
    start_member_sync,
)
from clickloom.streaming.orders import orders_table, start_order_payments
from clickloom.streaming.publishing import start_analytic_load, start_wide_topic
from clickloom.streaming.raw_topic import start_topic_health, topic_health_table
from clickloom.streaming.traffic import (
    page_traffic_table,
    province_traffic_table,
    start_page_traffic,
    start_province_traffic,
)
from clickloom.streaming.visits import start_visits, visits_table
from tests.support import (
    INPUT_SCHEMAS,
    assert_same_rows,
    connect_duckdb,
    split_into_chunks,
    lose_last_commit,
    send,
)


@dataclass(frozen=True)
class JobSpec:
    """A streaming job's start function (taking a session, source and target), target reader and input table."""

    start: Callable
    read: Callable
    table: str = "mall_events"
    in_arrival_order: bool = False


def make_table_reader(table_factory):
    return lambda spark, target: table_factory(spark, target).read()


def build_job_specs(dimensions=None, members_path=None):
    """Return the job specs, keyed by the name of the SQL spec that defines their expected output."""

    def load_analytic(spark, source, target, **kwargs):
        return start_analytic_load(
            spark, source, dimensions, target, f"{target}-rejects", **kwargs
        )

    def enrich(spark, source, target, **kwargs):
        outputs = [WideParquetOutput(target)]
        quarantine = f"{target}-quarantine"
        kwargs |= {"start": "earliest", "retry": NO_RETRY}
        return start_enrichment(
            spark, source, dimensions, outputs, quarantine, **kwargs
        )

    return {
        "member_sync_job": JobSpec(
            lambda spark, *paths, **kwargs: start_member_sync(
                spark, members_path, *paths, **kwargs
            ),
            lambda spark, target: USER.table(spark, target)
            .read()
            .select("username", "f.*"),
            table="member_changes",
        ),
        "member_count_stream": JobSpec(
            lambda spark, *paths, **kwargs: start_member_counts(
                spark, members_path, *paths, **kwargs
            ),
            make_table_reader(member_counts_table),
            table="member_changes",
        ),
        "event_enrich_job": JobSpec(
            enrich,
            lambda spark, target: WideParquetOutput(target).read(spark),
            table="event_messages",
        ),
        "wide_topic_job": JobSpec(
            lambda spark, source, target, **kwargs: start_wide_topic(
                spark, source, dimensions, target, **kwargs
            ),
            lambda spark, target: flatten_wide_events(
                WideTopicOutput(target).read(spark)
            ),
        ),
        "wide_olap_job": JobSpec(load_analytic, make_table_reader(analytic_table)),
        "wide_olap_rejects": JobSpec(
            load_analytic,
            lambda spark, target: find_length_violations(
                analytic_table(spark, f"{target}-rejects").read()
            ),
        ),
        "event_dedup_stream": JobSpec(
            start_deduplication,
            lambda spark, target: normalize_event_columns(
                AppendTable(spark, target, schemas.EVENT_LOG).read()
            ),
            in_arrival_order=True,
        ),
        "event_watermark_stream": JobSpec(
            start_lateness_marking,
            make_table_reader(partial(AppendTable, schema=MARKED_EVENT)),
            in_arrival_order=True,
        ),
        "page_traffic_stream": JobSpec(
            lambda spark, source, target, **kwargs: start_page_traffic(
                spark, source, dimensions.pages, target, **kwargs
            ),
            make_table_reader(page_traffic_table),
        ),
        "province_traffic_stream": JobSpec(
            lambda spark, source, target, **kwargs: start_province_traffic(
                spark, source, dimensions.areas, target, **kwargs
            ),
            make_table_reader(province_traffic_table),
        ),
        "user_visit_stream": JobSpec(start_visits, make_table_reader(visits_table)),
        "order_payment_stream": JobSpec(
            start_order_payments, make_table_reader(orders_table)
        ),
        "topic_health_stream": JobSpec(
            partial(start_topic_health, start="earliest"),
            make_table_reader(topic_health_table),
            table="event_messages",
        ),
    }


@pytest.mark.parametrize("name", build_job_specs())
def test_job_is_idempotent_across_restarts_and_replayed_batches(
    name, spark, awkward, awkward_dir, dimensions, tmp_path
):
    job = build_job_specs(dimensions, f"{awkward_dir}/members.parquet")[name]
    source, target, checkpoint = (
        f"{tmp_path}/{subdir}" for subdir in ("source", "target", "checkpoint")
    )
    rows = awkward[job.table]
    if job.in_arrival_order:
        rows = sorted(rows, key=lambda row: (row["received_at"], row["msg_id"]))
    for chunk_index, chunk in enumerate(split_into_chunks(rows, 3)):
        if chunk_index:
            lose_last_commit(checkpoint)
        send(source, INPUT_SCHEMAS[job.table], chunk)
        job.start(
            spark, source, target, checkpoint=checkpoint, pace=DRAIN
        ).awaitTermination()

    reference_sql = sql_spec(name)
    result_df = job.read(spark, target).select(
        connect_duckdb(awkward_dir).sql(reference_sql).columns
    )
    assert_same_rows(result_df.toArrow(), reference_sql, awkward_dir)
