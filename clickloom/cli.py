"""Run the warehouse's jobs and queries.

A table is a Parquet path or jdbc:<url>#<table>, which may be followed by ?partitions=<connections>, with
the credentials in CLICKLOOM_DB_USER and CLICKLOOM_DB_PASSWORD. A topic is a folder of Parquet files or
kafka://<servers>/<topic>, which may be followed by the connector's options, as in ?kafka.group.id=mall.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.dimensions.arrival import DEFAULT_RETRY, RetryPolicy
from clickloom.dimensions.stored import DimensionPaths
from clickloom.functions.catalog import register_functions
from clickloom.jobs.analytic import backfill, compact
from clickloom.jobs.daily_traffic import load_arrival_days
from clickloom.jobs.geo import export_areas, load_areas
from clickloom.jobs.quarantine import quarantine_messages, replay_quarantined
from clickloom.jobs.repairs import erase_members, repair_analytic
from clickloom.jobs.upkeep import run_maintenance, run_live_with_maintenance
from clickloom.plans.wide import wide_events
from clickloom.queries import QUERIES
from clickloom.runtime import build_session
from clickloom.sinks.analytic import create_analytic_output
from clickloom.sinks.outputs import ConsoleOutput, Output, WideParquetOutput
from clickloom.sinks.topic import WideTopicOutput
from clickloom.sources.tables import DatabaseTable, TableSource
from clickloom.sources.topics import KafkaTopic, StartPosition, Topic
from clickloom.streaming.arrivals import start_deduplication, start_lateness_marking
from clickloom.streaming.batches import CONTINUOUS, TriggerConfig
from clickloom.streaming.enrichment import (
    drain_enrichment,
    quarantine_table,
    start_enrichment,
)
from clickloom.streaming.geo_lookup import start_geo_lookup
from clickloom.streaming.member_sync import (
    start_envelope_sync,
    start_member_counts,
    start_member_sync,
)
from clickloom.streaming.orders import start_order_payments
from clickloom.streaming.publishing import start_analytic_load, start_wide_topic
from clickloom.streaming.raw_topic import (
    start_archiving,
    start_topic_health,
    start_watching,
)
from clickloom.streaming.sales import run_live_sales, start_sales
from clickloom.streaming.traffic import start_page_traffic, start_province_traffic
from clickloom.streaming.user_lookup import drain_user_lookup, start_user_lookup
from clickloom.streaming.visits import start_visits
from clickloom.streaming.warehouse import Sources, WarehouseStorage, Warehouse

_CREDENTIALS = {"user": "CLICKLOOM_DB_USER", "password": "CLICKLOOM_DB_PASSWORD"}
_START_POSITIONS = ["latest", "earliest"]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the selected job, and await termination if it returns a streaming query."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    result = options.job(
        build_session(f"clickloom {options.command}"), **_build_job_kwargs(options)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable,
        *option_groups: Callable,
        **required: Callable[[str], Any],
    ) -> ArgumentParser:
        """Register a subcommand. ``required`` maps each required option to its type converter."""
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for option, converter in required.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", type=converter, required=True
            )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("load-areas", load_areas, _add_initial_arg, source=table, target=str)
    add_command(
        "sync-members",
        start_member_sync,
        _add_stream_args,
        snapshot=table,
        changes=topic,
        target=str,
    )
    add_command(
        "sync-envelopes",
        start_envelope_sync,
        _add_stream_args,
        envelopes=topic,
        target=str,
    )
    enrich_option_groups = (
        _dimensions,
        _add_sink_args,
        _add_timezone_arg,
        _add_stream_args,
        _add_start_arg,
        _add_retry_args,
        _add_strict_arg,
    )
    add_command("enrich", enrich, *enrich_option_groups, source=topic, quarantine=str)
    sources = {
        "areas": table,
        "members": table,
        "member_changes": topic,
        "messages": topic,
        "pages": str,
    }
    warehouse_parser = add_command(
        "warehouse",
        run_warehouse,
        _add_warehouse_args,
        _add_initial_arg,
        _add_timezone_arg,
        _add_batch_args,
        _add_retry_args,
        **sources,
        folder=str,
    )
    warehouse_parser.add_argument(
        "--start",
        choices=_START_POSITIONS,
        help="where a first start begins; earliest only if draining",
    )
    warehouse_parser.add_argument(
        "--upkeep",
        type=float,
        metavar="SECONDS",
        help="merge and clear files so often, or on draining",
    )
    path_options = dict.fromkeys(["log", "quarantine", "target"], str)
    add_command(
        "live-sales",
        run_live_sales,
        _dimensions,
        _add_stream_args,
        _add_start_arg,
        _add_retry_args,
        source=topic,
        topic=topic,
        **path_options,
    )

    add_command(
        "publish",
        start_wide_topic,
        _dimensions,
        _add_stream_args,
        source=str,
        topic=topic,
    )
    add_command(
        "load-analytic",
        start_analytic_load,
        _dimensions,
        _add_timezone_arg,
        _add_stream_args,
        source=str,
        target=str,
        rejects=str,
    )
    add_command("watch", start_watching, _add_stream_args, _add_start_arg, source=topic)
    add_command(
        "archive",
        start_archiving,
        _add_stream_args,
        _add_start_arg,
        source=topic,
        target=str,
    )
    add_command(
        "topic-health",
        start_topic_health,
        _add_stream_args,
        _add_start_arg,
        source=topic,
        target=str,
    )
    add_command(
        "deduplicate", start_deduplication, _add_stream_args, source=str, target=str
    )
    add_command(
        "mark-late", start_lateness_marking, _add_stream_args, source=str, target=str
    )
    add_command(
        "look-up-users",
        look_up_users,
        _add_stream_args,
        _add_retry_args,
        events=str,
        snapshot=table,
        changes=topic,
        target=str,
    )
    add_command(
        "look-up-areas",
        start_geo_lookup,
        _add_stream_args,
        source=str,
        areas=str,
        target=str,
    )
    add_command(
        "count-members",
        start_member_counts,
        _add_stream_args,
        snapshot=table,
        changes=topic,
        target=str,
    )
    add_command(
        "page-traffic",
        start_page_traffic,
        _add_stream_args,
        source=str,
        pages=str,
        target=str,
    )
    add_command(
        "province-traffic",
        start_province_traffic,
        _add_stream_args,
        source=str,
        areas=str,
        target=str,
    )
    add_command("visits", start_visits, _add_stream_args, source=str, target=str)
    add_command(
        "order-payments", start_order_payments, _add_stream_args, source=str, target=str
    )
    add_command("sales", start_sales, _add_stream_args, topic=topic, target=str)

    add_command(
        "quarantine", quarantine_messages, _add_strict_arg, source=table, target=str
    )
    add_command("replay", replay_repairable, quarantine=str, topic=str)
    add_command(
        "repair",
        repair_analytic,
        _add_day_range_arg,
        target=str,
        rejects=str,
        users=str,
        areas=str,
    )
    add_command(
        "erase", erase_members, target=str, rejects=str, snapshot=table, changes=table
    )
    add_command("upkeep", run_upkeep, _add_warehouse_args, folder=str)
    add_command("export-areas", export_areas, areas=str, target=str)
    add_command(
        "backfill",
        backfill,
        _dimensions,
        _add_timezone_arg,
        _add_day_range_arg,
        source=table,
        target=str,
    )
    add_command(
        "compact", compact, partial(_add_day_range_arg, required=True), target=str
    )
    daily_traffic_parser = add_command(
        "daily-traffic", load_arrival_days, source=table, target=str
    )
    daily_traffic_parser.add_argument(
        "--days", type=date.fromisoformat, nargs="+", required=True
    )

    add_command("query", run_query, _add_output_arg, inputs=str).add_argument(
        "name", choices=list(QUERIES)
    )
    add_command("sql", run_sql, _add_output_arg, inputs=str).add_argument("statement")
    warehouse_sql_parser = add_command(
        "warehouse-sql",
        run_warehouse_sql,
        _add_output_arg,
        _add_warehouse_args,
        folder=str,
    )
    warehouse_sql_parser.add_argument("--pages", help="the page dimension")
    warehouse_sql_parser.add_argument("statement")
    return parser


def table(text: str) -> TableSource:
    if not text.startswith("jdbc:"):
        return text
    url, _, table_spec = text.rpartition("#")
    name, _, partitions = table_spec.partition("?partitions=")
    if not (url and name):
        raise ArgumentTypeError("a database table is written as jdbc:<url>#<table>")
    credentials = {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIALS.items()
        if env_var in os.environ
    }
    return DatabaseTable(
        url, name, credentials, partitions=int(partitions or DatabaseTable.partitions)
    )


def topic(text: str) -> Topic:
    if not text.startswith("kafka://"):
        return text
    address, _, options = text.removeprefix("kafka://").partition("?")
    servers, _, name = address.partition("/")
    if not (servers and name):
        raise ArgumentTypeError("a Kafka topic is written as kafka://<servers>/<topic>")
    return KafkaTopic(servers, name, dict(parse_qsl(options)))


def enrich(
    spark: SparkSession,
    wide: str | None,
    topic: Topic | None,
    analytic: list[str] | None,
    zone: str,
    **settings: Any,
) -> None:
    """Decode the raw topic, enrich its events and write them to the given sinks (the console by default)."""
    outputs: list[Output] = []
    if wide:
        outputs.append(WideParquetOutput(wide))
    if topic:
        outputs.append(WideTopicOutput(topic))
    if analytic:
        outputs.append(create_analytic_output(table(analytic[0]), analytic[1], zone))
    start_query = partial(
        start_enrichment, spark, outputs=outputs or [ConsoleOutput()], **settings
    )
    if settings["pace"].drain:
        drain_enrichment(spark, start_query, settings["checkpoint"])
    else:
        start_query().awaitTermination()


def look_up_users(spark: SparkSession, **settings: Any) -> None:
    """Write each event's member as of its arrival or its first successful retry, regardless of input order."""
    start_query = partial(start_user_lookup, spark, **settings)
    if settings["pace"].drain:
        drain_user_lookup(spark, start_query, settings["checkpoint"])
    else:
        start_query().awaitTermination()


def run_warehouse(
    spark: SparkSession,
    folder: str,
    outputs: dict[str, Any],
    zone: str,
    start: StartPosition | None,
    retry: RetryPolicy,
    pace: TriggerConfig,
    upkeep: float | None,
    **sources: Any,
) -> None:
    """Run area load, member sync and enrichment together. Drain mode runs them sequentially on the available input."""
    warehouse = Warehouse(
        spark,
        Sources(initial_areas=sources.pop("initial"), **sources),
        folder,
        zone,
        **outputs,
    )
    if pace.drain:
        warehouse.run_once(start or "earliest", retry, pace)
        if upkeep:
            run_maintenance(warehouse)
    elif upkeep:
        for result in run_live_with_maintenance(
            warehouse, upkeep, start or "latest", retry, pace
        ):
            logging.getLogger(__name__).info(
                "Files before and after upkeep: %s", result.files
            )
    else:
        warehouse.run_live(start or "latest", retry, pace)


def run_upkeep(spark: SparkSession, folder: str, outputs: dict[str, Any]) -> None:
    """Compact small files in a warehouse's outputs, and log the paths that are no longer needed."""
    run_maintenance(WarehouseStorage(spark, folder, **outputs))


def replay_repairable(spark: SparkSession, quarantine: str, topic: str) -> None:
    """Replay an enrichment job's quarantined messages that parse as lenient JSON to a file-based topic, once each."""
    replay_quarantined(quarantine_table(spark, quarantine).read(), topic)


def run_query(spark: SparkSession, name: str, inputs: str, output: str | None) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(QUERIES[name](spark, inputs), output)


def run_sql(
    spark: SparkSession, statement: str, inputs: str, output: str | None
) -> None:
    """Run a SQL statement that may use the view wide_view and the warehouse's functions."""
    register_functions(spark)
    wide_events(spark, inputs)
    _write_or_show(spark.sql(statement), output)


def run_warehouse_sql(
    spark: SparkSession,
    statement: str,
    folder: str,
    pages: str | None,
    outputs: dict[str, Any],
    output: str | None,
) -> None:
    """Query a warehouse's stored tables: users, areas, pages, topic, analytic, rejects and quarantine."""
    _write_or_show(
        WarehouseStorage(spark, folder, pages=pages, **outputs).sql(statement), output
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()


def _build_job_kwargs(options: Namespace) -> dict[str, Any]:
    """Convert parsed options to job keyword arguments, grouping related options together."""
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name not in ("command", "job")
    }
    if "drain" in kwargs:
        kwargs["pace"] = TriggerConfig(
            kwargs.pop("interval"), kwargs.pop("drain"), kwargs.pop("batch_bytes")
        )
    if "retries" in kwargs:
        kwargs["retry"] = RetryPolicy(kwargs.pop("retries"), kwargs.pop("retry_delay"))
    if "statements" in kwargs:
        kwargs["outputs"] = {name: kwargs.pop(name) for name in ("topic", "analytic")}
        kwargs["outputs"]["statements"] = dict(kwargs.pop("statements"))
    if "users" in kwargs and "pages" in kwargs:
        kwargs["dimensions"] = DimensionPaths(
            kwargs.pop("users"), kwargs.pop("areas"), kwargs.pop("pages")
        )
    return kwargs


def _add_batch_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=CONTINUOUS.interval_seconds,
        help="seconds between batches",
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="work off the input that is there, then stop",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=CONTINUOUS.batch_bytes,
        help="about the most a batch reads",
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the job records its progress",
    )
    _add_batch_args(parser)


def _add_start_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        choices=_START_POSITIONS,
        default="latest",
        help="where a first start begins",
    )


def _add_retry_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retries",
        type=int,
        default=DEFAULT_RETRY.times,
        help="retries of a missed user lookup",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=DEFAULT_RETRY.delay_seconds,
        help="seconds between them",
    )


def _dimensions(parser: ArgumentParser) -> None:
    for name in ("users", "areas", "pages"):
        parser.add_argument(
            f"--{name}", required=True, help=f"the stored dimension of {name}"
        )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        type=topic,
        help="the topic of wide events, if it isn't below the folder",
    )
    parser.add_argument(
        "--analytic",
        type=table,
        help="the analytic table, if it isn't below the folder",
    )
    help_text = "a table, and the query on wide_view whose rows it collects"
    parser.add_argument(
        "--statements",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "SQL"),
        help=help_text,
    )


def _add_sink_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log",
        help="a folder for the typed event log, which the other streaming jobs read",
    )
    parser.add_argument("--wide", help="a folder for the wide events")
    parser.add_argument(
        "--topic", type=topic, help="a topic for the wide events as JSON"
    )
    parser.add_argument(
        "--analytic",
        nargs=2,
        metavar=("TABLE", "REJECTS"),
        help="the analytic table and its rejects",
    )


def _add_day_range_arg(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        required=required,
    )


def _add_initial_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--initial", help="a Parquet table with which a new geo dimension starts"
    )


def _add_strict_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="stop at a malformed message"
    )


def _add_timezone_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zone", default="UTC", help="the time zone of the analytic table's days"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )
