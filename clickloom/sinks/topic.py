"""Publish wide events as JSON messages for downstream consumers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json

from clickloom.functions.clock import arrival_day
from clickloom.schemas import ARRIVAL_DAY, WIDE_FIELDS, to_ddl, select_fields
from clickloom.sources.topics import (
    KafkaTopic,
    Topic,
    read_file_stream,
    read_kafka_stream,
)
from clickloom.storage.tables import AppendTable, TableWrite

RECORD_SCHEMA = {"key": "string", "value": "string"}

_JSON_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
}


def encode_wide(wide_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each wide event to a record with ``msg_id`` as the key and the other columns as a JSON value."""
    value = to_json(struct(*WIDE_FIELDS), _JSON_FORMATS)
    return wide_df.select(
        col("msg_id").cast("string").alias("key"),
        value.alias("value"),
        *passthrough_cols,
    )


def decode_wide(
    records_df: DataFrame, fields: Iterable[str] = WIDE_FIELDS, *passthrough_cols: str
) -> DataFrame:
    """Deserialize the requested wide event fields. Missing fields become null; corrupt records fail the job."""
    schema = to_ddl(select_fields(WIDE_FIELDS, fields))
    options = {**_JSON_FORMATS, "mode": "FAILFAST"}
    event = from_json(col("value").cast("string"), schema, options)
    return records_df.select(
        col("key").cast("string").cast("bigint").alias("msg_id"),
        inline(array(event)),
        *passthrough_cols,
    )


@dataclass(frozen=True)
class WideTopicOutput:
    """Publishes wide events to a directory topic (exactly once) or a Kafka topic (at least once)."""

    topic: Topic

    def table(self, spark: SparkSession) -> AppendTable | None:
        """Return the table backing a directory topic, partitioned by arrival day, or None for Kafka."""
        if isinstance(self.topic, KafkaTopic):
            return None
        return AppendTable(
            spark,
            self.topic,
            {**RECORD_SCHEMA, **ARRIVAL_DAY},
            day_column="received_day",
        )

    def writes(self, wide_df: DataFrame) -> list[TableWrite]:
        if table := self.table(wide_df.sparkSession):
            return [
                table.appending(
                    encode_wide(
                        wide_df.withColumn("received_day", arrival_day()),
                        "received_day",
                    )
                )
            ]
        encode_wide(wide_df).write.format("kafka").options(
            **self.topic.write_options()
        ).save()
        return []

    def read(
        self, spark: SparkSession, fields: Iterable[str] = WIDE_FIELDS
    ) -> DataFrame:
        """Read the whole topic without duplicates. Directory topics also return ``received_day``."""
        if table := self.table(spark):
            return decode_wide(table.read(), fields, "received_day")
        records_df = (
            spark.read.format("kafka")
            .options(**self.topic.read_options("earliest"))
            .load()
        )
        return decode_wide(records_df.dropDuplicates(["key"]), fields)

    def stream(
        self,
        spark: SparkSession,
        fields: Iterable[str] = WIDE_FIELDS,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Stream every event at least once, from the earliest message. A consumer may start before the producer.

        Kafka may redeliver a batch, and a directory topic redelivers the events in compacted files.
        """
        if table := self.table(spark):
            table.files.create_folder(table.path)
            return decode_wide(
                read_file_stream(
                    spark,
                    table.path,
                    RECORD_SCHEMA,
                    batch_bytes,
                    ignoreMissingFiles=True,
                ),
                fields,
            )
        return decode_wide(
            read_kafka_stream(spark, self.topic, "earliest", batch_bytes), fields
        )
