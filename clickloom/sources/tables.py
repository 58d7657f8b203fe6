"""Batch sources: Parquet files and database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from clickloom import schemas
from clickloom.schemas import Schema, to_ddl


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, read in parallel as ``partitions`` ranges of an integer column.

    ``options`` are passed to Spark's JDBC source and usually include the user and password.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str = "id"
    partitions: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        source_names = {name.lower(): name for name in self.read_unsplit(spark).columns}
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(
            source_names.get(self.split_column.lower(), self.split_column)
        )
        bounds_query = (
            f"SELECT min({column}) AS lowest, max({column}) AS highest FROM {self.name}"
        )
        [(lower_bound, upper_bound)] = (
            self._reader(spark, query=bounds_query).load().collect()
        )
        return self._reader(
            spark,
            dbtable=self.name,
            partitionColumn=self.split_column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.partitions,
        ).load()

    def read_unsplit(self, spark: SparkSession) -> DataFrame:
        """Read the table over a single connection, for use with highly selective filters."""
        return self._reader(spark, dbtable=self.name).load()

    def insert(self, df: DataFrame) -> None:
        """Append rows using at most ``partitions`` connections, creating the table if it doesn't exist."""
        writer = df.write.format("jdbc").options(
            url=self.url, dbtable=self.name, numPartitions=self.partitions
        )
        writer.options(**self.options).mode("append").save()

    def _reader(self, spark: SparkSession, **options: object) -> DataFrameReader:
        jdbc_options = {
            "url": self.url,
            "preferTimestampNTZ": True,
            **self.options,
            **options,
        }
        return spark.read.format("jdbc").options(**jdbc_options)


# A Parquet path or a database table.
TableSource = str | DatabaseTable


def read_table(spark: SparkSession, source: TableSource, schema: Schema) -> DataFrame:
    """Read a source and cast it to ``schema``. All schema columns are required and matched case-insensitively."""
    df = (
        source.read(spark)
        if isinstance(source, DatabaseTable)
        else spark.read.parquet(source)
    )
    source_names = {name.lower(): name for name in df.columns}
    missing_cols = [name for name in schema if name not in source_names]
    if missing_cols:
        raise ValueError(
            f"The source lacks the columns {', '.join(missing_cols)}; it has {', '.join(df.columns)}."
        )
    return df.select(
        *(
            df[source_names[name]].cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def normalize_event_columns(event_log_df: DataFrame) -> DataFrame:
    """Rename the typed event log's columns to the standard warehouse names."""
    return event_log_df.withColumnsRenamed(
        {source_name: name for name, source_name in schemas.EVENT_LOG_NAMES.items()}
    )


@dataclass(frozen=True)
class Inputs:
    """The warehouse's seven input tables, each stored as ``<name>.parquet`` in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def events(self) -> DataFrame:
        return normalize_event_columns(self._read("mall_events", schemas.EVENT_LOG))

    def messages(self) -> DataFrame:
        return self._read("event_messages", schemas.MESSAGE)

    def members(self) -> DataFrame:
        return self._read("members", schemas.MEMBER)

    def member_changes(self) -> DataFrame:
        return self._read("member_changes", schemas.MEMBER_CHANGE)

    def areas(self) -> DataFrame:
        return self._read("areas", schemas.AREA)

    def geo_store(self) -> DataFrame:
        return self._read("geo_store", schemas.GEO_DIMENSION)

    def page_info(self) -> DataFrame:
        return self._read("page_info", schemas.PAGE_DIMENSION)

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path(name))
