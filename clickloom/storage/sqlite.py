"""Table storage in SQLite, a serverless SQL database that multiple processes can open."""

import sqlite3
import sys
from collections.abc import Iterable
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.skew import task_count
from clickloom.schemas import Schema, to_ddl

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMN_TYPES = {"bigint": "BIGINT", "int": "INT", "double": "DOUBLE", "string": "TEXT"}

# SQLite has no native date or timestamp types. Its date functions work on ISO strings.
_TYPES_STORED_AS_TEXT = ("date", "timestamp_ntz")

_LOCK_TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class SqliteTable:
    """An SQLite table that Spark tasks read and write directly. It is created on first use.

    The directory containing ``path`` must be mounted on every executor, on a file system with reliable locking.
    """

    path: str
    name: str
    rows_per_read: int = 10_000

    def insert_missing(self, rows: DataFrame, key: str) -> None:
        """Insert rows whose key is not already in the table, making batch and task retries idempotent.

        Each task writes one key range in a single transaction, so it touches only that part of the index.
        """
        stored = _stored(dict(rows.dtypes))
        self._create(stored)
        index_name = _quote_identifiers(f"{self.name}_by_{key}")
        _execute(
            self.path,
            f"CREATE INDEX IF NOT EXISTS {index_name} ON {_quote_identifiers(self.name)} ({_quote_identifiers(key)})",
        )
        partitioned_df = (
            _cast_to_schema(rows, stored)
            .repartitionByRange(key)
            .sortWithinPartitions(key)
        )
        partitioned_df.foreachPartition(
            partial(_insert_range, self.path, self.name, stored, key)
        )

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the table's current rows in parallel. Each read is kept short because it blocks writers."""
        stored = _stored(schema)
        self._create(stored)
        [(max_rowid,)] = _execute(
            self.path,
            f"SELECT coalesce(max(rowid), 0) FROM {_quote_identifiers(self.name)}",
        )
        starts = range(1, max_rowid + 1, self.rows_per_read)
        starts_rdd = spark.sparkContext.parallelize(
            starts, min(len(starts), task_count(spark)) or 1
        )
        rows_rdd = starts_rdd.flatMap(
            partial(_read_range, self.path, self.name, stored, starts)
        )
        return _cast_to_schema(
            spark.createDataFrame(rows_rdd, to_ddl(stored), verifySchema=False), schema
        )

    def _create(self, stored: Schema) -> None:
        Path(self.path).parent.mkdir(parents=True, exist_ok=True)
        _execute(
            self.path,
            f"CREATE TABLE IF NOT EXISTS {_quote_identifiers(self.name)} ({_column_definitions(stored)})",
        )


def _insert_range(
    path: str, name: str, stored: Schema, key: str, rows: Iterable[tuple]
) -> None:
    """Insert new rows, staging them in a temporary database first because SQLite allows one writer at a time."""
    table = f"shared.{_quote_identifiers(name)}"
    key = _quote_identifiers(key)
    key_exists = (
        f"EXISTS (SELECT 1 FROM {table} AS held WHERE held.{key} = arriving.{key})"
    )
    with _connect("") as connection:
        connection.execute(f"CREATE TABLE arriving ({_column_definitions(stored)})")
        with connection:
            connection.executemany(
                f"INSERT INTO arriving VALUES ({', '.join('?' * len(stored))})", rows
            )
        connection.execute("ATTACH ? AS shared", [path])
        with connection:
            connection.execute("BEGIN IMMEDIATE")
            connection.execute(f"DELETE FROM arriving WHERE {key_exists}")
            connection.execute(
                f"INSERT INTO {table} ({_quote_identifiers(*stored)}) SELECT * FROM arriving"
            )


def _read_range(
    path: str, name: str, stored: Schema, starts: range, start: int
) -> list[tuple]:
    statement = f"SELECT {_quote_identifiers(*stored)} FROM {_quote_identifiers(name)} WHERE rowid >= ? AND rowid < ?"
    return _execute(path, statement, start, min(start + starts.step, starts.stop))


def _execute(path: str, statement: str, *params: object) -> list[tuple]:
    with _connect(path) as connection:
        return connection.execute(statement, params).fetchall()


def _connect(path: str) -> AbstractContextManager[sqlite3.Connection]:
    """Open a connection. An empty path creates a temporary database that spills to disk and is deleted on close."""
    return closing(sqlite3.connect(path, timeout=_LOCK_TIMEOUT_SECONDS))


def _stored(schema: Schema) -> Schema:
    return {
        name: "string" if dtype in _TYPES_STORED_AS_TEXT else dtype
        for name, dtype in schema.items()
    }


def _cast_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    return rows.select(
        *(rows[name].cast(dtype).alias(name) for name, dtype in schema.items())
    )


def _column_definitions(stored: Schema) -> str:
    return ", ".join(
        f"{_quote_identifiers(name)} {_COLUMN_TYPES[dtype]}"
        for name, dtype in stored.items()
    )


def _quote_identifiers(*names: str) -> str:
    """Quote identifiers with backticks, since SQLite treats a double-quoted unknown column as a string literal."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)
