"""Helpers for writing small test inputs without Spark and comparing results against reference SQL in DuckDB."""

import json
import time
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clickloom import schemas
from clickloom.specs import sql_spec

INPUT_SCHEMAS = {
    "mall_events": schemas.EVENT_LOG,
    "event_messages": schemas.MESSAGE,
    "members": schemas.MEMBER,
    "member_changes": schemas.MEMBER_CHANGE,
    "areas": schemas.AREA,
    "geo_store": schemas.GEO_DIMENSION,
    "page_info": schemas.PAGE_DIMENSION,
}

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}
_ARROW_TYPES |= {
    schemas.to_struct_ddl(fields): pa.struct(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    for fields in (schemas.USER_FIELDS, schemas.GEO_FIELDS, schemas.PAGE_FIELDS)
}


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_event(msg_id, seconds=0, **columns):
    """Build an event log row with its event time and arrival time set to ``seconds`` after ``NOON``."""
    return {
        "msg_id": msg_id,
        "received_at": timestamp_at(seconds),
        "eventtime": to_epoch_millis(timestamp_at(seconds)),
        **columns,
    }


def message(msg_id, **fields):
    return {"msg_id": msg_id, "received_at": NOON, "payload": json.dumps(fields)}


def make_change(seq, op, member_id, username, seconds=0, **columns):
    return {
        "seq": seq,
        "op": op,
        "changed_at": timestamp_at(seconds),
        "id": member_id,
        "username": username,
        **columns,
    }


def arrow_table(schema, rows):
    """Build an Arrow table from dicts (missing columns become null) or tuples in schema order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schemas.to_ddl(schema))


def write_rows(path, schema, rows):
    """Atomically write rows to a Parquet file."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(arrow_table(schema, rows), temp_path)
    return str(temp_path.replace(path))


def write_inputs(folder, **tables):
    """Write all input tables to ``folder``. Omitted tables are written with no rows."""
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def send(topic, schema, rows):
    """Publish rows to a directory-backed topic as a single Parquet file."""
    write_rows(f"{topic}/{uuid.uuid4().hex}.parquet", schema, rows)
    return str(topic)


def lose_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a stream stopping between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "stream", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def wait_until(is_done, seconds=300):
    deadline = time.monotonic() + seconds
    while not is_done():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.3)


def split_into_chunks(rows, num_chunks):
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def collect_tuples(df, *columns):
    """Collect rows as tuples in a deterministic order, preserving duplicates."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def collect_by_key(df, key_col, value_col):
    rows = df.select(key_col, value_col).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key_col} is not unique"
    return dict(rows)


def session_with(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_reference_sql(folder, sql, **specs):
    """Run ``sql`` in DuckDB and return its rows, expanding each ``{name}`` to the matching SQL spec as a subquery."""
    subqueries = {name: f"({sql_spec(spec)})" for name, spec in specs.items()}
    return connect_duckdb(folder).execute(sql.format(**subqueries)).fetchall()


def assert_same_rows(actual, sql, folder):
    """Assert that the Arrow table ``actual`` matches the schema and rows returned by ``sql``, including duplicates."""
    connection = connect_duckdb(folder)
    connection.register("found", actual)
    connection.execute(f"CREATE TABLE stated AS {sql}")
    table_schemas = [
        [
            (name, dtype.replace("HUGEINT", "BIGINT"))
            for name, dtype, *_ in connection.execute(describe_sql).fetchall()
        ]
        for describe_sql in ("DESCRIBE found", "DESCRIBE stated")
    ]
    assert table_schemas[0] == table_schemas[1], table_schemas
    extra_rows = connection.execute(
        "FROM found EXCEPT ALL FROM stated LIMIT 5"
    ).fetchall()
    missing_rows = connection.execute(
        "FROM stated EXCEPT ALL FROM found LIMIT 5"
    ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus: {extra_rows}\nmissing: {missing_rows}"
