"""Store web pages in WARC archives, with an index that lets readers fetch only the records they select.

Tasks access the archives through Arrow file systems, so the folder must be mounted on all nodes or be on
HDFS, S3, GCS or Azure storage.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_valid_utf8, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.texts import chunk_texts, to_utf8
from clickloom.llm.warc_records import decode_record, encode_record, payload_digest
from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.operators.skew import task_count
from clickloom.storage.files import Files

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to a new folder and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: rows with the largest id become ``response`` records and the rest ``revisit`` records.
    Null ids sort lowest. A null or empty URL is written as ``about:blank``.

    Each task attempt writes its own archives, and only those from the successful attempt are indexed.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        to_utf8("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined = lookup(
        payloads, sized(originals.drop("copies")), "content", spread_by="page_id"
    ).drop("content")
    records = joined.withColumn(
        "original", expr("if(page_id <=> original.page_id, NULL, original)")
    )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_records, _archive_folder(spark, folder), archive_bytes, date
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has ``page_id, url, record_type, payload_digest, archive, offset, length`` per record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def resolve_responses(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve the selected rows, including revisits, to the index rows of the responses that hold their payloads."""
    digests = selected.select("payload_digest").distinct()
    return index.where("record_type = 'response'").join(
        digests, "payload_digest", "left_semi"
    )


def read_records(
    selected: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Read one record for each selected index row.

    Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes.
    Returns ``page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload``. A revisit has the
    digest and size of the full payload, the id of its response in ``refers_to``, and a null ``payload``.
    """
    spark = selected.sparkSession
    read_partition = partial(
        _read_ranges, _archive_folder(spark, folder), max_gap, max_read
    )
    return (
        selected.select("archive", "offset", "length")
        .repartitionByRange(task_count(spark), "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def coalesce_ranges(
    ranges: list[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges so that nearby ranges can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _archive_folder(spark: SparkSession, folder: str) -> str:
    return Files(spark, folder).uri(f"{folder}/archives")


def _write_records(
    folder: str, archive_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages and yield their index rows. Archives have an ``.open`` suffix until complete."""
    fs, path = FileSystem.from_uri(folder)
    chunks = (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in chunk_texts(batch["payload"])
    )
    for first_chunk in chunks:
        fs.create_dir(path)
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(
            f"{path}/{archive}.open", buffer_size=1 << 20
        ) as stream:
            for pages in chain([first_chunk], chunks):
                for page in pages:
                    digest = payload_digest(page["payload"])
                    length = stream.write(encode_record(page, digest, date))
                    record_type = "revisit" if page["original"] else "response"
                    page.update(
                        record_type=record_type,
                        payload_digest=digest,
                        archive=archive,
                        offset=offset,
                        length=length,
                    )
                    offset += length
                yield pa.RecordBatch.from_pylist(pages, _INDEX_SCHEMA)
                if offset >= archive_bytes:
                    break
        fs.move(f"{path}/{archive}.open", f"{path}/{archive}")


def _read_ranges(
    folder: str, max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for batch in batches:
        for archive, entries in groupby(batch.to_pylist(), itemgetter("archive")):
            ranges = [
                (entry["offset"], entry["offset"] + entry["length"])
                for entry in entries
            ]
            with fs.open_input_file(f"{path}/{archive}") as stream:
                for group in coalesce_ranges(ranges, max_gap, max_read):
                    read_start, read_end = group[0][0], group[-1][1]
                    data = stream.read_at(read_end - read_start, read_start)
                    records = [
                        decode_record(data[start - read_start : end - read_start])
                        for start, end in group
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
