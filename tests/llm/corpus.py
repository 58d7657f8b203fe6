"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from clickloom.specs import sql_spec
from tests.support import make_df, collect_tuples

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block component content count depth digest document given group label leads length node offset part"
    " payload piece rank root row score shard size slot term"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words, syllables="ka lo mi ne ru sa ti vo"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "123 !!! 456"),
    (9005, "Éa\x00b  ÇA va 汉字 😀 <|endoftext|>"),
    (9006, random_text("long", 60_000)),
    (9007, "z" * 70_000),
    (9008, "one"),
    (9009, random_text("repeated", 30)),
    (9009, random_text("repeated", 30)),
    (9009, random_text("same id", 30)),
    (None, random_text("no id", 30)),
    (None, None),
    (-(2**63), random_text("lowest id", 30)),
]


def with_extra_columns(df):
    """Add any missing ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows, num_partitions=3):
    return with_extra_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(num_partitions)
    )


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def write_table(data_dir, name, **columns):
    pq.write_table(pa.table(columns), f"{data_dir}/{name}.parquet")


def assert_matches_sql(spark, query, data_dir):
    """Assert that the query's columns and rows match the SQL spec of the same name, run in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql_spec(query.__name__))
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.columns
    assert collect_tuples(actual_df) == sorted(expected.fetchall(), key=repr)
