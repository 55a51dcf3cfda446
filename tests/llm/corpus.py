"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "\0 a\0b",
    "İ\u00a0ß 😀\u2028É e\u0301",
    "1 .",
]


def make_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, schema: pa.Schema, rows, partitions: int = 2) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows)).repartition(partitions)


def documents(spark, rows) -> DataFrame:
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns that collide with names operators use internally."""
    internal_names = ("row", "fields", "found", "key", "count", "a.b")
    return df.withColumns(dict.fromkeys((*internal_names, *names), F.lit("mine")))


def random_words(
    rng: random.Random, num_words: int, syllables: str = "ba ce di fo gu ha ke li mo nu"
) -> list:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
