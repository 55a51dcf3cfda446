"""Column and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from milkrun.session import SHUFFLE_PARTITIONS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark tracks shuffles of up to this many partitions exactly and with little overhead.
_CHEAP_PARTITIONS = 2000


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression wherever an array function's lambda references it, turning
    one pass over a text's words into one pass per word. Lambda variables are not re-evaluated.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _flatten_fields(df: DataFrame) -> DataFrame:
    row_names, field_names = (
        df.schema[name].dataType.names for name in ("row", "fields")
    )
    overridden_names = {name.lower() for name in field_names}
    retained_columns = [
        F.col("row")[name].alias(name)
        for name in row_names
        if name.lower() not in overridden_names
    ]
    return df.select(*retained_columns, "fields.*")


def unpack_row(packed: DataFrame, fields: Column) -> DataFrame:
    """Expand the `row` struct and append `fields`, replacing columns with the same names.

    Packing a row as `F.struct("*")` avoids name collisions with an operator's own columns. The
    fields pass through a generator, so a downstream filter cannot evaluate them a second time.
    """
    return _flatten_fields(
        packed.select("row", F.explode(F.array(fields)).alias("fields"))
    )


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Append the fields of a struct as columns, as `unpack_row` does for a packed row."""
    generated = F.explode(F.array(fields)).alias("fields")
    return _flatten_fields(df.select(F.struct("*").alias("row"), generated))


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by the integer `bucket` (below `num_buckets`), spreading buckets evenly across tasks.

    Hash partitioning so few keys would cause skew, giving some tasks several times more work.
    """
    max_partitions = max(
        int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), _CHEAP_PARTITIONS
    )
    return df.repartitionById(min(num_buckets, max_partitions), "bucket").groupBy(
        "bucket"
    )
