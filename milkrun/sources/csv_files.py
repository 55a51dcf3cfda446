"""Round-trip-safe reading and writing of UTF-8 CSV files with headers.

A table is stored at `<folder>/<table>.csv`, as a single file or a folder of part files. Nulls are
written as empty fields, quotes are escaped by doubling, and whitespace is preserved.

A file is splittable only if no field contains a line break. Tables that may have multiline fields
are listed in `spark.milkrun.csv.lineBreakTables`: by default, all except the pickups and their
feed. `write_csv` also writes a marker file next to part files with multiline fields. In any other
table an embedded line break fails the read, so a misconfiguration cannot corrupt rows.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from milkrun.schemas import PICKUP_FEED, PICKUPS, SCHEMAS, Tables
from milkrun.session import run_concurrently
from milkrun.sources.files import Folder

LINE_BREAK_TABLES = "spark.milkrun.csv.lineBreakTables"
_LINE_BREAK_MARKER = "_line_breaks"

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would cause a NUL character before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit part file size, because each multiline file is read by a single task.
_ROWS_PER_PART = 1_000_000

# Schema inference picks the narrowest type and assumes a time zone, but IDs can exceed 32 bits
# and timestamps here are local wall-clock times.
_WIDER_TYPES = {IntegerType(): LongType(), TimestampType(): TimestampNTZType()}


def csv_path(folder: str, table: str) -> str:
    """Return the path to a table's CSV."""
    return f"{folder}/{table}.csv"


def write_csv(
    rows: DataFrame, folder: str, table: str, compression: str | None = None
) -> bool:
    """Overwrite a table's CSV in `folder` and return whether any field contains a line break.

    Empty strings are written the same way as nulls.
    """
    row_text = F.concat_ws(
        "", *(column for column, dtype in rows.dtypes if dtype == "string")
    )
    multiline_count = F.count_if(
        row_text.contains("\n") | row_text.contains("\r")
    ).alias("breaks")
    observation = Observation()
    rows.observe(observation, multiline_count).write.mode("overwrite").options(
        **DIALECT,
        emptyValue="",
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_PART,
    ).csv(csv_path(folder, table), compression=compression)
    if has_line_breaks := observation.get["breaks"] > 0:
        Folder(rows.sparkSession, csv_path(folder, table)).create_json(
            _LINE_BREAK_MARKER, True
        )
    return has_line_breaks


def write_csv_tables(
    spark: SparkSession, tables: Tables, folder: str, compression: str | None = None
) -> list[str]:
    """Overwrite each table's CSV in `folder` and return the names of those with multiline fields."""
    writes = [
        partial(write_csv, df, folder, name, compression) for name, df in tables.items()
    ]
    results = run_concurrently(spark, writes)
    return [
        name
        for name, has_line_breaks in zip(tables, results, strict=True)
        if has_line_breaks
    ]


def may_have_line_breaks(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the session config or a marker file declares the table as multiline."""
    setting = spark.conf.get(LINE_BREAK_TABLES, None)
    multiline_tables = (
        SCHEMAS.keys() - {PICKUPS, PICKUP_FEED}
        if setting is None
        else setting.split(",")
    )
    return table in multiline_tables or any(
        Folder(spark, folder).names(f"{table}.csv/{_LINE_BREAK_MARKER}*")
    )


def _reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    # Disable column pruning: the parser must read every column to detect rows split by a line break.
    return spark.read.options(**DIALECT, multiLine=line_breaks, columnPruning=False)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read CSV with an explicit schema. A header or value that does not match it fails the job.

    Pass `line_breaks=False` if no field contains one, so a single large file is read in parallel.
    """
    strict_reader = _reader(spark, line_breaks).options(
        mode="FAILFAST", enforceSchema=False
    )
    return strict_reader.schema(schema).csv(path)


def infer_schema(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> StructType:
    """Infer a schema, taking column names from the header and types from a full scan."""
    inferred_schema = (
        _reader(spark, line_breaks).options(inferSchema=True).csv(path).schema
    )
    return StructType(
        [
            StructField(f.name, _WIDER_TYPES.get(f.dataType, f.dataType))
            for f in inferred_schema
        ]
    )


def read_csv_table(
    spark: SparkSession,
    folder: str,
    table: str,
    infer: bool = False,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a source table with its declared schema, or an inferred one if `infer` is true."""
    if line_breaks is None:
        line_breaks = may_have_line_breaks(spark, folder, table)
    path = csv_path(folder, table)
    schema = infer_schema(spark, path, line_breaks) if infer else SCHEMAS[table]
    return read_csv(spark, path, schema, line_breaks)


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum, treating empty strings as null."""
    values = [
        f"nullif({name}, '')" if dtype == "string" else name
        for name, dtype in rows.dtypes
    ]
    hash_args = ", ".join(f"{value}, {value} IS NULL" for value in values)
    return rows.selectExpr(
        "count(*) AS row_count",
        f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))) AS digest",
    ).first()


def export_verified(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    """Export source tables to CSV and read them back. Raise `ValueError` on a checksum mismatch."""

    def export_table(name: str) -> DataFrame:
        df = tables[name]
        line_breaks, expected = run_concurrently(
            spark, [partial(write_csv, df, folder, name), partial(_checksum, df)]
        )
        reloaded_df = read_csv_table(spark, folder, name, line_breaks=line_breaks)
        if (actual := _checksum(reloaded_df)) != expected:
            raise ValueError(
                f"{csv_path(folder, name)} reads back as {actual}, not {expected}"
            )
        return reloaded_df

    reloaded_dfs = run_concurrently(
        spark, [partial(export_table, name) for name in tables]
    )
    return dict(zip(tables, reloaded_dfs, strict=True))
