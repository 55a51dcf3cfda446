"""The raw layer: CSV input stored as typed tables, without cleansing."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import union_by_name
from milkrun.schemas import PICKUPS, RAW_TABLES, SCHEMAS, Tables
from milkrun.session import run_concurrently
from milkrun.sources import csv_lines
from milkrun.sources.csv_files import read_csv_table
from milkrun.sources.warehouse import Screened, Warehouse

RAW_PICKUP_LINES = "raw_coleta_csv"

# Maps Spark type names to their type family, where the names differ.
_TYPE_FAMILIES = {"long": "integer", "decimal": "integer", "timestamp_ntz": "timestamp"}


def raw_name(table: str) -> str:
    """Return the name of a source table in the raw layer."""
    return f"raw_{table}"


def load_raw(
    warehouse: Warehouse,
    raw_dir: str,
    line_breaks: Collection[str],
    infer: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the four raw tables from the CSV in `raw_dir`, and return them by source name.

    `line_breaks` lists the tables that may have multiline fields. If any table fails to load, all
    four are left unchanged.
    """
    read_table = partial(read_csv_table, warehouse.spark, raw_dir, infer=infer)
    read_tasks = [
        partial(read_table, table, line_breaks=table in line_breaks)
        for table in RAW_TABLES
    ]
    tables = zip(
        map(raw_name, RAW_TABLES),
        run_concurrently(warehouse.spark, read_tasks),
        strict=True,
    )
    stored = warehouse.replace_all(dict(tables))
    return {table: stored[raw_name(table)] for table in RAW_TABLES}


def describe_columns(tables: Tables) -> DataFrame:
    """Return each column's position, type family, and row and null counts in one scan per table."""

    def describe_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = []
        for ordinal, field in enumerate(df.schema, start=1):
            type_name = field.dataType.typeName()
            column_stats.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(ordinal).alias("ordinal"),
                    F.lit(_TYPE_FAMILIES.get(type_name, type_name)).alias("kind"),
                    F.expr("count(*) AS row_count"),
                    F.count_if(df[ordinal - 1].isNull()).alias("null_count"),
                )
            )
        profile = df.agg(F.array(*column_stats).alias("columns"))
        return profile.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return union_by_name(describe_table(table, df) for table, df in tables.items())


def parse_pickup_lines(lines: DataFrame) -> DataFrame:
    """Parse `linha` with the pickup schema, keeping the raw text only for malformed lines."""
    parsed = csv_lines.parse_lines(lines, "linha", SCHEMAS[PICKUPS])
    return parsed.withColumn(
        "linha", F.expr(f"IF(parse_status = '{csv_lines.OK}', NULL, linha)")
    )


def load_pickup_lines(warehouse: Warehouse, lines: DataFrame) -> Screened:
    """Store valid lines as raw pickups, and quarantine the rest with their source file and text."""
    data_lines = lines.filter(~csv_lines.is_skipped("linha", SCHEMAS[PICKUPS]))
    is_malformed = F.col("parse_status") != csv_lines.OK
    return warehouse.replace_screened(
        RAW_PICKUP_LINES, parse_pickup_lines(data_lines), is_malformed
    )
