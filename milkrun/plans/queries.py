"""The batch jobs, each run on an extract in `data_dir`.

Tables are written to `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from milkrun.plans import marts, raw, silver
from milkrun.plans.gate import run_gated_refresh
from milkrun.plans.refresh import run_refresh
from milkrun.schemas import PICKUPS, PRODUCERS, RAW_TABLES, get_columns
from milkrun.session import repartition_if_small
from milkrun.sources.csv_files import export_verified, write_csv_tables
from milkrun.sources.extract import Extract
from milkrun.sources.scratch import resolve_output_folder, create_temporary_folder
from milkrun.sources.warehouse import Warehouse


def _stage_as_csv(spark: SparkSession, data_dir: str) -> tuple[str, list[str]]:
    """Stage the source tables as CSV; return the folder and the tables with multiline fields."""
    raw_dir = create_temporary_folder(spark)
    extract = Extract(spark, data_dir)
    tables = {table: repartition_if_small(extract.table(table)) for table in RAW_TABLES}
    return raw_dir, write_csv_tables(spark, tables, raw_dir)


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the source tables as CSV, rebuild raw, silver and gold, and return the row counts."""
    raw_dir, multiline_tables = _stage_as_csv(spark, data_dir)
    return run_refresh(spark, raw_dir, out_dir, line_breaks=multiline_tables)


def validated_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the marts using only rows that pass the key and not-null checks."""
    extract = Extract(spark, data_dir)
    tables = {table: extract.as_stored(table) for table in RAW_TABLES}
    return run_gated_refresh(Warehouse(spark, out_dir), tables)


def raw_load_inferred(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source tables from CSV with schema inference, and profile their columns."""
    stored = raw.load_raw(
        Warehouse(spark, out_dir), *_stage_as_csv(spark, data_dir), infer=True
    )
    return raw.describe_columns(stored)


def raw_load_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived pickup lines with the declared schema, quarantining malformed ones."""
    lines = repartition_if_small(Extract(spark, data_dir).pickup_lines)
    valid, malformed = raw.load_pickup_lines(Warehouse(spark, out_dir), lines)
    return valid.unionByName(malformed).select(
        "id_linha", "parse_status", *get_columns(PICKUPS)
    )


def raw_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the source tables as CSV, verify the round trip, and return the producers."""
    tables = Extract(spark, data_dir).tables(*RAW_TABLES)
    return export_verified(spark, tables, resolve_output_folder(spark, out_dir))[
        PRODUCERS
    ]


def silver_pickups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the cleansed pickups and report how many were discarded."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    cleansed = silver.cleanse_pickups(extract.pickups, extract.producers)
    stored = warehouse.replace(silver.SILVER_PICKUPS, cleansed)
    counts = silver.reconcile_counts(
        extract.pickups.count(), warehouse.row_counts[silver.SILVER_PICKUPS]
    )
    warehouse.report("silver_counts", **counts)
    return stored


def gold_supplier_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each farm's milk volume in rejected lots and its most frequent rejection reason."""
    extract = Extract(spark, data_dir)
    months = marts.producer_months(extract.pickups, extract.lots)
    mart = marts.supplier_kpis(months, extract.producers, raw=True)
    return marts.publish_mart(Warehouse(spark, out_dir), marts.SUPPLIER_MART, mart)


def gold_logistics_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each truck's stops, freight cost, occupancy, cost per litre and sensor failures."""
    extract = Extract(spark, data_dir)
    months = marts.adjust_service_months_to_silver(
        marts.service_months(extract.pickups), extract.producers
    )
    mart = marts.logistics_kpis(months, extract.vehicles)
    return marts.publish_mart(Warehouse(spark, out_dir), marts.LOGISTICS_MART, mart)
