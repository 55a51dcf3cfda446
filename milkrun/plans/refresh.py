"""The full refresh: four CSV inputs to raw, silver and gold tables and Parquet exports."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from milkrun.operators.joins import union_by_name
from milkrun.plans import marts
from milkrun.plans.raw import load_raw, raw_name
from milkrun.plans.silver import (
    SILVER_LOTS,
    SILVER_PICKUPS,
    cleanse_stored_pickups,
    reconcile_counts,
)
from milkrun.plans.truck_days import IS_REJECTED
from milkrun.schemas import LOTS, PICKUPS, PRODUCERS, RAW_TABLES, VEHICLES, Tables
from milkrun.sources.csv_files import csv_path, may_have_line_breaks
from milkrun.sources.files import Journal
from milkrun.sources.warehouse import Warehouse, summary_table

log = logging.getLogger(__name__)

LAYERS = ("raw", "silver", "gold")
TABLES = (
    *map(raw_name, RAW_TABLES),
    SILVER_PICKUPS,
    SILVER_LOTS,
    marts.SUPPLIER_MART,
    marts.LOGISTICS_MART,
)

# A control total for each published table, to detect stale, missing or duplicate rows.
_CONTROL_TOTALS = {
    SILVER_PICKUPS: "sum(flag_sensor_falho)",
    SILVER_LOTS: f"count_if({IS_REJECTED})",
    marts.SUPPLIER_MART: "sum(dias_com_coleta)",
    marts.LOGISTICS_MART: "sum(qtd_paradas_coleta)",
}


def build_silver(warehouse: Warehouse, tables: Tables) -> Tables:
    """Rebuild both silver tables from the source tables. Lots pass through unchanged."""
    cleansed = union_by_name(cleanse_stored_pickups(tables[PICKUPS], tables[PRODUCERS]))
    return warehouse.replace_all({SILVER_PICKUPS: cleansed, SILVER_LOTS: tables[LOTS]})


def build_gold(warehouse: Warehouse, tables: Tables) -> Tables:
    """Rebuild and export both marts from the silver tables and the two dimensions."""
    producer_months = marts.producer_months(tables[SILVER_PICKUPS], tables[SILVER_LOTS])
    truck_months = marts.aggregate_truck_months(tables[SILVER_PICKUPS])
    gold_tables = {
        marts.SUPPLIER_MART: marts.supplier_kpis(producer_months, tables[PRODUCERS]),
        marts.LOGISTICS_MART: marts.logistics_kpis(truck_months, tables[VEHICLES]),
    }
    return marts.export(warehouse, warehouse.replace_all(gold_tables))


def _fingerprint_inputs(spark: SparkSession, raw_dir: str) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading their content."""
    files = spark.read.load(
        [csv_path(raw_dir, table) for table in RAW_TABLES], "binaryFile"
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _read_layer(warehouse: Warehouse, layer: str) -> Tables:
    if layer == "raw":
        return {table: warehouse.read(raw_name(table)) for table in RAW_TABLES}
    return {table: warehouse.read(table) for table in (SILVER_PICKUPS, SILVER_LOTS)}


def _summarize_row_counts(warehouse: Warehouse) -> DataFrame:
    counts = warehouse.row_counts
    summary_rows = [(table, counts[table]) for table in TABLES if table in counts]
    if SILVER_PICKUPS in counts:
        pickup_counts = reconcile_counts(
            counts[raw_name(PICKUPS)], counts[SILVER_PICKUPS]
        )
        log.info("pickups: %s", pickup_counts)
        summary_rows.append(("descartados", pickup_counts["discarded"]))
    return summary_table(warehouse.spark, summary_rows, "item string, row_count bigint")


def run_refresh(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None,
    *,
    through: str = "gold",
    infer: bool = False,
    line_breaks: Collection[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the layers in `out_dir`, up to and including `through`, and return the row counts.

    If the input cannot be loaded, this raises and leaves every table and export unchanged. Each
    completed layer is recorded in a journal. If the last refresh stopped early and the input
    files are unchanged, its completed layers are reused; otherwise everything is rebuilt.

    `infer` uses schema inference instead of the declared schemas. `line_breaks` lists the tables
    that may have multiline fields, overriding the session setting; the other tables' files are
    splittable. If `database` is set, the tables are registered in the session catalog.
    """
    if through not in LAYERS:
        raise ValueError(f"through must be one of {LAYERS}, not {through!r}")
    warehouse = Warehouse(spark, out_dir)
    journal = Journal(spark, warehouse.path("_refreshes"))
    if line_breaks is None:
        line_breaks = [
            table for table in RAW_TABLES if may_have_line_breaks(spark, raw_dir, table)
        ]
    line_breaks = sorted(line_breaks)
    source = {
        "files": _fingerprint_inputs(spark, raw_dir),
        "infer": infer,
        "line_breaks": line_breaks,
    }

    def record_progress(completed_layers: list[str]) -> None:
        record = {
            "source": source,
            "finished": completed_layers,
            "row_counts": warehouse.row_counts,
        }
        journal.write(len(journal), record)

    last_record = journal.latest()
    completed_layers = []
    if last_record.get("source") == source and "gold" not in last_record["finished"]:
        completed_layers, warehouse.row_counts = (
            last_record["finished"],
            last_record["row_counts"],
        )
        log.info("resuming a refresh; keeping layers %s", completed_layers)
    else:
        record_progress(completed_layers)

    tables: dict[str, DataFrame] = {}
    builders = {
        "raw": lambda: load_raw(warehouse, raw_dir, line_breaks, infer),
        "silver": lambda: build_silver(warehouse, tables),
        "gold": lambda: build_gold(warehouse, tables),
    }
    for layer in LAYERS[: LAYERS.index(through) + 1]:
        if layer in completed_layers:
            tables.update(_read_layer(warehouse, layer))
        else:
            tables.update(builders[layer]())
            completed_layers.append(layer)
            record_progress(completed_layers)
        if database:
            warehouse.register(
                database, [table for table in TABLES if table.startswith(layer)]
            )
    return _summarize_row_counts(warehouse)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each silver and gold table, to audit a refresh."""
    return union_by_name(
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({total_expr}, 0) AS control_total",
        )
        for table, total_expr in _CONTROL_TOTALS.items()
    )
