"""Generate a complete raw CSV dataset as input for the full refresh."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.operators.joins import union_by_name
from milkrun.plans.truck_days import TRUCK_DAY
from milkrun.quality.profile import FAULT_COUNTS, count_faults
from milkrun.schemas import LOTS, PICKUPS, PRODUCERS, RAW_TABLES, VEHICLES, get_columns
from milkrun.sources.csv_files import read_csv_table, write_csv_tables
from milkrun.sources.warehouse import summary_table
from milkrun.synthetic import facts, registers
from milkrun.synthetic.faults import inject_faults

log = logging.getLogger(__name__)

SEED = 42

_SUMMARY_METRICS = (
    "producers",
    "vehicles",
    "pickups",
    "orphan_pickups",
    "unmatched_truck_days",
    "lots",
    "null_temperatures",
    "bad_ph_lots",
    "rejected_lots",
)


def _summarize_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read back the CSV files and return a single-row summary of row and fault counts."""
    producers, vehicles, pickups, lots = (
        read_csv_table(spark, raw_dir, table, line_breaks=False) for table in RAW_TABLES
    )
    count_dfs = [
        producers.selectExpr("count(*) AS producers"),
        vehicles.selectExpr("count(*) AS vehicles"),
        count_faults(pickups, lots, producers, TRUCK_DAY).selectExpr(
            "count_if(pickups = 0 OR lots != 1) AS unmatched_truck_days",
            *(f"coalesce(sum({name}), 0) AS {name}" for name in FAULT_COUNTS),
        ),
    ]
    metrics = (
        union_by_name(count_dfs)
        .selectExpr(*(f"max({name}) AS {name}" for name in _SUMMARY_METRICS))
        .first()
    )
    log.info("generated %s", metrics.asDict())
    return summary_table(
        spark, [metrics], ", ".join(f"{name} bigint" for name in _SUMMARY_METRICS)
    )


def write_dataset(
    spark: SparkSession,
    raw_dir: str,
    producers: int,
    vehicles: int,
    pickups: int,
    seed: int,
    municipalities: DataFrame | None,
    first_day: datetime,
) -> list[str]:
    """Write the four raw CSV tables to `raw_dir`. Return the names of those with multiline fields.

    The pickups include missing temperatures, outliers and two orphans with unknown producers.
    Every truck-day has exactly one lot, including truck-days with orphan pickups.
    """
    if municipalities is None:
        municipalities = registers.default_municipalities(spark)
    clean_pickups = facts.generate_pickups_for_new_registers(
        spark, producers, vehicles, pickups, seed, first_day
    )
    faulty_pickups = inject_faults(
        clean_pickups, producers, seed, unique_ids=True
    ).withColumns(
        {
            "id_cooperado": F.col("new_id_cooperado"),
            "temperatura_c": F.col("new_temperatura_c"),
        }
    )
    tables = {
        PRODUCERS: registers.make_producers(municipalities, producers, seed),
        VEHICLES: registers.make_vehicles(spark, vehicles, seed),
        PICKUPS: faulty_pickups.select(get_columns(PICKUPS)),
        LOTS: facts.generate_lots_for_pickups(clean_pickups, seed).select(
            get_columns(LOTS)
        ),
    }
    return write_csv_tables(spark, tables, raw_dir)


def generate_dataset(
    spark: SparkSession,
    raw_dir: str,
    producers: int = 50,
    vehicles: int = 15,
    pickups: int = 500,
    seed: int = SEED,
    municipalities: DataFrame | None = None,
    first_day: datetime = facts.FIRST_DAY,
) -> DataFrame:
    """Write a dataset with `write_dataset` and return its row and fault counts."""
    write_dataset(
        spark, raw_dir, producers, vehicles, pickups, seed, municipalities, first_day
    )
    return _summarize_dataset(spark, raw_dir)
