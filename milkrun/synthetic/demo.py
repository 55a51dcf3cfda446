"""Build a complete demo warehouse for any date, from synthetic CSV files to exported marts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.operators.joins import union_by_name
from milkrun.plans.raw import raw_name
from milkrun.plans.refresh import run_refresh
from milkrun.plans.silver import SILVER_LOTS, SILVER_PICKUPS
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
)
from milkrun.schemas import PICKUPS
from milkrun.sources.warehouse import Warehouse
from milkrun.synthetic.dataset import SEED, write_dataset
from milkrun.synthetic.facts import DAYS

_COUNTS = ("raw_pickups", "silver_pickups", "truck_days", "lots", "rejected_lots")


def _daily_counts(
    warehouse: Warehouse, first_day: datetime, last_day: datetime
) -> DataFrame:
    date_range = F.sequence(F.lit(first_day.date()), F.lit(last_day.date()))
    count_dfs = [
        warehouse.spark.range(1).select(F.explode(date_range).alias("data_operacao")),
        with_pickup_date(warehouse.read(raw_name(PICKUPS)))
        .groupBy(TRUCK_DAY)
        .agg(F.expr("count(*) AS raw_pickups"), F.expr("1 AS truck_days")),
        with_pickup_date(warehouse.read(SILVER_PICKUPS)).withColumn(
            "silver_pickups", F.lit(1)
        ),
        with_lot_date(warehouse.read(SILVER_LOTS)).selectExpr(
            "data_operacao", "1 AS lots", f"int({IS_REJECTED}) AS rejected_lots"
        ),
    ]
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTS]
    return union_by_name(count_dfs).groupBy("data_operacao").agg(*sum_exprs)


def build_demo(
    spark: SparkSession,
    out_dir: str | None,
    as_of: datetime,
    producers: int = 50,
    vehicles: int = 15,
    pickups: int = 500,
    seed: int = SEED,
    municipalities: DataFrame | None = None,
) -> DataFrame:
    """Generate data in `<out_dir>/csv` for the 30 days before `as_of` and run a full refresh.

    Returns daily counts from the warehouse tables for that period.
    """
    warehouse = Warehouse(spark, out_dir)
    first_day = as_of - timedelta(days=DAYS)
    raw_dir = warehouse.path("csv")
    row_counts = (producers, vehicles, pickups)
    multiline_tables = write_dataset(
        spark, raw_dir, *row_counts, seed, municipalities, first_day
    )
    run_refresh(spark, raw_dir, warehouse.folder, line_breaks=multiline_tables)
    return _daily_counts(warehouse, first_day, as_of - timedelta(hours=1))
