"""Raw table profiling: daily fault counts, pickup-to-lot reconciliation and column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from milkrun.functions.sketches import distinct_sketch, quantile_estimate
from milkrun.operators.joins import not_null, union_by_name
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
)
from milkrun.quality import contract
from milkrun.schemas import Tables

FAULT_COUNTS = (
    "pickups",
    "null_temperatures",
    "orphan_pickups",
    "lots",
    "rejected_lots",
    "bad_ph_lots",
)


def count_faults(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the `FAULT_COUNTS` metrics grouped by `keys`, a subset of the truck-day columns."""
    producer_counts = (
        with_pickup_date(pickups)
        .groupBy("id_cooperado", *keys)
        .agg(
            F.expr("count(*) AS pickups"),
            F.expr("count_if(temperatura_c IS NULL) AS null_temperatures"),
        )
    )
    producer_lookup = producers.groupBy("id_cooperado").agg(
        F.lit(True).alias("registered")
    )
    pickup_counts = producer_counts.join(
        producer_lookup, "id_cooperado", "left"
    ).withColumn("orphan_pickups", F.expr("IF(registered, 0, pickups)"))
    lot_counts = with_lot_date(lots).select(
        *keys,
        F.expr("1 AS lots"),
        F.expr(f"int({IS_REJECTED}) AS rejected_lots"),
        contract.VALID_PH.broken().cast("int").alias("bad_ph_lots"),
    )
    return _sum_counts(union_by_name([pickup_counts, lot_counts]), keys)


def _sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in FAULT_COUNTS]
    return counts.groupBy(keys).agg(*sums)


def count_faults_per_day(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """Count null temperatures, orphan pickups, rejected lots and invalid pH, daily and in total."""
    exploded_counts = (
        count_faults(pickups, lots, producers, ["data_operacao"])
        .withColumn("is_total", F.expr("explode(array(false, true))"))
        .withColumn("data_operacao", F.expr("IF(is_total, NULL, data_operacao)"))
    )
    default_total = pickups.sparkSession.sql("SELECT true AS is_total")
    return _sum_counts(
        union_by_name([exploded_counts, default_total]), ["is_total", "data_operacao"]
    )


def reconcile_truck_days(pickups: DataFrame, lots: DataFrame) -> DataFrame:
    """Report whether each truck-day in either table has both pickups and exactly one lot."""
    sources = [
        with_pickup_date(pickups).selectExpr(
            *TRUCK_DAY, "volume_coletado_l", "true AS is_pickup"
        ),
        with_lot_date(lots).selectExpr(*TRUCK_DAY, "false AS is_pickup"),
    ]
    outcome_sql = (
        "CASE WHEN pickups = 0 THEN 'no_pickup' WHEN lots = 0 THEN 'no_lot'"
        " WHEN lots > 1 THEN 'several_lots' ELSE 'matched' END"
    )
    return (
        union_by_name(sources)
        .filter(not_null(*TRUCK_DAY))
        .groupBy(TRUCK_DAY)
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS lots"),
            F.expr("sum(volume_coletado_l) AS litres"),
        )
        .withColumn("outcome", F.expr(outcome_sql))
    )


def _column_stats_sql(field: StructField) -> str:
    """Build the SQL for one column's statistics, as a struct of aggregates."""
    name = field.name
    numeric_stats = ["double(NULL)"] * 3
    if isinstance(field.dataType, NumericType):
        value = f"double({name})"
        numeric_stats = [
            f"min({value})",
            quantile_estimate(value, "0.5"),
            f"max({value})",
        ]
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        least(hll_sketch_estimate({distinct_sketch(name)}), count({name})) AS distinct_values,
        {numeric_stats[0]} AS min_value,
        {numeric_stats[1]} AS median_value,
        {numeric_stats[2]} AS max_value
    )"""


def profile_columns(tables: Tables) -> DataFrame:
    """Compute null counts, distinct counts and numeric statistics per column, in one scan per table.

    Distinct counts and medians are estimated with fixed-size sketches; other statistics are exact.
    """
    return union_by_name(
        df.selectExpr(
            f"array({', '.join(map(_column_stats_sql, df.schema))}) AS columns"
        ).selectExpr(f"'{table}' AS table_name", "inline(columns)")
        for table, df in tables.items()
    )
