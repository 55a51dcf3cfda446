"""Lot rejection risk metrics by producer and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.functions.numeric import round_to
from milkrun.operators.joins import semi_join, not_null, skew_join
from milkrun.plans.silver import adjust_totals_to_silver, with_default_state
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
    build_delivery_calendar,
    with_rejection_flag,
)


def _litres_at_risk(pickups: DataFrame, lots: DataFrame, period_expr: str) -> DataFrame:
    """Sum raw `litres` and `risk_litres` by producer and a SQL expression on the pickup date."""
    return (
        with_rejection_flag(with_pickup_date(pickups), lots)
        .groupBy("id_cooperado", F.expr(period_expr))
        .agg(
            F.expr("sum(volume_coletado_l) AS litres"),
            F.expr("sum(IF(rejected, volume_coletado_l, 0)) AS risk_litres"),
        )
    )


def rejection_rates(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """Compute the share of each registered producer's pickup days with a rejected lot."""
    day_counts = (
        build_delivery_calendar(pickups, lots)
        .groupBy("id_cooperado", "month")
        .agg(F.expr("bit_or(rode) AS served"), F.expr("bit_or(spoiled) AS spoiled"))
        .groupBy("id_cooperado")
        .agg(
            F.expr("sum(bit_count(served)) AS pickup_days"),
            F.expr("sum(bit_count(spoiled)) AS rejected_days"),
        )
    )
    registered = day_counts.join(
        producers.select("id_cooperado").distinct(), "id_cooperado"
    )
    return registered.withColumn(
        "rejection_rate", F.try_divide("rejected_days", "pickup_days")
    )


def regional_rollup(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """Aggregate litres collected and at risk by month, state and municipality, with subtotals."""
    valid_pickups = pickups.filter(not_null("data_hora_coleta", "volume_coletado_l"))
    monthly_totals = _litres_at_risk(
        valid_pickups, lots, "trunc(data_operacao, 'month') AS month_start"
    )
    producer_locations = (
        with_default_state(producers)
        .groupBy("id_cooperado", "estado", "municipio")
        .agg(F.expr("count(*) AS copies"))
    )
    rollup_cols = ["month_start", "estado", "municipio"]
    grain_expr = (
        "elt(1 + bit_count(grouping_id()), 'municipality', 'state', 'month', 'total')"
    )
    return (
        skew_join(monthly_totals, producer_locations, "id_cooperado")
        .rollup(*rollup_cols)
        .agg(
            F.expr(f"{grain_expr} AS grain"),
            F.expr("count(DISTINCT id_cooperado) AS producers"),
            F.expr("sum(litres * copies) AS litres"),
            F.expr("sum(risk_litres * copies) AS risk_litres"),
        )
        .selectExpr(
            "grain",
            *rollup_cols,
            "producers",
            "litres",
            "risk_litres",
            "try_divide(100 * risk_litres, litres) AS risk_pct",
        )
    )


def most_at_risk(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` producers per municipality by silver-layer volume in rejected lots."""
    producer_lookup = producers.groupBy("id_cooperado").agg(
        F.expr("min(municipio) AS municipio"), F.expr("count(*) AS copies")
    )
    rank_window = Window.partitionBy("municipio").orderBy(
        F.desc("risk_litres"), "id_cooperado"
    )
    # Spark applies the rank filter in every task before the shuffle, so a large municipality
    # shuffles only a few rows per task for the final ranking.
    return (
        semi_join(
            with_pickup_date(pickups),
            with_lot_date(lots).filter(IS_REJECTED),
            TRUCK_DAY,
        )
        .groupBy("id_cooperado")
        .agg(F.expr("sum(volume_coletado_l) AS litres"))
        .join(producer_lookup, "id_cooperado")
        .withColumn("risk_litres", round_to("litres * copies", 2))
        .filter("risk_litres > 0")
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= top_n)
        .select("municipio", "risk_rank", "id_cooperado", "risk_litres")
    )


def trailing_risk(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute rolling silver-layer volume and share at risk over the last `window_days` days.

    There is one row per producer and pickup day, so the number of days bounds the window size.
    """
    valid_pickups = pickups.filter(
        "data_hora_coleta IS NOT NULL AND volume_coletado_l > 0"
    )
    daily_totals = _litres_at_risk(valid_pickups, lots, "data_operacao")
    window = (
        Window.partitionBy("id_cooperado")
        .orderBy(F.unix_date("data_operacao"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    litres = F.sum("litres").over(window)
    risk_litres = F.sum("risk_litres").over(window)
    return adjust_totals_to_silver(
        daily_totals, producers, "litres", "risk_litres"
    ).select(
        "id_cooperado",
        "data_operacao",
        litres.alias(f"litres_{window_days}d"),
        risk_litres.alias(f"risk_litres_{window_days}d"),
        (100 * risk_litres / litres).alias(f"risk_pct_{window_days}d"),
    )
