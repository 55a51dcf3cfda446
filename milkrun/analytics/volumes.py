"""Producer volume analytics: distributions, outliers, idle capacity and activity over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.functions.calendar import day_bitmap_agg
from milkrun.functions.sketches import distinct_sketch, quantile_estimate
from milkrun.operators.joins import not_null, skew_join
from milkrun.operators.ordered import OrderedGroups
from milkrun.plans.truck_days import with_pickup_date

# Prevents floating-point error from flagging a volume on an IQR fence as an outlier.
_FENCE_TOLERANCE_L = 1e-6

_PERCENTILES = (25, 50, 75, 99)


def find_volume_outliers(pickups: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return pickups more than `iqr_multiplier` IQRs outside their producer's exact quartiles."""
    valid_pickups = pickups.filter(
        not_null("id_cooperado", "volume_coletado_l")
    ).select("id_coleta", "id_cooperado", "data_hora_coleta", "volume_coletado_l")
    quartiles = OrderedGroups(valid_pickups, ["id_cooperado"]).quantiles(
        valid_pickups, "volume_coletado_l", {"q1": 0.25, "q3": 0.75}
    )
    margin = f"({iqr_multiplier} * (q3 - q1) + {_FENCE_TOLERANCE_L})"
    side_expr = (
        f"CASE WHEN volume_coletado_l < q1 - {margin} THEN 'low'"
        f" WHEN volume_coletado_l > q3 + {margin} THEN 'high' END"
    )
    flagged = skew_join(valid_pickups, quartiles, "id_cooperado").withColumn(
        "side", F.expr(side_expr)
    )
    return flagged.filter("side IS NOT NULL")


def summarise_volume_distribution(pickups: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles of volume per producer."""
    fractions = (
        f"array({', '.join(str(percentile / 100) for percentile in _PERCENTILES)})"
    )
    return (
        pickups.filter(not_null("id_cooperado", "volume_coletado_l"))
        .groupBy("id_cooperado")
        .agg(
            F.expr("count(*) AS pickups"),
            F.expr("min(volume_coletado_l) AS min_l"),
            F.expr(f"{quantile_estimate('volume_coletado_l', fractions)} AS estimates"),
            F.expr("max(volume_coletado_l) AS max_l"),
        )
        .selectExpr(
            "id_cooperado",
            "pickups",
            "min_l",
            *(
                f"estimates[{i}] AS p{percentile}_l"
                for i, percentile in enumerate(_PERCENTILES)
            ),
            "max_l",
        )
    )


def idle_capacity(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """Compute each registered producer's unused share of daily capacity on days with pickups.

    The share is negative for a farm that delivers more than its registered capacity.
    """
    capacities = (
        producers.filter("id_cooperado IS NOT NULL")
        .groupBy("id_cooperado")
        .agg(
            F.expr("max(capacidade_litros_dia) AS ceiling"),
            F.expr("count(*) AS copies"),
        )
    )
    pickup_totals = (
        with_pickup_date(pickups)
        .groupBy("id_cooperado", F.trunc("data_operacao", "month"))
        .agg(
            day_bitmap_agg("data_operacao").alias("days"),
            F.expr("sum(volume_coletado_l) AS raw_l"),
        )
        .groupBy("id_cooperado")
        .agg(F.expr("sum(bit_count(days)) AS days"), F.expr("sum(raw_l) AS raw_l"))
    )
    return capacities.join(pickup_totals, "id_cooperado", "left").selectExpr(
        "id_cooperado",
        "ceiling AS capacidade_litros_dia",
        "coalesce(days, 0) AS active_days",
        "raw_l * copies AS litres",
        "1 - try_divide(raw_l * copies, days * ceiling) AS idle_share",
    )


def daily_activity(pickups: DataFrame) -> DataFrame:
    """Return one bounded-size row per day: pickup count, and producer and truck HLL sketches."""
    return (
        with_pickup_date(pickups.filter("data_hora_coleta IS NOT NULL"))
        .groupBy("data_operacao")
        .agg(
            F.expr("count(*) AS pickups"),
            F.expr(f"{distinct_sketch('id_cooperado')} AS producers"),
            F.expr(f"{distinct_sketch('id_veiculo')} AS trucks"),
        )
    )


def estimate_active_counts(activity: DataFrame) -> DataFrame:
    """Estimate active producers and trucks per day, week and month from `daily_activity`."""
    periods_expr = """stack(
        3,
        'day', data_operacao,
        'week', trunc(data_operacao, 'week'),
        'month', trunc(data_operacao, 'month')
    ) AS (grain, period_start)"""
    return (
        activity.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(pickups) AS pickups"),
            F.expr("hll_sketch_estimate(hll_union_agg(producers)) AS producers"),
            F.expr("hll_sketch_estimate(hll_union_agg(trucks)) AS trucks"),
        )
    )
