"""Cold chain analytics: milk temperature in transit and acidity at the factory."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milkrun.domain import (
    DEFAULT_TEMPERATURE_C,
    MAX_PH,
    MAX_TEMPERATURE_C,
    MIN_PH,
    MIN_TEMPERATURE_C,
    TEMPERATURE,
)
from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.functions.numeric import binomial_surprisal
from milkrun.operators.joins import not_null, skew_join, union_by_name
from milkrun.operators.ordered import OrderedGroups
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
)
from milkrun.quality.contract import SAFE_TEMPERATURE
from milkrun.sources.scratch import materialize_with_metrics

# A pickup needs a vehicle ID and a timestamp to be ordered within a route.
_HAS_VEHICLE_AND_TIMESTAMP = not_null("id_veiculo", "data_hora_coleta")

# Fault type of a temperature reading, or null if it is in range.
_READING_FAULT = f"""CASE
    WHEN temperatura_c IS NULL THEN 'no_reading'
    WHEN temperatura_c < {MIN_TEMPERATURE_C} THEN 'cold'
    WHEN temperatura_c > {MAX_TEMPERATURE_C} THEN 'warm'
END"""


def _route_order() -> list[Column]:
    return [
        F.asc_nulls_last(name)
        for name in ("data_hora_coleta", "id_coleta", "temperatura_c")
    ]


def find_temperature_excursions(pickups: DataFrame) -> DataFrame:
    """Return pickups outside the safe temperature range, with the direction and deviation."""
    return pickups.filter(SAFE_TEMPERATURE.broken()).selectExpr(
        "id_coleta",
        "id_cooperado",
        "id_veiculo",
        "data_hora_coleta",
        "temperatura_c",
        f"{_READING_FAULT} AS side",
        f"greatest({MIN_TEMPERATURE_C} - temperatura_c, temperatura_c - {MAX_TEMPERATURE_C})"
        " AS deviation_c",
    )


def fill_with_moving_average(
    pickups: DataFrame, window_size: int = 5, default_c: float = DEFAULT_TEMPERATURE_C
) -> DataFrame:
    """Impute missing temperatures with the mean over the truck's last `window_size` pickups.

    Imputed values are excluded from later averages. Falls back to `default_c` if the window has
    no readings. `fill_source` records each value's origin: `sensor`, `average` or `default`.
    """
    readings = pickups.select(
        "id_coleta", "id_veiculo", "data_hora_coleta", "temperatura_c"
    )
    route_readings = readings.filter(_HAS_VEHICLE_AND_TIMESTAMP)
    averaged = OrderedGroups(route_readings, ["id_veiculo"]).trailing(
        route_readings, _route_order(), window_size, F.avg("temperatura_c"), "recent_c"
    )
    return union_by_name(
        [averaged, readings.filter(f"NOT ({_HAS_VEHICLE_AND_TIMESTAMP})")]
    ).selectExpr(
        "id_coleta",
        "id_veiculo",
        "data_hora_coleta",
        f"coalesce(temperatura_c, recent_c, {float(default_c)}D) AS temperatura_c",
        "CAST(temperatura_c IS NULL AS INT) AS flag_sensor_falho",
        "CASE WHEN temperatura_c IS NOT NULL THEN 'sensor' WHEN recent_c IS NOT NULL"
        " THEN 'average' ELSE 'default' END AS fill_source",
    )


def find_fault_episodes(pickups: DataFrame, min_length: int = 3) -> DataFrame:
    """Find runs of consecutive warm, cold or missing readings per truck, numbered in route order.

    Uses the gaps-and-islands technique: the difference between a pickup's row number on the route
    and its row number among faults of the same type is constant within a run.
    """
    route_readings = pickups.filter(_HAS_VEHICLE_AND_TIMESTAMP).selectExpr(
        "id_veiculo",
        "data_hora_coleta",
        "id_coleta",
        "temperatura_c",
        "volume_coletado_l",
        f"{_READING_FAULT} AS kind",
    )
    truck_groups = OrderedGroups(route_readings, ["id_veiculo"])
    # Break remaining ties by volume so that row numbers are deterministic across task retries.
    sort_keys = [*_route_order(), "volume_coletado_l"]
    faults = truck_groups.numbered(route_readings, sort_keys, "stop_no").filter(
        "kind IS NOT NULL"
    )
    episodes = (
        truck_groups.numbered(faults.drop("id_coleta"), ["kind", "stop_no"], "fault_no")
        .groupBy("id_veiculo", "kind", F.expr("stop_no - fault_no AS run"))
        .agg(
            F.expr("min(stop_no) AS first_stop"),
            F.expr("min(data_hora_coleta) AS started_at"),
            F.expr("max(data_hora_coleta) AS ended_at"),
            F.expr("count(*) AS pickups"),
            F.expr("sum(volume_coletado_l) AS litres"),
        )
        .filter(F.col("pickups") >= min_length)
    )
    return truck_groups.numbered(episodes, ["first_stop"], "episode_no").selectExpr(
        "id_veiculo",
        "CAST(episode_no AS INT) AS episode_no",
        "kind",
        "started_at",
        "ended_at",
        "pickups",
        "litres",
    )


def flag_trucks_for_maintenance(
    pickups: DataFrame, max_fault_rate: float = 0.05, alpha: float = 0.05
) -> DataFrame:
    """Return trucks with a statistically significant excess of warm or missing readings.

    The threshold grows with fleet size to account for multiple testing (Bonferroni correction).
    If readings fail independently at `max_fault_rate`, the probability of flagging any truck is
    at most `alpha`.
    """
    truck_stats, fleet_metrics = materialize_with_metrics(
        pickups.filter("id_veiculo IS NOT NULL")
        .groupBy("id_veiculo")
        .agg(
            F.expr("count(*) AS stops"),
            F.expr(f"count_if(temperatura_c > {MAX_TEMPERATURE_C}) AS warm_readings"),
            F.expr("count_if(temperatura_c IS NULL) AS missing_readings"),
        ),
        size=F.count("*"),
    )
    threshold = math.log(2 * max(fleet_metrics["size"], 1) / alpha)
    scores = {
        "service_refrigeration": binomial_surprisal(
            "warm_readings", "stops - missing_readings", max_fault_rate
        ),
        "service_sensor": binomial_surprisal(
            "missing_readings", "stops", max_fault_rate
        ),
    }
    flagged = truck_stats.withColumns(
        {flag: score > threshold for flag, score in scores.items()}
    )
    return flagged.filter(" OR ".join(scores))


def find_pickup_gaps(
    pickups: DataFrame, since: datetime, as_of: datetime, max_days: int = 3
) -> DataFrame:
    """Find gaps longer than `max_days` between a producer's consecutive pickup days.

    Timestamps before `since` or after `as_of` are clock errors. A gap that starts or ends on a
    day with only such pickups is flagged as `clock_fault` and has a null `days_waited`. The window
    runs over one row per producer and day, so partition size is bounded by the number of days.
    """
    producer_window = Window.partitionBy("id_cooperado").orderBy("data_operacao")
    in_period = F.col("data_hora_coleta").between(
        timestamp_ntz_literal(since), timestamp_ntz_literal(as_of)
    )
    gap_days = F.datediff("data_operacao", "previous_day")
    return (
        with_pickup_date(pickups.filter(not_null("id_cooperado", "data_hora_coleta")))
        .groupBy("id_cooperado", "data_operacao")
        .agg(
            F.expr("sum(volume_coletado_l) AS litres"),
            F.expr("max(temperatura_c) AS peak_c"),
            F.bool_or(in_period).alias("real"),
        )
        .withColumn("previous_day", F.lag("data_operacao").over(producer_window))
        .withColumn(
            "clock_fault", ~(F.col("real") & F.lag("real").over(producer_window))
        )
        .filter(gap_days > max_days)
        .withColumn("days_waited", F.when(~F.col("clock_fault"), gap_days))
        .drop("real")
    )


def rejections_by_peak_temperature(pickups: DataFrame, lots: DataFrame) -> DataFrame:
    """Aggregate lot rejections by peak truck-day temperature, rounded up to a whole degree."""
    peak_temperatures = (
        with_pickup_date(pickups)
        .groupBy(TRUCK_DAY)
        .agg(F.expr("ceil(max(temperatura_c)) AS peak_c"))
    )
    is_temperature_rejection = f"{IS_REJECTED} AND motivo_rejeicao = '{TEMPERATURE}'"
    return (
        skew_join(with_lot_date(lots), peak_temperatures, TRUCK_DAY, "left")
        .groupBy("peak_c")
        .agg(
            F.expr("count(*) AS lots"),
            F.expr(f"count_if({IS_REJECTED}) AS rejected_lots"),
            F.expr(f"count_if({is_temperature_rejection}) AS rejected_for_temperature"),
            F.expr(f"count_if({IS_REJECTED}) / count(*) AS rejection_rate"),
            F.expr("avg(acidez_ph) AS mean_ph"),
        )
    )


def weekly_acidity(lots: DataFrame) -> DataFrame:
    """Summarise lot pH per truck and week (Monday to Sunday), with the previous week's median."""
    group_keys = ["id_veiculo", "week_start"]
    ph_readings = lots.filter(
        not_null("id_veiculo", "data_recebimento", "acidez_ph")
    ).selectExpr(
        "id_veiculo", "trunc(data_recebimento, 'week') AS week_start", "acidez_ph"
    )
    weekly_stats = OrderedGroups(ph_readings, group_keys).quantiles(
        ph_readings,
        "acidez_ph",
        {"median_ph": 0.5},
        F.expr("count(*) AS lots"),
        F.expr(f"count_if(acidez_ph < {MIN_PH}) AS acid_lots"),
        F.expr(f"count_if(acidez_ph > {MAX_PH}) AS alkaline_lots"),
        F.expr("min(acidez_ph) AS min_ph"),
        F.expr("max(acidez_ph) AS max_ph"),
    )
    previous_week_window = (
        Window.partitionBy("id_veiculo")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.select(
        *group_keys,
        "lots",
        "acid_lots",
        "alkaline_lots",
        "min_ph",
        "median_ph",
        "max_ph",
        F.max("median_ph").over(previous_week_window).alias("previous_median_ph"),
    )
