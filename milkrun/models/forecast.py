"""Forecast each producer's volume in litres from an exponentially weighted daily rate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import not_null
from milkrun.sources.scratch import materialize_with_metrics

# Candidate decay half-lives, in days. The first is the default if the backtest is inconclusive.
HALF_LIVES = (21, 7, 14, 42)

# A producer is inactive once the time since its last pickup exceeds both this many days and this
# multiple of its mean pickup interval.
_INACTIVITY_DAYS = 7
_INACTIVITY_GAPS = 4


def _history_aggregates(origin: str, days_back: int, horizon: int) -> list[Column]:
    """Build aggregates for the pickups before a forecast origin and the actuals in its horizon."""
    age = f"(age - {days_back})"
    history_filter = f"FILTER (WHERE {age} > 0)"
    aggregates = {
        "oldest": f"max({age}) {history_filter}",
        "newest": f"min({age}) {history_filter}",
        "pickups": f"count(*) {history_filter}",
        "actual": f"sum(IF({age} BETWEEN {1 - horizon} AND 0, volume_coletado_l, 0))",
        **{
            f"faded_{half_life}": f"sum(volume_coletado_l * pow(0.5, ({age} - 1) / {half_life})) {history_filter}"
            for half_life in HALF_LIVES
        },
    }
    return [F.expr(f"{sql} AS {origin}_{name}") for name, sql in aggregates.items()]


def _forecast_sql(origin: str, half_life: int, horizon: int) -> str:
    """Build SQL for the forecast from `origin`, which is null for producers with no history."""
    max_age = f"{origin}_oldest"
    min_age = f"{origin}_newest"
    weight_sum = (
        f"(1 - pow(0.5, {max_age} / {half_life})) / (1 - pow(0.5, 1 / {half_life}))"
    )
    mean_interval = f"({max_age} - {min_age}) / greatest({origin}_pickups - 1, 1)"
    is_inactive = f"{min_age} > greatest({_INACTIVITY_DAYS}, {_INACTIVITY_GAPS} * {mean_interval})"
    return (
        f"IF({is_inactive}, 0, {horizon} * {origin}_faded_{half_life} / ({weight_sum}))"
    )


def forecast_volumes(
    pickups: DataFrame, cutoff: date, horizon: int = 14
) -> tuple[DataFrame, dict[str, float | None]]:
    """Forecast volume for `horizon` days starting at `cutoff`, for producers with earlier pickups.

    The half-life is selected by backtesting on the last `horizon` days before the cutoff. The
    backtest and the forecast are computed in a single pass over the pickups. Returns the
    forecasts alongside the actual litres, and holdout error metrics.
    """
    producers = (
        pickups.filter(
            f"{not_null('id_cooperado', 'data_hora_coleta')} AND volume_coletado_l > 0"
        )
        .withColumn(
            "age", F.expr(f"datediff(DATE '{cutoff}', CAST(data_hora_coleta AS DATE))")
        )
        .groupBy("id_cooperado")
        .agg(
            *_history_aggregates("trial", horizon, horizon),
            *_history_aggregates("final", 0, horizon),
        )
        .filter("final_pickups > 0")
    )
    errors = {
        f"{origin}_{half_life}": F.expr(
            f"coalesce(sum(abs({_forecast_sql(origin, half_life, horizon)} - {origin}_actual)), 0)"
        )
        for origin in ("trial", "final")
        for half_life in HALF_LIVES
    }
    producers, totals = materialize_with_metrics(
        producers, actual=F.sum("final_actual"), **errors
    )

    best_half_life = min(
        HALF_LIVES, key=lambda half_life: round(totals[f"trial_{half_life}"])
    )
    error = totals[f"final_{best_half_life}"]
    actual = totals["actual"]
    forecasts = producers.selectExpr(
        "id_cooperado",
        f"round({_forecast_sql('final', best_half_life, horizon)}, 2) AS forecast_litres",
        "final_actual AS actual_litres",
    )
    metrics = {
        "half_life_days": best_half_life,
        "absolute_error_l": error,
        "actual_l": actual,
        "relative_error": error / actual if actual else None,
    }
    return forecasts, metrics
