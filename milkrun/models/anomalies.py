"""Detect anomalous pickups by their deviation from a per-producer baseline.

Baselines use medians and interquartile ranges, so they are robust to the outliers being detected.
Volumes and distances are compared on a logarithmic scale. Time of day uses a cyclical (sine and
cosine) encoding, so that 23:50 and 00:10 are close together.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.functions.sketches import quantile_estimate
from milkrun.operators.joins import skew_join

_CLOCK_ANGLE = "radians(15 * hour(data_hora_coleta) + minute(data_hora_coleta) / 4)"

# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349

# Baselines from few pickups are uncertain, so the variance is scaled by 1 + penalty / count.
_SMALL_SAMPLE_PENALTY = 8


class AnomalyFeature(NamedTuple):
    """SQL expressions for a pickup feature's coordinates, and a lower bound on its spread."""

    coordinates: tuple[str, ...]
    min_spread: float


ANOMALY_FEATURES = {
    "volume": AnomalyFeature(("asinh(volume_coletado_l)",), 0.08),
    "hour": AnomalyFeature((f"sin({_CLOCK_ANGLE})", f"cos({_CLOCK_ANGLE})"), 0.25),
    "distance": AnomalyFeature(("asinh(distancia_percorrida_km)",), 0.1),
    "temperature": AnomalyFeature(("temperatura_c",), 0.3),
}


def fit_producer_baselines(pickups: DataFrame) -> DataFrame:
    """Compute each producer's pickup count and the quartiles of every feature coordinate."""
    quartiles = [
        F.expr(
            f"{quantile_estimate(coordinate, 'array(0.25, 0.5, 0.75)')} AS {name}_{axis}"
        )
        for name, feature in ANOMALY_FEATURES.items()
        for axis, coordinate in enumerate(feature.coordinates)
    ]
    return (
        pickups.filter("id_cooperado IS NOT NULL")
        .groupBy("id_cooperado")
        .agg(F.expr("count(*) AS history"), *quartiles)
    )


def _robust_distance_sql(name: str, feature: AnomalyFeature) -> str:
    """Build SQL for a feature's distance from its baseline, in robust standard deviations."""
    squared_diffs, variances = [], []
    for axis, coordinate in enumerate(feature.coordinates):
        quartiles = f"{name}_{axis}"
        squared_diffs.append(f"pow({coordinate} - {quartiles}[1], 2)")
        variances.append(
            f"pow(({quartiles}[2] - {quartiles}[0]) / {_IQR_IN_SIGMAS}, 2)"
        )
    variance = f"greatest({' + '.join(variances)}, {feature.min_spread**2}D)"
    return f"sqrt(({' + '.join(squared_diffs)}) / ({variance} * (1 + {_SMALL_SAMPLE_PENALTY} / history)))"


def score(
    pickups: DataFrame, baselines: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Add per-feature robust z-scores, a combined `anomaly_score`, `main_cause` and `is_anomaly`.

    Nulls do not contribute to the score. Pickups with no known producer lack a baseline and score 0.
    """
    z_scores = [
        f"{_robust_distance_sql(name, feature)} AS {name}_z"
        for name, feature in ANOMALY_FEATURES.items()
    ]
    combined_score = f"sqrt({' + '.join(f'coalesce(pow({name}_z, 2), 0)' for name in ANOMALY_FEATURES)})"
    max_z_score = (
        f"nullif(greatest({', '.join(f'{name}_z' for name in ANOMALY_FEATURES)}), 0)"
    )
    when_clauses = " ".join(f"WHEN {name}_z THEN '{name}'" for name in ANOMALY_FEATURES)
    return (
        skew_join(pickups, baselines, "id_cooperado", "left")
        .selectExpr(*pickups.columns, *z_scores)
        .selectExpr(
            "*",
            f"{combined_score} AS anomaly_score",
            f"CASE {max_z_score} {when_clauses} END AS main_cause",
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )
