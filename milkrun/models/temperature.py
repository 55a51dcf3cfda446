"""Imputation model for readings from failed temperature sensors.

Milk temperature depends on the truck's refrigeration and the farm's tank, so a prediction is the
default temperature plus additive offsets for the hour of day, the truck and the farm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import DEFAULT_TEMPERATURE_C, MAX_TEMPERATURE_C, MIN_TEMPERATURE_C
from milkrun.operators.joins import skew_join, union_by_name
from milkrun.sources.scratch import materialize

FACTORS = ("hour", "id_veiculo", "id_cooperado")

# Pseudo-count of readings used to shrink each offset toward 0.
_PRIOR_READINGS = 5


def _with_hour(pickups: DataFrame) -> DataFrame:
    return pickups.withColumn("hour", F.expr("bigint(hour(data_hora_coleta))"))


def _get_factor_offsets(model: DataFrame, factor: str) -> DataFrame:
    return model.filter(F.col("factor") == factor).selectExpr(
        f"level AS {factor}", "offset_c"
    )


def train(pickups: DataFrame) -> DataFrame:
    """Fit the offsets and return rows of `factor`, `level` and `offset_c`.

    Each factor is fitted to the residuals of the previous ones. Only in-range readings are used,
    because temperature excursions are rare breakdowns that do not represent normal operation.
    """
    residuals = materialize(
        _with_hour(pickups)
        .filter(F.col("temperatura_c").between(MIN_TEMPERATURE_C, MAX_TEMPERATURE_C))
        .groupBy(*FACTORS)
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"sum(temperatura_c - {DEFAULT_TEMPERATURE_C}) AS unexplained"),
        )
    )
    # Cast to single precision to remove floating-point noise caused by summation order.
    offset_sql = f"double(float(round(sum(unexplained), 9) / (sum(readings) + {_PRIOR_READINGS})))"
    offset_dfs = []
    for factor in FACTORS:
        offsets = materialize(
            residuals.filter(f"{factor} IS NOT NULL")
            .groupBy(F.lit(factor).alias("factor"), F.col(factor).alias("level"))
            .agg(F.expr(f"{offset_sql} AS offset_c"))
        )
        offset_dfs.append(offsets)
        residuals = (
            skew_join(residuals, _get_factor_offsets(offsets, factor), factor, "left")
            .withColumn(
                "unexplained", F.expr("unexplained - readings * coalesce(offset_c, 0)")
            )
            .drop("offset_c")
        )
    return union_by_name(offset_dfs)


def predict(pickups: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_c`. An unseen or missing truck, farm or hour has no offset."""
    df = _with_hour(pickups).withColumn("predicted_c", F.lit(DEFAULT_TEMPERATURE_C))
    for factor in FACTORS:
        df = (
            skew_join(df, _get_factor_offsets(model, factor), factor, "left")
            .withColumn("predicted_c", F.expr("predicted_c + coalesce(offset_c, 0)"))
            .drop("offset_c")
        )
    return df.drop("hour")


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the model and a constant baseline on non-null readings."""
    metrics = predictions.selectExpr(
        "count(temperatura_c) AS readings",
        "avg(abs(temperatura_c - predicted_c)) AS model_error_c",
        f"avg(abs(temperatura_c - {DEFAULT_TEMPERATURE_C})) AS constant_error_c",
    )
    return metrics.first().asDict()
