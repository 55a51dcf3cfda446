"""Entry points that run each model on the extract in `data_dir`.

Models and their holdout metrics are written to `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.models import (
    anomalies,
    forecast,
    lot_rejection,
    root_causes,
    segments,
    temperature,
)
from milkrun.sources.extract import Extract
from milkrun.sources.scratch import materialize
from milkrun.sources.warehouse import Warehouse

# The standard extract's last month and last two weeks, which are held out from training.
LAST_MONTH = date(2025, 3, 1)
LAST_FORTNIGHT = date(2025, 3, 18)


def rejection_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each producer's probability of spoiling a load."""
    data = Extract(spark, data_dir)
    return root_causes.estimate_spoilage_probabilities(data.pickups, data.lots)


def producer_acidity_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each farm's milk pH from the blended lots."""
    data = Extract(spark, data_dir)
    return root_causes.estimate_farm_acidity(data.pickups, data.lots)


def lot_rejection_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = LAST_MONTH,
) -> DataFrame:
    """Train on lots before `cutoff` and predict rejection risk for the holdout truck-days."""
    data = Extract(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    features = lot_rejection.build_truck_day_features(
        data.pickups, data.lots, data.vehicles, cutoff
    )
    model = warehouse.replace(
        "lot_rejection_model", lot_rejection.train(features, cutoff)
    )
    predictions = lot_rejection.score(
        features.filter(F.col("data_operacao") >= cutoff), model
    )
    warehouse.report(
        "lot_rejection_quality", **lot_rejection.evaluate_predictions(predictions)
    )
    return predictions


def temperature_fill_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = LAST_MONTH,
) -> DataFrame:
    """Train on readings before `cutoff` and predict temperatures for the holdout pickups."""
    pickups = Extract(spark, data_dir).pickups
    warehouse = Warehouse(spark, out_dir)
    is_train = F.col("data_hora_coleta") < timestamp_ntz_literal(cutoff)
    model = warehouse.replace(
        "temperature_model", temperature.train(pickups.filter(is_train))
    )
    predictions = temperature.predict(pickups.filter(~is_train), model).select(
        "id_coleta", "id_veiculo", "data_hora_coleta", "temperatura_c", "predicted_c"
    )
    saved_predictions = warehouse.replace("temperature_predictions", predictions)
    warehouse.report("temperature_quality", **temperature.evaluate(saved_predictions))
    return saved_predictions


def producer_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = LAST_FORTNIGHT,
) -> DataFrame:
    """Forecast each producer's volume in litres for the two weeks from `cutoff`."""
    forecasts, metrics = forecast.forecast_volumes(
        Extract(spark, data_dir).pickups, cutoff
    )
    Warehouse(spark, out_dir).report("forecast_quality", **metrics)
    return forecasts


def producer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster producers into five segments for contract reviews and save the centroids."""
    data = Extract(spark, data_dir)
    features = materialize(
        segments.build_producer_features(data.pickups, data.lots, data.producers)
    )
    centroids = Warehouse(spark, out_dir).replace(
        "segment_centres", segments.fit_centroids(features)
    )
    return segments.assign_segments(features, centroids)


def pickup_anomaly_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a baseline for each producer and score every pickup by its deviation from it."""
    pickups = Extract(spark, data_dir).pickups
    baselines = Warehouse(spark, out_dir).replace(
        "producer_habits", anomalies.fit_producer_baselines(pickups)
    )
    return anomalies.score(pickups, baselines)
