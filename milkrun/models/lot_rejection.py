"""Predict from a truck's pickups whether the factory will reject its lot."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import MAX_TEMPERATURE_C, REJECTED
from milkrun.operators.joins import not_null, skew_join
from milkrun.plans.truck_days import (
    DELIVERY,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
    with_truck_specs,
)
from milkrun.sources.scratch import materialize, materialize_with_metrics
from milkrun.sources.warehouse import summary_table

# Readings outside this range are sensor errors.
_IS_PLAUSIBLE_TEMPERATURE = "temperatura_c BETWEEN -10 AND 25"

# Pseudo-count of loads used to smooth each producer's rejection rate toward the global rate.
_PRIOR_LOADS = 20

# SQL expression for each truck-day feature. Null features are filled with 0.
FEATURES = {
    "too_warm": f"peak_c > {MAX_TEMPERATURE_C}",
    "degrees_too_warm": f"least(greatest(peak_c - {MAX_TEMPERATURE_C}, 0), 6)",
    "warm_share": "warm / stops",
    "unread_share": "1 - readings / stops",
    "log_stops": "ln(stops)",
    "fill": "IF(filled > 2, 2, filled)",
    "under_5_pct_full": "filled < 0.05",
    "under_10_pct_full": "filled < 0.1",
    "under_20_pct_full": "filled < 0.2",
    "mean_producer_record": "mean_record",
    "worst_producer_record": "worst_record",
}


def _label_deliveries(pickups: DataFrame, lots: DataFrame, cutoff: date) -> DataFrame:
    """Return deliveries with the `rejected` label and `known`, the label if before the cutoff."""
    labels = (
        with_lot_date(lots)
        .groupBy(TRUCK_DAY)
        .agg(F.expr(f"bool_or(status_lote <=> '{REJECTED}') AS rejected"))
    )
    deliveries = (
        with_pickup_date(pickups)
        .filter(not_null(*TRUCK_DAY))
        .withColumn(
            "reading", F.expr(f"IF({_IS_PLAUSIBLE_TEMPERATURE}, temperatura_c, NULL)")
        )
        .groupBy(DELIVERY)
        .agg(
            F.expr("count(*) AS stops"),
            F.expr(
                "sum(volume_coletado_l) FILTER (WHERE volume_coletado_l > 0) AS litres"
            ),
            F.expr("count(reading) AS readings"),
            F.expr(f"count_if(reading > {MAX_TEMPERATURE_C}) AS warm"),
            F.expr("max(reading) AS peak_c"),
        )
    )
    known_sql = f"IF(data_operacao < DATE '{cutoff}', int(rejected), NULL)"
    return skew_join(deliveries, labels, TRUCK_DAY, "left").withColumn(
        "known", F.expr(known_sql)
    )


def build_truck_day_features(
    pickups: DataFrame, lots: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per truck-day with `stops`, the `rejected` label and the `FEATURES`.

    To prevent target leakage, producer rejection rates use only labels before `cutoff` and
    exclude the truck-day's own label (leave-one-out encoding).
    """
    deliveries, metrics = materialize_with_metrics(
        _label_deliveries(pickups, lots, cutoff), rate=F.expr("coalesce(avg(known), 0)")
    )
    producer_stats = deliveries.groupBy("id_cooperado").agg(
        F.expr("count(known) AS judged"), F.expr("sum(known) AS spoiled")
    )
    smoothed_rate_sql = f"""
        (coalesce(spoiled - coalesce(known, 0), 0) + {_PRIOR_LOADS * metrics["rate"]!r}D)
        / (coalesce(judged - int(known IS NOT NULL), 0) + {_PRIOR_LOADS})"""
    loads = (
        skew_join(deliveries, producer_stats, "id_cooperado", "left")
        .withColumn("record", F.expr(smoothed_rate_sql))
        .groupBy(*TRUCK_DAY, "rejected")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("stops", "litres", "readings", "warm")
            ),
            F.expr("max(peak_c) AS peak_c"),
            F.expr(
                "coalesce(sum(record * litres) / sum(litres), avg(record)) AS mean_record"
            ),
            F.expr("max(record) AS worst_record"),
        )
    )
    # Cast to single precision to remove floating-point noise caused by summation order.
    return materialize(
        with_truck_specs(loads, vehicles)
        .withColumn(
            "filled", F.expr("try_divide(litres, greatest(capacidade_carga_l, 0))")
        )
        .selectExpr(
            *TRUCK_DAY,
            "stops",
            "rejected",
            *(
                f"coalesce(double(float({sql})), 0) AS {name}"
                for name, sql in FEATURES.items()
            ),
        )
    )


def train(features: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on truck-days before `cutoff` and return `term`, `weight` rows."""
    spark = features.sparkSession
    train_df = features.filter(
        f"data_operacao < DATE '{cutoff}' AND rejected IS NOT NULL"
    ).select(F.expr("double(rejected) AS label"), F.array(*FEATURES).alias("features"))
    # Add one all-zero row per class so the fit is defined on single-class or empty training data.
    dummy_df = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", f"array_repeat(0D, {len(FEATURES)}) AS features"
    )
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(
        train_df.union(dummy_df).withColumn("features", array_to_vector("features"))
    )
    terms = zip(
        ["intercept", *FEATURES], [model.intercept, *model.coefficients], strict=True
    )
    weights = [(term, round(float(weight), 5)) for term, weight in terms]
    return summary_table(spark, weights, "term string, weight double")


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each truck-day's `rejection_probability` using a model from `train`."""
    weights = dict(model.take(len(FEATURES) + 1))
    terms = " + ".join(f"{weights[name]!r}D * {name}" for name in FEATURES)
    return features.selectExpr(
        *TRUCK_DAY,
        "stops",
        "rejected",
        f"1 / (1 + exp(-({weights['intercept']!r}D + {terms}))) AS rejection_probability",
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute counts, Brier score and ROC AUC over the labelled truck-days."""
    labelled_df = predictions.filter("rejected IS NOT NULL").selectExpr(
        "double(rejected) AS label", "rejection_probability AS probability"
    )
    metrics = labelled_df.selectExpr(
        "count(*) AS truck_days",
        "count_if(label = 1) AS rejected",
        "avg(pow(label - probability, 2)) AS brier_score",
    ).first()
    auc = None
    if 0 < metrics.rejected < metrics.truck_days:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
    return {**metrics.asDict(), "area_under_roc": auc}
