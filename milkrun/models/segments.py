"""Grouping producers by size, distance, milk temperature and exposure to rejections."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import not_null
from milkrun.plans.truck_days import with_pickup_date, with_rejection_flag
from milkrun.sources.warehouse import summary_table

FEATURES = ("mean_litres", "mean_km", "mean_temperature_c", "rejected_share")

_MIN_TASKS = 4
_PRODUCERS_PER_TASK = 500_000

# A measure that varies by less than this is constant and plays no part in distances.
_MIN_STDDEV = 1e-9


def build_producer_features(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """The `MEASURES` of each registered producer for which all of them are known."""
    return (
        with_rejection_flag(with_pickup_date(pickups), lots)
        .groupBy("id_cooperado")
        .agg(
            F.expr("avg(volume_coletado_l) AS mean_litres"),
            F.expr("avg(distancia_percorrida_km) AS mean_km"),
            F.expr("avg(temperatura_c) AS mean_temperature_c"),
            F.expr("avg(int(rejected)) AS rejected_share"),
        )
        .filter(not_null(*FEATURES))
        .join(producers.select("id_cooperado").distinct(), "id_cooperado")
    )


def _round_significant(number: float) -> float:
    """Drop the digits that the order of summation can change, so that reruns agree."""
    return float(f"{number:.9g}")


def _fit_k_means(
    points: DataFrame, count: int, segments: int, seed: int
) -> list[tuple[float, ...]]:
    # The starting centres are drawn partition by partition, so the layout must follow from the
    # data alone and not from the cluster.
    laid_out = (
        points.repartition(_MIN_TASKS + count // _PRODUCERS_PER_TASK, "id_cooperado")
        .sortWithinPartitions("id_cooperado")
        .select(array_to_vector("point").alias("features"))
    )
    model = KMeans(k=segments, seed=seed, initSteps=4, maxIter=100, tol=0.01).fit(
        laid_out
    )
    return sorted(map(tuple, model.clusterCenters()))


def fit_centroids(measures: DataFrame, segments: int = 5, seed: int = 42) -> DataFrame:
    """Run k-means on the standardised measures.

    Returns a row per `segment` and `measure`, with the `centre` in the measure's own unit and the
    `weight` that standardises it. Segments are numbered from the smallest farms to the largest.
    """
    moments = measures.selectExpr(
        "count(*) AS producers",
        *(
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS sd) AS {name}"
            for name in FEATURES
        ),
    ).first()
    means = {name: _round_significant(moments[name].mean or 0) for name in FEATURES}
    spreads = {name: _round_significant(moments[name].sd or 0) for name in FEATURES}
    weights = {
        name: 1 / sd if sd > _MIN_STDDEV else 0.0 for name, sd in spreads.items()
    }

    centres = [(0.0,) * len(FEATURES)]
    if any(weights.values()):
        scaled = ", ".join(
            f"float(({m} - {means[m]!r}D) * {weights[m]!r}D)" for m in FEATURES
        )
        points = measures.selectExpr("id_cooperado", f"array({scaled}) AS point")
        centres = _fit_k_means(points, moments.producers, segments, seed)
    rows = [
        (
            segment,
            name,
            _round_significant(means[name] + value * spreads[name]),
            weights[name],
        )
        for segment, centre in enumerate(centres)
        for name, value in zip(FEATURES, centre, strict=True)
    ]
    columns = "segment int, measure string, centre double, weight double"
    return summary_table(measures.sparkSession, rows, columns)


def assign_segments(measures: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the `segment` whose centre, from `find_centres`, is nearest."""
    gaps: dict[int, list[str]] = {}
    for segment, measure, centre, weight in sorted(centres.collect()):
        gaps.setdefault(segment, []).append(
            f"pow(({measure} - {centre!r}D) * {weight!r}D, 2)"
        )
    options = [
        f"struct({' + '.join(terms)} AS gap, {n} AS segment)"
        for n, terms in gaps.items()
    ]
    nearest = (
        f"array_min(array({', '.join(options)})).segment" if options else "int(NULL)"
    )
    return measures.withColumn("segment", F.expr(nearest))
