"""Root cause analysis that separates farms that spoil lots from others on the same truck."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import TARGET_PH
from milkrun.operators.joins import skew_join
from milkrun.operators.least_squares import fit_ridge
from milkrun.operators.ordered import OrderedGroups
from milkrun.plans.truck_days import (
    DELIVERY,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
    aggregate_deliveries,
    build_delivery_calendar,
    get_rejected_deliveries,
)
from milkrun.sources.scratch import alternating_folders, materialize


def _update_probabilities(
    rejected_df: DataFrame, loads: OrderedGroups, probs: DataFrame
) -> DataFrame:
    joined_df = skew_join(rejected_df, probs, "id_cooperado")
    return (
        loads.with_totals(joined_df, all_clean=F.product(F.expr("1 - chance")))
        .groupBy("id_cooperado", "loads")
        .agg(F.expr("sum(least(chance / (1 - all_clean), 1)) / loads AS chance"))
    )


def estimate_spoilage_probabilities(
    pickups: DataFrame, lots: DataFrame, iterations: int = 10, prior: float = 0.05
) -> DataFrame:
    """Estimate each producer's probability of spoiling a load that it contributes to.

    A load (a labelled truck-day) is rejected if any of its producers spoils it: a noisy-OR model.
    Expectation maximisation initialises every producer to `prior`, attributes each rejection to
    the load's producers by their current probabilities, and updates each probability to the
    producer's mean responsibility.
    """
    calendar = materialize(build_delivery_calendar(pickups, lots).filter("judged != 0"))
    load_counts = calendar.groupBy("id_cooperado").agg(
        F.expr("sum(bit_count(judged)) AS loads"),
        F.expr("sum(bit_count(spoiled)) AS rejected_loads"),
    )
    # Approved loads contribute zero responsibility, so iterate over only the few rejected ones.
    rejected_df = get_rejected_deliveries(calendar)
    loads = OrderedGroups(rejected_df, TRUCK_DAY)
    probs = load_counts.select("id_cooperado", "loads", F.lit(prior).alias("chance"))
    with loads.cached(rejected_df) as cached_df:
        for folder in islice(alternating_folders(pickups.sparkSession), iterations):
            probs = folder.hold(_update_probabilities(cached_df, loads, probs))
    return load_counts.join(probs.drop("loads"), "id_cooperado", "left").selectExpr(
        *load_counts.columns, "coalesce(chance, 0) AS spoil_probability"
    )


def estimate_farm_acidity(pickups: DataFrame, lots: DataFrame) -> DataFrame:
    """Estimate each farm's pH from the blended pH of the lots that it contributed to.

    A lot's deviation from the target pH is modelled as the sum of its producers' effects, weighted
    by volume share. A ridge penalty shrinks farms with few lots toward the target.
    """
    ph_stats = (
        with_lot_date(lots)
        .filter("acidez_ph BETWEEN 0 AND 14")
        .groupBy(TRUCK_DAY)
        .agg(
            F.expr("count(*) AS lots"),
            F.expr(f"avg(acidez_ph - {TARGET_PH}) AS departure"),
        )
    )
    valid_df = pickups.filter("id_cooperado IS NOT NULL AND volume_coletado_l > 0")
    loads = (
        with_pickup_date(valid_df)
        .groupBy(TRUCK_DAY)
        .agg(F.expr("sum(volume_coletado_l) AS load_l"))
    )
    # Each truck-day is one equation on the mean of its lots, weighted by the lot count.
    entries = materialize(
        skew_join(
            aggregate_deliveries(valid_df), loads.join(ph_stats, TRUCK_DAY), TRUCK_DAY
        ).selectExpr(
            *DELIVERY,
            "lots",
            "sqrt(lots) * volume_enviado_lt / load_l AS value",
            "sqrt(lots) * departure AS target",
        )
    )
    return (
        entries.groupBy("id_cooperado")
        .agg(F.expr("sum(lots) AS lots"))
        .join(fit_ridge(entries, TRUCK_DAY, "id_cooperado"), "id_cooperado")
        .selectExpr(
            "id_cooperado", "lots", f"{TARGET_PH} + coefficient AS estimated_ph"
        )
    )
