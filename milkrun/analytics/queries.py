"""Report queries that run on the extract in `data_dir`.

Tables are written to `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milkrun.analytics import (
    cold_chain,
    costs,
    fleet,
    networks,
    risk,
    routes,
    traceability,
    volumes,
)
from milkrun.domain import EXTRACT_STARTS_AT, EXTRACT_TAKEN_AT
from milkrun.sources.extract import Extract
from milkrun.sources.loads import LoadStore
from milkrun.sources.warehouse import Warehouse


def daily_volume_lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily deliveries per producer and truck, with the status of the matching lot."""
    extract = Extract(spark, data_dir)
    return traceability.deliveries_with_verdict(
        extract.pickups, extract.lots, extract.producers
    )


def trace_rejected_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rejected lot back to its producers, with their shares of the volume."""
    extract = Extract(spark, data_dir)
    return traceability.trace_rejections(
        extract.pickups, extract.lots, extract.producers
    )


def rejection_loss_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lost lots, litres and freight cost by rejection reason."""
    extract = Extract(spark, data_dir)
    return traceability.loss_by_reason(
        extract.pickups, extract.lots, extract.producers, extract.vehicles
    )


def monthly_loss_statement(
    spark: SparkSession, data_dir: str, milk_price: float = 2.5
) -> DataFrame:
    """Compute monthly losses from discarded milk, its freight, and freight on unused capacity."""
    extract = Extract(spark, data_dir)
    tables = (extract.pickups, extract.lots, extract.producers, extract.vehicles)
    return traceability.loss_by_month(*tables, milk_price)


def producer_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each producer's pickup days with a rejected lot."""
    extract = Extract(spark, data_dir)
    return risk.rejection_rates(extract.pickups, extract.lots, extract.producers)


def monthly_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report litres collected and at risk per month, state and municipality, with subtotals."""
    extract = Extract(spark, data_dir)
    return risk.regional_rollup(extract.pickups, extract.lots, extract.producers)


def top_risk_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three producers by rejected volume per municipality, for field visits."""
    extract = Extract(spark, data_dir)
    return risk.most_at_risk(extract.pickups, extract.lots, extract.producers)


def rolling_producer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's share of volume at risk over a rolling 30-day window."""
    extract = Extract(spark, data_dir)
    return risk.trailing_risk(extract.pickups, extract.lots, extract.producers)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pickups whose volume is an outlier for their producer."""
    return volumes.find_volume_outliers(Extract(spark, data_dir).pickups)


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate volume percentiles per producer in a single pass."""
    return volumes.summarise_volume_distribution(Extract(spark, data_dir).pickups)


def producer_idle_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's unused daily capacity."""
    extract = Extract(spark, data_dir)
    return volumes.idle_capacity(extract.pickups, extract.producers)


def approx_active_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate active producers and trucks per period."""
    activity = volumes.daily_activity(Extract(spark, data_dir).pickups)
    return volumes.estimate_active_counts(
        Warehouse(spark, out_dir).replace("daily_activity", activity)
    )


def temperature_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an alert for each pickup outside the safe temperature range."""
    alerts = cold_chain.find_temperature_excursions(Extract(spark, data_dir).pickups)
    return Warehouse(spark, out_dir).replace("temperature_alerts", alerts)


def moving_average_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures with a per-truck moving average."""
    return cold_chain.fill_with_moving_average(Extract(spark, data_dir).pickups)


def cold_chain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refrigeration and sensor failures from consecutive faulty readings per truck."""
    return cold_chain.find_fault_episodes(Extract(spark, data_dir).pickups)


def truck_workshop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trucks with a statistically significant excess of refrigeration or sensor faults."""
    return cold_chain.flag_trucks_for_maintenance(Extract(spark, data_dir).pickups)


def collection_gaps(
    spark: SparkSession,
    data_dir: str,
    since: datetime = EXTRACT_STARTS_AT,
    as_of: datetime = EXTRACT_TAKEN_AT,
) -> DataFrame:
    """List gaps of more than three days between a producer's pickups."""
    return cold_chain.find_pickup_gaps(Extract(spark, data_dir).pickups, since, as_of)


def rejection_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lot rejection rates by peak route temperature."""
    extract = Extract(spark, data_dir)
    return cold_chain.rejections_by_peak_temperature(extract.pickups, extract.lots)


def weekly_acidity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly lot pH statistics per truck."""
    return cold_chain.weekly_acidity(Extract(spark, data_dir).lots)


def truck_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each truck's daily occupancy and when its load first exceeded tank capacity."""
    extract = Extract(spark, data_dir)
    return fleet.daily_loads(extract.pickups, extract.producers, extract.vehicles)


def fleet_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trucks with lower occupancy or higher cost than the median for their tank size."""
    extract = Extract(spark, data_dir)
    return fleet.compare_with_peers(
        extract.pickups, extract.producers, extract.vehicles
    )


def tank_right_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the smallest standard tank that fits each truck's 95th-percentile daily load."""
    extract = Extract(spark, data_dir)
    return fleet.right_size_tanks(extract.pickups, extract.producers, extract.vehicles)


def producer_freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freight cost allocated to each producer and the portion lost to rejections."""
    extract = Extract(spark, data_dir)
    return fleet.allocate_freight(
        extract.pickups, extract.lots, extract.producers, extract.vehicles
    )


def route_consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each day's pickups onto fewer, cheaper trucks without exceeding capacity."""
    extract = Extract(spark, data_dir)
    return routes.consolidate_routes(
        extract.pickups, extract.producers, extract.vehicles
    )


def route_consolidation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the truck-days and freight that route consolidation would save per municipality."""
    return routes.compute_savings(route_consolidation_plan(spark, data_dir))


def vehicle_cost_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record changes to each truck's cost per km in an append-only audit table."""
    return costs.update_cost_audit(
        LoadStore(spark, out_dir), Extract(spark, data_dir).vehicle_snapshots
    )


def vehicle_cost_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each truck's cost per km."""
    history = costs.build_cost_history(Extract(spark, data_dir).vehicle_snapshots)
    return Warehouse(spark, out_dir).replace("vehicle_cost_history", history)


def freight_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly freight at the cost effective on each day and at the current cost."""
    extract = Extract(spark, data_dir)
    return costs.restate_freight(
        extract.pickups, extract.vehicle_snapshots, extract.vehicles
    )


def collection_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group producers and their regular trucks into independent networks (connected components)."""
    return networks.assign_producer_networks(Extract(spark, data_dir).pickups)


def contamination_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-truck hops from each producer to a contaminated lot in the same week."""
    extract = Extract(spark, data_dir)
    return networks.compute_rejection_exposure(extract.pickups, extract.lots)


def rejected_lot_producer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producer pairs that repeatedly share rejected lots, and count unshared rejections."""
    extract = Extract(spark, data_dir)
    return networks.co_rejected_pairs(extract.pickups, extract.lots)
