"""Cost-per-km history for each truck, derived from dated snapshots of the vehicle table.

Window inputs are aggregated to daily grain, so partition size is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.operators.joins import not_null, skew_join, union_by_name
from milkrun.plans.truck_days import TRUCK_DAY, with_pickup_date, get_truck_specs
from milkrun.sources.loads import LoadStore

AUDIT_TABLE = "vehicle_cost_audit"


def _costs_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return one `cost` per truck and snapshot, taking the maximum if there are duplicates."""
    return (
        snapshots.filter("id_veiculo IS NOT NULL")
        .groupBy("id_veiculo", "data_snapshot")
        .agg(F.expr("max(custo_fixo_km) AS cost"))
    )


def _cost_events(snapshots: DataFrame) -> DataFrame:
    """Derive change events per truck: `listed` (first snapshot), `added`, `changed`, `removed`."""
    # An unpartitioned window is safe here because there is only one row per snapshot.
    date_window = Window.orderBy("data_snapshot")
    snapshot_dates = (
        snapshots.select("data_snapshot")
        .distinct()
        .withColumn("copy_before", F.lag("data_snapshot").over(date_window))
        .withColumn("copy_after", F.lead("data_snapshot").over(date_window))
    )
    truck_window = Window.partitionBy("id_veiculo").orderBy("data_snapshot")
    costs = skew_join(
        _costs_per_snapshot(snapshots), snapshot_dates, "data_snapshot"
    ).withColumns(
        {
            "seen_before": F.lag("data_snapshot").over(truck_window),
            "seen_after": F.lead("data_snapshot").over(truck_window),
            "cost_before": F.lag("cost").over(truck_window),
        }
    )
    change_type_expr = """CASE
        WHEN copy_before IS NULL THEN 'listed'
        WHEN seen_before IS DISTINCT FROM copy_before THEN 'added'
        WHEN cost_before IS DISTINCT FROM cost THEN 'changed'
    END"""
    events_expr = f"""stack(
        2,
        data_snapshot, {change_type_expr}, IF(seen_before = copy_before, cost_before, NULL), cost,
        copy_after, IF(seen_after IS DISTINCT FROM copy_after, 'removed', NULL), cost, double(NULL)
    ) AS (data_snapshot, change_type, old_cost, new_cost)"""
    return costs.selectExpr("id_veiculo", events_expr).filter("change_type IS NOT NULL")


def detect_cost_changes(snapshots: DataFrame) -> DataFrame:
    """Return trucks that were added, removed or repriced between consecutive snapshots."""
    return (
        _cost_events(snapshots)
        .filter("change_type != 'listed'")
        .select("data_snapshot", "id_veiculo", "change_type", "old_cost", "new_cost")
    )


def update_cost_audit(store: LoadStore, snapshots: DataFrame) -> DataFrame:
    """Append new changes and return the full audit table. Rows persist if snapshots are purged."""
    with store.load() as load:
        load.append_unseen(
            AUDIT_TABLE, detect_cost_changes(snapshots), ["data_snapshot", "id_veiculo"]
        )
    return store.read(AUDIT_TABLE)


def build_cost_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each truck's cost. `valid_to` is exclusive."""
    next_event_date = F.lead("data_snapshot").over(
        Window.partitionBy("id_veiculo").orderBy("data_snapshot")
    )
    return (
        _cost_events(snapshots)
        .withColumn("valid_to", next_event_date)
        .filter("change_type != 'removed'")
        .selectExpr(
            "id_veiculo",
            "data_snapshot AS valid_from",
            "valid_to",
            "new_cost AS custo_fixo_km",
            "valid_to IS NULL AS is_current",
        )
    )


def restate_freight(
    pickups: DataFrame, snapshots: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute monthly freight per truck at the cost as of each pickup date and at current cost.

    Performs an as-of join by unioning daily totals with cost snapshots and forward-filling the
    cost per truck. Pickups before a truck's first known cost remain unpriced.
    """
    daily_totals = (
        with_pickup_date(pickups)
        .filter(not_null("id_veiculo", "data_hora_coleta", "distancia_percorrida_km"))
        .groupBy(TRUCK_DAY)
        .agg(F.expr("count(*) AS stops"), F.expr("sum(distancia_percorrida_km) AS km"))
    )
    costs = _costs_per_snapshot(snapshots).withColumnRenamed(
        "data_snapshot", "data_operacao"
    )
    # Cost rows have null `stops` and sort first, so they apply to pickups on the same day.
    forward_fill_window = (
        Window.partitionBy("id_veiculo")
        .orderBy("data_operacao", F.asc_nulls_first("stops"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([daily_totals, costs])
        .withColumn("cost", F.last("cost", ignorenulls=True).over(forward_fill_window))
        .filter("stops IS NOT NULL")
        .groupBy("id_veiculo", F.expr("trunc(data_operacao, 'month') AS month_start"))
        .agg(
            F.expr("sum(stops) AS pickups"),
            F.expr("sum(IF(cost IS NULL, stops, 0)) AS unpriced_pickups"),
            F.expr("sum(km) AS km"),
            F.expr("sum(km * cost) AS historic_freight_rs"),
        )
        .join(get_truck_specs(vehicles), "id_veiculo", "left")
        .withColumn("current_freight_rs", F.expr("km * custo_fixo_km"))
        .drop("capacidade_carga_l", "custo_fixo_km")
    )
