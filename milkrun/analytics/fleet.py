"""Fleet analytics: truck occupancy, freight costs and cost to serve per producer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import TANK_SIZES_L
from milkrun.functions.numeric import round_to
from milkrun.operators.joins import skew_join, union_by_name
from milkrun.operators.ordered import OrderedGroups
from milkrun.plans.marts import aggregate_truck_months_from_raw
from milkrun.plans.silver import adjust_totals_to_silver
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
    get_truck_specs,
    with_truck_specs,
)
from milkrun.sources.scratch import materialize

# Filters for pickups with the data needed to compute truck-day loads and freight costs.
HAS_LOAD_DATA = (
    "id_veiculo IS NOT NULL AND data_hora_coleta IS NOT NULL AND volume_coletado_l > 0"
)
HAS_FREIGHT_DATA = f"{HAS_LOAD_DATA} AND distancia_percorrida_km > 0"

# Floating-point tolerance for comparisons with the peer median.
_MEDIAN_TOLERANCE = 1e-9


def _silver_stops(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """Return dated pickups with `stops`, `litres` and `km` adjusted to match the silver layer."""
    stops = with_pickup_date(pickups).selectExpr(
        "id_cooperado",
        *TRUCK_DAY,
        "data_hora_coleta",
        "1L AS stops",
        "volume_coletado_l AS litres",
        "distancia_percorrida_km AS km",
    )
    return adjust_totals_to_silver(stops, producers, "stops", "litres", "km")


def daily_loads(
    pickups: DataFrame, producers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute occupancy per truck-day and the time its load first exceeded tank capacity."""
    valid_pickups = pickups.filter(HAS_LOAD_DATA)
    stops = with_truck_specs(_silver_stops(valid_pickups, producers), vehicles)
    stops = stops.filter("capacidade_carga_l > 0").drop(
        "id_cooperado", "km", "custo_fixo_km"
    )
    is_over_capacity = F.expr("aboard > capacidade_carga_l") & (
        round_to("aboard", 2) > F.col("capacidade_carga_l")
    )
    return (
        OrderedGroups(with_pickup_date(valid_pickups), TRUCK_DAY)
        .running_sum(stops, ["data_hora_coleta"], F.col("litres"), "aboard")
        .groupBy(*TRUCK_DAY, "capacidade_carga_l")
        .agg(
            F.expr("sum(stops) AS stops"),
            F.expr("sum(litres) AS litres"),
            F.expr("100 * sum(litres) / capacidade_carga_l AS occupancy_pct"),
            F.min(F.when(is_over_capacity, F.col("data_hora_coleta"))).alias(
                "overflow_at"
            ),
        )
    )


def compare_with_peers(
    pickups: DataFrame, producers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compare each truck's occupancy and cost per litre with the medians for its tank size."""
    truck_metrics = materialize(
        aggregate_truck_months_from_raw(pickups.filter(HAS_FREIGHT_DATA), producers)
        .groupBy("id_veiculo")
        .agg(
            F.expr("sum(bit_count(days)) AS days"),
            F.expr("sum(litres) AS litres"),
            F.expr("sum(km) AS km"),
        )
        .join(get_truck_specs(vehicles), "id_veiculo")
        .filter("capacidade_carga_l > 0 AND custo_fixo_km > 0")
        .selectExpr(
            "id_veiculo",
            "capacidade_carga_l",
            "100 * litres / (double(days) * capacidade_carga_l) AS occupancy_pct",
            "km * custo_fixo_km / litres AS cost_per_litre_rs",
        )
    )
    peer_groups = OrderedGroups(truck_metrics, ["capacidade_carga_l"])
    median_occupancy, median_cost = (
        peer_groups.quantiles(truck_metrics, metric, {f"peer_{metric}": 0.5})
        for metric in ("occupancy_pct", "cost_per_litre_rs")
    )
    medians = median_occupancy.join(median_cost, "capacidade_carga_l")
    return skew_join(truck_metrics, medians, "capacidade_carga_l").selectExpr(
        "*",
        f"peer_occupancy_pct - occupancy_pct > {_MEDIAN_TOLERANCE} AS underused",
        f"cost_per_litre_rs - peer_cost_per_litre_rs > {_MEDIAN_TOLERANCE} AS expensive",
    )


def right_size_tanks(
    pickups: DataFrame, producers: DataFrame, vehicles: DataFrame, percentile: int = 95
) -> DataFrame:
    """Recommend the smallest standard tank that fits each truck's daily load at `percentile`.

    Loads are summed per day before `collect_list`, so array size is bounded by the number of days.
    """
    load_col = f"p{percentile}_load_l"
    size_cases = " ".join(
        f"WHEN {load_col} <= {size} THEN {size}L" for size in sorted(TANK_SIZES_L)
    )
    recommendation_expr = """CASE
        WHEN fitting_tank_l IS NULL THEN 'split'
        WHEN fitting_tank_l < capacidade_carga_l THEN 'smaller'
        WHEN fitting_tank_l = capacidade_carga_l THEN 'keep'
        ELSE 'larger'
    END"""
    return (
        _silver_stops(pickups.filter(HAS_LOAD_DATA), producers)
        .groupBy(TRUCK_DAY)
        .agg(round_to("sum(litres)", 2).alias("load_l"))
        .groupBy("id_veiculo")
        .agg(
            F.expr("count(*) AS active_days"),
            F.expr("sort_array(collect_list(load_l)) AS loads"),
        )
        .join(get_truck_specs(vehicles).filter("capacidade_carga_l > 0"), "id_veiculo")
        .selectExpr(
            "id_veiculo",
            "capacidade_carga_l",
            "active_days",
            f"element_at(loads, int((active_days * {percentile} + 99) DIV 100)) AS {load_col}",
        )
        .withColumn("fitting_tank_l", F.expr(f"CASE {size_cases} END"))
        .withColumn("advice", F.expr(recommendation_expr))
    )


def allocate_freight(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Allocate each truck-day's freight cost pro rata by volume and sum it per producer.

    Rejected lots are unioned in as marker rows with no volume, so one pass computes each
    truck-day's distance, volume and rejection status. Distance is allocated first, then priced.
    """
    valid_pickups = pickups.filter(HAS_FREIGHT_DATA)
    rejections = (
        with_lot_date(lots)
        .filter(IS_REJECTED)
        .selectExpr(*TRUCK_DAY, "true AS rejection")
    )
    stops_with_totals = OrderedGroups(
        with_pickup_date(valid_pickups), TRUCK_DAY
    ).with_totals(
        union_by_name([_silver_stops(valid_pickups, producers), rejections.distinct()]),
        route_km=F.sum("km"),
        route_litres=F.sum("litres"),
        rejected=F.max("rejection"),
    )
    allocations = (
        stops_with_totals.filter("id_cooperado IS NOT NULL")
        .withColumn("own_km", F.expr("route_km * litres / route_litres"))
        .groupBy("id_cooperado", "id_veiculo")
        .agg(
            F.expr("sum(litres) AS litres"),
            F.expr("sum(own_km) AS km"),
            F.expr("sum(IF(rejected, own_km, 0)) AS lost_km"),
        )
    )
    return (
        with_truck_specs(allocations, vehicles)
        .filter("custo_fixo_km > 0")
        .groupBy("id_cooperado")
        .agg(
            F.expr("sum(litres) AS litres"),
            F.expr("sum(km * custo_fixo_km) AS freight_rs"),
            F.expr("sum(lost_km * custo_fixo_km) AS lost_freight_rs"),
        )
        .withColumn("cost_per_litre_rs", F.expr("freight_rs / litres"))
    )
