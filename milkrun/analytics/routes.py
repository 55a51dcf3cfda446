"""A day-by-day plan that carries the same milk on fewer, fuller and cheaper trucks.

The recorded kilometres follow no map, so two things stand in for geography. Trucks swap farms only
with trucks that collected most of that day's milk in the same municipality, and a farm takes the
kilometres driven for it along to its new truck. Freight therefore falls by leaving the trucks
that are dearest per km at the depot and giving their stops to cheaper ones.

The plan moves *loads*: what stays aboard a truck, or one delivery that does not. It is made of
running sums in whole millilitres, so neither the size of an area nor the way that it is split
among tasks changes a decision.

A larger area takes more rounds. So the task that receives an area's loads plays all its rounds at
once, and only an area too large for a task takes a query per round.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.analytics import stowing
from milkrun.analytics.fleet import HAS_FREIGHT_DATA
from milkrun.operators.joins import skew_join
from milkrun.operators.ordered import OrderedGroups
from milkrun.plans.truck_days import (
    DELIVERY,
    TRUCK_DAY,
    with_pickup_date,
    with_truck_specs,
)
from milkrun.sources.scratch import alternating_folders, materialize

_AREA = ["data_operacao", "municipio"]

# The shares of an area's trucks that count as cheap, one after the other.
_LOW_COST_FRACTIONS = (0.5, 0.75)

# The loads of an area that one task plans alone: about 100 MB of arrays.
_LOADS_PER_TASK = 1_000_000

# Litres beyond this fit no tank, so counting them as this many keeps the sums from overflowing.
_VOLUME_UPPER_BOUND_L = 10**9


def _deterministic_sum(column: str) -> Column:
    """A sum to six places, so that the order of summation cannot change the plan."""
    return F.expr(f"rint(sum({column}) * 1e6) / 1e6")


def _build_deliveries(
    pickups: DataFrame, producers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Deliveries with their truck's area and specifications, and the `load` that each is part of.

    A truck keeps its deliveries, largest first, for as long as they fit its tank.
    """
    farms = producers.groupBy("id_cooperado").agg(F.expr("min(municipio) AS home"))
    collected = (
        with_pickup_date(pickups.filter(HAS_FREIGHT_DATA))
        .groupBy(DELIVERY)
        .agg(
            _deterministic_sum("volume_coletado_l").alias("litres"),
            _deterministic_sum("distancia_percorrida_km").alias("km"),
        )
    )
    delivered = materialize(skew_join(collected, farms, "id_cooperado"))
    routes = (
        delivered.groupBy(*TRUCK_DAY, "home")
        .agg(_deterministic_sum("litres").alias("litres"))
        .groupBy(TRUCK_DAY)
        .agg(F.expr("max(struct(litres, home)).home AS municipio"))
    )
    usable = "capacidade_carga_l > 0 AND custo_fixo_km > 0"
    routes = with_truck_specs(routes, vehicles).filter(usable)
    sized = skew_join(delivered.drop("home"), routes, TRUCK_DAY).selectExpr(
        "*",
        f"greatest(ceil(rint(least(litres, {_VOLUME_UPPER_BOUND_L}) * 1e6) / 1000), 1) AS ml",
        f"least(capacidade_carga_l, {_VOLUME_UPPER_BOUND_L - 1}) * 1000 AS tank_ml",
    )
    filled = OrderedGroups(delivered, TRUCK_DAY).running_sum(
        sized,
        [F.desc("ml"), "id_cooperado"],
        F.expr("IF(ml <= tank_ml, ml, 0)"),
        "filled",
    )
    left_behind = (
        "IF(greatest(ml, filled) > tank_ml, id_cooperado, NULL) AS left_behind"
    )
    return filled.withColumn("load", F.expr(f"struct(id_veiculo, {left_behind})"))


def _build_initial_loads(deliveries: DataFrame) -> DataFrame:
    """Each load's `ml`, and the truck that collected it. One `left_behind` is not aboard."""
    truck = ("id_veiculo", "custo_fixo_km", "tank_ml", "capacidade_carga_l")
    return deliveries.groupBy(
        *_AREA, *truck, F.col("load.left_behind").alias("left_behind")
    ).agg(F.expr("sum(ml) AS ml"))


def _reassign_loads(areas: OrderedGroups, loads: DataFrame) -> DataFrame:
    """Put loads marked `gives` on trucks marked `takes`, as many as one pass can place.

    In each area, the free room of the trucks is laid along a line, roomiest first, and so are the
    loads that fit any of them, heaviest first. A load joins the truck whose stretch of the line
    holds all of it, so the first one always does.
    """
    room = F.expr("IF(takes, truck.tank_ml - ml, 0)")
    weight = F.expr("IF(gives, ml, 0)")
    ranked = [room.desc(), weight.desc(), "name"]
    loads = areas.with_totals(loads, most_room=F.max(room))
    loads = loads.withColumn("gives", F.expr("gives AND ml <= most_room"))
    loads = areas.running_sum(loads, ranked, room, "room_end")
    loads = areas.running_sum(loads, ranked, weight, "load_end")
    start = F.when(F.col("takes"), F.col("room_end") - room).otherwise(
        F.col("load_end") - weight
    )
    loads = areas.running_sum(
        loads, [start, F.desc("takes"), "name"], room, "stretch_end"
    )

    meets = (room > 0) | F.expr("gives AND stretch_end > 0 AND load_end <= stretch_end")
    return (
        loads.groupBy(
            *_AREA, F.when(meets, F.col("stretch_end")), F.when(~meets, F.col("name"))
        )
        .agg(
            F.expr("max_by(struct(name, truck), takes) AS carrier"),
            F.expr("sum(ml) AS ml"),
            F.expr("flatten(collect_list(made_of)) AS made_of"),
        )
        .select(*_AREA, "carrier.*", "ml", "made_of")
    )


def _reassign_until_converged(
    areas: OrderedGroups, loads: DataFrame, mark: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    count = None
    for folder in alternating_folders(loads.sparkSession):
        loads, after = folder.hold_measuring(
            _reassign_loads(areas, mark(loads)), loads=F.count("*")
        )
        if after["loads"] == count:
            return loads
        count = after["loads"]


def _carriers_per_round(areas: OrderedGroups, first: DataFrame) -> DataFrame:
    """Each load's planned truck, with every round spread over the cluster."""
    has_truck = F.col("truck").isNotNull()

    def overflow_gives(loads: DataFrame) -> DataFrame:
        return loads.withColumns({"takes": has_truck, "gives": ~has_truck})

    def dearer_trucks_give(cheap_share: float, loads: DataFrame) -> DataFrame:
        loads = areas.running_sum(
            loads, ["truck", "name"], has_truck.cast("int"), "rank"
        )
        loads = areas.with_totals(loads, trucks=F.count("truck"))
        cheap = F.col("rank") <= F.ceil(F.col("trucks") * cheap_share)
        return loads.withColumns(
            {"takes": has_truck & cheap, "gives": has_truck & ~cheap}
        )

    truck = "struct(custo_fixo_km, -tank_ml AS smallness, id_veiculo, tank_ml, capacidade_carga_l)"
    loads = first.selectExpr(
        *_AREA,
        "struct(id_veiculo, left_behind) AS name",
        "ml",
        f"IF(left_behind IS NULL, {truck}, NULL) AS truck",
    ).withColumn("made_of", F.array("name"))
    loads = _reassign_until_converged(areas, loads, overflow_gives)
    for cheap_share in _LOW_COST_FRACTIONS:
        loads = _reassign_until_converged(
            areas, loads, partial(dearer_trucks_give, cheap_share)
        )
    return loads.selectExpr(
        "data_operacao",
        "explode(made_of) AS load",
        "truck.id_veiculo AS planned_id_veiculo",
        "truck.capacidade_carga_l AS planned_tank_l",
        "truck.custo_fixo_km AS planned_cost",
    )


def _carriers_per_task(first: DataFrame) -> DataFrame:
    """Each load's planned truck, after one shuffle that gives every area to a task."""
    planned = {
        "planned_id_veiculo": "id_veiculo",
        "planned_tank_l": "capacidade_carga_l",
        "planned_cost": "custo_fixo_km",
    }
    columns = (f"{source} AS {name}" for name, source in planned.items())
    schema = first.selectExpr(
        "data_operacao", "id_veiculo", "left_behind", *columns
    ).schema

    def stow(area: pa.Table) -> pa.Table:
        return stowing.consolidate_area(area, _LOW_COST_FRACTIONS)

    stowed = first.groupBy(_AREA).applyInArrow(stow, schema.toNullable())
    return stowed.selectExpr(
        "data_operacao", "struct(id_veiculo, left_behind) AS load", *planned
    )


def consolidate_routes(
    pickups: DataFrame, producers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Plan a truck for each registered farm's delivery on a truck with a known tank and cost.

    First, what overflows a tank goes to the area's trucks with room. Then the dearer half of the
    trucks hand their whole loads to the cheaper half, again and again while any load fits, and
    last the dearest quarter to the rest. No farm changes truck for another reason, and no planned
    truck-day exceeds its tank.

    `action` is `keep`, `move`, or `extra_trip` for milk that no truck of the area has room for;
    that milk has no planned truck and keeps its freight.
    """
    deliveries = materialize(_build_deliveries(pickups, producers, vehicles))
    areas = OrderedGroups(deliveries, _AREA, _LOADS_PER_TASK)
    carriers = areas.by_size(
        _build_initial_loads(deliveries),
        _carriers_per_task,
        partial(_carriers_per_round, areas),
    )
    return skew_join(deliveries, carriers, ["data_operacao", "load"]).selectExpr(
        *_AREA,
        "id_cooperado",
        "id_veiculo",
        "capacidade_carga_l AS tank_l",
        "litres",
        "km",
        "CASE WHEN planned_id_veiculo IS NULL THEN 'extra_trip'"
        " WHEN planned_id_veiculo = id_veiculo THEN 'keep' ELSE 'move' END AS action",
        "planned_id_veiculo",
        "planned_tank_l",
        "km * custo_fixo_km AS freight_rs",
        "km * coalesce(planned_cost, custo_fixo_km) AS planned_freight_rs",
    )


def compute_savings(plan: DataFrame) -> DataFrame:
    """What a plan from `consolidate` saves per municipality, in truck-days and in freight.

    The milk that a truck leaves behind takes as many `extra_trips` as it fills that truck's tank,
    and each of those counts among the `planned_truck_days`.
    """
    sides = """inline(array(
        named_struct('truck', id_veiculo, 'as_driven', true),
        named_struct('truck', planned_id_veiculo, 'as_driven', false)
    ))"""
    amounts = ("litres", "freight_rs", "planned_freight_rs", "left_l")
    truck_days = (
        plan.selectExpr("*", "IF(action = 'extra_trip', litres, 0) AS left_l", sides)
        .filter("truck IS NOT NULL")
        .groupBy(*_AREA, "truck")
        .agg(
            F.expr("bool_or(NOT as_driven) AS still_driven"),
            F.expr("max(tank_l) FILTER (WHERE as_driven) AS tank_l"),
            *(
                F.expr(f"sum({name}) FILTER (WHERE as_driven) AS {name}")
                for name in amounts
            ),
        )
        .withColumn("trips", F.expr("ceil(round(left_l / tank_l, 9))"))
    )
    return truck_days.groupBy("municipio").agg(
        F.expr("count(*) AS truck_days"),
        F.expr("count_if(still_driven) + sum(trips) AS planned_truck_days"),
        F.expr("sum(trips) AS extra_trips"),
        F.expr("sum(litres) AS litres"),
        F.expr("sum(left_l) AS extra_trip_litres"),
        F.expr("try_divide(sum(freight_rs), sum(litres)) AS cost_per_litre_rs"),
        F.expr(
            "try_divide(sum(planned_freight_rs), sum(litres)) AS planned_cost_per_litre_rs"
        ),
    )
