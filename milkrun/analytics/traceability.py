"""Trace lots back to the farms that supplied them and compute the cost of rejections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import semi_join, not_null, skew_join
from milkrun.operators.ordered import OrderedGroups
from milkrun.plans.silver import adjust_totals_to_silver
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
    aggregate_deliveries,
    get_truck_specs,
    with_truck_specs,
)
from milkrun.sources.scratch import materialize


def deliveries_with_verdict(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """Join each producer's silver volume per truck-day to every lot of that truck-day.

    A delivery with no matching lot appears once, with null lot columns.
    """
    deliveries = adjust_totals_to_silver(
        aggregate_deliveries(pickups).drop("stops"), producers, "volume_enviado_lt"
    )
    lot_results = with_lot_date(lots).drop("acidez_ph")
    return OrderedGroups(lot_results, TRUCK_DAY).attach(lot_results, to=deliveries)


def trace_rejections(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """Return one row per rejected lot and contributing producer, with its share of the volume.

    A rejected lot with no matching silver pickup still gets one row, with a null producer.
    """
    rejected_lots = (
        with_lot_date(lots)
        .filter(IS_REJECTED)
        .select("id_lote_recebimento", *TRUCK_DAY, "motivo_rejeicao")
        .distinct()
    )
    deliveries = aggregate_deliveries(
        semi_join(with_pickup_date(pickups), rejected_lots, TRUCK_DAY)
    )
    deliveries = materialize(
        adjust_totals_to_silver(deliveries, producers, "stops", "volume_enviado_lt")
    )
    truck_day_totals = deliveries.groupBy(TRUCK_DAY).agg(
        F.expr("sum(volume_enviado_lt) AS load_l")
    )

    # Use inner and anti joins: a single outer join could not split a skewed truck-day's deliveries.
    matched = skew_join(
        deliveries, skew_join(rejected_lots, truck_day_totals, TRUCK_DAY), TRUCK_DAY
    )
    unmatched = skew_join(rejected_lots, truck_day_totals, TRUCK_DAY, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "id_lote_recebimento",
        "id_veiculo",
        "data_operacao AS data_recebimento",
        "motivo_rejeicao",
        "id_cooperado",
        "coalesce(stops, 0) AS stops",
        "volume_enviado_lt",
        "try_divide(volume_enviado_lt, load_l) AS volume_share",
    )


def loss_by_reason(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate lots, litres and unrecovered freight by the factory's raw rejection reason.

    A truck-day counts once per reason, regardless of how many lots it has.
    """
    rejected_lots = with_lot_date(lots).filter(IS_REJECTED)
    rejected_pickups = semi_join(with_pickup_date(pickups), rejected_lots, TRUCK_DAY)
    truck_day_totals = (
        adjust_totals_to_silver(
            rejected_pickups, producers, "volume_coletado_l", "distancia_percorrida_km"
        )
        .groupBy(TRUCK_DAY)
        .agg(
            F.expr("sum(volume_coletado_l) AS litres"),
            F.expr("sum(distancia_percorrida_km) AS km"),
        )
    )
    rejection_counts = rejected_lots.groupBy("motivo_rejeicao", *TRUCK_DAY).agg(
        F.expr("count(*) AS lots")
    )
    return (
        skew_join(
            rejection_counts,
            with_truck_specs(truck_day_totals, vehicles),
            TRUCK_DAY,
            "left",
        )
        .groupBy("motivo_rejeicao")
        .agg(
            F.expr("sum(lots) AS lots"),
            F.expr(f"count_if({not_null(*TRUCK_DAY)}) AS truck_days"),
            F.expr("coalesce(sum(litres), 0) AS lost_litres"),
            F.expr("coalesce(sum(km * custo_fixo_km), 0) AS lost_freight_rs"),
        )
    )


def loss_by_month(
    pickups: DataFrame,
    lots: DataFrame,
    producers: DataFrame,
    vehicles: DataFrame,
    milk_price: float,
) -> DataFrame:
    """Compute monthly losses in reais, valuing milk at `milk_price` per litre.

    For a rejected truck-day, the loss is the milk value plus freight. Otherwise, it is the share of
    freight spent on unused capacity. Trucks without a positive capacity and cost have no freight.
    """
    valid_pickups = with_pickup_date(pickups.filter("volume_coletado_l > 0")).filter(
        not_null(*TRUCK_DAY)
    )
    truck_day_totals = (
        semi_join(valid_pickups, producers, "id_cooperado")
        .groupBy(TRUCK_DAY)
        .agg(
            F.expr("sum(volume_coletado_l) AS litres"),
            F.expr("sum(greatest(distancia_percorrida_km, 0)) AS km"),
        )
    )
    rejected_lots = with_lot_date(lots).filter(IS_REJECTED)
    rejected_truck_days = rejected_lots.groupBy(TRUCK_DAY).agg(
        F.expr("true AS rejected")
    )
    valid_specs = get_truck_specs(vehicles).filter(
        "capacidade_carga_l > 0 AND custo_fixo_km > 0"
    )
    unused_fraction = "greatest(1 - litres / capacidade_carga_l, 0)"
    loss_exprs = {
        "discarded_milk_rs": f"IF(rejected, litres * {float(milk_price)}D, 0)",
        "rejected_freight_rs": "IF(rejected, freight, 0)",
        "empty_tank_freight_rs": f"IF(rejected, 0, freight * {unused_fraction})",
    }
    metric_exprs = {
        "litres": "litres",
        "freight_rs": "freight",
        "unpriced_truck_days": "int(freight IS NULL)",
        **loss_exprs,
    }
    return (
        truck_day_totals.join(rejected_truck_days, TRUCK_DAY, "left")
        .join(valid_specs, "id_veiculo", "left")
        .withColumn("freight", F.expr("km * custo_fixo_km"))
        .groupBy(F.trunc("data_operacao", "month").alias("month_start"))
        .agg(
            *(
                F.expr(f"coalesce(sum({sql}), 0) AS {name}")
                for name, sql in metric_exprs.items()
            )
        )
        .withColumn("loss_rs", F.expr(" + ".join(loss_exprs)))
    )
