"""The gold marts: supplier rejection risk, and truck occupancy and cost.

Each mart is built in two steps. Pickups are first aggregated into monthly summaries per producer or
truck, which hold only exactly mergeable measures. The summaries are then joined to the dimension
and rolled up. Names and plates are never shuffled with the pickups, and incremental and streaming
loads keep the marts current by storing the summaries.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.functions.calendar import day_bitmap_agg
from milkrun.functions.numeric import round_to
from milkrun.operators.joins import skew_join
from milkrun.plans.silver import adjust_totals_to_silver, fill_failed_sensors
from milkrun.plans.truck_days import (
    IS_REJECTED,
    MONTH,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
)
from milkrun.schemas import Tables
from milkrun.session import run_concurrently
from milkrun.sources.warehouse import Warehouse

SUPPLIER_MART = "gold_kpi_fornecedor"
LOGISTICS_MART = "gold_kpi_logistica"

FARM = ["nome_fazenda", "municipio"]
TRUCK = ["placa", "capacidade_carga_l"]

_TRUCK_AMOUNTS = ("stops", "km", "litres", "failed_sensors")

# Each mart's sort measure and tie-breaker columns.
_RANKING = {
    SUPPLIER_MART: ("taxa_risco_pct", FARM),
    LOGISTICS_MART: ("taxa_ocupacao_pct", TRUCK),
}


def _get_exception_truck_days(lots: DataFrame) -> DataFrame:
    """Return truck-days with multiple lots, a rejection or a rejection reason (about 10%).

    The supplier mart treats any other truck-day exactly like one without a lot. `plain` counts
    the lots with a null reason, and `has_reason` is true if any lot has a reason.
    """
    return (
        with_lot_date(lots)
        .groupBy(TRUCK_DAY)
        .agg(
            F.expr("count_if(motivo_rejeicao IS NULL) AS plain"),
            F.expr(
                f"count_if(motivo_rejeicao IS NULL AND {IS_REJECTED}) AS plain_rejected"
            ),
            F.expr("bool_or(motivo_rejeicao IS NOT NULL) AS has_reason"),
        )
        .filter("plain > 1 OR plain_rejected > 0 OR has_reason")
    )


def producer_months(pickups: DataFrame, lots: DataFrame) -> DataFrame:
    """Aggregate raw or silver pickups by producer, month and rejection reason.

    A producer's delivery on a truck-day yields one entry per lot of that truck-day, or a single
    non-rejected entry if there is no lot. Only entries with a reason or a rejection need to be
    counted, so pickups on non-exception truck-days are summed directly by month. Pickups and
    lots are both pre-aggregated, so duplicates on either side cause no join fan-out.
    """
    exception_days = _get_exception_truck_days(lots)
    reason_counts = (
        with_lot_date(lots)
        .filter("motivo_rejeicao IS NOT NULL")
        .groupBy(*TRUCK_DAY, "motivo_rejeicao")
        .agg(F.expr("count(*) AS lots"), F.expr(f"count_if({IS_REJECTED}) AS rejected"))
        .withColumn("has_reason", F.lit(True))
    )
    exception_date = F.expr(
        "IF(has_reason IS NOT NULL, data_operacao, NULL) AS data_operacao"
    )
    lot_stat_columns = ("plain", "plain_rejected", "has_reason")
    # If only some lots have a reason, emit a second delivery row for the lots without one.
    reason_flags_expr = (
        "explode(IF(has_reason AND plain > 0, array(true, false), array(has_reason)))"
    )
    deliveries = (
        skew_join(with_pickup_date(pickups), exception_days, TRUCK_DAY, "left")
        .groupBy(
            "id_cooperado",
            "id_veiculo",
            F.expr(MONTH),
            exception_date,
            *lot_stat_columns,
        )
        .agg(
            day_bitmap_agg("data_operacao").alias("days"),
            F.expr("sum(volume_coletado_l) AS litres"),
        )
        .withColumn("has_reason", F.expr(reason_flags_expr))
    )
    # A non-rejected entry contributes 0 litres at risk even if its volume is null.
    risk_litres_expr = "coalesce(rejected * litres, IF(rejected = lots, NULL, 0D))"
    return (
        skew_join(deliveries, reason_counts, [*TRUCK_DAY, "has_reason"], "left")
        .withColumn("lots", F.coalesce("lots", "plain"))
        .withColumn("rejected", F.coalesce("rejected", "plain_rejected"))
        .groupBy("id_cooperado", "month", "motivo_rejeicao")
        .agg(
            F.expr("bit_or(days) AS days"),
            F.expr("sum(coalesce(lots, 1) * litres) AS litres"),
            F.expr(f"sum({risk_litres_expr}) AS risk_litres"),
            F.expr("coalesce(sum(lots), 0) AS entries"),
            F.expr("coalesce(sum(rejected), 0) AS rejected"),
        )
    )


def supplier_kpis(
    months: DataFrame, producers: DataFrame, raw: bool = False
) -> DataFrame:
    """Roll `producer_months` up into the supplier mart.

    Farms with the same name and municipality are merged, and entries count once per producer
    dimension row. The most frequent reason is chosen regardless of lot status, with ties broken
    lexicographically. Set `raw` for summaries of raw pickups to get the same mart without
    building silver.
    """
    return farm_kpis(months, farm_register(producers, raw))


def farm_register(producers: DataFrame, raw: bool) -> DataFrame:
    """Return the row count (`copies`) and volume multiplier (`weight`) per producer and farm."""
    farms = producers.groupBy("id_cooperado", *FARM).agg(F.expr("count(*) AS copies"))
    silver_fanout = (
        F.sum("copies").over(Window.partitionBy("id_cooperado")) if raw else F.lit(1)
    )
    return farms.withColumn("weight", F.col("copies") * silver_fanout)


def farm_kpis(months: DataFrame, farms: DataFrame) -> DataFrame:
    """Compute supplier mart rows for some or all of the farms returned by `farm_register`."""
    by_month = [*FARM, "month"]
    by_reason = [*FARM, "motivo_rejeicao"]
    subtotals = (
        months.join(farms, "id_cooperado")
        .groupingSets([by_month, by_reason], *FARM, "month", "motivo_rejeicao")
        .agg(
            F.expr("grouping(month) = 0 AS monthly"),
            F.expr("bit_count(bit_or(days)) AS days"),
            *(
                F.expr(f"sum({name} * weight) AS {name}")
                for name in ("litres", "risk_litres")
            ),
            *(
                F.expr(f"sum({name} * copies) AS {name}")
                for name in ("entries", "rejected")
            ),
        )
    )
    totals = subtotals.groupBy(FARM).agg(
        *(
            F.expr(f"sum({measure}) FILTER (WHERE monthly) AS {measure}")
            for measure in ("days", "litres", "risk_litres", "rejected")
        ),
        F.expr(
            "min(struct(-entries, motivo_rejeicao))"
            " FILTER (WHERE motivo_rejeicao IS NOT NULL) AS commonest"
        ),
    )
    return totals.select(
        *FARM,
        F.expr("days AS dias_com_coleta"),
        round_to("litres", 2).alias("volume_total_lt"),
        round_to("risk_litres", 2).alias("volume_risco_lt"),
        round_to("try_divide(risk_litres, litres) * 100", 2).alias("taxa_risco_pct"),
        F.expr("rejected AS qtd_lotes_rejeitados"),
        F.expr("commonest.motivo_rejeicao AS motivo_rejeicao_frequente"),
    )


def _aggregate_monthly_activity(silver_pickups: DataFrame, *keys: str) -> DataFrame:
    return (
        with_pickup_date(silver_pickups.filter("id_veiculo IS NOT NULL"))
        .groupBy(*keys, F.expr(MONTH))
        .agg(
            day_bitmap_agg("data_operacao").alias("days"),
            F.expr("count(id_coleta) AS stops"),
            F.expr("sum(distancia_percorrida_km) AS km"),
            F.expr("sum(volume_coletado_l) AS litres"),
            F.expr("sum(flag_sensor_falho) AS failed_sensors"),
        )
    )


def _merge_monthly_activity(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys, "month").agg(
        F.expr("bit_or(days) AS days"),
        *(F.expr(f"sum({measure}) AS {measure}") for measure in _TRUCK_AMOUNTS),
    )


def aggregate_truck_months(silver_pickups: DataFrame) -> DataFrame:
    """Aggregate silver pickups by truck and month."""
    return _aggregate_monthly_activity(silver_pickups, "id_veiculo")


def merge_truck_months(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of pickups into one row per truck and month."""
    return _merge_monthly_activity(summaries, "id_veiculo")


def service_months(pickups: DataFrame) -> DataFrame:
    """Aggregate raw pickups by truck, producer and month, independently of the dimensions."""
    return _aggregate_monthly_activity(
        fill_failed_sensors(pickups), "id_veiculo", "id_cooperado"
    )


def adjust_service_months_to_silver(
    summaries: DataFrame, producers: DataFrame
) -> DataFrame:
    """Adjust `service_months` totals to match the silver pickups, without building silver."""
    return adjust_totals_to_silver(summaries, producers, *_TRUCK_AMOUNTS)


def aggregate_truck_months_from_raw(
    pickups: DataFrame, producers: DataFrame
) -> DataFrame:
    """Compute the `aggregate_truck_months` result from raw pickups, without building silver."""
    return merge_truck_months(
        adjust_service_months_to_silver(service_months(pickups), producers)
    )


def logistics_kpis(months: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Roll monthly truck summaries up into the logistics mart.

    `months` comes from `aggregate_truck_months` or `adjust_service_months_to_silver`. The grain is
    plate, tank capacity and cost per km; the last is not output, so a plate can repeat. Pickups
    count once per vehicle dimension row. Occupancy can exceed 100% if daily volume exceeds capacity.
    """
    group_keys = [*TRUCK, "custo_fixo_km"]
    fleet = vehicles.groupBy("id_veiculo", *group_keys).agg(
        F.expr("count(*) AS copies")
    )
    weighted = skew_join(months, fleet, "id_veiculo").withColumns(
        {measure: F.expr(f"{measure} * copies") for measure in _TRUCK_AMOUNTS}
    )
    totals = (
        _merge_monthly_activity(weighted, *group_keys)
        .groupBy(group_keys)
        .agg(
            F.expr("sum(bit_count(days)) AS days"),
            *(F.expr(f"sum({measure}) AS {measure}") for measure in _TRUCK_AMOUNTS),
        )
    )
    occupancy_expr = "try_divide(litres, double(days) * capacidade_carga_l) * 100"
    return totals.select(
        *TRUCK,
        F.expr("stops AS qtd_paradas_coleta"),
        F.expr("days AS dias_operacao"),
        round_to("km", 1).alias("km_total_rodado"),
        round_to("km * custo_fixo_km", 2).alias("custo_total_frete_rs"),
        round_to(occupancy_expr, 2).alias("taxa_ocupacao_pct"),
        round_to("try_divide(km * custo_fixo_km, litres)", 4).alias(
            "custo_por_litro_rs"
        ),
        F.expr("failed_sensors AS alertas_sensor_temp"),
    )


def sort_mart(name: str, mart: DataFrame) -> DataFrame:
    """Sort a mart by descending risk or occupancy rate, with nulls last."""
    measure, tie_breakers = _RANKING[name]
    return mart.orderBy(
        F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)
    )


def export(warehouse: Warehouse, stored_marts: Tables) -> dict[str, DataFrame]:
    """Overwrite the sorted Parquet exports of the stored marts, and return the sorted marts."""
    sorted_marts = {name: sort_mart(name, mart) for name, mart in stored_marts.items()}
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.export, *mart) for mart in sorted_marts.items()],
    )
    return sorted_marts


def publish_mart(warehouse: Warehouse, name: str, mart: DataFrame) -> DataFrame:
    """Overwrite a mart's table and export, and return the sorted mart."""
    return export(warehouse, warehouse.replace_all({name: mart}))[name]
