"""Streaming jobs over pickups and lots that treat each row as an independent fact.

None of these jobs uses a watermark. Rows can arrive days late, and a single bad timestamp could
advance the watermark by years and silently drop all subsequent rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milkrun.incremental.marts import LOGISTICS, SUMMARY_PARTITION, republish
from milkrun.operators.joins import not_null, skew_join, union_by_name
from milkrun.plans.marts import merge_truck_months, aggregate_truck_months_from_raw
from milkrun.plans.silver import SILVER_PICKUPS, cleanse_pickups
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_lot_date,
    with_pickup_date,
)
from milkrun.quality.contract import SAFE_TEMPERATURE
from milkrun.sources.loads import (
    Load,
    LoadStore,
    day_partition,
    month_partition,
    month_of,
)
from milkrun.sources.warehouse import Warehouse
from milkrun.streaming.sinks import merge_totals, start_table_sink, start_store_sink

ALERTS = "alerts"
PICKUPS_AT_RISK = "pickups_at_risk"

_SEEN_PICKUPS = "seen_pickups"
_SEEN_REJECTIONS = "seen_rejections"
_PICKUP_COLUMNS = ["id_coleta", "id_cooperado", "volume_coletado_l"]
_LOT_COLUMNS = ["id_lote_recebimento", "motivo_rejeicao"]


def start_silver(
    warehouse: Warehouse,
    pickups: DataFrame,
    producers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append cleansed pickups to silver. Progress events report `raw` and `valid` row counts."""
    row_count = F.expr("count(*) AS rows")
    cleansed = cleanse_pickups(pickups.observe("raw", row_count), producers).observe(
        "valid", row_count
    )
    return start_table_sink(warehouse, SILVER_PICKUPS, cleansed, every)


def build_alerts(pickups: DataFrame, lots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one alert per rejected lot (priority 1) and per temperature excursion (priority 2).

    Temperature alerts also include the pickup columns listed in `extra_columns`.
    """
    rejections = lots.filter(IS_REJECTED).selectExpr(
        "'rejection' AS alert_type",
        "1 AS priority",
        "id_lote_recebimento AS source_id",
        "id_veiculo",
        "data_recebimento AS alert_day",
        "acidez_ph AS reading",
        "motivo_rejeicao",
    )
    excursions = pickups.filter(SAFE_TEMPERATURE.broken()).selectExpr(
        "'temperature' AS alert_type",
        "2 AS priority",
        "id_coleta AS source_id",
        "id_veiculo",
        "CAST(data_hora_coleta AS DATE) AS alert_day",
        "temperatura_c AS reading",
        *extra_columns,
    )
    return union_by_name([rejections, excursions])


def start_alerts(
    warehouse: Warehouse, pickups: DataFrame, lots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append alerts from the pickup and lot streams to a single table."""
    return start_table_sink(warehouse, ALERTS, build_alerts(pickups, lots), every)


def _join_new_arrivals(load: Load, batch: DataFrame) -> None:
    """Join new pickups to all rejections so far, and new rejections to previous pickups."""
    pickups = batch.filter("is_pickup").select(*TRUCK_DAY, *_PICKUP_COLUMNS)
    rejections = batch.filter("NOT is_pickup").select(*TRUCK_DAY, *_LOT_COLUMNS)
    load.declare(_SEEN_PICKUPS, pickups.schema)

    rejections, days = load.stage(
        _SEEN_REJECTIONS, rejections, day_partition("data_operacao")
    )
    previous_pickups = load.read(_SEEN_PICKUPS, days)
    load.append(_SEEN_REJECTIONS, rejections, month_partition("data_operacao"))
    days = load.append(_SEEN_PICKUPS, pickups, day_partition("data_operacao"))
    all_rejections = load.read(_SEEN_REJECTIONS, map(month_of, days))

    at_risk = skew_join(previous_pickups, rejections, TRUCK_DAY).unionByName(
        skew_join(pickups, all_rejections, TRUCK_DAY)
    )
    load.append(
        PICKUPS_AT_RISK,
        at_risk.selectExpr(
            "id_lote_recebimento",
            "id_veiculo",
            "data_operacao AS data_recebimento",
            "motivo_rejeicao",
            *_PICKUP_COLUMNS,
        ),
    )


def start_pickups_at_risk(
    store: LoadStore, pickups: DataFrame, lots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join pickups to rejected lots on truck-day, appending each match once both have arrived.

    Either side can be arbitrarily late, so a stream-stream join would keep every pickup in
    executor state indefinitely and send a skewed truck-day to a single task. Instead, the join
    state is stored in date-partitioned Parquet, and each micro-batch reads only its own dates.
    """
    rejections = with_lot_date(lots).filter(IS_REJECTED)
    streams = [
        with_pickup_date(pickups).selectExpr(
            *TRUCK_DAY, *_PICKUP_COLUMNS, "true AS is_pickup"
        ),
        rejections.selectExpr(*TRUCK_DAY, *_LOT_COLUMNS, "false AS is_pickup"),
    ]
    return start_store_sink(
        store,
        union_by_name(streams).filter(not_null(*TRUCK_DAY)),
        _join_new_arrivals,
        every,
    )


def start_logistics_mart(
    store: LoadStore,
    pickups: DataFrame,
    producers: DataFrame,
    vehicles: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the logistics mart for the trucks in each micro-batch."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        batch_totals = aggregate_truck_months_from_raw(batch, producers)
        staged = merge_totals(
            load,
            LOGISTICS.summaries,
            batch_totals,
            SUMMARY_PARTITION,
            merge_truck_months,
        )
        affected_vehicles = skew_join(vehicles, staged, "id_veiculo", "left_semi")
        republish(
            load, LOGISTICS, load.read(LOGISTICS.summaries), vehicles, affected_vehicles
        )

    return start_store_sink(store, pickups, process_batch, every)
