"""Helpers for joining pickups to lots.

No foreign key links a pickup to a lot. A truck unloads once a day, so the join key is the
truck-day: `id_veiculo` and the calendar date, named `data_operacao` on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import APPROVED, REJECTED
from milkrun.functions.calendar import day_bitmap_agg, explode_day_bitmap
from milkrun.operators.joins import with_match_flag, skew_join

TRUCK_DAY = ["id_veiculo", "data_operacao"]
DELIVERY = ["id_cooperado", *TRUCK_DAY]
MONTH = "trunc(data_operacao, 'month') AS month"

# Only an exact match on the lot status counts as a rejection.
IS_REJECTED = f"status_lote = '{REJECTED}'"


def with_pickup_date(pickups: DataFrame) -> DataFrame:
    """Add the pickup date as `data_operacao`."""
    return pickups.withColumn("data_operacao", F.expr("CAST(data_hora_coleta AS DATE)"))


def with_lot_date(lots: DataFrame) -> DataFrame:
    """Rename the lot's receipt date to `data_operacao` to match the pickup join key."""
    return lots.withColumnRenamed("data_recebimento", "data_operacao")


def aggregate_deliveries(pickups: DataFrame) -> DataFrame:
    """Aggregate `stops` and litres (`volume_enviado_lt`) by producer and truck-day."""
    return (
        with_pickup_date(pickups)
        .groupBy(DELIVERY)
        .agg(
            F.expr("count(*) AS stops"),
            F.expr("sum(volume_coletado_l) AS volume_enviado_lt"),
        )
    )


def with_rejection_flag(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Add `rejected`: whether any lot of the row's truck-day was rejected."""
    return with_match_flag(
        df, with_lot_date(lots).filter(IS_REJECTED), TRUCK_DAY, "rejected"
    )


def build_delivery_calendar(pickups: DataFrame, lots: DataFrame) -> DataFrame:
    """Build three day bitmaps per producer, truck and month.

    `rode` marks days with a pickup. Of those, `judged` marks days when the truck had an approved or
    rejected lot, and `spoiled` days when it had a rejected one. Pickups are aggregated to about a
    tenth of their size before the join with lots.
    """
    has_valid_status = f"status_lote IN ('{APPROVED}', '{REJECTED}')"
    lot_bitmaps = (
        with_lot_date(lots)
        .filter(has_valid_status)
        .groupBy("id_veiculo", F.expr(MONTH))
        .agg(
            day_bitmap_agg("data_operacao").alias("judged"),
            day_bitmap_agg(f"IF({IS_REJECTED}, data_operacao, NULL)").alias("spoiled"),
        )
    )
    pickup_bitmaps = (
        with_pickup_date(pickups.filter("id_cooperado IS NOT NULL"))
        .groupBy("id_cooperado", "id_veiculo", F.expr(MONTH))
        .agg(day_bitmap_agg("data_operacao").alias("rode"))
    )
    return skew_join(
        pickup_bitmaps, lot_bitmaps, ["id_veiculo", "month"], "left"
    ).withColumns(
        {
            column: F.expr(f"rode & coalesce({column}, 0)")
            for column in ("judged", "spoiled")
        }
    )


def get_rejected_deliveries(calendar: DataFrame) -> DataFrame:
    """Explode `build_delivery_calendar` output into one row per producer and rejected truck-day."""
    return calendar.filter("spoiled != 0").select(
        "id_cooperado",
        "id_veiculo",
        explode_day_bitmap("month", "spoiled").alias("data_operacao"),
    )


def get_truck_specs(vehicles: DataFrame) -> DataFrame:
    """Deduplicate trucks by ID, taking the maximum capacity and cost where rows conflict."""
    return vehicles.groupBy("id_veiculo").agg(
        F.expr("max(capacidade_carga_l) AS capacidade_carga_l"),
        F.expr("max(custo_fixo_km) AS custo_fixo_km"),
    )


def with_truck_specs(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add the truck's tank capacity and cost per km, null for unknown trucks."""
    return skew_join(df, get_truck_specs(vehicles), "id_veiculo", "left")
