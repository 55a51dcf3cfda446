"""Generate synthetic pickups for registered producers and trucks, and derive lots from pickups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun import domain
from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.functions.draws import RandomDraws
from milkrun.operators.joins import not_null, skew_join
from milkrun.plans.truck_days import TRUCK_DAY, with_pickup_date, get_truck_specs
from milkrun.synthetic.registers import tank_capacity, index_options

# Pickup timestamps are whole hours in a 30-day window that ends when the standard extract ends.
FIRST_DAY = datetime(2025, 3, 2)
DAYS = 30

MIN_VOLUME_L = 100
MAX_TANK_SHARE = 0.95
DISTANCE_KM = (5, 250)

# The fraction of lots with an out-of-range pH and the two ranges it is sampled from, followed by
# the rejection rate and rejection reasons for the remaining lots.
BAD_PH_RATE = 0.03
BAD_PH_BANDS = ((5.5, 6.59), (6.81, 7.5))
OTHER_REJECTION_RATE = 0.05
OTHER_REASONS = (domain.TEMPERATURE, domain.CONTAMINATION, domain.LOW_VOLUME)


def _generate_assignments(
    spark: SparkSession, count: int, producers: int, trucks: int, seed: int
) -> DataFrame:
    """Generate numbered pickups, each assigned a random producer index and truck index."""
    draws = RandomDraws(seed, "pickup_no")
    return (
        spark.range(1, count + 1 if producers and trucks else 1)
        .toDF("pickup_no")
        .withColumn("producer_no", draws.integer("producer", 1, producers))
        .withColumn("truck_no", draws.integer("truck", 1, trucks))
    )


def _generate_measurements(
    pickups: DataFrame, seed: int, first_day: datetime
) -> DataFrame:
    draws = RandomDraws(seed, "pickup_no")
    hour_offset = draws.integer("hour", 0, 24 * DAYS - 1).cast("int")
    max_volume = F.col("capacidade_carga_l") * MAX_TANK_SHARE
    temperature_range = (domain.MIN_TEMPERATURE_C, domain.MAX_TEMPERATURE_C)
    return pickups.select(
        "pickup_no",
        draws.uuid("pickup").alias("id_coleta"),
        "id_cooperado",
        "id_veiculo",
        (
            timestamp_ntz_literal(first_day) + F.make_dt_interval(hours=hour_offset)
        ).alias("data_hora_coleta"),
        draws.amount("volume", MIN_VOLUME_L, max_volume, 2).alias("volume_coletado_l"),
        draws.amount("temperature", *temperature_range, 1).alias("temperatura_c"),
        draws.amount("distance", *DISTANCE_KM, 1).alias("distancia_percorrida_km"),
    )


def generate_pickups_for_registers(
    producers: DataFrame,
    vehicles: DataFrame,
    count: int,
    seed: int,
    first_day: datetime = FIRST_DAY,
) -> DataFrame:
    """Generate `count` valid pickups for registered producers and trucks with standard tank sizes.

    Ids may have gaps, so each register gets a contiguous index to use as the join key for sampling.
    """
    producer_ids = producers.select("id_cooperado").dropna().distinct()
    trucks = get_truck_specs(vehicles).drop("custo_fixo_km").dropna()
    trucks = trucks.filter(F.col("capacidade_carga_l").isin(*domain.TANK_SIZES_L))
    producer_ids, producer_count = index_options(
        producer_ids, "id_cooperado", "producer_no"
    )
    trucks, truck_count = index_options(trucks, "id_veiculo", "truck_no")
    assignments = _generate_assignments(
        producers.sparkSession, count, producer_count, truck_count, seed
    )
    pickups = skew_join(
        skew_join(assignments, producer_ids, "producer_no"), trucks, "truck_no"
    )
    return _generate_measurements(pickups, seed, first_day)


def generate_pickups_for_new_registers(
    spark: SparkSession,
    producers: int,
    vehicles: int,
    count: int,
    seed: int,
    first_day: datetime = FIRST_DAY,
) -> DataFrame:
    """Generate pickups for synthetic registers built with the same seed and sizes.

    Equivalent to `generate_pickups_for_registers` on those registers, but requires no joins.
    """
    pickups = (
        _generate_assignments(spark, count, producers, vehicles, seed)
        .withColumnsRenamed({"producer_no": "id_cooperado", "truck_no": "id_veiculo"})
        .withColumn("capacidade_carga_l", tank_capacity(seed))
    )
    return _generate_measurements(pickups, seed, first_day)


def generate_lots_for_pickups(pickups: DataFrame, seed: int) -> DataFrame:
    """Generate one lot per truck-day with a `pickups` count and consistent pH, status and reason."""
    draws = RandomDraws(seed, *TRUCK_DAY)
    has_bad_ph = draws.chance("bad ph", BAD_PH_RATE)
    ph = F.when(has_bad_ph, draws.in_either_band("ph", *BAD_PH_BANDS, 2)).otherwise(
        draws.amount("ph", domain.MIN_PH, domain.MAX_PH, 2)
    )
    reason = F.when(has_bad_ph, domain.ACIDITY).when(
        draws.chance("other rejection", OTHER_REJECTION_RATE),
        draws.choice("reason", OTHER_REASONS),
    )
    status = F.when(reason.isNull(), domain.APPROVED).otherwise(domain.REJECTED)
    return (
        with_pickup_date(pickups)
        .filter(not_null(*TRUCK_DAY))
        .groupBy(TRUCK_DAY)
        .agg(F.expr("count(*) AS pickups"))
        .select(
            draws.uuid("lot").alias("id_lote_recebimento"),
            "id_veiculo",
            F.expr("data_operacao AS data_recebimento"),
            ph.alias("acidez_ph"),
            status.alias("status_lote"),
            reason.alias("motivo_rejeicao"),
            "pickups",
        )
    )
