"""Graph analysis of producers connected by shared trucks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.domain import CONTAMINATION
from milkrun.operators.graph import connected_components, hop_counts
from milkrun.operators.joins import not_null, skew_join
from milkrun.plans.truck_days import (
    IS_REJECTED,
    TRUCK_DAY,
    with_pickup_date,
    build_delivery_calendar,
    get_rejected_deliveries,
)
from milkrun.sources.scratch import materialize


def _regular_trucks(pickups: DataFrame, share_denominator: int) -> DataFrame:
    """List the `trucks` that made at least `1 / share_denominator` of each producer's pickups.

    Each list has at most `share_denominator` entries, however many trucks serve the producer.
    """
    valid_pickups = pickups.filter(not_null("id_cooperado", "id_veiculo"))
    visits = valid_pickups.groupBy("id_cooperado", "id_veiculo").agg(
        F.expr("count(*) AS visits")
    )
    totals = visits.groupBy("id_cooperado").agg(F.expr("sum(visits) AS total"))
    rank_window = Window.partitionBy("id_cooperado").orderBy(
        F.desc("visits"), "id_veiculo"
    )
    return (
        visits.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= share_denominator)
        .join(totals, "id_cooperado")
        .groupBy("id_cooperado")
        .agg(
            F.expr(
                f"collect_list(IF(visits * {share_denominator} >= total, id_veiculo, NULL)) AS trucks"
            )
        )
    )


def assign_producer_networks(
    pickups: DataFrame, share_denominator: int = 5
) -> DataFrame:
    """Assign each producer to the network (connected component) of its regular trucks.

    Each producer adds edges between its few regular trucks, so components are computed on a
    truck-only graph. Producers then inherit the component of their lowest truck ID.
    """
    producers = materialize(
        _regular_trucks(pickups, share_denominator).withColumn(
            "node", F.array_min("trucks")
        )
    )
    edges = producers.selectExpr("node AS a", "explode(trucks) AS b").distinct()
    truck_components = connected_components(edges)

    node_stats = producers.groupBy("node").agg(
        F.expr("min(id_cooperado) AS lowest"), F.expr("count(*) AS producers")
    )
    networks = (
        truck_components.join(node_stats, "node", "left")
        .groupBy("component")
        .agg(
            F.expr("min(lowest) AS lowest"),
            F.expr("sum(producers) AS producers"),
            F.expr("count(*) AS fleet"),
        )
    )
    truck_networks = skew_join(truck_components, networks, "component")
    return skew_join(producers, truck_networks, "node", "left").selectExpr(
        "id_cooperado",
        "coalesce(lowest, id_cooperado) AS network_id",
        "coalesce(producers, 1) AS network_producers",
        "coalesce(fleet, 0) AS network_trucks",
    )


def compute_rejection_exposure(
    pickups: DataFrame, lots: DataFrame, reason: str = CONTAMINATION
) -> DataFrame:
    """Count shared-truck hops from each producer to a lot rejected for `reason`, per week."""
    edges = (
        with_pickup_date(pickups)
        .filter(not_null("id_cooperado", "id_veiculo", "data_hora_coleta"))
        .selectExpr(
            "trunc(data_operacao, 'week') AS scope",
            "id_cooperado AS member",
            "id_veiculo AS hub",
        )
        .distinct()
    )
    sources = (
        lots.filter(IS_REJECTED)
        .filter(F.col("motivo_rejeicao") == reason)
        .selectExpr("trunc(data_recebimento, 'week') AS scope", "id_veiculo AS hub")
    )
    return hop_counts(edges, sources).toDF("week_start", "id_cooperado", "hops")


def _candidate_pairs(calendar: DataFrame) -> DataFrame:
    """Generate candidate producer pairs that may share at least two rejected truck-days.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), ordering truck-days by producer
    count. The smaller of two shared truck-days cannot be either producer's largest, so dropping
    each producer's largest loses no pairs, and a truck-day shared by all producers generates no
    candidates. In each pair, `light` is the producer with fewer calendar rows.
    """
    rejected = get_rejected_deliveries(calendar)
    group_sizes = (
        rejected.groupBy(TRUCK_DAY)
        .agg(F.expr("count(*) AS riders"))
        .filter("riders > 1")
    )
    shared_rejections = skew_join(rejected, group_sizes, TRUCK_DAY).withColumn(
        "crowding", F.struct("riders", *TRUCK_DAY)
    )
    largest_groups = shared_rejections.groupBy("id_cooperado").agg(
        F.expr("max(crowding) AS worst")
    )
    totals = calendar.groupBy("id_cooperado").agg(
        F.expr("count(*) AS entries"), F.expr("sum(bit_count(spoiled)) AS rejections")
    )
    prefix = materialize(
        skew_join(
            shared_rejections,
            largest_groups.join(totals, "id_cooperado"),
            "id_cooperado",
        )
        .filter("crowding < worst")
        .selectExpr(
            *TRUCK_DAY, "struct(entries, id_cooperado AS id, rejections) AS rider"
        )
    )
    left, right = (
        prefix.withColumnRenamed("rider", side) for side in ("light", "heavy")
    )
    pairs = skew_join(left, right, TRUCK_DAY).filter("light < heavy")
    return pairs.selectExpr(
        "light.id AS light",
        "heavy.id AS heavy",
        "light.rejections AS light_rejections",
        "heavy.rejections AS heavy_rejections",
    ).distinct()


def co_rejected_pairs(pickups: DataFrame, lots: DataFrame) -> DataFrame:
    """Find producer pairs sharing two or more rejected truck-days, and count unshared rejections.

    Candidates are verified by joining the smaller delivery calendar to the larger one, so a
    collective account's long history is never replicated for each partner.
    """
    calendar = materialize(build_delivery_calendar(pickups, lots))
    pairs = _candidate_pairs(calendar)
    truck_month_keys = ["id_veiculo", "month"]
    small_side = skew_join(
        calendar.withColumnRenamed("id_cooperado", "light"), pairs, "light"
    )
    large_side = calendar.selectExpr(
        "id_cooperado AS heavy", *truck_month_keys, "rode AS partner_rode"
    )
    return (
        skew_join(small_side, large_side, ["heavy", *truck_month_keys])
        .groupBy(pairs.columns)
        .agg(
            F.expr("sum(bit_count(rode & partner_rode)) AS shared_truck_days"),
            F.expr("sum(bit_count(spoiled & partner_rode)) AS shared_rejected"),
        )
        .filter("shared_rejected >= 2")
        .selectExpr(
            "least(light, heavy) AS producer_a",
            "greatest(light, heavy) AS producer_b",
            "shared_truck_days",
            "shared_rejected",
            "IF(light < heavy, light_rejections, heavy_rejections) - shared_rejected"
            " AS a_rejected_apart",
            "IF(light < heavy, heavy_rejections, light_rejections) - shared_rejected"
            " AS b_rejected_apart",
        )
    )
