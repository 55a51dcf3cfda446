"""Test physical plans with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql import functions as F

from milkrun.catalog import JOBS
from milkrun.incremental import upsert
from milkrun.plans import marts
from milkrun.quality import contract, duplicates, rules
from milkrun.schemas import MUNICIPALITIES, PICKUPS, RAW_TABLES
from milkrun.sources.extract import Extract
from milkrun.sources.loads import LoadStore
from tests.plans import get_physical_plan
from tests.rows import at, pickup

# Maximum number of shuffles allowed for each single-query job.
SHUFFLE_COUNTS = {
    "required_field_violations": 0,
    "range_violations": 0,
    "format_violations": 0,
    "future_pickups": 0,
    "pickup_lot_reconciliation": 1,
    "approx_volume_quantiles": 1,
    "moving_average_temperature_fill": 1,
    "cold_chain_episodes": 1,
    "derive_lots": 1,
    "weekly_acidity_monitor": 2,
    "late_arrival_report": 2,
    "over_capacity_pickups": 3,
    "producer_idle_capacity": 3,
    "volume_anomalies": 3,
    "freight_at_historic_cost": 4,
    "fault_profile": 5,
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "Cartesian|NestedLoop|BroadcastExchange|Python|SinglePartition"
)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def find_pickup_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "fact_coleta.parquet" in node]


@pytest.mark.parametrize(("name", "shuffles"), SHUFFLE_COUNTS.items())
def test_report_plan_is_scalable_and_within_shuffle_limit(
    spark, small_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))

    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    assert count_shuffles(plan) <= shuffles


def test_supplier_mart_scans_pickups_once_with_column_pruning(spark, small_dir):
    extract = Extract(spark, small_dir)
    monthly_df = marts.producer_months(extract.pickups, extract.lots)

    plan = get_physical_plan(
        marts.supplier_kpis(monthly_df, extract.producers, raw=True)
    )

    (scan,) = find_pickup_scans(plan)
    assert "Output [4]" in scan
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    assert count_shuffles(plan) <= 13


def test_logistics_mart_and_contract_report_meet_scan_and_shuffle_limits(
    spark, small_dir
):
    extract = Extract(spark, small_dir)
    monthly_df = marts.adjust_service_months_to_silver(
        marts.service_months(extract.pickups), extract.producers
    )
    tables = extract.tables(*RAW_TABLES, MUNICIPALITIES)

    logistics_plan = get_physical_plan(
        marts.logistics_kpis(monthly_df, extract.vehicles)
    )
    report_plan = get_physical_plan(
        rules.count_failures(tables, contract.all_rules(at("2025-04-01")))
    )

    assert (
        len(find_pickup_scans(logistics_plan)) == 1
        and count_shuffles(logistics_plan) <= 9
    )
    assert (
        len(find_pickup_scans(report_plan)) == 4 and count_shuffles(report_plan) <= 20
    )


def test_upsert_filters_history_before_shuffle(spark, small_dir, tmp_path):
    extract = Extract(spark, small_dir)
    store = LoadStore(spark, tmp_path)
    upsert.initialise_table(store, upsert.PICKUP_TABLE, extract.pickups)

    with store.load() as load:
        plan = get_physical_plan(
            upsert._find_unapplied_rows(load, upsert.PICKUP_TABLE, extract.pickup_feed)
        )

    scan_id = next(
        node for node in plan.split("\n\n") if "fact_coleta/load=" in node
    ).split()[0]
    plan_above_scan = plan[: plan.index(f"Scan parquet  {scan_id}")]
    assert (
        re.findall(r"\w*Join|\w*Exchange", plan_above_scan)[-1] == "BroadcastHashJoin"
    )


def test_skewed_near_duplicate_bucket_is_split_across_partitions(settings, table):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    pairs_df = duplicates.find_near_duplicate_pickups(
        table(PICKUPS, [pickup(str(n)) for n in range(1000)])
    )

    partition_counts = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert sum(partition_counts) == 1000 * 999 // 2
    assert max(partition_counts) < sum(partition_counts) / 2


def test_row_rule_predicates_are_pushed_down(spark, small_dir):
    (scan,) = find_pickup_scans(
        get_physical_plan(JOBS["range_violations"](spark, small_dir))
    )

    assert "PushedFilters: [Or(LessThanOrEqual(volume_coletado_l,0.0)" in scan
    assert "Output [3]" in scan


def test_top_three_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(JOBS["top_risk_producers"](spark, small_dir))

    assert "row_number(), 3, Partial" in plan
