"""Test that every job with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milkrun.catalog import JOBS, get_reference_sql
from milkrun.operators.ordered import HOT_GROUP_ROWS
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

MAIN_JOBS = [
    "full_refresh",
    "raw_load_typed",
    "silver_pickups",
    "gold_supplier_kpis",
    "gold_logistics_kpis",
    "contract_report",
    "trace_rejected_lots",
    "collection_networks",
    "contamination_exposure",
    "upsert_pickups",
]
ORDER_DEPENDENT_JOBS = [
    "volume_anomalies",
    "moving_average_temperature_fill",
    "cold_chain_episodes",
    "weekly_acidity_monitor",
    "truck_day_load",
    "fleet_peer_comparison",
    "rejection_blame",
]
FIXED_ROW_JOBS = [
    "full_refresh",
    "validated_refresh",
    "contract_report",
    "freshness_report",
    "fault_profile",
    "monthly_risk_rollup",
    "stream_csv_ingest",
]


def check(spark, name, data_dir) -> int:
    actual = JOBS[name](spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, get_reference_sql(JOBS[name])))
    return actual.num_rows


@pytest.fixture(scope="module")
def checked_on_odd_rows(request, spark, odd_dir):
    """Check the selected jobs concurrently, since they are mostly idle on such small inputs."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, name, odd_dir) for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases(checked_on_odd_rows, name):
    assert checked_on_odd_rows[name].result() > 0


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_matches_reference_sql_when_skewed_groups_are_split(
    spark, settings, odd_dir, name
):
    settings(
        {HOT_GROUP_ROWS: 1, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    assert check(spark, name, odd_dir) > 0
