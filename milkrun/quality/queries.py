"""Data quality checks that run on the extract in `data_dir`.

Output tables are written to `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milkrun.domain import EXTRACT_TAKEN_AT
from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.quality import (
    contract,
    duplicates,
    municipalities,
    profile,
    timeliness,
    violations,
)
from milkrun.quality.rules import list_violations
from milkrun.schemas import (
    LOT_FEED,
    LOTS,
    MUNICIPALITIES,
    PICKUP_FEED,
    PICKUPS,
    PRODUCER_FEED,
    PRODUCERS,
    RAW_TABLES,
    VEHICLES,
)
from milkrun.session import repartition_if_small
from milkrun.sources.extract import Extract
from milkrun.sources.warehouse import Warehouse

# Time of the evening freshness check on the last day covered by the standard feeds.
FEEDS_CHECKED_AT = datetime(2025, 4, 7, 18)


def contract_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = EXTRACT_TAKEN_AT,
) -> DataFrame:
    """Count the failures for each rule in the data contract."""
    tables = Extract(spark, data_dir).tables(*RAW_TABLES, MUNICIPALITIES)
    return violations.report_contract(Warehouse(spark, out_dir), tables, as_of)


def quarantine_pickups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = EXTRACT_TAKEN_AT,
) -> DataFrame:
    """Write valid and quarantined pickups separately; return the latter with all failure reasons."""
    tables = Extract(spark, data_dir).tables(PICKUPS, PRODUCERS, VEHICLES)
    warehouse = Warehouse(spark, out_dir)
    validation_result = violations.validate_pickups(warehouse, tables, as_of)
    warehouse.report("screening_counts", **warehouse.row_counts)
    return validation_result.quarantine


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with nulls in required columns."""
    return violations.find_missing_values(Extract(spark, data_dir).tables(*RAW_TABLES))


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys and truck-days with multiple lots."""
    return duplicates.find_duplicate_keys(Extract(spark, data_dir).tables(*RAW_TABLES))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List farm capacities, costs, volumes and distances that are out of range."""
    tables = Extract(spark, data_dir).tables(PRODUCERS, VEHICLES, PICKUPS)
    return list_violations(tables, contract.MEASURE_RANGES, "double")


def allowed_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tank sizes and lot statuses that are not among the allowed values."""
    tables = Extract(spark, data_dir).tables(VEHICLES, LOTS)
    return list_violations(tables, contract.ALLOWED_VALUES, "string")


def format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed licence plates and pickup IDs."""
    tables = Extract(spark, data_dir).tables(VEHICLES, PICKUPS)
    return list_violations(tables, contract.FORMATS, "string")


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pickups and lots that reference an unregistered producer or truck."""
    tables = Extract(spark, data_dir).tables(*RAW_TABLES)
    violations_df = list_violations(tables, contract.FOREIGN_KEYS, "bigint")
    return violations_df.withColumnRenamed("bad_value", "missing_id")


def future_pickups(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TAKEN_AT
) -> DataFrame:
    """List pickups whose timestamp is later than their load time."""
    extract = Extract(spark, data_dir)
    return violations.find_future_dated_pickups(
        extract.pickups, extract.pickup_feed, as_of
    )


def over_capacity_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List individual pickups that exceed their truck's tank capacity."""
    extract = Extract(spark, data_dir)
    return violations.find_over_capacity_pickups(extract.pickups, extract.vehicles)


def acidity_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lots that were not rejected despite an out-of-range pH."""
    return violations.find_unrejected_bad_ph_lots(Extract(spark, data_dir).lots)


def status_reason_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lots whose rejection reason is inconsistent with their status."""
    return violations.find_status_reason_mismatches(Extract(spark, data_dir).lots)


def conform_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default state and the official municipality spelling to each producer."""
    extract = Extract(spark, data_dir)
    return municipalities.conform_municipalities(
        extract.producers, extract.municipalities
    )


def municipality_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a match from the reference table for each misspelt municipality."""
    extract = Extract(spark, data_dir)
    return municipalities.suggest_municipalities(
        extract.producers, extract.municipalities
    )


def freshness_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = FEEDS_CHECKED_AT,
) -> DataFrame:
    """Check each feed against its freshness SLA and write an alert for each stale feed."""
    feeds = Extract(spark, data_dir).tables(PRODUCER_FEED, PICKUP_FEED, LOT_FEED)
    warehouse = Warehouse(spark, out_dir)
    report = warehouse.replace(
        "freshness_report", timeliness.check_freshness(feeds, as_of)
    )
    alerts = (
        report.filter("stale")
        .drop("stale")
        .withColumn("raised_at", timestamp_ntz_literal(as_of))
    )
    warehouse.replace("freshness_alerts", alerts)
    return report


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving pickups and lots per arrival date."""
    return timeliness.summarize_arrival_delays(
        Extract(spark, data_dir).tables(PICKUP_FEED, LOT_FEED)
    )


def fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor failures, orphan pickups, rejected lots and invalid pH, daily and in total."""
    extract = Extract(spark, data_dir)
    return profile.count_faults_per_day(
        extract.pickups, extract.lots, extract.producers
    )


def pickup_lot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each truck-day's pickups with the lots recorded by the factory."""
    extract = Extract(spark, data_dir)
    return profile.reconcile_truck_days(extract.pickups, extract.lots)


def double_entry_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pickups: the same stop recorded under different IDs."""
    return duplicates.find_near_duplicate_pickups(Extract(spark, data_dir).pickups)


def double_counted_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate rows inflate each producer's supplier mart volume, and why."""
    extract = Extract(spark, data_dir)
    return duplicates.double_counted_litres(
        extract.pickups, extract.lots, extract.producers
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null count, approximate distinct count and numeric statistics."""
    extract = Extract(spark, data_dir)
    return profile.profile_columns(
        {table: repartition_if_small(extract.table(table)) for table in RAW_TABLES}
    )
