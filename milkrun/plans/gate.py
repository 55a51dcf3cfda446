"""A full refresh with a quality gate that enforces key and not-null constraints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import union_by_name
from milkrun.plans.refresh import build_gold, build_silver
from milkrun.quality import contract
from milkrun.quality.rules import flag_violations
from milkrun.schemas import (
    LOTS,
    PICKUPS,
    PRODUCERS,
    RAW_TABLES,
    VEHICLES,
    Tables,
    get_columns,
)
from milkrun.session import run_concurrently
from milkrun.sources.warehouse import VALID, Screened, Warehouse, summary_table

# In priority order: a row's outcome is the first rule group it violates.
_QUARANTINE_RULES = {
    "missing_value": contract.REQUIRED_VALUES,
    "duplicate_key": contract.PRIMARY_KEYS,
    "unknown_reference": contract.FOREIGN_KEYS,
}


def _gate_table_name(table: str) -> str:
    return f"gate_{table}"


def _validate_table(warehouse: Warehouse, tables: Tables, table: str) -> Screened:
    flagged = flag_violations(tables, table, _QUARANTINE_RULES)
    outcome = F.coalesce(
        *(F.when(F.col(name), name) for name in _QUARANTINE_RULES), F.lit("accepted")
    )
    classified = flagged.select(*get_columns(table), outcome.alias("outcome"))
    return warehouse.replace_screened(
        _gate_table_name(table), classified, F.col("outcome") != "accepted"
    )


def _count_quarantined(table: str, quarantine: DataFrame) -> DataFrame:
    counts = quarantine.selectExpr(
        f"'{table}' AS table_name",
        *(f"count_if(outcome = '{name}') AS {name}" for name in _QUARANTINE_RULES),
    )
    return counts.unpivot("table_name", list(_QUARANTINE_RULES), "outcome", "row_count")


def run_gated_refresh(warehouse: Warehouse, tables: Tables) -> DataFrame:
    """Validate the four source tables, then rebuild silver and gold from the accepted rows.

    Nothing is written if a table does not match its declared schema. Dimensions are validated
    first, so a fact that references a quarantined producer or truck is quarantined too. Invalid
    rows are stored with their outcome. Returns row counts per table and outcome.
    """
    for table in RAW_TABLES:
        contract.validate_schema(table, tables[table])

    accepted = dict(tables)
    quarantine_counts = []
    for stage in ((PRODUCERS, VEHICLES), (PICKUPS, LOTS)):
        validations = [
            partial(_validate_table, warehouse, accepted, table) for table in stage
        ]
        for table, result in zip(
            stage, run_concurrently(warehouse.spark, validations), strict=True
        ):
            accepted[table] = result.valid.drop("outcome")
            quarantine_counts.append(_count_quarantined(table, result.quarantine))

    published = build_gold(warehouse, {**accepted, **build_silver(warehouse, accepted)})

    counts = warehouse.row_counts
    summary_rows = [
        (t, "accepted", counts[f"{_gate_table_name(t)}/{VALID}"]) for t in RAW_TABLES
    ]
    summary_rows += [(mart, "published", counts[mart]) for mart in published]
    schema = "table_name string, outcome string, row_count bigint"
    return union_by_name(
        [summary_table(warehouse.spark, summary_rows, schema), *quarantine_counts]
    )
