"""Reports of rows that violate the data contract, for manual correction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import MIN_PH
from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.operators.joins import not_null, union_by_name
from milkrun.quality import contract
from milkrun.quality.rules import count_failures, with_failure_reasons
from milkrun.schemas import (
    PICKUP_FEED,
    PICKUPS,
    RAW_TABLES,
    VEHICLES,
    Tables,
    get_primary_key,
)
from milkrun.sources.warehouse import Screened, Warehouse


def report_contract(warehouse: Warehouse, tables: Tables, as_of: datetime) -> DataFrame:
    """Write and return failure counts per rule. `tables` holds the raw and municipality tables."""
    return warehouse.replace(
        "contract_report", count_failures(tables, contract.all_rules(as_of))
    )


def validate_pickups(warehouse: Warehouse, tables: Tables, as_of: datetime) -> Screened:
    """Write each pickup as valid or quarantined. Quarantined rows list all failure `reasons`."""
    flagged_df = with_failure_reasons(
        tables, PICKUPS, contract.pickup_quarantine_rules(as_of)
    )
    return warehouse.replace_screened(
        f"screened_{PICKUPS}", flagged_df, F.expr(not_null("reasons"))
    )


def find_missing_values(tables: Tables) -> DataFrame:
    """Return one row per raw row with nulls in required columns, listed in `missing_columns`."""

    def find_in_table(table: str) -> DataFrame:
        rule_groups = {
            rule.column: [rule]
            for rule in contract.REQUIRED_VALUES
            if rule.table == table
        }
        incomplete_df = tables[table].filter(f"NOT ({not_null(*rule_groups)})")
        return with_failure_reasons(
            {table: incomplete_df}, table, rule_groups
        ).selectExpr(
            f"'{table}' AS table_name",
            f"CAST({get_primary_key(table)} AS STRING) AS row_key",
            "reasons AS missing_columns",
        )

    return union_by_name(map(find_in_table, RAW_TABLES))


def find_future_dated_pickups(
    pickups: DataFrame, feed: DataFrame, extracted_at: datetime
) -> DataFrame:
    """Return pickups timestamped after their load time, which indicates an incorrect device clock.

    The load time is `extracted_at` for extract rows and the arrival time for feed rows.
    """
    sources = [
        (PICKUPS, pickups, timestamp_ntz_literal(extracted_at)),
        (PICKUP_FEED, feed, F.col("recebido_em")),
    ]
    return union_by_name(
        df.withColumn("as_of", load_time)
        .filter("data_hora_coleta > as_of")
        .selectExpr(
            f"'{table}' AS table_name",
            "id_coleta",
            "id_veiculo",
            "data_hora_coleta",
            "as_of",
            "datediff(CAST(data_hora_coleta AS DATE), CAST(as_of AS DATE)) AS days_ahead",
        )
        for table, df, load_time in sources
    )


def find_over_capacity_pickups(pickups: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return individual pickups that exceed their truck's capacity, with the excess in litres."""
    return contract.WITHIN_TANK_CAPACITY.violations(
        {PICKUPS: pickups, VEHICLES: vehicles}
    ).selectExpr(
        "id_coleta",
        "id_veiculo",
        "volume_coletado_l",
        "capacidade_carga_l",
        "volume_coletado_l - capacidade_carga_l AS excess_l",
    )


def find_unrejected_bad_ph_lots(lots: DataFrame) -> DataFrame:
    """Return lots that were not rejected despite being too acidic or too alkaline."""
    ph_category = F.when(F.col("acidez_ph") < MIN_PH, "acid").otherwise("alkaline")
    return lots.filter(contract.PH_MATCHES_STATUS.broken()).withColumn(
        "side", ph_category
    )


def find_status_reason_mismatches(lots: DataFrame) -> DataFrame:
    """Return rejected lots without a rejection reason, and approved lots with one."""
    violation = F.expr(
        "IF(motivo_rejeicao IS NULL, 'missing_reason', 'unexpected_reason')"
    )
    return lots.filter(contract.REASON_MATCHES_STATUS.broken()).withColumn(
        "violation", violation
    )
