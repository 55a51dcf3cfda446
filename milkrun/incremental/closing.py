"""Nightly close: apply one day's feeds to raw, silver and both marts in a single atomic load.

A day becomes visible to readers only once all its tables are complete. An interrupted load commits
nothing, and rerunning a close is idempotent: it only rewrites the exports.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milkrun.functions.calendar import timestamp_ntz_literal
from milkrun.incremental import marts
from milkrun.incremental.upsert import LOT_TABLE, PICKUP_TABLE, TARGETS, ChangeSet
from milkrun.operators.joins import with_match_flag, bloom_semi_join, union_by_name
from milkrun.plans.marts import LOGISTICS_MART, SUPPLIER_MART, export
from milkrun.plans.silver import (
    SILVER_LOTS,
    SILVER_PICKUPS,
    cleanse_pickups,
    cleanse_stored_pickups,
)
from milkrun.schemas import FEED_ORDER, LOTS, PICKUPS, PRODUCERS, Tables
from milkrun.session import run_concurrently
from milkrun.sources.loads import ROW_ADDRESS, Load, LoadStore
from milkrun.sources.warehouse import Warehouse

CLOSES = "closes"

# Metrics recorded for each close: column DDL -> (source table, expression to sum).
_CLOSE_METRICS = {
    "producers bigint": (PRODUCERS, "1"),
    "raw_pickups bigint": (PICKUPS, "1"),
    "silver_pickups bigint": (SILVER_PICKUPS, "1"),
    "lots bigint": (SILVER_LOTS, "1"),
    "supplier_rows bigint": (SUPPLIER_MART, "1"),
    "fleet_rows bigint": (LOGISTICS_MART, "1"),
    "litres double": (SUPPLIER_MART, "volume_total_lt"),
    "risk_litres double": (SUPPLIER_MART, "volume_risco_lt"),
    "rejected_entries bigint": (SUPPLIER_MART, "qtd_lotes_rejeitados"),
    "fleet_stops bigint": (LOGISTICS_MART, "qtd_paradas_coleta"),
    "fleet_days bigint": (LOGISTICS_MART, "dias_operacao"),
}


def initialise_warehouse(store: LoadStore, tables: Tables) -> None:
    """Build all layers from an initial extract. No-op if the store has any committed loads."""
    if store.committed_loads():
        return
    with store.load() as load:
        schema_ddl = ", ".join(["close_day date", "set_aside bigint", *_CLOSE_METRICS])
        load.declare(CLOSES, StructType.fromDDL(schema_ddl))
        marts.seed_marts(load, tables)
        joined, regular = cleanse_stored_pickups(
            load.read(PICKUPS), load.read(PRODUCERS)
        )
        lots = load.read(LOTS).drop(*FEED_ORDER)
        steps = [
            partial(
                load.replace_parts,
                SILVER_PICKUPS,
                [],
                joined,
                PICKUP_TABLE.part,
                regular,
            ),
            partial(
                load.replace_parts, SILVER_LOTS, [], lots.limit(0), LOT_TABLE.part, lots
            ),
        ]
        run_concurrently(store.spark, steps)


def _get_last_closed_day(store: LoadStore) -> date:
    return date.fromisoformat(store.version().notes.get("closed", date.min.isoformat()))


def days_to_close(store: LoadStore, feeds: Tables) -> list[date]:
    """Return the sorted dates on which any feed received rows, on or after the last closed day."""
    received_days = union_by_name(
        feed.selectExpr("date(recebido_em) AS day") for feed in feeds.values()
    )
    pending_days = received_days.filter(
        f"day >= DATE '{_get_last_closed_day(store)}'"
    ).distinct()
    return sorted(row.day for row in pending_days.collect())


def _find_rows_with_changed_ids(
    load: Load, table: str, key: str, change_set: ChangeSet
) -> DataFrame:
    return load.find(
        table,
        lambda df: bloom_semi_join(df, change_set.replaced, key),
        change_set.parts,
    )


def _reweighted_pickups(
    load: Load, table: str, changes: Mapping[str, ChangeSet]
) -> DataFrame:
    """Return unchanged raw or silver pickups whose producer's weight has changed."""
    reweighted = marts.reweighted_producers(changes[PRODUCERS])
    affected_pickups = load.find(
        table, lambda df: bloom_semi_join(df, reweighted, "id_cooperado")
    )
    if PICKUPS not in changes:
        return affected_pickups
    flagged = with_match_flag(
        affected_pickups, changes[PICKUPS].arrivals, PICKUP_TABLE.key, "_changed"
    )
    return flagged.filter("NOT _changed").drop("_changed")


def _update_silver_pickups(load: Load, changes: Mapping[str, ChangeSet]) -> None:
    stale_dfs, raw_dfs = [], []
    if PICKUPS in changes:
        stale_dfs.append(
            _find_rows_with_changed_ids(
                load, SILVER_PICKUPS, PICKUP_TABLE.key, changes[PICKUPS]
            )
        )
        raw_dfs.append(changes[PICKUPS].arrivals)
    if PRODUCERS in changes:
        stale_dfs.append(_reweighted_pickups(load, SILVER_PICKUPS, changes))
        raw_dfs.append(_reweighted_pickups(load, PICKUPS, changes))
    if stale_dfs:
        old_rows = load.replace(f"{SILVER_PICKUPS}_replaced", union_by_name(stale_dfs))
        new_rows = cleanse_pickups(union_by_name(raw_dfs), load.read(PRODUCERS))
        load.exchange(SILVER_PICKUPS, old_rows, new_rows, PICKUP_TABLE.part)


def _update_silver_lots(load: Load, changes: Mapping[str, ChangeSet]) -> None:
    if LOTS in changes:
        stale_df = _find_rows_with_changed_ids(
            load, SILVER_LOTS, LOT_TABLE.key, changes[LOTS]
        )
        old_rows = load.replace(f"{SILVER_LOTS}_replaced", stale_df)
        load.exchange(
            SILVER_LOTS,
            old_rows,
            changes[LOTS].arrivals.drop(*FEED_ORDER),
            LOT_TABLE.part,
        )


def _compute_close_metrics(load: Load, day: date, received: Tables) -> DataFrame:
    exprs_by_table: dict[str, list[str]] = {}
    for column_ddl, (table, expr) in _CLOSE_METRICS.items():
        exprs_by_table.setdefault(table, []).append(
            f"{expr} AS {column_ddl.split()[0]}"
        )
    metric_dfs = [
        load.read(table).selectExpr(*exprs) for table, exprs in exprs_by_table.items()
    ]
    metric_dfs += [
        df.selectExpr(f"int({TARGETS[table].key} IS NULL) AS set_aside")
        for table, df in received.items()
    ]
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in load.read(CLOSES).columns[1:]
    ]
    return union_by_name(metric_dfs).selectExpr(
        f"DATE '{day}' AS close_day", *sum_exprs
    )


def close_day(store: LoadStore, feeds: Tables, day: date) -> None:
    """Apply the feed rows received since the last close, through the end of `day`.

    `feeds` is keyed by target table. The close appends a row of metrics to `CLOSES` and overwrites
    the mart exports in the store's folder.
    """
    if day > (last_closed := _get_last_closed_day(store)):
        start, end = (
            timestamp_ntz_literal(close_date + timedelta(days=1))
            for close_date in (last_closed, day)
        )
        in_window = (F.col("recebido_em") >= start) & (F.col("recebido_em") < end)
        received = {table: feed.filter(in_window) for table, feed in feeds.items()}
        with store.load() as load:
            changes = marts.apply_feeds(load, received)
            steps = (_update_silver_pickups, _update_silver_lots, marts.rework_marts)
            run_concurrently(
                store.spark, [partial(step, load, changes) for step in steps]
            )
            load.append(CLOSES, _compute_close_metrics(load, day, received))
            load.notes["closed"] = day.isoformat()
    version = store.version()
    mart_tables = {mart.name: version.read(mart.name) for mart in marts.BOTH}
    export(Warehouse(store.spark, store.folder), mart_tables)
