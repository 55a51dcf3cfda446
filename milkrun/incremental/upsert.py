"""Upsert a feed into a stored table, keeping the latest feed row for each key.

Each stored row records its feed position (`recebido_em`, `id_evento`; null for rows of the
initial extract). A feed row only replaces an older row, so overlapping, replayed or out-of-order
loads produce the same final table.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import (
    with_match_flag,
    semi_join,
    not_null,
    bloom_filter_matches,
    bloom_semi_join,
    skew_join,
)
from milkrun.schemas import FEED_ORDER, LOTS, PICKUPS, PRODUCERS, VEHICLES, get_columns
from milkrun.session import run_concurrently
from milkrun.sources.loads import (
    ROW_ADDRESS,
    UNPARTITIONED,
    Load,
    LoadStore,
    day_partition,
)

FIRST_STATUSES = "first_lot_statuses"

_FEED_ORDER_SQL = ", ".join(FEED_ORDER)


@dataclass(frozen=True)
class TargetTable:
    """An upsert target: its table name, key column and SQL partition expression."""

    table: str
    key: str
    part: str

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for feed rows with a null key."""
        return f"{self.table}_quarantine"


PICKUP_TABLE = TargetTable(PICKUPS, "id_coleta", day_partition("data_hora_coleta"))
LOT_TABLE = TargetTable(LOTS, "id_lote_recebimento", day_partition("data_recebimento"))
PRODUCER_TABLE = TargetTable(PRODUCERS, "id_cooperado", UNPARTITIONED)
VEHICLE_TABLE = TargetTable(VEHICLES, "id_veiculo", UNPARTITIONED)
TARGETS = {t.table: t for t in (PICKUP_TABLE, LOT_TABLE, PRODUCER_TABLE, VEHICLE_TABLE)}


class ChangeSet(NamedTuple):
    """A load's changes: the affected partitions and the old and new rows of the changed keys."""

    parts: list[str]
    replaced: DataFrame
    arrivals: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The union of the old and new rows."""
        return self.replaced.unionByName(self.arrivals)


def seed(load: Load, target: TargetTable, extract: DataFrame) -> None:
    """Store the initial extract of a table with null feed positions."""
    initial_rows = extract.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS recebido_em",
        "CAST(NULL AS BIGINT) AS id_evento",
    )
    load.replace_parts(target.table, [], initial_rows, target.part)


def deduplicate_feed(
    feed: DataFrame, target: TargetTable, first: bool = False
) -> DataFrame:
    """Return each key's latest feed row (earliest if `first`) and all its partitions as `_parts`.

    `feed` may be a stream in update mode; Spark's state then tracks each key's partitions.
    """
    value_columns = [
        column for column in feed.columns if column not in (target.key, *FEED_ORDER)
    ]
    agg_func = "min" if first else "max"
    return (
        feed.filter(not_null(target.key))
        .groupBy(target.key)
        .agg(
            F.expr(
                f"{agg_func}(struct({_FEED_ORDER_SQL}, {', '.join(value_columns)})) AS standing"
            ),
            F.expr(f"collect_set({target.part}) AS _parts"),
        )
        .select(target.key, "standing.*", "_parts")
    )


def replace_rows(load: Load, target: TargetTable, changes: DataFrame) -> ChangeSet:
    """Replace all stored rows for each changed key with its row from `changes`.

    `_parts` lists the partitions that may contain the key, including its new one. No other
    partition is read or written. Keys flagged by the optional `_new` column skip the lookup.
    """
    load.declare(target.table, changes.drop("_parts", "_new").schema)
    changes_by_partition = changes.withColumn("_part", F.explode("_parts")).drop(
        "_parts"
    )
    staged, partitions = load.stage(target.table, changes_by_partition, "_part")
    incoming = staged.filter(f"_part = {target.part}").drop("_part", "_new")
    if not partitions:
        return ChangeSet(partitions, incoming, incoming)
    lookup_rows = staged.filter("NOT _new") if "_new" in staged.columns else staged
    matched = load.find(
        target.table,
        lambda df: bloom_semi_join(df, lookup_rows, target.key),
        partitions,
    )
    replaced = load.replace(f"{target.table}_replaced", matched)
    load.exchange(target.table, replaced, incoming, target.part)
    return ChangeSet(partitions, replaced.drop(*ROW_ADDRESS), incoming)


def _find_unapplied_rows(load: Load, target: TargetTable, feed: DataFrame) -> DataFrame:
    """Return each key's latest feed row if it is not yet applied, with the affected `_parts`.

    A correction can move a row to any day, so keys are looked up across the whole table. The scan
    reads only the key, the partition column and the feed position, and shuffles only the rows
    that pass a Bloom filter of the feed's keys.
    """

    def filter_by_feed_keys(stored: DataFrame) -> DataFrame:
        return bloom_filter_matches(
            stored.filter(not_null(target.key)), feed, target.key
        )

    stored_positions = (
        load.find(target.table, filter_by_feed_keys)
        .withColumn("_part", F.expr(target.part))
        .groupBy(target.key)
        .agg(
            F.expr("collect_set(_part) AS _held_in"),
            F.expr(f"max(struct({_FEED_ORDER_SQL})) AS _held"),
        )
    )
    affected_partitions_sql = (
        f"array_union(coalesce(_held_in, array()), array({target.part}))"
    )
    return (
        deduplicate_feed(feed, target)
        .join(stored_positions, target.key, "left")
        .filter(f"_held IS NULL OR struct({_FEED_ORDER_SQL}) > _held")
        .withColumns(
            {"_parts": F.expr(affected_partitions_sql), "_new": F.expr("_held IS NULL")}
        )
        .drop("_held_in", "_held")
    )


def upsert(load: Load, target: TargetTable, feed: DataFrame) -> ChangeSet:
    """Upsert feed rows into a stored table and quarantine those with a null key."""
    null_key_rows = feed.filter(f"{target.key} IS NULL")
    change_set, _ = run_concurrently(
        load.spark,
        [
            lambda: replace_rows(
                load, target, _find_unapplied_rows(load, target, feed)
            ),
            lambda: load.append_unseen(target.quarantine, null_key_rows, "id_evento"),
        ],
    )
    return change_set


def initialise_table(store: LoadStore, target: TargetTable, extract: DataFrame) -> None:
    """Seed a store from a table's initial extract. No-op if the store has committed loads."""
    if not store.committed_loads():
        with store.load() as load:
            seed(load, target, extract)


def initialise_lots(store: LoadStore, extract: DataFrame) -> None:
    """Like `initialise_table`, but also snapshot the statuses so no old version is needed."""
    if not store.committed_loads():
        with store.load() as load:
            write_statuses = partial(
                load.append, FIRST_STATUSES, extract[LOT_TABLE.key, "status_lote"]
            )
            run_concurrently(
                store.spark, [partial(seed, load, LOT_TABLE, extract), write_statuses]
            )


def load_increment(store: LoadStore, target: TargetTable, feed: DataFrame) -> None:
    """Upsert feed rows in one atomic load."""
    with store.load() as load:
        upsert(load, target, feed)


def verdict_changes(first: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current lots, labelled with how the feed changed them since the `first` extract.

    `outcome` is `kept`, `replaced` or `inserted`. `verdict_changed` flags a replaced lot whose
    status differs from every status that the extract had for its key.
    """
    key = LOT_TABLE.key
    columns = get_columns(LOTS)
    upserted = current.filter("id_evento IS NOT NULL")
    initial_statuses = (
        semi_join(first, upserted, key).select(key, "status_lote").distinct()
    )
    status_lookup = initial_statuses.withColumn("confirmed", F.lit(True))
    compared = skew_join(
        with_match_flag(upserted, initial_statuses, key, "known"),
        status_lookup,
        [key, "status_lote"],
        "left",
        nulls_match=True,
    ).selectExpr(
        *columns,
        "IF(known, 'replaced', 'inserted') AS outcome",
        "known AND confirmed IS NULL AS verdict_changed",
    )
    unchanged = current.filter("id_evento IS NULL")
    return compared.union(unchanged.selectExpr(*columns, "'kept'", "false"))
