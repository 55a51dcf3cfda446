"""Incremental maintenance of the gold marts, with the same result as a full rebuild.

One store holds the source tables and, for each mart, monthly summaries of the raw pickups. A fact
load recomputes the summaries of the affected (owner, month) pairs, where an owner is a producer
or a truck. The registers (dimension tables) are joined only when summaries are rolled up into
mart rows, so a register load reads no pickups. Summaries are recomputed rather than adjusted by
deltas, so rounding errors do not accumulate.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.incremental.upsert import TARGETS, ChangeSet, seed, upsert
from milkrun.operators.joins import (
    semi_join,
    split_by_bloom_filter,
    bloom_semi_join,
    skew_join,
    union_by_name,
)
from milkrun.plans import marts
from milkrun.plans.silver import split_by_registration
from milkrun.plans.truck_days import MONTH, TRUCK_DAY, with_lot_date, with_pickup_date
from milkrun.schemas import LOTS, PICKUPS, PRODUCERS, VEHICLES, Tables
from milkrun.session import run_concurrently
from milkrun.sources.loads import Load, LoadStore, month_partition, month_of

SUMMARY_PARTITION = month_partition("month")

# Number of hash partitions per mart. A load rewrites only the partitions with changed rows.
MART_PARTITIONS = 16


@dataclass(frozen=True)
class MartSpec:
    """Definition of an incrementally maintained mart.

    `summarise` aggregates the `facts` into the `summaries` table by `owner` and month. The mart
    key is the `identity` columns of the owners' `register`. `prepare` builds the two arguments
    of `roll_up` from the summaries and the registers.
    """

    name: str
    identity: list[str]
    summaries: str
    facts: tuple[str, ...]
    summarise: Callable[..., DataFrame]
    owner: str
    register: str
    prepare: Callable[[DataFrame, Tables], tuple[DataFrame, DataFrame]]
    roll_up: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def registers(self) -> set[str]:
        """The registers on which the mart depends. Only registered producers' pickups count."""
        return {PRODUCERS, self.register}

    @property
    def sources(self) -> set[str]:
        """The source tables on which the mart depends."""
        return {*self.facts, *self.registers}

    @property
    def part(self) -> str:
        """The SQL expression that assigns a mart row to a partition."""
        return f"string(pmod(xxhash64({', '.join(self.identity)}), {MART_PARTITIONS}))"


def _merge_truck_summaries(
    service_months: DataFrame, producers: DataFrame
) -> DataFrame:
    """Merge stored summaries by truck and month, adjusted to match the silver pickups."""
    to_adjust, regular = split_by_registration(service_months, producers)
    return marts.merge_truck_months(
        union_by_name(
            [regular, marts.adjust_service_months_to_silver(to_adjust, producers)]
        )
    )


SUPPLIERS = MartSpec(
    name=marts.SUPPLIER_MART,
    identity=marts.FARM,
    summaries="producer_months",
    facts=(PICKUPS, LOTS),
    summarise=marts.producer_months,
    owner="id_cooperado",
    register=PRODUCERS,
    prepare=lambda summaries, registers: (
        summaries,
        marts.farm_register(registers[PRODUCERS], raw=True),
    ),
    roll_up=marts.farm_kpis,
)
LOGISTICS = MartSpec(
    name=marts.LOGISTICS_MART,
    identity=marts.TRUCK,
    summaries="truck_months",
    facts=(PICKUPS,),
    summarise=marts.service_months,
    owner="id_veiculo",
    register=VEHICLES,
    prepare=lambda summaries, registers: (
        _merge_truck_summaries(summaries, registers[PRODUCERS]),
        registers[VEHICLES],
    ),
    roll_up=marts.logistics_kpis,
)
BOTH = (SUPPLIERS, LOGISTICS)


def republish(
    load: Load,
    mart: MartSpec,
    summaries: DataFrame,
    register: DataFrame,
    affected: DataFrame,
) -> None:
    """Recompute the mart rows for the keys of the `affected` register rows; keep the rest."""
    affected_keys, partitions = load.stage(
        mart.name, affected.select(mart.identity).distinct(), mart.part
    )
    matching_register_rows = skew_join(
        register, affected_keys, mart.identity, "left_semi", nulls_match=True
    )
    recomputed = mart.roll_up(summaries, matching_register_rows)
    load.declare(mart.name, recomputed.schema)
    if partitions:
        stored = load.read(mart.name, partitions)
        unchanged = skew_join(
            stored, affected_keys, mart.identity, "left_anti", nulls_match=True
        )
        load.replace_parts(
            mart.name, partitions, unchanged.unionByName(recomputed), mart.part
        )


def reweighted_producers(change: ChangeSet) -> DataFrame:
    """Return producers whose register row count, and hence their pickups' weight, changed.

    An upsert leaves one row per id, so these are the ids that previously had no row or duplicates.
    """
    return (
        change.rows.groupBy("id_cooperado").count().filter("count != 2").drop("count")
    )


def _find_affected_pickups(load: Load, table: str, change: ChangeSet) -> DataFrame:
    """Return the pickups affected by a change to a fact table."""
    if table == PICKUPS:
        return with_pickup_date(change.rows)
    lots = with_lot_date(change.rows)
    return load.find(
        PICKUPS,
        lambda df: bloom_semi_join(with_pickup_date(df), lots, TRUCK_DAY),
        change.parts,
    )


def _recompute_summaries(
    load: Load, mart: MartSpec, affected_pickups: list[DataFrame]
) -> DataFrame:
    """Recompute the summaries for the pickups' (owner, month) keys and return those keys."""
    key_columns = [mart.owner, "month"]
    affected_keys = union_by_name(
        pickups.selectExpr(mart.owner, MONTH) for pickups in affected_pickups
    ).distinct()
    affected_keys, months = load.stage(mart.summaries, affected_keys, SUMMARY_PARTITION)

    def read_affected_months(table: str) -> DataFrame:
        return load.read(
            table, [day for day in load.parts(table) if month_of(day) in months]
        )

    pickups, *other_facts = map(read_affected_months, mart.facts)
    pickups = with_pickup_date(pickups).withColumn("month", F.expr(MONTH))
    # Both tables use the same Bloom filter, so a false positive only causes extra recomputation.
    to_recompute, _ = split_by_bloom_filter(pickups, affected_keys, key_columns)
    _, unchanged = split_by_bloom_filter(
        load.read(mart.summaries, months), affected_keys, key_columns
    )
    load.replace_parts(
        mart.summaries,
        months,
        mart.summarise(to_recompute, *other_facts),
        SUMMARY_PARTITION,
        unchanged,
    )
    return affected_keys


def _refresh_mart(load: Load, mart: MartSpec, changes: Mapping[str, ChangeSet]) -> None:
    registers = {table: load.read(table) for table in mart.registers}
    affected_owners = []
    if affected_pickups := [
        _find_affected_pickups(load, t, changes[t]) for t in mart.facts if t in changes
    ]:
        affected_owners.append(_recompute_summaries(load, mart, affected_pickups))
    summaries = load.read(mart.summaries)
    if PRODUCERS in changes and mart.register != PRODUCERS:
        reweighted = reweighted_producers(changes[PRODUCERS])
        affected_owners.append(bloom_semi_join(summaries, reweighted, "id_cooperado"))

    # A changed register row affects the mart rows for both its old and its new mart key.
    affected_rows = [changes[mart.register].rows] if mart.register in changes else []
    if affected_owners:
        affected_rows.append(
            semi_join(
                registers[mart.register], union_by_name(affected_owners), mart.owner
            )
        )
    if affected_rows:
        republish(
            load,
            mart,
            *mart.prepare(summaries, registers),
            union_by_name(affected_rows),
        )


def seed_marts(
    load: Load, tables: Tables, mart_specs: Sequence[MartSpec] = BOTH
) -> None:
    """Store the initial extract and build the given marts from it."""

    def publish(mart: MartSpec) -> None:
        load.append(
            mart.summaries,
            mart.summarise(*(tables[t] for t in mart.facts)),
            SUMMARY_PARTITION,
        )
        mart_df = mart.roll_up(*mart.prepare(load.read(mart.summaries), tables))
        load.append(mart.name, mart_df, mart.part)

    load.notes["marts"] = [mart.name for mart in mart_specs]
    seed_tasks = [
        partial(seed, load, TARGETS[table], df) for table, df in tables.items()
    ]
    run_concurrently(
        load.spark, [*seed_tasks, *(partial(publish, mart) for mart in mart_specs)]
    )


def apply_feeds(load: Load, feeds: Tables) -> dict[str, ChangeSet]:
    """Upsert the feeds, keyed by target table, and return the non-empty change sets."""
    upsert_tasks = [
        partial(upsert, load, TARGETS[table], feed) for table, feed in feeds.items()
    ]
    results = zip(feeds, run_concurrently(load.spark, upsert_tasks), strict=True)
    return {table: change for table, change in results if change.parts}


def rework_marts(load: Load, changes: Mapping[str, ChangeSet]) -> None:
    """Refresh the stored marts to reflect this load's changes."""
    mart_specs = [mart for mart in BOTH if mart.name in load.notes["marts"]]
    run_concurrently(
        load.spark, [partial(_refresh_mart, load, mart, changes) for mart in mart_specs]
    )


def initialise_marts(
    store: LoadStore, tables: Tables, mart_specs: Sequence[MartSpec] = BOTH
) -> None:
    """Seed a store from the initial extract. No-op if the store has committed loads."""
    if not store.committed_loads():
        with store.load() as load:
            seed_marts(load, tables, mart_specs)


def update_marts(store: LoadStore, feeds: Tables) -> None:
    """Upsert the feeds, keyed by target table, and refresh the marts in one atomic load."""
    with store.load() as load:
        rework_marts(load, apply_feeds(load, feeds))
