"""Incremental jobs that run on an extract and its feeds in `data_dir`.

A job stores the extract in `out_dir`, or in a new directory under `spark.checkpoint.dir`, and
then replays the feed in `loads` consecutive loads. Jobs are idempotent: a rerun on the same
directory applies only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from milkrun.incremental import closing, marts, orphans, upsert
from milkrun.plans.silver import with_default_state
from milkrun.schemas import (
    FEED_BY_TABLE,
    FEED_ORDER,
    LOTS,
    PICKUPS,
    PRODUCERS,
    RAW_TABLES,
)
from milkrun.sources.extract import Extract
from milkrun.sources.loads import LoadStore
from milkrun.sources.replay import split_by_time

DEFAULT_LOAD_COUNT = 2


def _replay_feed(
    store: LoadStore,
    target: upsert.TargetTable,
    extract: DataFrame,
    feed: DataFrame,
    loads: int,
) -> None:
    upsert.initialise_table(store, target, extract)
    for batch in split_by_time(feed, "recebido_em", loads):
        upsert.load_increment(store, target, batch)


def _replay_mart_feeds(
    store: LoadStore,
    data: Extract,
    mart: marts.MartSpec,
    target_tables: list[str],
    loads: int,
) -> DataFrame:
    marts.initialise_marts(store, data.tables(*mart.sources), [mart])
    feeds = [
        split_by_time(data.table(FEED_BY_TABLE[table]), "recebido_em", loads)
        for table in target_tables
    ]
    for batches in zip(*feeds, strict=True):
        marts.update_marts(store, dict(zip(target_tables, batches, strict=True)))
    return store.read(mart.name)


def upsert_pickups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Upsert new, late and corrected pickups, rewriting only the affected daily partitions."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    _replay_feed(store, upsert.PICKUP_TABLE, data.pickups, data.pickup_feed, loads)
    return store.read(PICKUPS).drop(*FEED_ORDER)


def upsert_lots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Upsert new lots and test results, and flag the lots whose verdict changed."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    upsert.initialise_lots(store, data.lots)
    _replay_feed(store, upsert.LOT_TABLE, data.lots, data.lot_feed, loads)
    return upsert.verdict_changes(store.read(upsert.FIRST_STATUSES), store.read(LOTS))


def merge_producers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Merge the nightly producer feed into the register, with the default state filled in."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    register = with_default_state(data.producers)
    feed = with_default_state(data.producer_feed)
    _replay_feed(store, upsert.PRODUCER_TABLE, register, feed, loads)
    return (
        store.read(PRODUCERS)
        .drop("id_evento")
        .withColumnRenamed("recebido_em", "updated_at")
    )


def incremental_supplier_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Incrementally update the supplier mart with new or corrected pickups and lot verdicts."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    return _replay_mart_feeds(store, data, marts.SUPPLIERS, [PICKUPS, LOTS], loads)


def incremental_logistics_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Incrementally update the logistics mart with new or corrected pickups."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    return _replay_mart_feeds(store, data, marts.LOGISTICS, [PICKUPS], loads)


def incremental_register_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Incrementally update the supplier mart as producers are registered, renamed or moved."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    return _replay_mart_feeds(store, data, marts.SUPPLIERS, [PRODUCERS], loads)


def nightly_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the close for each day of the three feeds, and return what each close published."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    feeds = {table: data.table(feed) for table, feed in FEED_BY_TABLE.items()}
    closing.initialise_warehouse(store, data.tables(*RAW_TABLES))
    for day in closing.days_to_close(store, feeds):
        closing.close_day(store, feeds, day)
    return store.read(closing.CLOSES)


def recover_orphan_pickups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine orphan pickups and release them once their producer appears in the feed."""
    data = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    orphans.quarantine_orphans(store, data.pickups, data.producers)
    orphans.release_orphans(store, data.producer_feed)
    return orphans.get_orphan_history(store)
