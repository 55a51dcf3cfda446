"""Entry points that backfill each streaming job from the extract in `data_dir`.

Source rows are replayed in micro-batches of up to roughly `batch_bytes`, and the output table is
returned once all are processed. Output is written to `out_dir`, or to a new directory under
`spark.checkpoint.dir`. Rerunning with the same directory resumes the backfill where it stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.plans import silver
from milkrun.plans.marts import LOGISTICS_MART
from milkrun.schemas import FEED_ORDER, LOTS, PICKUP_FEED, PICKUPS, get_columns
from milkrun.sources.csv_files import write_csv
from milkrun.sources.extract import Extract
from milkrun.sources.files import Journal
from milkrun.sources.loads import LoadStore
from milkrun.sources.warehouse import Warehouse
from milkrun.streaming import feed, ingest, pickups, service, settling
from milkrun.streaming.backfill import BATCH_BYTES, StartedQueries, backfill, run_waves

FILE_WAVES = 2


def _filter_to_wave(rows: DataFrame, key: str, wave: int) -> DataFrame:
    """Return the rows whose `key` hashes to `wave`. The waves cover every row exactly once."""
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(FILE_WAVES)) == wave)


def stream_silver_pickups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Cleanse pickups in micro-batches and report the number of dropped rows."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    start_query = partial(pickups.start_silver, warehouse, producers=extract.producers)
    backfill(extract, [PICKUPS], warehouse.folder, start_query, batch_bytes)
    cleansed = warehouse.read(
        silver.SILVER_PICKUPS, silver.fill_failed_sensors(extract.pickups).schema
    )
    warehouse.report(
        "silver_counts",
        **silver.reconcile_counts(extract.pickups.count(), cleansed.count()),
    )
    return cleansed


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Raise alerts for rejected lots and temperature excursions as they arrive."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    start_query = partial(pickups.start_alerts, warehouse)
    backfill(extract, [PICKUPS, LOTS], warehouse.folder, start_query, batch_bytes)
    return warehouse.read(
        pickups.ALERTS, pickups.build_alerts(extract.pickups, extract.lots).schema
    )


def stream_pickups_at_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Identify the pickups that belong to rejected lots, regardless of arrival order."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    start_query = partial(pickups.start_pickups_at_risk, store)
    backfill(extract, [PICKUPS, LOTS], store.folder, start_query, batch_bytes)
    return store.read(pickups.PICKUPS_AT_RISK)


def stream_logistics_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the logistics mart from the pickup stream."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    registers = {"producers": extract.producers, "vehicles": extract.vehicles}
    start_query = partial(pickups.start_logistics_mart, store, **registers)
    backfill(extract, [PICKUPS], store.folder, start_query, batch_bytes)
    return store.read(LOGISTICS_MART)


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sum daily volume per producer and truck, deduplicating by id and quarantining late rows."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    start_query = partial(feed.start_daily_volume, store, producers=extract.producers)
    backfill(extract, [PICKUP_FEED], store.folder, start_query, batch_bytes)
    return store.read(feed.DAILY_VOLUME)


def stream_settled_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Publish daily volume per producer and truck exactly once, when the day is finalized."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    start_query = partial(
        settling.start_settled_days, store, producers=extract.producers
    )
    backfill(
        extract, [PICKUP_FEED], store.folder, start_query, batch_bytes, order=FEED_ORDER
    )
    return store.read(settling.SETTLED_DAYS)


def stream_corrected_truck_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each truck's daily load, applying corrections from later feed rows."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    start_query = partial(feed.start_truck_loads, store, vehicles=extract.vehicles)
    backfill(extract, [PICKUP_FEED], store.folder, start_query, batch_bytes)
    return store.read(feed.TRUCK_LOADS)


def stream_contract_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count data contract violations in the live feed per hour."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    registers = {"producers": extract.producers, "vehicles": extract.vehicles}
    start_query = partial(feed.start_contract_monitor, store, **registers)
    backfill(extract, [PICKUP_FEED], store.folder, start_query, batch_bytes)
    return store.read(feed.HOURLY_FAULTS)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore archived pickup files to a landing directory, ingest them and return the ledger."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    inbox = f"{store.folder}/inbox"

    def write_wave(wave: int) -> None:
        ingest.restore_files(
            _filter_to_wave(extract.pickup_lines, "arquivo", wave), inbox, wave
        )

    def start_query() -> StartedQueries:
        return ingest.start_ingest(
            store, ingest.read_line_stream(spark, inbox, line_end="\n")
        )

    run_waves(
        Journal(spark, f"{store.folder}/_waves"), FILE_WAVES, write_wave, start_query
    )
    return store.read(ingest.LEDGER)


def stream_landing_to_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the archived pickup files and the lot feed, and return the silver rows and alerts."""
    extract = Extract(spark, data_dir)
    store = LoadStore(spark, out_dir)
    pickup_inbox, lot_inbox = (
        f"{store.folder}/inbox/{table}" for table in (PICKUPS, LOTS)
    )

    def write_wave(wave: int) -> None:
        ingest.restore_files(
            _filter_to_wave(extract.pickup_lines, "arquivo", wave), pickup_inbox, wave
        )
        lots = _filter_to_wave(extract.lot_feed, "id_evento", wave).select(
            get_columns(LOTS)
        )
        write_csv(lots, lot_inbox, f"wave-{wave}")

    def start_query() -> StartedQueries:
        return service.start_service(
            store, pickup_inbox, lot_inbox, extract.producers, line_end="\n"
        )

    run_waves(
        Journal(spark, f"{store.folder}/_waves"), FILE_WAVES, write_wave, start_query
    )
    return service.service_records(store)
