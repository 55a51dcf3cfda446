"""Streaming tests for late, out-of-order and replayed input, and for failure recovery."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from milkrun.plans.marts import LOGISTICS_MART
from milkrun.plans.silver import SILVER_PICKUPS
from milkrun.schemas import (
    LOTS,
    PICKUP_FEED,
    PICKUP_LINES,
    PICKUPS,
    PRODUCERS,
    SCHEMAS,
    VEHICLES,
)
from milkrun.sources.extract import Extract
from milkrun.sources.files import Journal
from milkrun.sources.loads import LoadStore
from milkrun.sources.warehouse import Warehouse
from milkrun.streaming import feed, ingest, pickups, queries, settling
from milkrun.streaming.backfill import backfill, await_queries
from tests.odd_rows import CSV_HEADER
from tests.rows import (
    arrow_table,
    change_event,
    lot,
    parse_date,
    pickup,
    producer,
    collect_sorted_tuples,
    vehicle,
    write_extract,
)


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, root, name):
        self._name = name
        self._folder = root / f"inbox_{name}"
        self._folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self._folder))

    def land(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            arrow_table(self._name, rows), self._folder / f"{file_index}.parquet"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(LandingDirectory, spark, tmp_path)


@pytest.fixture
def store(spark, tmp_path):
    return LoadStore(spark, tmp_path / "store")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that injects a failure just before or after the sink commits a batch."""
    original_write = Journal.write

    def run_with_failure(start_query, committed: bool):
        def failing_write(*args):
            if committed:
                original_write(*args)
            raise ConnectionError("made-up outage")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Journal, "write", failing_write)
            await_queries(start_query())

    return run_with_failure


def test_silver_processes_only_new_files_and_reports_batch_metrics(
    spark, table, inbox, tmp_path
):
    source = inbox(PICKUPS)
    warehouse = Warehouse(spark, tmp_path / "out")
    batch_counts = []
    for rows in ([pickup("a"), pickup("orphan", farm=9)], [pickup("b")]):
        source.land(*rows)
        query = pickups.start_silver(
            warehouse, source.stream, table(PRODUCERS, [producer()])
        )
        await_queries(query)
        metrics = query.lastProgress.observedMetrics
        batch_counts.append((metrics["raw"].rows, metrics["valid"].rows))

    assert batch_counts == [(2, 1), (1, 1)]
    assert collect_sorted_tuples(
        warehouse.read(SILVER_PICKUPS).select("id_coleta")
    ) == [("a",), ("b",)]


@pytest.mark.parametrize("committed", [False, True])
def test_retried_batch_is_applied_exactly_once(table, inbox, store, crash, committed):
    source = inbox(PICKUPS)
    dimensions = table(PRODUCERS, [producer()]), table(VEHICLES, [vehicle()])
    start_query = partial(
        pickups.start_logistics_mart, store, source.stream, *dimensions
    )

    source.land(pickup("a"))
    crash(start_query, committed)
    source.land(pickup("b"))
    await_queries(start_query())

    actual_df = store.read(LOGISTICS_MART).select("qtd_paradas_coleta", "dias_operacao")
    assert collect_sorted_tuples(actual_df) == [(2, 1)]


def test_keeps_latest_correction_regardless_of_arrival_order(
    table, inbox, store, crash
):
    source = inbox(PICKUP_FEED)
    start_query = partial(
        feed.start_truck_loads, store, source.stream, table(VEHICLES, [vehicle(3)])
    )

    def make_event(version: int) -> tuple:
        row = pickup(
            "a",
            truck=version,
            time=f"2025-04-0{version} 06:00",
            litres=2000.0 * version,
        )
        return change_event(version, "2025-04-05 10:00", row)

    source.land(make_event(1))
    crash(start_query, committed=True)
    for version in (3, 2):
        source.land(make_event(version))
        await_queries(start_query())
        assert collect_sorted_tuples(store.read(feed.TRUCK_LOADS)) == [
            (3, parse_date("2025-04-03"), 1, 6000.0, True)
        ]


def test_daily_volume_counts_only_first_on_time_row_per_id(spark, table, inbox, store):
    source = inbox(PICKUP_FEED)
    start_query = partial(
        feed.start_daily_volume, store, source.stream, table(PRODUCERS, [producer()])
    )
    source.land(
        change_event(1, "2025-01-03 06:00", pickup("on the limit", litres=1.0)),
        change_event(
            2, "2025-01-03 06:00:00.000001", pickup("late at first", litres=10.0)
        ),
        change_event(
            3, "2025-01-03 07:00", pickup("wrong clock", time="2035-01-01 06:00")
        ),
    )
    await_queries(start_query())
    source.land(
        change_event(
            4,
            "2025-06-01 07:00",
            pickup("on the limit", time="2025-06-01 06:00", litres=100.0),
        ),
        change_event(
            5,
            "2025-06-01 07:00",
            pickup("late at first", time="2025-06-01 06:00", litres=1000.0),
        ),
    )
    await_queries(start_query())

    assert collect_sorted_tuples(store.read(feed.DAILY_VOLUME)) == [
        (1, 1, parse_date("2025-01-01"), 1, 1.0),
        (1, 1, parse_date("2025-06-01"), 1, 1000.0),
    ]
    excluded_df = Warehouse(spark, store.folder).read(feed.EXCLUDED_ROWS)
    assert collect_sorted_tuples(excluded_df.select("id_evento")) == [(2,), (3,)]


def test_settles_each_day_once_and_accounts_for_every_row(table, inbox, store):
    source = inbox(PICKUP_FEED)
    first_event = change_event(1, "2025-01-01 07:00", pickup("a"))
    batches = [
        [
            first_event,
            first_event,
            change_event(
                2, "2025-01-01 07:00", pickup("wrong clock", time="2035-01-01 06:00")
            ),
        ],
        [
            change_event(3, "2025-01-03 06:00", pickup("a")),
            change_event(4, "2025-01-03 06:00", pickup("b")),
            change_event(5, "2025-01-03 06:00", pickup("unregistered", farm=9)),
            change_event(6, "2025-01-04 00:00", pickup("a", time="2025-01-04 00:00")),
        ],
        [
            change_event(7, "2025-01-01 08:00", pickup("file landed late")),
            change_event(
                8, "2025-01-07 00:00", pickup("still open", time="2025-01-05 00:00")
            ),
        ],
    ]
    for batch in batches:
        source.land(*batch)
        await_queries(
            settling.start_settled_days(
                store, source.stream, table(PRODUCERS, [producer()])
            )
        )

    assert collect_sorted_tuples(store.read(settling.SETTLED_DAYS)) == [
        (1, 1, parse_date("2025-01-01"), 2, 200.0)
    ]
    assert collect_sorted_tuples(
        store.read(settling.OPEN_ROWS).select("id_evento")
    ) == [(8,)]
    assert collect_sorted_tuples(
        store.read(settling.CLOSED_ROWS).select("id_evento", "outcome")
    ) == [
        (1, "counted"),
        (1, "replay"),
        (2, "not_on_time"),
        (3, "replay"),
        (4, "counted"),
        (5, "unknown_producer"),
        (6, "replay"),
        (7, "day_settled"),
    ]


def test_stream_join_emits_each_match_once_regardless_of_arrival_order(inbox, store):
    pickup_source = inbox(PICKUPS)
    lot_source = inbox(LOTS)
    start_query = partial(
        pickups.start_pickups_at_risk, store, pickup_source.stream, lot_source.stream
    )

    pickup_source.land(
        pickup("early", truck=1), pickup("wrong clock", time="2035-01-01 06:00")
    )
    lot_source.land(lot("early", truck=2, status="Rejeitado"))
    await_queries(start_query())
    assert store.read(pickups.PICKUPS_AT_RISK).isEmpty()
    pickup_source.land(pickup("late", truck=2), pickup("together", truck=1))
    lot_source.land(lot("late", truck=1, status="Rejeitado"), lot("approved", truck=1))
    await_queries(start_query())

    matches_df = store.read(pickups.PICKUPS_AT_RISK).select(
        "id_lote_recebimento", "id_coleta"
    )
    assert collect_sorted_tuples(matches_df) == [
        ("early", "late"),
        ("late", "early"),
        ("late", "together"),
    ]


def test_ingests_each_file_once_even_with_old_modification_time(spark, store, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def run_ingest():
        await_queries(
            ingest.start_ingest(store, ingest.read_line_stream(spark, str(landing_dir)))
        )

    (landing_dir / "north 1+2%.csv").write_text(
        f"{CSV_HEADER}\r\na,1,1,,10.5,,\r\nmade-up broken line\r\n"
    )
    run_ingest()
    (landing_dir / "south.csv").write_text("\nb,1,1,,2,,\nb,1,1,,2,,\n")
    os.utime(landing_dir / "south.csv", (1e9, 1e9))
    (landing_dir / "a b").mkdir()
    (landing_dir / "a b/south.csv").write_text(CSV_HEADER)
    run_ingest()
    run_ingest()

    assert collect_sorted_tuples(store.read(ingest.LEDGER)) == [
        ("a b/south.csv", 1, 1, 0, 0, 0.0),
        ("north 1+2%.csv", 3, 1, 1, 1, 10.5),
        ("south.csv", 3, 1, 2, 0, 4.0),
    ]
    assert collect_sorted_tuples(
        store.read(ingest.RAW_PICKUPS).select("id_coleta")
    ) == [("a",), ("b",), ("b",)]
    assert collect_sorted_tuples(store.read(ingest.MALFORMED_LINES)) == [
        ("north 1+2%.csv", "field_count", "made-up broken line")
    ]


def test_restores_large_archived_file_as_single_file(table, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    lines_df = table(
        PICKUP_LINES, [(n, "big.csv", f"line {n}") for n in range(5000)]
    ).repartition(8)

    ingest.restore_files(lines_df, str(tmp_path), wave=0)

    (restored_file,) = tmp_path.rglob("part-*")
    assert restored_file.read_text().splitlines() == [f"line {n}" for n in range(5000)]


def test_backfill_limits_batch_size_and_processes_all_rows(spark, small_dir, tmp_path):
    extract = Extract(spark, small_dir)
    batch_sizes = []
    batch_bytes = os.path.getsize(extract.path(PICKUPS)) // 8

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        return writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/state"
        )

    backfill(extract, [PICKUPS], str(tmp_path), start_query, batch_bytes)

    assert (
        sum(batch_sizes) == extract.pickups.count()
        and max(batch_sizes) <= sum(batch_sizes) / 7
    )


def test_rerun_ingests_new_files_and_rejects_modified_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    pickups_dir = data_dir / "fact_coleta.parquet"
    pickups_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table(PRODUCERS, [producer()]), data_dir / "dim_cooperado.parquet"
    )

    def write_files_and_run(*file_names):
        for file_name in file_names:
            pq.write_table(
                arrow_table(PICKUPS, [pickup(file_name)]), pickups_dir / file_name
            )
        return "".join(
            row[0]
            for row in collect_sorted_tuples(
                queries.stream_silver_pickups(spark, data_dir, output_dir)
            )
        )

    assert (
        write_files_and_run("a", "b", "c") == "abc"
        and not (output_dir / "inbox").exists()
    )
    assert write_files_and_run("d") == "abcd"
    with pytest.raises(ValueError, match="fact_coleta has changed"):
        write_files_and_run("a")


def test_rerun_on_staged_table_is_idempotent_and_raises_if_source_changed(
    spark, tmp_path
):
    warm_pickup = pickup(celsius=9.0)
    data_dir = write_extract(tmp_path / "data", fact_coleta=[warm_pickup])
    for _ in range(2):
        assert queries.stream_alerts(spark, data_dir, tmp_path / "out").count() == 1

    write_extract(tmp_path / "data", fact_coleta=[warm_pickup, warm_pickup])

    with pytest.raises(ValueError, match="has changed"):
        queries.stream_alerts(spark, data_dir, tmp_path / "out")
