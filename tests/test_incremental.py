"""Tests for incremental loads: partition rewrites, idempotency, out-of-order events and failures."""

import re
import shutil
from dataclasses import replace

import pytest

from milkrun.analytics import costs
from milkrun.catalog import JOBS, get_reference_sql
from milkrun.incremental import closing, marts, orphans, upsert
from milkrun.incremental.upsert import PICKUP_TABLE
from milkrun.plans.marts import LOGISTICS_MART, SUPPLIER_MART
from milkrun.plans.silver import SILVER_PICKUPS
from milkrun.schemas import (
    LOTS,
    PICKUP_FEED,
    PICKUPS,
    PRODUCER_FEED,
    PRODUCERS,
    SCHEMAS,
    VEHICLE_SNAPSHOTS,
    VEHICLES,
)
from milkrun.sources.files import Journal
from milkrun.sources.loads import MERGE_AT, LoadStore
from milkrun.sources.warehouse import summary_table
from tests.compare import assert_same_rows, run_sql
from tests.plans import get_physical_plan
from tests.rows import (
    at,
    change_event,
    lot,
    parse_date,
    pickup,
    producer,
    collect_sorted_tuples,
    vehicle,
    write_extract,
)
from tests.worked_example import TABLES

EXTRACT = [
    pickup("stays", time="2025-01-01 06:00"),
    pickup("moves", time="2025-01-02 06:00"),
    pickup("moves", time=None),
]
CHANGE_FEED = [
    change_event(
        1, "2025-04-01 10:00", pickup("moves", time="2025-01-03 06:00", litres=1.0)
    ),
    change_event(
        2, "2025-04-01 10:00", pickup("moves", time="2025-01-04 06:00", litres=2.0)
    ),
    change_event(3, "2025-04-01 11:00", pickup(None)),
]
EXPECTED_VOLUMES = [("moves", 2.0), ("stays", 100.0)]


def fail(*_):
    raise ConnectionError("made-up outage")


def parse_load_partitions(paths):
    return sorted(
        re.sub(r".*/fact_coleta/load=(\d+)-\w+/part=", r"\1 ", path) for path in paths
    )


def read_volumes(store):
    return collect_sorted_tuples(
        store.read(PICKUPS).select("id_coleta", "volume_coletado_l")
    )


@pytest.fixture
def store(spark, table, tmp_path):
    load_store = LoadStore(spark, tmp_path)
    upsert.initialise_table(load_store, PICKUP_TABLE, table(PICKUPS, EXTRACT))
    return load_store


@pytest.fixture
def apply(store, table):
    return lambda rows: upsert.load_increment(
        store, PICKUP_TABLE, table(PICKUP_FEED, rows)
    )


def test_load_writes_only_changed_partitions(store, apply):
    apply(CHANGE_FEED)

    assert read_volumes(store) == EXPECTED_VOLUMES
    assert parse_load_partitions(store.version().paths(PICKUPS)) == [
        "0 2025-01-01",
        "1 2025-01-04",
    ]
    assert parse_load_partitions(store.superseded()) == ["0 2025-01-02", "0 undated"]


def test_replayed_and_stale_loads_are_no_ops(store, apply):
    apply(CHANGE_FEED[1:])
    paths = store.version().paths(PICKUPS)

    apply(CHANGE_FEED[:1])
    apply(CHANGE_FEED)

    assert read_volumes(store) == EXPECTED_VOLUMES
    assert store.version().paths(PICKUPS) == paths
    assert collect_sorted_tuples(store.read(PICKUP_TABLE.quarantine)) == [
        CHANGE_FEED[2]
    ]


def test_failure_before_commit_leaves_tables_unchanged(
    store, apply, table, monkeypatch
):
    initial_volumes = read_volumes(store)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "write", fail)
        apply(
            [
                *CHANGE_FEED,
                change_event(
                    4, "2025-04-01 12:00", pickup("withdrawn", time="2025-01-09 06:00")
                ),
            ]
        )
    assert read_volumes(store) == initial_volumes

    upsert.initialise_table(store, PICKUP_TABLE, table(PICKUPS, EXTRACT))
    apply(CHANGE_FEED)

    assert read_volumes(store) == EXPECTED_VOLUMES
    assert store.read(PICKUP_TABLE.quarantine).count() == 1


def test_conflicting_write_is_rejected_and_preserves_committed_rows(spark, store):
    with pytest.raises(FileExistsError), store.load() as conflicting_load:
        with store.load() as committed_load:
            committed_load.append("numbers", spark.range(100))
        conflicting_load.append("numbers", spark.range(3))

    assert store.read("numbers").count() == 100


def test_compaction_limits_directory_count_across_appends(spark, tmp_path):
    store, dir_counts = LoadStore(spark, tmp_path), []
    for number in range(200):
        with store.load() as load:
            load.append("numbers", spark.range(number, number + 1, numPartitions=1))
            if number < 10:
                load.append(
                    "halves", spark.range(2 * number, 2 * number + 2), "string(id % 2)"
                )
            dir_counts.append(len(load.paths("numbers")))

    assert (
        max(dir_counts) < 3 * MERGE_AT
        and LoadStore(spark, tmp_path).committed_loads() == 200
    )
    assert collect_sorted_tuples(store.read("numbers")) == [(n,) for n in range(200)]
    assert collect_sorted_tuples(store.version().read("halves", ["1"])) == [
        (n,) for n in range(1, 20, 2)
    ]


def test_lot_status_changes_do_not_depend_on_superseded_directories(
    spark, odd_dir, tmp_path
):
    job = JOBS["upsert_lots"]
    first_result = collect_sorted_tuples(job(spark, odd_dir, tmp_path, loads=1))
    superseded_paths = list(LoadStore(spark, tmp_path).superseded())
    for path in superseded_paths:
        shutil.rmtree(path)

    assert (
        superseded_paths
        and collect_sorted_tuples(job(spark, odd_dir, tmp_path, loads=1))
        == first_result
    )


# Load 1 moves a pickup to another vehicle, month and producer, leaving one producer and one vehicle
# with no pickups. Load 2 changes one lot's status and moves another lot. Load 3 renames one of two
# producers that share a name, registers an orphan pickup's producer and updates a vehicle's plate.
RECEIVED_AT = "2026-02-02 10:00"
LOADS = [
    {
        PICKUPS: [
            change_event(1, RECEIVED_AT, pickup("c8", 4, 4, "2026-02-01 05:00", 70.0))
        ]
    },
    {
        PICKUPS: [],
        LOTS: [
            change_event(1, RECEIVED_AT, lot("p2", 2, "2026-01-02")),
            change_event(
                2, RECEIVED_AT, lot("p3", 4, "2026-02-01", 6.0, "Rejeitado", "Acidez")
            ),
        ],
    },
    {
        PRODUCERS: [
            change_event(1, RECEIVED_AT, producer(3, "Nova")),
            change_event(2, RECEIVED_AT, producer(99, None)),
        ],
        VEHICLES: [change_event(1, RECEIVED_AT, vehicle(1, "ZZZ9Z99"))],
    },
]


@pytest.fixture
def mart_store(spark, table, tmp_path):
    load_store = LoadStore(spark, tmp_path / "store")
    marts.initialise_marts(
        load_store, {name: table(name, rows) for name, rows in TABLES.items()}
    )
    return load_store


def update(store, events_by_table):
    metadata_ddl = "id_evento bigint, recebido_em timestamp_ntz"
    feeds = {
        name: summary_table(
            store.spark, rows, f"{metadata_ddl}, {SCHEMAS[name].toDDL()}"
        )
        for name, rows in events_by_table.items()
    }
    marts.update_marts(store, feeds)


def assert_matches_full_rebuild(store, loads, output_dir):
    rows_by_table = {
        name: {row[0]: row for row in rows} for name, rows in TABLES.items()
    }
    for load in loads:
        for name, rows in load.items():
            rows_by_table[name].update({row[2]: row[2:] for row in rows})
    extract_dir = write_extract(
        output_dir, **{name: rows.values() for name, rows in rows_by_table.items()}
    )
    jobs = {SUPPLIER_MART: "gold_supplier_kpis", LOGISTICS_MART: "gold_logistics_kpis"}
    for mart, job in jobs.items():
        assert_same_rows(
            store.read(mart).toArrow(),
            run_sql(extract_dir, get_reference_sql(JOBS[job])),
        )


def test_correction_reaggregates_only_affected_producer_and_month(
    mart_store, monkeypatch
):
    aggregated_ids = []

    def summarise_spy(pickups_df, lots_df):
        aggregated_ids.extend(row.id_coleta for row in pickups_df.collect())
        return marts.SUPPLIERS.summarise(pickups_df, lots_df)

    monkeypatch.setattr(
        marts, "BOTH", [replace(marts.SUPPLIERS, summarise=summarise_spy)]
    )
    january_pickup = pickup("c8", 5, 3, "2026-01-04 05:00")
    february_pickup = pickup("new", 1, 1, "2026-02-01")

    update(
        mart_store,
        {
            PICKUPS: [
                change_event(1, RECEIVED_AT, january_pickup),
                change_event(2, RECEIVED_AT, february_pickup),
            ]
        },
    )

    assert sorted(aggregated_ids) == ["c8", "new"]


def test_pickups_to_reaggregate_are_selected_without_shuffle_join(
    mart_store, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = []

    def summarise_spy(pickups_df, lots_df):
        plans.append(get_physical_plan(pickups_df))
        return marts.SUPPLIERS.summarise(pickups_df, lots_df)

    monkeypatch.setattr(
        marts, "BOTH", [replace(marts.SUPPLIERS, summarise=summarise_spy)]
    )

    update(
        mart_store,
        {PICKUPS: [change_event(1, RECEIVED_AT, pickup("new", 1, 1, "2026-01-20"))]},
    )

    assert len(plans) == 1 and not re.search("SortMergeJoin|ShuffledHashJoin", plans[0])


def test_fleet_aggregates_are_merged_before_vehicle_join(table):
    pickups_df = table(
        PICKUPS, [pickup(farm=producer_id) for producer_id in (1, 2, 3, None)]
    )
    dimensions = {
        PRODUCERS: table(PRODUCERS, map(producer, (1, 2, 2))),
        VEHICLES: table(VEHICLES, []),
    }

    vehicle_totals_df, _ = marts.LOGISTICS.prepare(
        marts.LOGISTICS.summarise(pickups_df), dimensions
    )

    assert collect_sorted_tuples(
        vehicle_totals_df.select("id_veiculo", "stops", "litres")
    ) == [(1, 3, 300.0)]


def test_daily_close_is_atomic_and_idempotent(spark, table, tmp_path, monkeypatch):
    store = LoadStore(spark, tmp_path)
    closing.initialise_warehouse(
        store, {name: table(name, rows) for name, rows in TABLES.items()}
    )
    changes = [
        (RECEIVED_AT, producer(99)),
        (RECEIVED_AT, producer(None)),
        ("2026-02-03", producer(7)),
    ]
    feeds = {
        PRODUCERS: table(
            PRODUCER_FEED, [change_event(n, *row) for n, row in enumerate(changes)]
        )
    }

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(marts, "republish", fail)
        closing.close_day(store, feeds, parse_date("2026-02-02"))
    assert store.read(SILVER_PICKUPS).count() == 8
    for _ in range(2):
        closing.close_day(store, feeds, parse_date("2026-02-02"))

    expected_metrics = (
        parse_date("2026-02-02"),
        1,
        6,
        9,
        9,
        4,
        3,
        3,
        11700.0,
        8700.0,
        4,
        8,
        5,
    )
    assert collect_sorted_tuples(store.read(closing.CLOSES)) == [expected_metrics]
    exported_df = spark.read.parquet(f"{tmp_path}/exports/{SUPPLIER_MART}.parquet")
    assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(
        store.read(SUPPLIER_MART)
    )


def test_orphan_is_released_to_silver_exactly_once(spark, table, tmp_path):
    pickups_df = table(
        PICKUPS,
        [pickup(str(producer_id), producer_id) for producer_id in (1, 2, 2, 3, None)],
    )
    feed = [
        change_event(1, "2025-04-02 03:00", producer(2)),
        change_event(2, "2025-04-01 03:00", producer(2)),
    ]
    store = LoadStore(spark, tmp_path)

    for _ in range(2):
        orphans.quarantine_orphans(store, pickups_df, table(PRODUCERS, [producer(1)]))
        orphans.release_orphans(store, table(PRODUCER_FEED, feed))

    assert collect_sorted_tuples(store.read(SILVER_PICKUPS).select("id_cooperado")) == [
        (1,),
        (2,),
        (2,),
    ]
    history_df = orphans.get_orphan_history(store).select("id_cooperado", "released_at")
    assert collect_sorted_tuples(history_df) == [
        *[(2, at("2025-04-01 03:00"))] * 2,
        (3, None),
        (None, None),
    ]


def test_cost_audit_retains_history_and_records_each_change_once(
    spark, table, tmp_path
):
    snapshots = [
        (*vehicle(cost=float(day)), parse_date(f"2025-01-0{day}")) for day in (1, 2, 3)
    ]
    store = LoadStore(spark, tmp_path)

    for retained_snapshots in (snapshots[:2], snapshots[1:], snapshots[1:]):
        audit_df = costs.update_cost_audit(
            store, table(VEHICLE_SNAPSHOTS, retained_snapshots)
        )

    assert collect_sorted_tuples(audit_df) == [
        (parse_date("2025-01-02"), 1, "changed", 1.0, 2.0),
        (parse_date("2025-01-03"), 1, "changed", 2.0, 3.0),
    ]
