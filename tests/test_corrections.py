"""Test that small upserts write few rows, regardless of the size of the affected partitions."""

import pyarrow.parquet as pq
import pytest

from milkrun.incremental import upsert
from milkrun.incremental.upsert import PICKUP_TABLE
from milkrun.schemas import FEED_ORDER, PICKUP_FEED, PICKUPS
from milkrun.sources import loads
from tests.rows import change_event, pickup, collect_sorted_tuples

BUSY_DAY = [*(pickup(str(n)) for n in range(36)), *[pickup("twice"), pickup(None)] * 2]


@pytest.fixture
def store(spark, table, tmp_path):
    load_store = loads.LoadStore(spark, tmp_path)
    upsert.initialise_table(load_store, PICKUP_TABLE, table(PICKUPS, BUSY_DAY))
    return load_store


@pytest.fixture
def correct(store, table, tmp_path):
    """Return a function that upserts volumes by ID, verifies the table and counts rows written."""
    expected = list(BUSY_DAY)

    def upsert_volumes(keys, litres):
        load_number = store.committed_loads()
        rows = [pickup(key, litres=litres) for key in keys]
        feed = [
            change_event(100 * load_number + n, "2025-04-01", row)
            for n, row in enumerate(rows)
        ]
        upsert.load_increment(store, PICKUP_TABLE, table(PICKUP_FEED, feed))
        expected[:] = [row for row in expected if row[0] not in keys] + rows
        assert collect_sorted_tuples(
            store.read(PICKUPS).drop(*FEED_ORDER)
        ) == collect_sorted_tuples(table(PICKUPS, expected))
        files = tmp_path.glob(f"{PICKUPS}/load={load_number}-*/*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    return upsert_volumes


def test_partition_is_rewritten_only_after_many_corrections(store, correct, table):
    assert correct(["0", "twice"], 1.0) == 2
    assert correct([str(n) for n in range(12)], 2.0) == len(BUSY_DAY) - 1

    initial_df = store.version(0).read(PICKUPS).drop(*FEED_ORDER)
    assert collect_sorted_tuples(initial_df) == collect_sorted_tuples(
        table(PICKUPS, BUSY_DAY)
    )


def test_compaction_does_not_restore_superseded_rows(store, correct, monkeypatch):
    monkeypatch.setattr(loads, "MERGE_AT", 2)

    assert [correct(["0"], litres) for litres in (1.0, 2.0)] == [1, 2]
    assert len(store.version().paths(PICKUPS)) == 2
