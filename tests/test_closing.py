"""Test that the daily close keeps silver equal to a full rebuild without rewriting history."""

from milkrun.incremental import closing
from milkrun.plans.silver import SILVER_LOTS, SILVER_PICKUPS, cleanse_pickups
from milkrun.schemas import (
    FEED_BY_TABLE,
    FEED_ORDER,
    LOTS,
    PICKUPS,
    PRODUCERS,
    VEHICLES,
)
from milkrun.sources.loads import LoadStore
from tests.rows import (
    change_event,
    lot,
    parse_date,
    pickup,
    producer,
    collect_sorted_tuples,
    vehicle,
)

# Producer 2 is duplicated and producer 3 is missing until the change feed upserts one row for each.
EXTRACT = {
    PRODUCERS: [producer(1), producer(2), producer(2)],
    VEHICLES: [vehicle()],
    PICKUPS: [
        *(pickup(str(n)) for n in range(60)),
        *(
            pickup(key, producer_id)
            for producer_id in (2, 3)
            for key in (f"stays {producer_id}", f"fix {producer_id}", None)
        ),
    ],
    LOTS: [lot(str(n), truck=n) for n in range(20)],
}
LATE_ARRIVALS = {
    PRODUCERS: [producer(2), producer(3)],
    PICKUPS: [
        pickup("0", 9),
        pickup("fix 2", 2, litres=5.0),
        pickup("fix 3", 3, time=None),
    ],
    LOTS: [lot("1", status="Rejeitado", reason="Acidez")],
}


def test_daily_close_does_not_rewrite_existing_partitions(spark, table, tmp_path):
    store = LoadStore(spark, tmp_path)
    closing.initialise_warehouse(
        store, {name: table(name, rows) for name, rows in EXTRACT.items()}
    )
    feeds = {
        name: table(
            FEED_BY_TABLE[name],
            [change_event(n, "2025-04-01", row) for n, row in enumerate(rows)],
        )
        for name, rows in LATE_ARRIVALS.items()
    }

    closing.close_day(store, feeds, parse_date("2025-04-01"))

    for name in (PICKUPS, LOTS, SILVER_PICKUPS, SILVER_LOTS):
        assert set(store.version(0).paths(name)) < set(store.version().paths(name))
    rebuilt_df = cleanse_pickups(store.read(PICKUPS), store.read(PRODUCERS))
    assert collect_sorted_tuples(store.read(SILVER_PICKUPS)) == collect_sorted_tuples(
        rebuilt_df
    )
    assert collect_sorted_tuples(store.read(SILVER_LOTS)) == collect_sorted_tuples(
        store.read(LOTS).drop(*FEED_ORDER)
    )
    assert collect_sorted_tuples(
        store.read(closing.CLOSES)["raw_pickups", "silver_pickups"]
    ) == [(66, 65)]
