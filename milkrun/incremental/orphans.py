"""Quarantine pickups of unregistered producers until the producer feed registers them.

A pickup leaves quarantine in the same load that adds it to silver, so it is released
exactly once even if a load is replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import anti_join, skew_join, union_by_name
from milkrun.plans.silver import SILVER_PICKUPS, cleanse_pickups, orphan_pickups
from milkrun.session import run_concurrently
from milkrun.sources.loads import LoadStore

QUARANTINED_PICKUPS = "held_pickups"
RELEASED_PICKUPS = "released_pickups"


def quarantine_orphans(
    store: LoadStore, pickups: DataFrame, producers: DataFrame
) -> None:
    """Write the silver pickups and quarantine orphans. No-op if the store has committed loads."""
    if store.committed_loads():
        return
    orphans = orphan_pickups(pickups, producers)
    with store.load() as load:
        load.declare(
            RELEASED_PICKUPS,
            orphans.selectExpr("*", "NULL::timestamp_ntz AS released_at").schema,
        )
        run_concurrently(
            store.spark,
            [
                lambda: load.append(
                    SILVER_PICKUPS, cleanse_pickups(pickups, producers)
                ),
                lambda: load.replace(QUARANTINED_PICKUPS, orphans),
            ],
        )


def release_orphans(store: LoadStore, producer_feed: DataFrame) -> None:
    """Move quarantined pickups to silver if their producer appears in `producer_feed`."""
    registered = producer_feed.groupBy("id_cooperado").agg(
        F.expr("min(recebido_em) AS released_at")
    )
    with store.load() as load:
        quarantined = load.read(QUARANTINED_PICKUPS)
        released = skew_join(quarantined, registered, "id_cooperado")
        run_concurrently(
            store.spark,
            [
                lambda: load.append(RELEASED_PICKUPS, released),
                lambda: load.append(SILVER_PICKUPS, released.drop("released_at")),
                lambda: load.replace(
                    QUARANTINED_PICKUPS,
                    anti_join(quarantined, registered, "id_cooperado"),
                ),
            ],
        )


def get_orphan_history(store: LoadStore) -> DataFrame:
    """Return every pickup ever quarantined, with `released_at` null until it is released."""
    version = store.version()
    return union_by_name(
        [version.read(RELEASED_PICKUPS), version.read(QUARANTINED_PICKUPS)]
    )
