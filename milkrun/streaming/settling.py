"""Publish each day's volume exactly once, when no more on-time rows can arrive for that day.

Totals follow the same rule as `feed.start_daily_volume`: the first on-time row per id is counted
if its producer is registered. A Spark watermark would silently drop rows whose file arrives after
their day has closed. Instead, executors hold no state and each feed row is kept in one of two
tables:

- `OPEN_ROWS` holds on-time rows for days that are not yet finalized.
- `CLOSED_ROWS` holds all other rows with an `outcome`: `counted`, `replay`, `unknown_producer`,
  `not_on_time`, or `day_settled` for an on-time row ingested after its day was finalized.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milkrun.operators.joins import with_match_flag, bloom_filter_matches, skew_join
from milkrun.schemas import FEED_ORDER
from milkrun.sources.loads import Load, LoadStore, day_partition
from milkrun.streaming.feed import MAX_DELAY_HOURS, daily_totals, is_on_time
from milkrun.streaming.sinks import start_store_sink

SETTLED_DAYS = "settled_days"
OPEN_ROWS = "open_rows"
CLOSED_ROWS = "closed_rows"

_PICKUP_DAY = day_partition("data_hora_coleta")


def _ingest_batch(load: Load, batch: DataFrame, max_delay_hours: int) -> None:
    """Store a batch and advance the earliest open day based on its latest receipt timestamp."""
    open_from = load.notes.get("open_from", date.min.isoformat())
    outcome_sql = f"""CASE
        WHEN ({is_on_time(max_delay_hours)}) IS NOT TRUE THEN 'not_on_time'
        WHEN date(data_hora_coleta) < DATE '{open_from}' THEN 'day_settled'
    END"""
    classified = batch.withColumn("outcome", F.expr(outcome_sql))
    load.append(CLOSED_ROWS, classified.filter("outcome IS NOT NULL"), "outcome")

    # Receipt timestamps are set by the loader, so clock skew on a truck cannot close a day early.
    cutoff_sql = (
        f"string(date(max(recebido_em) - INTERVAL {max_delay_hours} HOURS)) AS day"
    )
    observed = classified.observe(observation := Observation(), F.expr(cutoff_sql))
    open_rows = load.replace(
        "latest_open_rows", observed.filter("outcome IS NULL").drop("outcome")
    )
    load.append(OPEN_ROWS, open_rows, _PICKUP_DAY)
    load.notes["open_from"] = max(open_from, observation.get["day"] or open_from)


def _finalize_days(load: Load, days: list[str], producers: DataFrame) -> None:
    """Close `days` and publish their totals. Rows with an already finalized id count as replays."""
    pending = load.read(OPEN_ROWS, days)
    order_sql = ", ".join(FEED_ORDER)
    finalized = load.read(CLOSED_ROWS, ["counted", "unknown_producer"])
    candidates = finalized.unionByName(load.read(OPEN_ROWS), allowMissingColumns=True)
    first_events = (
        bloom_filter_matches(candidates, pending, "id_coleta")
        .groupBy("id_coleta")
        .agg(F.expr(f"min(struct(outcome IS NULL AS is_open, {order_sql})) AS first"))
    )
    outcome_sql = """CASE
        WHEN NOT first.is_open OR first.id_evento != id_evento THEN 'replay'
        WHEN registered THEN 'counted'
        ELSE 'unknown_producer'
    END"""
    # A redelivered file produces exact duplicates, and only one copy can be the first occurrence.
    deduplicated = pending.groupBy(pending.columns).agg(F.expr("count(*) AS copies"))
    flagged = with_match_flag(deduplicated, producers, "id_cooperado", "registered")
    explode_sql = f"explode(array_prepend(array_repeat('replay', int(copies - 1)), {outcome_sql}))"
    classified = skew_join(flagged, first_events, "id_coleta").withColumn(
        "outcome", F.expr(explode_sql)
    )
    closed_rows = load.replace(
        "latest_closed_rows", classified.select(*pending.columns, "outcome")
    )
    load.drop_parts(OPEN_ROWS, days)
    load.append(CLOSED_ROWS, closed_rows, "outcome")
    totals = daily_totals(closed_rows.filter("outcome = 'counted'"), producers)
    load.append(SETTLED_DAYS, totals, day_partition("data_operacao"))


def start_settled_days(
    store: LoadStore,
    feed: DataFrame,
    producers: DataFrame,
    max_delay_hours: int = MAX_DELAY_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append a day's totals once a row is received at least `max_delay_hours` after it ends."""

    def process_batch(load: Load, batch: DataFrame) -> None:
        load.declare(SETTLED_DAYS, daily_totals(batch, producers).schema)
        _ingest_batch(load, batch, max_delay_hours)
        if days := [
            day for day in load.parts(OPEN_ROWS) if day < load.notes["open_from"]
        ]:
            _finalize_days(load, days, producers)

    return start_store_sink(store, feed, process_batch, every)
