"""Streaming jobs over the live pickup feed, where an id can recur as a replay or a correction.

Spark's state store tracks each id's current row and the daily partitions it has appeared in. A
micro-batch therefore rewrites only those partitions, without scanning history, and the result is
independent of arrival order. An id may recur at any time, so state is never evicted;
large feeds should use the RocksDB state store, as `milkrun.session` does.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milkrun.functions.calendar import hour_start
from milkrun.functions.numeric import round_to
from milkrun.incremental.upsert import TargetTable, replace_rows, deduplicate_feed
from milkrun.operators.joins import semi_join, not_null
from milkrun.plans.truck_days import (
    TRUCK_DAY,
    with_pickup_date,
    aggregate_deliveries,
    with_truck_specs,
)
from milkrun.quality import contract, rules
from milkrun.schemas import PICKUPS, PRODUCERS, VEHICLES
from milkrun.sources.loads import Load, LoadStore, day_partition
from milkrun.sources.warehouse import Warehouse
from milkrun.streaming.sinks import merge_totals, start_table_sink, start_store_sink

DAILY_VOLUME = "daily_volume"
EXCLUDED_ROWS = "set_aside"
TRUCK_LOADS = "truck_loads"
HOURLY_FAULTS = "hourly_faults"

MAX_DELAY_HOURS = 48

_CURRENT_PICKUPS = TargetTable(
    "standing_pickups", "id_coleta", day_partition("data_hora_coleta")
)
_UNUSED_COLUMNS = ("temperatura_c", "distancia_percorrida_km")

_FEED_RULES = {
    "missing_value": contract.REQUIRED_VALUES,
    "unknown_producer": [contract.KNOWN_PRODUCER],
    "unknown_vehicle": [contract.KNOWN_TRUCK],
    "bad_measure": [contract.POSITIVE_VOLUME, contract.POSITIVE_DISTANCE],
    "future_time": [
        rules.Check(
            PICKUPS,
            "data_hora_coleta",
            "range",
            lambda pickup_time: pickup_time > F.col("recebido_em"),
        )
    ],
    "sensor_failed": [rules.required(PICKUPS, "temperatura_c")],
    "temperature_out": [contract.SAFE_TEMPERATURE],
}


def is_on_time(max_delay_hours: int) -> str:
    """Return a SQL predicate for rows with an id, received 0 to `max_delay_hours` after pickup."""
    deadline = f"data_hora_coleta + INTERVAL {max_delay_hours} HOURS"
    return (
        f"id_coleta IS NOT NULL AND recebido_em BETWEEN data_hora_coleta AND {deadline}"
    )


def daily_totals(counted: DataFrame, producers: DataFrame) -> DataFrame:
    """Aggregate pickup counts and litres per registered producer, truck and day."""
    totals = aggregate_deliveries(counted).withColumnRenamed("stops", "pickups")
    return semi_join(totals, producers, "id_cooperado")


def _maintain_daily_totals(
    store: LoadStore,
    deduplicated_feed: DataFrame,
    table: str,
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def process_batch(load: Load, changes: DataFrame) -> None:
        affected_days = replace_rows(load, _CURRENT_PICKUPS, changes).parts
        totals = aggregate(load.read(_CURRENT_PICKUPS.table, affected_days))
        load.replace_parts(table, affected_days, totals, day_partition("data_operacao"))

    return start_store_sink(store, deduplicated_feed, process_batch, every)


def start_daily_volume(
    store: LoadStore,
    feed: DataFrame,
    producers: DataFrame,
    max_delay_hours: int = MAX_DELAY_HOURS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain litres per registered producer, truck and day, using each id's first on-time row.

    The second query saves rows that fail the on-time check for a later batch load.
    """
    on_time = is_on_time(max_delay_hours)
    aggregate = partial(daily_totals, producers=producers)
    earliest_pickups = deduplicate_feed(
        feed.filter(on_time).drop(*_UNUSED_COLUMNS), _CURRENT_PICKUPS, first=True
    )
    excluded = feed.filter(f"({on_time}) IS NOT TRUE")
    return [
        _maintain_daily_totals(store, earliest_pickups, DAILY_VOLUME, aggregate, every),
        start_table_sink(
            Warehouse(store.spark, store.folder), EXCLUDED_ROWS, excluded, every
        ),
    ]


def start_truck_loads(
    store: LoadStore, feed: DataFrame, vehicles: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain load totals per truck and day, using only the latest row for each id."""

    def aggregate_truck_loads(pickups: DataFrame) -> DataFrame:
        truck_loads = (
            with_pickup_date(pickups)
            .filter(not_null(*TRUCK_DAY))
            .groupBy(TRUCK_DAY)
            .agg(
                F.expr("count(*) AS stops"),
                round_to("coalesce(sum(volume_coletado_l), 0)", 2).alias("litres"),
            )
        )
        return with_truck_specs(truck_loads, vehicles).selectExpr(
            *truck_loads.columns, "litres > capacidade_carga_l AS over_capacity"
        )

    latest_pickups = deduplicate_feed(
        feed.drop("id_cooperado", *_UNUSED_COLUMNS), _CURRENT_PICKUPS
    )
    return _maintain_daily_totals(
        store, latest_pickups, TRUCK_LOADS, aggregate_truck_loads, every
    )


def start_contract_monitor(
    store: LoadStore,
    feed: DataFrame,
    producers: DataFrame,
    vehicles: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain row counts and per-rule violation counts by hour of receipt."""

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        count_cols = ("row_count", *_FEED_RULES)
        return df.groupBy("hour_start").agg(
            *(
                F.expr(f"coalesce(sum(bigint({name})), 0) AS {name}")
                for name in count_cols
            )
        )

    def process_batch(load: Load, batch: DataFrame) -> None:
        tables = {PICKUPS: batch, PRODUCERS: producers, VEHICLES: vehicles}
        flagged = rules.flag_violations(tables, PICKUPS, _FEED_RULES).withColumns(
            {"hour_start": hour_start("recebido_em"), "row_count": F.lit(1)}
        )
        merge_totals(
            load,
            HOURLY_FAULTS,
            aggregate_hourly(flagged),
            day_partition("hour_start"),
            aggregate_hourly,
        )

    return start_store_sink(store, feed, process_batch, every)
