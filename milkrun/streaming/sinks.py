"""Streaming sinks with exactly-once semantics across restarts.

With `every=None`, a query processes all available data and stops, which suits scheduled runs. With
a trigger interval such as "1 minute", it keeps running. The checkpoint is stored in the output
directory, so the two are always retained or deleted together.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milkrun.schemas import Tables
from milkrun.session import run_concurrently
from milkrun.sources.loads import Load, LoadStore
from milkrun.sources.warehouse import Warehouse


def _writer(
    stream: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_table_sink(
    warehouse: Warehouse, table: str, stream: DataFrame, every: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table."""
    writer = _writer(stream, warehouse.path(f"_checkpoints/{table}"), every)
    return writer.format("parquet").start(warehouse.path(table))


def start_store_sink(
    store: LoadStore,
    stream: DataFrame,
    process_batch: Callable[[Load, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Commit each micro-batch of new or updated rows to `store` as a single load."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.version().notes.get("batch_id", -1):
            # This batch was committed just before the query stopped. Write it to the noop sink,
            # because Spark must still process it to rebuild its own state.
            batch.write.format("noop").mode("append").save()
            return
        with store.load() as load:
            load.notes["batch_id"] = batch_id
            process_batch(load, batch)

    writer = _writer(stream, f"{store.folder}/_checkpoint", every)
    return writer.outputMode("update").foreachBatch(commit_batch).start()


def start_multi_table_sink(
    store: LoadStore,
    stream: DataFrame,
    split_batch: Callable[[DataFrame], Tables],
    every: str | None,
) -> StreamingQuery:
    """Split each micro-batch into tables with `split_batch` and append them in a single load."""
    if not store.committed_loads():
        with store.load() as initial_load:
            for table, df in split_batch(stream).items():
                initial_load.declare(table, df.schema)

    def process_batch(load: Load, batch: DataFrame) -> None:
        tables = split_batch(batch.persist())
        try:
            run_concurrently(
                load.spark, [partial(load.append, *item) for item in tables.items()]
            )
        finally:
            batch.unpersist()

    return start_store_sink(store, stream, process_batch, every)


def merge_totals(
    load: Load,
    table: str,
    batch_totals: DataFrame,
    partition_expr: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `batch_totals` into the affected partitions of `table` and return the staged batch."""
    load.declare(table, batch_totals.schema)
    staged, partitions = load.stage(table, batch_totals, partition_expr)
    load.replace_parts(
        table,
        partitions,
        merge(load.read(table, partitions).unionByName(staged)),
        partition_expr,
    )
    return staged
