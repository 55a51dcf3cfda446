"""Backfill a streaming job from stored tables in micro-batches of bounded size.

A micro-batch consists of whole files. A Parquet folder whose files are small enough is streamed
in place. Any other table is first staged as suitably sized files in a single write.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from milkrun.schemas import SCHEMAS
from milkrun.session import (
    run_concurrently,
    estimate_partitions,
    with_shuffle_partitions,
)
from milkrun.sources.extract import Extract
from milkrun.sources.files import Folder, Journal

StartedQueries = StreamingQuery | Sequence[StreamingQuery]

BATCH_BYTES = 1 << 30

# Cap each batch at this fraction of the table, however small, to limit work lost on interruption.
_MAX_BATCH_FRACTION = 0.4


def create_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a reader limited to `batch_bytes` per micro-batch, or one file if that is larger."""
    # Raise maxFileAge so files copied in with old timestamps are not skipped as already processed.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def await_queries(started_queries: StartedQueries) -> None:
    """Wait for queries to finish. If one fails, the others are stopped too."""
    queries = (
        [started_queries]
        if isinstance(started_queries, StreamingQuery)
        else started_queries
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_waves(
    journal: Journal,
    num_waves: int,
    land_wave: Callable[[int], None],
    start_job: Callable[[], StartedQueries],
) -> None:
    """Land each wave of input files and resume the job from its checkpoint, as a scheduler would.

    The journal records fully landed waves. An interrupted run resumes at the next wave, and
    `land_wave` must overwrite any partial output, so the job never reads an incomplete wave.
    """
    if len(journal) >= num_waves:
        await_queries(start_job())
    for wave in range(len(journal), num_waves):
        land_wave(wave)
        journal.write(wave, {})
        await_queries(start_job())


def _get_file_stats(
    spark: SparkSession, path: str, max_mtime: int | None = None
) -> dict:
    """Return the total size, largest size, latest mtime and digest of files up to `max_mtime`."""
    files = spark.read.load(path, "binaryFile").withColumn(
        "at", F.unix_millis("modificationTime")
    )
    return (
        (files if max_mtime is None else files.filter(F.col("at") <= max_mtime))
        .selectExpr(
            "coalesce(sum(length), 0) AS size",
            "coalesce(max(length), 0) AS largest",
            "coalesce(max(at), 0) AS newest",
            "bit_xor(xxhash64(path, length, at)) AS digest",
        )
        .first()
        .asDict()
    )


def _batch_limit(total_bytes: int, batch_bytes: int) -> int:
    return max(min(batch_bytes, math.ceil(_MAX_BATCH_FRACTION * total_bytes)), 1)


def _plan_source(
    data: Extract, table: str, staging_path: str, batch_bytes: int, order: Sequence[str]
) -> dict:
    path, spark = data.path(table), data.spark
    stats = _get_file_stats(spark, path)
    max_bytes = _batch_limit(stats["size"], batch_bytes)
    if stats["largest"] <= max_bytes and not path.endswith(".csv") and not order:
        return {"files": stats, "staged": False, "path": path, "size": stats["size"]}

    df = data.table(table)
    rows_per_file = math.ceil(df.count() / math.ceil(max(stats["size"], 1) / max_bytes))
    writer = (df.orderBy(*order) if order else df).write
    writer.option("maxRecordsPerFile", rows_per_file).parquet(staging_path, "overwrite")
    # Spark's file source processes files in order of modification time.
    Folder(spark, staging_path).date_in_name_order("part-*")
    return {
        "files": stats,
        "staged": True,
        "path": staging_path,
        "size": Folder(spark, staging_path).size(),
    }


def _resolve_source(
    data: Extract, folder: str, batch_bytes: int, order: Sequence[str], table: str
) -> dict:
    """Return a table's stream source, fixed on first run because the checkpoint depends on it."""
    journal = Journal(data.spark, f"{folder}/_sources/{table}")
    if not len(journal):
        journal.write(
            0, _plan_source(data, table, f"{folder}/inbox/{table}", batch_bytes, order)
        )
        return journal.read(0)
    source = journal.read(0)
    max_mtime = None if source["staged"] else source["files"]["newest"]
    if _get_file_stats(data.spark, data.path(table), max_mtime) != source["files"]:
        raise ValueError(
            f"{table} has changed since {folder} was begun; use a new output folder"
        )
    return source


def backfill(
    data: Extract,
    tables: Sequence[str],
    folder: str,
    start_job: Callable[..., StartedQueries],
    batch_bytes: int = BATCH_BYTES,
    order: Sequence[str] = (),
) -> None:
    """Stream tables through a job until fully processed. `start_job` takes one stream per table.

    Each micro-batch reads up to about `batch_bytes` per table, with rows sorted by `order` if
    given. Rerunning with the same `folder` resumes from the checkpoint and picks up new files in
    tables that are streamed in place. Any other change to a source table raises an error.
    """
    resolve = partial(_resolve_source, data, folder, batch_bytes, order)
    sources = run_concurrently(
        data.spark, [partial(resolve, table) for table in tables]
    )
    # The state partition count is fixed when a stream first starts, so size it for the history.
    num_partitions = max(estimate_partitions(data.table(table)) for table in tables)
    session = with_shuffle_partitions(data.spark, num_partitions)
    streams = [
        create_stream_reader(session, _batch_limit(source["size"], batch_bytes))
        .schema(SCHEMAS[table])
        .parquet(source["path"])
        for table, source in zip(tables, sources, strict=True)
    ]
    await_queries(start_job(*streams))
