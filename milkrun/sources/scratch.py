"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import functools
import itertools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from milkrun.sources.files import Folder

log = logging.getLogger(__name__)

# Skip the `_SUCCESS` marker when completion is tracked elsewhere or no consumer waits for it.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="milkrun-")


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return `path` if given, otherwise a new output path under the shared root."""
    if path:
        return str(path)
    folder = f"{shared_root(spark)}/milkrun-out-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the application or `materialize_steps` exits."""
    return Folder(spark, _step_folder.get() or shared_root(spark)).make_temporary(
        "milkrun-work"
    )


class WorkFolder:
    """A temporary shared folder that stores one intermediate table at a time."""

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._path = create_temporary_folder(spark)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Overwrite the folder with `rows` and read them back."""
        writer = rows.write.mode("overwrite").options(**NO_SUCCESS_FILE_OPTIONS)
        writer.parquet(self._path, compression=self._compression)
        return self._spark.read.schema(rows.schema).parquet(self._path)

    def hold_measuring(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `hold`, but also compute aggregate metrics in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return self.hold(rows.observe(observation, *metric_cols)), observation.get


def alternating_folders(spark: SparkSession) -> Iterator[WorkFolder]:
    """Alternate between two work folders so an iterative job stores only its last two states."""
    return itertools.cycle([WorkFolder(spark), WorkFolder(spark)])


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so downstream joins broadcast the table exactly when it is small.
    """
    return WorkFolder(rows.sparkSession, compression).hold(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute aggregate metrics in the same pass."""
    return WorkFolder(rows.sparkSession).hold_measuring(rows, **metrics)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it created."""
    result_folder = WorkFolder(spark)
    with Folder(spark, shared_root(spark)).scratch("milkrun-steps") as scratch_path:
        token = _step_folder.set(scratch_path)
        try:
            return result_folder.hold(build_df())
        finally:
            _step_folder.reset(token)
