"""An output folder of Parquet tables that are fully refreshed on each run.

Each new version is written to a staging folder and renamed into place once complete, so a failed
write leaves the table unchanged. The previous version is archived under `_replaced`.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milkrun.session import run_concurrently
from milkrun.sources.files import Folder
from milkrun.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# A validated table is partitioned into `disposition=valid` and `disposition=quarantine`.
DISPOSITION = "disposition"
VALID = "valid"
QUARANTINE = "quarantine"


class Screened(NamedTuple):
    """The valid and quarantined rows of a validated table."""

    valid: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Screened":
        """Split a DataFrame by its disposition column."""
        splits = (
            df.where(F.col(DISPOSITION) == status) for status in (VALID, QUARANTINE)
        )
        return cls(*(split.drop(DISPOSITION) for split in splits))


def with_disposition(df: DataFrame, is_invalid: Column) -> DataFrame:
    """Add a disposition column that marks each row as valid or quarantined."""
    return df.withColumn(DISPOSITION, F.when(is_invalid, QUARANTINE).otherwise(VALID))


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame of run metrics without triggering a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def export_name(name: str) -> str:
    """Return the relative path of a table's Parquet export."""
    return f"exports/{name}.parquet"


class Warehouse:
    """Tables stored at `<folder>/<name>`. Defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.row_counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass `schema` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def _swap_in(self, writers: Mapping[str, Callable[[str], None]]) -> None:
        """Write each table to a staging folder, then rename them into place if all succeed."""
        folder = Folder(self.spark, self.folder)
        with folder.scratch("_draft") as staging_path:
            tasks = [
                partial(write, f"{staging_path}/{name}")
                for name, write in writers.items()
            ]
            run_concurrently(self.spark, tasks)
            for name in writers:
                if folder.has(name):
                    folder.rename(name, f"_replaced/{name}/{uuid.uuid4().hex}")
                folder.rename(f"{staging_path.rpartition('/')[2]}/{name}", name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite tables and read them back. If any write fails, no table is replaced.

        Row counts are recorded in `row_counts`.
        """
        observations = {name: Observation() for name in tables}
        row_count = F.expr("count(*) AS rows")
        observed = {
            name: df.observe(observations[name], row_count)
            for name, df in tables.items()
        }
        writers = {
            name: df.write.option("compression", "zstd")
            for name, df in observed.items()
        }
        self._swap_in({name: writer.parquet for name, writer in writers.items()})
        for name, observation in observations.items():
            self._record(name, observation.get["rows"])
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        return self.replace_all({name: df})[name]

    def replace_screened(
        self, name: str, df: DataFrame, is_invalid: Column
    ) -> Screened:
        """Overwrite a table's valid and quarantine partitions in one pass over the input.

        Row counts are recorded in `row_counts` under `<name>/valid` and `<name>/quarantine`.
        """
        flagged = with_disposition(df, is_invalid)
        observation = Observation()
        counts = [
            F.count_if(F.col(DISPOSITION) == status).alias(status)
            for status in (VALID, QUARANTINE)
        ]
        writer = flagged.observe(observation, *counts).write.partitionBy(DISPOSITION)
        self._swap_in({name: writer.parquet})
        for status, row_count in observation.get.items():
            self._record(f"{name}/{status}", row_count)
        return Screened.of(self.read(name, flagged.schema))

    def export(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's export. Reading its part files in name order preserves row order."""
        self._swap_in({export_name(name): df.write.parquet})

    def report(self, name: str, **metrics: float | None) -> None:
        """Log run metrics and save them as a table with `figure` and `value` columns."""
        log.info("%s: %s", name, metrics)
        rows = [
            (key, None if value is None else float(value))
            for key, value in metrics.items()
        ]
        metrics_df = summary_table(self.spark, rows, "figure string, value double")
        self._swap_in({name: metrics_df.coalesce(1).write.parquet})

    def register(self, database: str, names: Iterable[str]) -> None:
        """Register stored tables as external tables in a catalog database."""
        catalog = self.spark.catalog
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for name in names:
            table = f"{database}.{name}"
            # Dropping an external table removes its catalog metadata but keeps its data files.
            if (
                catalog.tableExists(table)
                and catalog.getTable(table).tableType == "EXTERNAL"
            ):
                self.spark.sql("DROP TABLE IDENTIFIER(?)", [table])
            catalog.createTable(table, path=self.path(name), source="parquet")

    def _record(self, name: str, row_count: int) -> None:
        self.row_counts[name] = row_count
        log.info("wrote %d rows to %s", row_count, name)
