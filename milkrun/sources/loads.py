"""Versioned, partitioned Parquet tables updated by atomic incremental loads.

Plain Parquet cannot replace several partitions atomically, and an in-place overwrite loses data if
the job fails midway. Each load therefore writes changed partitions to new folders, under
`<table>/load=<name>/part=<value>`, and commits by recording the current folders in a journal.
An uncommitted load has no visible effect, and unaffected partitions are not rewritten.
Folders are write-once, so the second of two concurrent commits fails without corrupting data.

A few corrections can touch almost every daily partition of a large table, so deletes are
merge-on-read. Row addresses are written as tombstones to `<table>_retired` and excluded on read,
until a partition has enough deleted rows to be worth compacting.
"""

import copy
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milkrun.operators.joins import split_by_bloom_filter
from milkrun.sources.files import Folder, Journal
from milkrun.sources.scratch import NO_SUCCESS_FILE_OPTIONS, resolve_output_folder

UNDATED = "undated"
_SINGLE_PARTITION = "all"
UNPARTITIONED = f"'{_SINGLE_PARTITION}'"

# Merge a partition's folders into the next generation once this many share a generation. After `n`
# appends, both the folder count per partition and the write amplification grow as `log n`.
MERGE_AT = 8

# The generation of a folder written as a full partition. Appends never merge it.
_BULK = -1

# Compact a partition once this fraction of its stored rows is deleted.
COMPACTION_THRESHOLD = 0.25

# A row's physical address: its partition folder and file name, the file size, and the row index.
# The two numeric columns are nearly unique on their own, and cheaper to hash than the file name.
_PARTIAL_ROW_ADDRESS = ["_file_size", "_row"]
ROW_ADDRESS = ["_file", *_PARTIAL_ROW_ADDRESS]

# Spark launches a job to list more than 32 paths. Loads often read several folders per day, and
# listing on the driver is faster, so the store raises the threshold unless the session sets it.
_PARALLEL_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def day_partition(time: str) -> str:
    """Return a SQL expression for the daily partition of a date or timestamp."""
    return f"coalesce(CAST(CAST({time} AS DATE) AS STRING), '{UNDATED}')"


def month_partition(day: str) -> str:
    """Return a SQL expression for a date's monthly partition, keyed by the month's first day."""
    return day_partition(f"trunc({day}, 'month')")


def month_of(part: str) -> str:
    """Return the monthly partition that contains a daily partition."""
    return part if part == UNDATED else f"{part[:-2]}01"


def _tombstone_table_name(table: str) -> str:
    return f"{table}_retired"


def _with_row_address(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "substring_index(_metadata.file_path, '/', -2) AS _file",
        "_metadata.file_size AS _file_size",
        "_metadata.row_index AS _row",
    )


def _exclude_deleted(rows: DataFrame, tombstones: DataFrame) -> DataFrame:
    # Use a left join because Spark would push an anti join below the selective filters on `rows`.
    # Force a sort-merge join because addresses compress so well that millions would be broadcast.
    flagged = tombstones.selectExpr(*ROW_ADDRESS, "true AS _retired").hint("merge")
    return (
        rows.join(flagged, ROW_ADDRESS, "left")
        .filter("_retired IS NULL")
        .select(rows.columns)
    )


class Version:
    """A snapshot of all tables as of one load."""

    def __init__(self, spark: SparkSession, folder: str, record: dict):
        self.spark = spark
        self.notes = record.get("notes", {})
        self._folder = folder
        self._tables = record.get("tables", {})

    def parts(self, table: str) -> list[str]:
        """Return a table's populated partitions in sorted order."""
        return sorted(self._tables[table]["parts"])

    def paths(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of a table or the given partitions, including deleted rows."""
        folders = self._tables[table]["parts"]
        return [
            self._path(table, name, part)
            for part in (folders if parts is None else set(parts))
            for name in folders.get(part, {})
        ]

    def _path(self, table: str, name: str, part: str) -> str:
        return f"{self._folder}/{table}/load={name}/part={part}"

    def _read_paths(self, table: str, paths: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        parts = self.parts(table) if parts is None else list(parts)
        return self._current(table, parts, self.paths(table, parts))

    def find(
        self,
        table: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the rows matched by a selective `filter_fn`, with their `ROW_ADDRESS` columns."""
        parts = self.parts(table) if parts is None else list(parts)
        rows = filter_fn(
            _with_row_address(self._read_paths(table, self.paths(table, parts)))
        )
        if not self._has_retired(table, parts):
            return rows
        return _exclude_deleted(rows, self.read(_tombstone_table_name(table)))

    def _has_retired(self, table: str, parts: Iterable[str]) -> bool:
        return not set(self._tables[table].get("retired", ())).isdisjoint(parts)

    def _current(
        self, table: str, parts: Iterable[str], paths: Iterable[str]
    ) -> DataFrame:
        rows = self._read_paths(table, paths)
        if not self._has_retired(table, parts):
            return rows
        tombstones = self.read(_tombstone_table_name(table))
        maybe_deleted, live = split_by_bloom_filter(
            _with_row_address(rows), tombstones, _PARTIAL_ROW_ADDRESS
        )
        return live.unionByName(_exclude_deleted(maybe_deleted, tombstones)).drop(
            *ROW_ADDRESS
        )

    def all_paths(self) -> set[str]:
        """Return the data folders of every table."""
        return {path for table in self._tables for path in self.paths(table)}


class Load(Version):
    """An uncommitted load that reads its own writes."""

    def __init__(self, spark: SparkSession, folder: str, record: dict, number: int):
        super().__init__(spark, folder, copy.deepcopy(record))
        self.number = number

    def record(self) -> dict:
        """Return the journal record that commits this load."""
        return {"notes": self.notes, "tables": self._tables}

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table, {"schema": schema.jsonValue(), "parts": {}})

    def _write(
        self,
        table: str,
        rows: DataFrame,
        part: str,
        generation: int,
        retained: DataFrame | None = None,
    ) -> list[str]:
        name = f"{self.number}-{uuid.uuid4().hex[:12]}"
        path = f"{self._folder}/{table}/load={name}"
        options = {**NO_SUCCESS_FILE_OPTIONS, "compression": "zstd"}
        if part == UNPARTITIONED:
            combined = rows if retained is None else retained.unionByName(rows)
            combined.write.options(**options).parquet(
                self._path(table, name, _SINGLE_PARTITION)
            )
            written_parts = [_SINGLE_PARTITION]
        else:
            # Rebalance to write one file per small partition and split large ones across files.
            partitioned = rows.withColumn("part", F.expr(part)).hint(
                "rebalance", "part"
            )
            if retained is not None:
                partitioned = retained.withColumn("part", F.expr(part)).unionByName(
                    partitioned
                )
            partitioned.write.options(**options).partitionBy("part").parquet(path)
            folders = Folder(self.spark, path).names("part=*")
            written_parts = [folder.removeprefix("part=") for folder in folders]
        for partition in written_parts:
            self._tables[table]["parts"].setdefault(partition, {})[name] = generation
        return written_parts

    def _merge_folders(self, table: str, parts: list[str], part: str) -> None:
        folders = self._tables[table]["parts"]
        for generation in itertools.count():
            candidates = {
                p: [n for n, g in folders[p].items() if g == generation] for p in parts
            }
            to_merge = [
                (p, name)
                for p in parts
                if len(candidates[p]) >= MERGE_AT
                for name in candidates[p]
            ]
            if not to_merge:
                return
            for partition, name in to_merge:
                del folders[partition][name]
            paths = [self._path(table, name, partition) for partition, name in to_merge]
            rows = self._current(table, [partition for partition, _ in to_merge], paths)
            self._write(table, rows, part, generation + 1)

    def append(
        self, table: str, rows: DataFrame, part: str = UNPARTITIONED
    ) -> list[str]:
        """Append rows partitioned by the SQL expression `part`. Return the partitions written."""
        self.declare(table, rows.schema)
        written_parts = self._write(table, rows, part, generation=0)
        self._merge_folders(table, written_parts, part)
        return written_parts

    def append_unseen(self, table: str, rows: DataFrame, key: str | list[str]) -> None:
        """Idempotently append the rows whose unique key is not already in the table."""
        self.declare(table, rows.schema)
        self.append(
            table, rows.join(self.read(table), key, "left_anti").select(rows.columns)
        )

    def drop_parts(self, table: str, parts: Iterable[str]) -> None:
        """Drop partitions from a table. Their files are retained for earlier versions."""
        for partition in parts:
            self._tables[table]["parts"].pop(partition, None)
            self._tables[table].get("retired", {}).pop(partition, None)

    def replace_parts(
        self,
        table: str,
        parts: Iterable[str],
        rows: DataFrame,
        part: str,
        retained: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows` and `retained`.

        All rows must belong to those partitions or to new ones. `retained` is read from files
        already partitioned like the table, so it is not shuffled.
        """
        self.declare(table, rows.schema)
        self.drop_parts(table, parts)
        self._write(table, rows, part, _BULK, retained)

    def exchange(
        self, table: str, deletes: DataFrame, inserts: DataFrame, part: str
    ) -> None:
        """Remove the rows in `deletes`, which must come from `find`, and append `inserts`."""
        if part == UNPARTITIONED:
            retained = _exclude_deleted(
                self.find(table, lambda rows: rows), deletes
            ).drop(*ROW_ADDRESS)
            self.replace_parts(table, [_SINGLE_PARTITION], inserts, part, retained)
            return
        if parts_to_compact := self._retire(table, deletes, part):
            self.replace_parts(
                table, parts_to_compact, self.read(table, parts_to_compact), part
            )
            is_uncompacted = F.col("_part").isin(list(self._tables[table]["retired"]))
            self.replace(
                _tombstone_table_name(table),
                self.read(_tombstone_table_name(table)).filter(is_uncompacted),
            )
        self.append(table, inserts, part)

    def _retire(self, table: str, rows: DataFrame, part: str) -> list[str]:
        """Write tombstones for `rows` and return the partitions that now need compaction."""
        tombstones = rows.selectExpr(*ROW_ADDRESS, f"{part} AS _part")
        new_counts = dict(tombstones.groupBy("_part").count().collect())
        if not new_counts:
            return []
        self.append(_tombstone_table_name(table), tombstones)
        deleted_counts = self._tables[table].setdefault("retired", {})
        deleted_counts.update(
            {p: deleted_counts.get(p, 0) + count for p, count in new_counts.items()}
        )
        row_counts = (
            self._read_paths(table, self.paths(table, new_counts))
            .groupBy(F.expr(part))
            .count()
        )
        return [
            p
            for p, total in row_counts.collect()
            if deleted_counts[p] >= COMPACTION_THRESHOLD * total
        ]

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        self.replace_parts(table, [_SINGLE_PARTITION], rows, UNPARTITIONED)
        return self.read(table)

    def stage(
        self, table: str, changes: DataFrame, part: str
    ) -> tuple[DataFrame, list[str]]:
        """Stage changes in `<table>_changes` and return them with the affected partitions."""
        observation = Observation()
        observed = changes.observe(observation, F.expr(f"collect_set({part}) AS parts"))
        return self.replace(f"{table}_changes", observed), list(
            observation.get["parts"]
        )


class LoadStore:
    """A folder of versioned tables and their commit journal. Defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        spark.conf.set(
            _PARALLEL_LISTING_THRESHOLD,
            spark.conf.get(_PARALLEL_LISTING_THRESHOLD, "2000"),
        )
        self.folder = resolve_output_folder(spark, folder)
        self._journal = Journal(spark, f"{self.folder}/_loads")

    def committed_loads(self) -> int:
        """Return the number of committed loads."""
        return len(self._journal)

    def version(self, number: int | None = None) -> Version:
        """Return the snapshot as of the given load, defaulting to the latest."""
        record = (
            self._journal.latest() if number is None else self._journal.read(number)
        )
        return Version(self.spark, self.folder, record)

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.version().read(table)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Begin a load whose writes commit atomically if the context exits without an error."""
        number = len(self._journal)
        previous_record = self._journal.read(number - 1) if number else {}
        load = Load(self.spark, self.folder, previous_record, number)
        yield load
        self._journal.write(number, load.record())

    def superseded(self, since: int = 0) -> Iterator[str]:
        """Yield the folders superseded by loads after `since`, for a retention job to clean up."""
        load_numbers = range(since, len(self._journal))
        for before, after in itertools.pairwise(
            self.version(n).all_paths() for n in load_numbers
        ):
            yield from sorted(before - after)
