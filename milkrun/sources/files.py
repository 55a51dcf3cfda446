"""File listing and JSON metadata utilities for any Hadoop-compatible file system."""

import json
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Entry names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Any:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or []
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._at("")).getLength()

    def depth(self) -> int:
        """Return the folder's depth from the file system root."""
        return self._system.makeQualified(self._at("")).depth()

    def date_in_name_order(self, pattern: str) -> None:
        """Set the modification times of files matching a glob to increase in name order."""
        names = sorted(self.names(pattern))
        for mtime, name in enumerate(names, int(time.time()) - len(names)):
            self._system.setTimes(self._at(name), 1000 * mtime, -1)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a new JSON file."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(self._at(name), target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def make_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the context exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._hadoop_path(path), True)


class Journal:
    """An append-only log of job progress, stored as immutable JSON records numbered from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def __len__(self) -> int:
        # Record numbers are contiguous, so an exponential search finds the end without a listing.
        step = 1
        while step:
            if self._folder.has(f"{self._known + step - 1:08d}.json"):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self._known

    def read(self, number: int) -> dict:
        """Return the record with the given number."""
        return self._folder.read_json(f"{number:08d}.json")

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the journal is empty."""
        record_count = len(self)
        return self.read(record_count - 1) if record_count else {}

    def write(self, number: int, record: dict) -> None:
        """Append a record. Fails if another writer has already used this number."""
        self._folder.create_json(f"{number:08d}.json", record)
