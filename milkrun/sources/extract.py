"""Reader for the source tables in an extract folder."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from milkrun import schemas
from milkrun.sources.csv_files import read_csv_table
from milkrun.sources.files import Folder


def _table_property(name: str) -> property:
    return property(lambda self: self.table(name), doc=f"The table `{name}`.")


class Extract:
    """The source tables in a folder, each stored as a single file or a folder of part files.

    Tables are looked up as `<table>.parquet`, then `raw_<table>` (written by a full refresh),
    then `<table>.csv`.
    """

    producers = _table_property(schemas.PRODUCERS)
    vehicles = _table_property(schemas.VEHICLES)
    pickups = _table_property(schemas.PICKUPS)
    lots = _table_property(schemas.LOTS)
    producer_feed = _table_property(schemas.PRODUCER_FEED)
    pickup_feed = _table_property(schemas.PICKUP_FEED)
    lot_feed = _table_property(schemas.LOT_FEED)
    vehicle_snapshots = _table_property(schemas.VEHICLE_SNAPSHOTS)
    pickup_lines = _table_property(schemas.PICKUP_LINES)
    municipalities = _table_property(schemas.MUNICIPALITIES)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name not in self._opened:
            self._opened[name] = self._read(
                name, self.spark.read.schema(schemas.SCHEMAS[name])
            )
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its Parquet files, for schema validation."""
        return self._read(name, self.spark.read)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self.table(name) for name in names}

    def has(self, name: str) -> bool:
        """Return whether the table exists in any supported format."""
        return self._locate(name) is not None

    def path(self, name: str) -> str:
        """Return the path to a table's file or folder."""
        entry = self._locate(name)
        if entry is None:
            raise FileNotFoundError(f"no table {name} in {self._folder.path}")
        return f"{self._folder.path}/{entry}"

    def _locate(self, name: str) -> str | None:
        candidates = (f"{name}.parquet", f"raw_{name}", f"{name}.csv")
        return next(filter(self._folder.has, candidates), None)

    def _read(self, name: str, parquet_reader: DataFrameReader) -> DataFrame:
        if self.path(name).endswith(".csv"):
            return read_csv_table(self.spark, self._folder.path, name)
        return parquet_reader.parquet(self.path(name))
