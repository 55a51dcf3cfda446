"""Entry points that generate synthetic data based on the extract in `data_dir`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from milkrun.session import run_concurrently
from milkrun.sources.extract import Extract
from milkrun.sources.scratch import resolve_output_folder
from milkrun.synthetic import facts
from milkrun.synthetic.dataset import SEED, generate_dataset
from milkrun.synthetic.demo import build_demo
from milkrun.synthetic.faults import inject_faults

DEMO_AS_OF = datetime(2024, 3, 15)


def _count_source_rows(extract: Extract) -> list[int]:
    return run_concurrently(
        extract.spark,
        [extract.producers.count, extract.vehicles.count, extract.pickups.count],
    )


def generate_raw_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a synthetic CSV dataset the size of the extract and return its row and fault counts."""
    extract = Extract(spark, data_dir)
    raw_dir = resolve_output_folder(spark, out_dir)
    return generate_dataset(
        spark, raw_dir, *_count_source_rows(extract), seed, extract.municipalities
    )


def demo_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    as_of: datetime = DEMO_AS_OF,
) -> DataFrame:
    """Build a synthetic warehouse the size of the extract, covering the 30 days before `as_of`."""
    extract = Extract(spark, data_dir)
    return build_demo(
        spark,
        out_dir,
        as_of,
        *_count_source_rows(extract),
        seed,
        extract.municipalities
    )


def generate_pickups(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate valid pickups for the extract's producers and trucks, matching its pickup count."""
    extract = Extract(spark, data_dir)
    return facts.generate_pickups_for_registers(
        extract.producers, extract.vehicles, extract.pickups.count(), seed
    )


def inject_pickup_faults(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Inject missing temperatures, outliers and unknown producers into the extract's pickups."""
    extract = Extract(spark, data_dir)
    last_producer_id = extract.producers.selectExpr(
        "coalesce(max(id_cooperado), 0)"
    ).first()[0]
    readings = extract.pickups.select("id_coleta", "id_cooperado", "temperatura_c")
    return inject_faults(readings, last_producer_id, seed)


def derive_lots(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate one internally consistent lot per truck-day in the extract's pickups."""
    return facts.generate_lots_for_pickups(Extract(spark, data_dir).pickups, seed)
