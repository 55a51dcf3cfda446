"""Test the full refresh and its quality gate: reruns, failure recovery and invalid input."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from milkrun.plans import marts, refresh, silver
from milkrun.plans.gate import run_gated_refresh
from milkrun.quality.contract import SchemaMismatch
from milkrun.sources.csv_files import write_csv_tables
from milkrun.sources.warehouse import Warehouse
from tests.odd_rows import CSV_HEADER
from tests.rows import pickup, producer, collect_sorted_tuples
from tests.worked_example import (
    LOGISTICS_ROWS,
    PICKUP_ROWS,
    PRODUCER_ROWS,
    SUPPLIER_ROWS,
    TABLES,
)

EXPECTED_SUMMARY = {
    "raw_dim_cooperado": 5,
    "raw_dim_veiculo": 4,
    "raw_fact_coleta": 9,
    "raw_fact_processamento": 4,
    "silver_fact_coleta": 8,
    "descartados": 1,
    "silver_fact_processamento": 4,
    "gold_kpi_fornecedor": 3,
    "gold_kpi_logistica": 3,
}


@pytest.fixture
def frames(table):
    return lambda **overrides: {
        name: table(name, rows) for name, rows in {**TABLES, **overrides}.items()
    }


def list_part_files(directory) -> set:
    return set(directory.rglob("part-*"))


def assert_marts_are_current(spark, out_dir):
    expected = {
        marts.SUPPLIER_MART: SUPPLIER_ROWS,
        marts.LOGISTICS_MART: LOGISTICS_ROWS,
    }
    for name, rows in expected.items():
        for path in (out_dir / name, out_dir / f"exports/{name}.parquet"):
            assert collect_sorted_tuples(spark.read.parquet(str(path))) == sorted(rows)


def test_refresh_resumes_from_silver_after_gold_failure(
    spark, frames, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    write_csv_tables(spark, frames(fact_coleta=PICKUP_ROWS[:2]), raw_dir)
    refresh.run_refresh(spark, raw_dir, out_dir)
    write_csv_tables(spark, frames(), raw_dir)

    def fail_export(*_):
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "export", fail_export)
        refresh.run_refresh(spark, raw_dir, out_dir)
    silver_files = list_part_files(out_dir / "silver_fact_coleta")

    assert (
        dict(collect_sorted_tuples(refresh.run_refresh(spark, raw_dir, out_dir)))
        == EXPECTED_SUMMARY
    )
    assert list_part_files(out_dir / "silver_fact_coleta") == silver_files
    assert_marts_are_current(spark, out_dir)
    assert collect_sorted_tuples(refresh.control_totals(Warehouse(spark, out_dir))) == [
        ("gold_kpi_fornecedor", 3, 6),
        ("gold_kpi_logistica", 3, 7),
        ("silver_fact_coleta", 8, 1),
        ("silver_fact_processamento", 4, 2),
    ]


def test_completed_layers_are_rebuilt_when_input_changes(spark, frames, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    write_csv_tables(spark, frames(fact_coleta=PICKUP_ROWS[:2]), raw_dir)
    refresh.run_refresh(spark, raw_dir, out_dir, through="silver")
    assert not (out_dir / marts.SUPPLIER_MART).exists()
    write_csv_tables(spark, frames(), raw_dir)

    assert (
        dict(collect_sorted_tuples(refresh.run_refresh(spark, raw_dir, out_dir)))
        == EXPECTED_SUMMARY
    )
    assert_marts_are_current(spark, out_dir)


def test_rerun_replaces_all_files_and_refreshes_catalog(spark, frames, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    write_csv_tables(spark, frames(), raw_dir)
    previous_files = set()
    options = {"infer": True, "database": "dairy"}
    for _ in range(2):
        assert (
            dict(
                collect_sorted_tuples(
                    refresh.run_refresh(spark, raw_dir, out_dir, **options)
                )
            )
            == EXPECTED_SUMMARY
        )
        assert previous_files.isdisjoint(list_part_files(out_dir))
        previous_files = list_part_files(out_dir)
        assert collect_sorted_tuples(
            spark.sql("SELECT * FROM dairy.gold_kpi_fornecedor")
        ) == sorted(SUPPLIER_ROWS)


def test_malformed_input_leaves_tables_and_exports_unchanged(spark, frames, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    write_csv_tables(spark, frames(), raw_dir)
    refresh.run_refresh(spark, raw_dir, out_dir, database="dairy")
    previous_files = list_part_files(out_dir)
    # Add a synthetic pickup with a deliberately malformed volume.
    (raw_dir / "fact_coleta.csv/more.csv").write_text(f"{CSV_HEADER}\nx,1,1,,abc,,\n")

    with pytest.raises((Py4JJavaError, PySparkException)):
        refresh.run_refresh(spark, raw_dir, out_dir, database="dairy")

    assert list_part_files(out_dir) == previous_files
    assert all(
        spark.table(f"dairy.{table}").count() == EXPECTED_SUMMARY[table]
        for table in refresh.TABLES
    )
    assert_marts_are_current(spark, out_dir)


def test_quality_gate_cascades_producer_quarantine_to_facts(spark, frames, tmp_path):
    tables = frames(dim_cooperado=[*PRODUCER_ROWS, PRODUCER_ROWS[1]])

    run_gated_refresh(Warehouse(spark, tmp_path), tables)

    quarantined_df = spark.read.parquet(
        str(tmp_path / "gate_fact_coleta/disposition=quarantine")
    )
    assert collect_sorted_tuples(quarantined_df.select("id_coleta", "outcome")) == [
        (key, "unknown_reference") for key in ("c3", "c5", "c6", "c7")
    ]
    exported_df = spark.read.parquet(
        str(tmp_path / "exports/gold_kpi_fornecedor.parquet")
    )
    assert collect_sorted_tuples(exported_df) == sorted(SUPPLIER_ROWS[1:])


def test_quality_gate_writes_nothing_on_schema_mismatch(spark, frames, tmp_path):
    tables = frames()
    lots = tables["fact_processamento"].drop("status_lote")
    tables["fact_processamento"] = lots.withColumn(
        "acidez_ph", F.col("acidez_ph").cast("float")
    )

    with pytest.raises(
        SchemaMismatch, match="acidez_ph is float.*status_lote is absent"
    ):
        run_gated_refresh(Warehouse(spark, tmp_path), tables)

    assert not list(tmp_path.iterdir())


def test_silver_joins_dimension_only_for_duplicate_or_unknown_producers(
    spark, frames, tmp_path, monkeypatch
):
    tables = frames(
        dim_cooperado=[producer(farm) for farm in (1, 2, 2, None)],
        fact_coleta=[pickup(farm=farm) for farm in (1, 1, 2, 3, None)],
    )
    joined_keys = []
    original_cleanse = silver.cleanse_pickups

    def capture_join_keys(pickups, producers):
        joined_keys.extend(collect_sorted_tuples(pickups.select("id_cooperado")))
        return original_cleanse(pickups, producers)

    monkeypatch.setattr(silver, "cleanse_pickups", capture_join_keys)

    silver_df = refresh.build_silver(Warehouse(spark, tmp_path), tables)[
        silver.SILVER_PICKUPS
    ]

    assert joined_keys == [(2,), (3,)]
    assert collect_sorted_tuples(silver_df) == collect_sorted_tuples(
        original_cleanse(tables["fact_coleta"], tables["dim_cooperado"])
    )
    assert all(".zstd." in file.name for file in list_part_files(tmp_path))
