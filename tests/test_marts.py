"""Test the silver layer and both gold marts against hand-calculated results."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from milkrun.plans import marts, queries
from milkrun.schemas import LOTS, PICKUPS, PRODUCERS, SCHEMAS, get_columns
from tests.rows import (
    lot,
    pickup,
    producer,
    collect_sorted_tuples,
    vehicle,
    write_extract,
)
from tests.worked_example import (
    LOGISTICS_ROWS,
    LOT_ROWS,
    PRODUCER_ROWS,
    SUPPLIER_ROWS,
    TABLES,
)


def write_example_extract(base_dir, **overrides) -> str:
    return write_extract(base_dir / "in", **{**TABLES, **overrides})


def read_in_file_order(path) -> list[tuple]:
    part_files = sorted(path.glob("part-*"))
    return [
        tuple(row.values())
        for file in part_files
        for row in pq.read_table(file).to_pylist()
    ]


def test_silver_drops_orphan_and_flags_only_missing_reading(spark, tmp_path):
    silver_df = queries.silver_pickups(
        spark, write_example_extract(tmp_path), tmp_path / "out"
    )

    assert [row[0] for row in collect_sorted_tuples(silver_df)] == [
        "c1",
        "c2",
        "c3",
        "c4",
        "c5",
        "c7",
        "c8",
        "c9",
    ]
    flagged_df = silver_df.filter("flag_sensor_falho = 1").select(
        "id_coleta", "temperatura_c"
    )
    assert collect_sorted_tuples(flagged_df) == [("c2", 4.0)]
    counts = dict(read_in_file_order(tmp_path / "out/silver_counts"))
    assert counts == {"raw": 9, "valid": 8, "discarded": 1}


def test_duplicate_producer_makes_discarded_count_negative(spark, tmp_path):
    data_dir = write_example_extract(
        tmp_path, dim_cooperado=[*PRODUCER_ROWS, PRODUCER_ROWS[0]]
    )
    queries.silver_pickups(spark, data_dir, tmp_path / "out")

    counts = dict(read_in_file_order(tmp_path / "out/silver_counts"))
    assert counts == {"raw": 9, "valid": 11, "discarded": -2}


def test_supplier_mart_is_returned_and_exported_in_rank_order(spark, tmp_path):
    mart_df = queries.gold_supplier_kpis(
        spark, write_example_extract(tmp_path), tmp_path / "out"
    )

    assert [tuple(row) for row in mart_df.collect()] == SUPPLIER_ROWS
    assert (
        read_in_file_order(tmp_path / "out/exports/gold_kpi_fornecedor.parquet")
        == SUPPLIER_ROWS
    )


def test_logistics_mart_is_returned_and_exported_in_rank_order(spark, tmp_path):
    mart_df = queries.gold_logistics_kpis(
        spark, write_example_extract(tmp_path), tmp_path / "out"
    )

    assert [tuple(row) for row in mart_df.collect()] == LOGISTICS_ROWS
    assert (
        read_in_file_order(tmp_path / "out/exports/gold_kpi_logistica.parquet")
        == LOGISTICS_ROWS
    )


def test_second_lot_on_truck_day_double_counts_volume(spark, tmp_path):
    data_dir = write_example_extract(
        tmp_path, fact_processamento=[*LOT_ROWS, lot("p5", 1, "2026-01-01")]
    )

    mart_df = queries.gold_supplier_kpis(spark, data_dir).filter(
        "nome_fazenda = 'Santa Fé'"
    )

    assert collect_sorted_tuples(mart_df) == [
        ("Santa Fé", "Luz", 2, 10500.0, 4500.0, 42.86, 1, "Acidez")
    ]


def test_volume_at_risk_is_null_only_if_all_rows_are_rejected_with_null_volume(
    spark, tmp_path
):
    data_dir = write_extract(
        tmp_path,
        dim_cooperado=[producer(1, "all rejected"), producer(2, "one approved")],
        fact_coleta=[pickup(farm=n, truck=n, litres=None) for n in (1, 2)],
        fact_processamento=[
            *(lot(truck=n, status="Rejeitado") for n in (1, 2)),
            lot(truck=2),
        ],
    )

    mart_df = queries.gold_supplier_kpis(spark, data_dir).select(
        "nome_fazenda", "volume_risco_lt"
    )

    assert collect_sorted_tuples(mart_df) == [
        ("all rejected", None),
        ("one approved", 0.0),
    ]


def test_logistics_mart_groups_by_plate_and_cost_and_counts_distinct_days(
    spark, tmp_path
):
    data_dir = write_extract(
        tmp_path,
        dim_cooperado=[producer()],
        dim_veiculo=[vehicle(1, cost=2.0), vehicle(2, cost=2.0), vehicle(3, cost=3.0)],
        fact_coleta=[pickup(truck=n) for n in (1, 2, 3)]
        + [pickup(time="2025-02-01 06:00")],
    )

    mart_df = queries.gold_logistics_kpis(spark, data_dir)

    actual_df = mart_df.select(
        "placa", "qtd_paradas_coleta", "dias_operacao", "custo_total_frete_rs"
    )
    assert collect_sorted_tuples(actual_df) == [
        ("AAA1A11", 1, 1, 30.0),
        ("AAA1A11", 3, 2, 60.0),
    ]


def test_hot_key_in_both_fact_tables_does_not_cause_join_explosion(spark, table):
    def replicate_row(name, row, count, **overrides):
        values = dict(zip(get_columns(name), row, strict=True))
        literals = [
            F.lit(str(values[f.name])).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name]
        ]
        return spark.range(count).select("id", *literals).withColumns(overrides)

    pickups = replicate_row(PICKUPS, pickup(litres=1.0), 500_000)
    lots = replicate_row(
        LOTS, lot(status="Rejeitado"), 20_000, motivo_rejeicao=F.expr("string(id)")
    )
    producers = table(PRODUCERS, [producer()])

    mart_df = marts.supplier_kpis(marts.producer_months(pickups, lots), producers)

    assert collect_sorted_tuples(mart_df) == [
        ("Boa Vista", "Arcos", 1, 1e10, 1e10, 100.0, 20_000, "0")
    ]
