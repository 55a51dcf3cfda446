"""Synthetic data follows the data contract, has the expected faults and is reproducible by seed."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from milkrun.domain import EXTRACT_TAKEN_AT
from milkrun.quality import contract
from milkrun.quality.rules import count_failures
from milkrun.schemas import MUNICIPALITIES, PICKUPS, PRODUCERS, RAW_TABLES, VEHICLES
from milkrun.sources.extract import Extract
from milkrun.synthetic import facts, queries, registers
from milkrun.synthetic.dataset import generate_dataset
from milkrun.synthetic.faults import inject_faults
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, parse_date, pickup, producer, collect_sorted_tuples, vehicle

UUID_PATTERN = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12}"
)


def assert_rate(count: int, trials: int, probability: float):
    assert (
        abs(count - trials * probability)
        <= 4 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def assert_uniform(values, low: float, high: float):
    assert low <= min(values) and max(values) <= high
    assert abs(np.mean(values) - (low + high) / 2) < 4 * (high - low) / math.sqrt(
        12 * len(values)
    )


def test_dataset_violates_only_expected_rules(spark, tmp_path):
    summary = generate_dataset(
        spark, tmp_path, producers=300, vehicles=200, pickups=20_000
    ).first()

    assert summary[:5] == (300, 200, 20_000, 2, 0)
    assert_rate(summary.null_temperatures, 20_000, 0.05)
    assert_rate(summary.bad_ph_lots, summary.lots, 0.03)
    assert_rate(summary.rejected_lots, summary.lots, 0.0785)
    tables = Extract(spark, tmp_path).tables(*RAW_TABLES)
    tables[MUNICIPALITIES] = registers.default_municipalities(spark)
    failed_rules_df = count_failures(
        tables, contract.all_rules(EXTRACT_TAKEN_AT)
    ).filter("failed > 0")
    assert collect_sorted_tuples(
        failed_rules_df.select("column_name", "rule_name")
    ) == [
        ("acidez_ph", "range"),
        ("id_cooperado", "foreign_key"),
        ("temperatura_c", "range"),
    ]


def test_dataset_row_counts_match_extract(spark, odd_dir):
    extract = Extract(spark, odd_dir)

    summary = queries.generate_raw_dataset(spark, odd_dir).first()

    assert summary[:5] == (
        extract.producers.count(),
        extract.vehicles.count(),
        extract.pickups.count(),
        2,
        0,
    )


def test_pickups_sample_uniformly_and_independently_from_dirty_dimensions(table):
    producers_df = table(
        PRODUCERS, [producer(key) for key in (7, 7, 7, -1, 2**62, None)]
    )
    capacities = [
        (1, 5000),
        (2, 7500),
        (2, 15000),
        (3, 5000),
        (3, 7500),
        (4, None),
        (None, 5000),
    ]
    vehicles_df = table(
        VEHICLES,
        [vehicle(key, tank=capacity, cost=None) for key, capacity in capacities],
    )

    rows = collect_sorted_tuples(
        facts.generate_pickups_for_registers(producers_df, vehicles_df, 12_000, seed=1)
    )

    (
        row_numbers,
        pickup_ids,
        producer_ids,
        truck_ids,
        timestamps,
        litres,
        temperatures,
        distances,
    ) = zip(*rows, strict=True)
    assert row_numbers == tuple(range(1, 12_001))
    assert len(set(pickup_ids)) == len(pickup_ids) and all(
        map(UUID_PATTERN.fullmatch, pickup_ids)
    )
    pair_counts = Counter(zip(producer_ids, truck_ids, strict=True))
    assert set(pair_counts) == {
        (producer_id, truck_id) for producer_id in (7, -1, 2**62) for truck_id in (1, 2)
    }
    for count in pair_counts.values():
        assert_rate(count, len(rows), 1 / 6)
    hour_offsets = [
        (ts - at("2025-03-02 00:00")).total_seconds() / 3600 for ts in timestamps
    ]
    assert set(hour_offsets) == set(range(30 * 24))
    for truck_id, max_litres in ((1, 4750), (2, 14250)):
        assert_uniform(
            [v for v, t in zip(litres, truck_ids, strict=True) if t == truck_id],
            100,
            max_litres,
        )
    assert_uniform(temperatures, 2, 6)
    assert_uniform(distances, 5, 250)
    assert all(round(v, 2) == v for v in litres) and all(
        round(v, 1) == v for v in temperatures + distances
    )


def test_generates_no_pickups_without_a_valid_truck(table):
    dimensions = table(PRODUCERS, [producer()]), table(VEHICLES, [vehicle(tank=0)])

    assert facts.generate_pickups_for_registers(*dimensions, 10, seed=1).isEmpty()


def test_generated_rows_depend_on_seed_not_partitioning(spark, settings):
    baseline_rows = collect_sorted_tuples(
        facts.generate_pickups_for_new_registers(spark, 20, 5, 300, seed=3)
    )

    settings(
        {"spark.sql.leafNodeDefaultParallelism": 3, "spark.sql.shuffle.partitions": 5}
    )
    producers_df = registers.make_producers(
        registers.default_municipalities(spark), 20, seed=3
    )
    vehicles_df = registers.make_vehicles(spark, 5, seed=3)

    assert (
        collect_sorted_tuples(
            facts.generate_pickups_for_registers(producers_df, vehicles_df, 300, seed=3)
        )
        == baseline_rows
    )
    assert (
        collect_sorted_tuples(
            facts.generate_pickups_for_new_registers(spark, 20, 5, 300, seed=4)
        )
        != baseline_rows
    )


@pytest.mark.parametrize("hot_rows", [50_000, 500])
def test_duplicate_pickups_get_independent_faults(table, settings, hot_rows):
    settings({"spark.milkrun.hotGroupRows": hot_rows})
    rows = [pickup("b", celsius=3.0)] * 9000 + [
        pickup("a", farm=None),
        pickup(None, celsius=None),
    ]

    faulty_rows = (
        inject_faults(table(PICKUPS, rows), last_producer_id=500, seed=1)
        .toArrow()
        .to_pylist()
    )

    rows_by_fault = {
        fault: [row for row in faulty_rows if row["temperature_fault"] == fault]
        for fault in ("missing", "outlier", "none")
    }
    assert sum(map(len, rows_by_fault.values())) == len(rows)
    assert_rate(len(rows_by_fault["missing"]), len(rows), 0.05)
    assert_rate(len(rows_by_fault["outlier"]), len(rows), 0.0475)
    assert all(row["new_temperatura_c"] is None for row in rows_by_fault["missing"])
    assert all(
        row["new_temperatura_c"] == row["temperatura_c"]
        for row in rows_by_fault["none"]
    )
    outliers = [row["new_temperatura_c"] for row in rows_by_fault["outlier"]]
    assert_uniform([value for value in outliers if value < 4], -5, 2)
    assert_uniform([value for value in outliers if value >= 4], 7, 12)
    changed_rows = [
        row for row in faulty_rows if row["new_id_cooperado"] != row["id_cooperado"]
    ]
    assert changed_rows == [row for row in faulty_rows if row["orphaned"]]
    assert sorted(row["id_coleta"] for row in changed_rows) == ["a", "b"]
    assert all(500 < row["new_id_cooperado"] < 600 for row in changed_rows)


def test_orphan_ids_do_not_overflow_int64(table):
    faulty_df = inject_faults(
        table(PICKUPS, [pickup()]), last_producer_id=2**63 - 2, seed=1
    )

    assert faulty_df.first().new_id_cooperado == 2**63 - 1


def test_fault_injection_preserves_original_rows(spark, odd_dir):
    original_columns = ["id_coleta", "id_cooperado", "temperatura_c"]

    faulty_df = queries.inject_pickup_faults(spark, odd_dir)

    assert collect_sorted_tuples(
        faulty_df.select(original_columns)
    ) == collect_sorted_tuples(Extract(spark, odd_dir).pickups[original_columns])
    assert faulty_df.filter("orphaned").count() == 2


def test_derived_lots_cover_every_truck_day_and_are_internally_consistent(
    spark, medium_dir
):
    lots_df = queries.derive_lots(spark, medium_dir)

    truck_days_sql = """
        SELECT id_veiculo, data_hora_coleta::DATE AS data_recebimento, count(*) AS pickups
        FROM fact_coleta WHERE id_veiculo IS NOT NULL AND data_hora_coleta IS NOT NULL GROUP BY ALL
    """
    truck_days_df = lots_df.select("id_veiculo", "data_recebimento", "pickups")
    assert_same_rows(truck_days_df.toArrow(), run_sql(medium_dir, truck_days_sql))
    rows = collect_sorted_tuples(lots_df)
    assert len({row[0] for row in rows if UUID_PATTERN.fullmatch(row[0])}) == len(rows)
    for _, _, _, ph, status, reason, _ in rows:
        assert 5.5 <= ph <= 7.5 and round(ph, 2) == ph
        assert (reason == "Acidez") == (not 6.6 <= ph <= 6.8)
        assert status == ("Rejeitado" if reason else "Aprovado")
    reason_counts = Counter(row[5] for row in rows)
    assert_rate(reason_counts["Acidez"], len(rows), 0.03)
    for reason in facts.OTHER_REASONS:
        assert_rate(reason_counts[reason], len(rows), 0.97 * 0.05 / 3)


def test_demo_warehouse_covers_thirty_days_before_reference_date(spark, small_dir):
    daily_counts = collect_sorted_tuples(queries.demo_warehouse(spark, small_dir))

    days, raw_counts, silver_counts, truck_day_counts, lot_counts, rejected_counts = (
        zip(*daily_counts, strict=True)
    )
    assert (days[0], days[-1], len(days)) == (
        parse_date("2024-02-14"),
        parse_date("2024-03-14"),
        30,
    )
    assert (
        sum(raw_counts)
        == sum(silver_counts) + 2
        == Extract(spark, small_dir).pickups.count()
    )
    assert (
        truck_day_counts == lot_counts
        and 0.02 < sum(rejected_counts) / sum(lot_counts) < 0.14
    )
