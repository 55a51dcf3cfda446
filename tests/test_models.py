"""Test models against exact solutions and holdout data, and check for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from milkrun.models import queries
from milkrun.models.segments import FEATURES
from milkrun.operators import least_squares
from milkrun.operators.ordered import HOT_GROUP_ROWS
from milkrun.schemas import LOTS, PICKUPS
from milkrun.sources.scratch import WorkFolder
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import make_edge_case_tables
from tests.plans import get_physical_plan
from tests.rows import (
    at,
    lot,
    parse_date,
    pickup,
    producer,
    collect_sorted_tuples,
    write_extract,
)

EDGE_CASE_TABLES = make_edge_case_tables(seed=1)


def read_metrics(spark, path) -> dict:
    return dict(collect_sorted_tuples(spark.read.parquet(str(path))))


def solve_acidity_ridge(tables) -> list[tuple]:
    """Solve the ridge regression directly, using a dense design matrix with one row per lot."""
    loads = defaultdict(Counter)
    for _, farm, truck, time, litres, _, _ in tables[PICKUPS]:
        if None not in (farm, truck, time, litres) and litres > 0:
            loads[truck, time.date()][farm] += litres
    samples = [
        (loads[truck, day], ph)
        for _, truck, day, ph, _, _ in tables[LOTS]
        if (truck, day) in loads and ph is not None and 0 <= ph <= 14
    ]
    farms = sorted({farm for load, _ in samples for farm in load})
    shares = np.array(
        [[load[farm] / load.total() for farm in farms] for load, _ in samples]
    )
    ph_deviations = np.array([ph - 6.7 for _, ph in samples])
    effects = np.linalg.solve(
        shares.T @ shares + np.eye(len(farms)), shares.T @ ph_deviations
    )
    return list(zip(farms, (shares > 0).sum(axis=0), 6.7 + effects, strict=True))


@pytest.mark.parametrize("hot_rows", [50_000, 3])
def test_acidity_effects_match_closed_form_solution(spark, settings, odd_dir, hot_rows):
    settings({HOT_GROUP_ROWS: hot_rows})

    actual = collect_sorted_tuples(queries.producer_acidity_effects(spark, odd_dir))

    assert actual == [
        (farm, n, pytest.approx(ph, abs=1e-6))
        for farm, n, ph in solve_acidity_ridge(EDGE_CASE_TABLES)
    ]


def test_acidity_solver_iterations_do_not_broadcast(spark, tmp_path, monkeypatch):
    # The first truck's load has too many producers to expand into pairwise products.
    loads = [range(least_squares.MAX_NARROW_ROW_ENTRIES + 1), (0, 1), (1, 2, 99)]
    tables = {
        PICKUPS: [
            pickup(farm=farm, truck=n)
            for n, farms in enumerate(loads)
            for farm in farms
        ],
        LOTS: [lot(truck=n, ph=6.0 + n / 2) for n in range(len(loads))],
    }
    plans = []
    original_method = WorkFolder.hold_measuring

    def capture_plan(work_folder, df, /, **metrics):
        plans.append(get_physical_plan(df))
        return original_method(work_folder, df, **metrics)

    monkeypatch.setattr(WorkFolder, "hold_measuring", capture_plan)

    actual = collect_sorted_tuples(
        queries.producer_acidity_effects(spark, write_extract(tmp_path, **tables))
    )

    expected = solve_acidity_ridge(tables)
    assert actual == [
        (farm, n, pytest.approx(ph, abs=1e-6)) for farm, n, ph in expected
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_rejections_are_attributed_to_producer_in_every_rejected_load(spark, tmp_path):
    loads = [((1, 2), "Rejeitado"), ((1, 3), "Rejeitado"), ((2, 3, 4), "Aprovado")]
    data_dir = write_extract(
        tmp_path,
        fact_coleta=[
            pickup(farm=f, truck=n) for n, (farms, _) in enumerate(loads) for f in farms
        ],
        fact_processamento=[
            lot(truck=n, status=status) for n, (_, status) in enumerate(loads)
        ],
    )

    probabilities = [
        row[3]
        for row in collect_sorted_tuples(queries.rejection_blame(spark, data_dir))
    ]

    assert probabilities == pytest.approx([1, 0, 0, 0], abs=0.01)


def test_rejection_model_meets_holdout_auc_threshold(spark, medium_dir, tmp_path):
    scored = collect_sorted_tuples(
        queries.lot_rejection_model(spark, medium_dir, tmp_path)
    )

    positives, negatives = (
        np.array([row[4] for row in scored if row[3] is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.65
    metrics = read_metrics(spark, tmp_path / "lot_rejection_quality")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_rejection_model_scores_every_truck_day_without_label_leakage(
    spark, odd_dir, tmp_path
):
    train_lots = [
        row
        for row in EDGE_CASE_TABLES[LOTS]
        if not row[2] or row[2] < parse_date("2025-03-01")
    ]

    scored_df = queries.lot_rejection_model(spark, odd_dir)
    no_holdout_df = queries.lot_rejection_model(
        spark, write_extract(tmp_path, **{**EDGE_CASE_TABLES, LOTS: train_lots})
    )

    assert collect_sorted_tuples(scored_df.drop("rejected")) == collect_sorted_tuples(
        no_holdout_df.drop("rejected")
    )
    assert all(0 <= row[4] <= 1 for row in collect_sorted_tuples(scored_df))
    expected_sql = """
        SELECT id_veiculo, data_operacao, stops, (
            SELECT bool_or(status_lote IS NOT DISTINCT FROM 'Rejeitado') FROM fact_processamento
            WHERE id_veiculo = d.id_veiculo AND data_recebimento = d.data_operacao
        ) AS rejected
        FROM (
            SELECT id_veiculo, data_hora_coleta::DATE AS data_operacao, count(*) AS stops
            FROM fact_coleta GROUP BY ALL
        ) d
        WHERE id_veiculo IS NOT NULL AND data_operacao >= '2025-03-01'
    """
    assert_same_rows(
        scored_df.drop("rejection_probability").toArrow(),
        run_sql(odd_dir, expected_sql),
    )


def test_models_handle_empty_training_data(spark, tmp_path):
    data_dir = write_extract(
        tmp_path, fact_coleta=[pickup(farm=None, time="2025-03-20 06:00")]
    )

    assert (
        queries.lot_rejection_model(spark, data_dir).first().rejection_probability
        == 0.5
    )
    assert queries.temperature_fill_model(spark, data_dir).first().predicted_c == 4.0
    assert queries.producer_volume_forecast(spark, data_dir).isEmpty()


def test_temperature_model_outperforms_constant_baseline(spark, medium_dir, tmp_path):
    predictions_df = queries.temperature_fill_model(spark, medium_dir, tmp_path)

    actual, predicted = np.array(
        [row[3:] for row in collect_sorted_tuples(predictions_df) if row[3] is not None]
    ).T
    errors = {
        "model_error_c": abs(actual - predicted).mean(),
        "constant_error_c": abs(actual - 4).mean(),
    }
    assert errors["model_error_c"] < 0.8 * errors["constant_error_c"]
    metrics = read_metrics(spark, tmp_path / "temperature_quality")
    assert metrics == pytest.approx({"readings": len(actual), **errors})


def test_temperature_predictions_ignore_holdout_readings(spark, odd_dir, tmp_path):
    holdout_rows = [
        row
        for row in EDGE_CASE_TABLES[PICKUPS]
        if row[3] and row[3] >= at("2025-03-01 00:00")
    ]
    masked_rows = [
        (*row[:5], 5.9, row[6]) if row in holdout_rows else row
        for row in EDGE_CASE_TABLES[PICKUPS]
    ]

    predictions, masked_predictions = (
        collect_sorted_tuples(
            queries.temperature_fill_model(spark, data_dir).drop("temperatura_c")
        )
        for data_dir in (odd_dir, write_extract(tmp_path, fact_coleta=masked_rows))
    )

    assert predictions == masked_predictions
    assert (
        len(predictions) == len(holdout_rows)
        and np.isfinite([row[3] for row in predictions]).all()
    )


def test_forecast_holdout_error_is_below_25_percent(spark, medium_dir, tmp_path):
    _, forecast, actual = np.array(
        collect_sorted_tuples(
            queries.producer_volume_forecast(spark, medium_dir, tmp_path)
        )
    ).T

    error = abs(forecast - actual).sum() / actual.sum()
    assert error < 0.25
    metrics = read_metrics(spark, tmp_path / "forecast_quality")
    assert metrics["relative_error"] == pytest.approx(error, abs=1e-6)


def test_forecast_ignores_pickups_on_or_after_cutoff(spark, odd_dir, tmp_path):
    train_pickups = [
        row
        for row in EDGE_CASE_TABLES[PICKUPS]
        if row[3] and row[3] < at("2025-03-18 00:00")
    ]

    forecast_df = queries.producer_volume_forecast(spark, odd_dir)
    no_holdout_df = queries.producer_volume_forecast(
        spark, write_extract(tmp_path, fact_coleta=train_pickups)
    )

    assert collect_sorted_tuples(
        forecast_df.drop("actual_litres")
    ) == collect_sorted_tuples(no_holdout_df.drop("actual_litres"))
    assert all(0 <= row[1] < np.inf for row in collect_sorted_tuples(forecast_df))
    expected_sql = """
        SELECT id_cooperado, coalesce(sum(volume_coletado_l) FILTER (
            data_hora_coleta::DATE BETWEEN '2025-03-18' AND '2025-03-31'
        ), 0) AS actual_litres
        FROM fact_coleta WHERE id_cooperado IS NOT NULL AND volume_coletado_l > 0
        GROUP BY ALL HAVING min(data_hora_coleta) < '2025-03-18'
    """
    assert_same_rows(
        forecast_df.drop("forecast_litres").toArrow(), run_sql(odd_dir, expected_sql)
    )


def test_forecast_is_exact_for_constant_volume_and_zero_for_inactive_producer(
    spark, tmp_path
):
    constant_rows = [
        pickup(farm=1, time=f"2025-03-{day:02d} 06:00") for day in range(1, 18)
    ]
    inactive_rows = [
        pickup(farm=2, time=f"2025-01-{day:02d} 06:00") for day in range(1, 18)
    ]

    forecast_df = queries.producer_volume_forecast(
        spark, write_extract(tmp_path, fact_coleta=constant_rows + inactive_rows)
    )

    assert collect_sorted_tuples(forecast_df) == [(1, 1400.0, 0.0), (2, 0.0, 0.0)]


def test_segments_are_compact_and_independent_of_partitioning(
    spark, settings, medium_dir, tmp_path
):
    actual = collect_sorted_tuples(
        queries.producer_segments(spark, medium_dir, tmp_path)
    )

    points, labels = np.array([row[1:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        < 0.65 * (points**2).sum()
    )
    assert spark.read.parquet(str(tmp_path / "segment_centres")).count() == 5 * len(
        FEATURES
    )

    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    assert [
        row[5]
        for row in collect_sorted_tuples(queries.producer_segments(spark, medium_dir))
    ] == list(labels)


def test_segment_features_count_each_pickup_once(spark, odd_dir):
    expected_sql = """
        FROM (
            SELECT
                id_cooperado,
                avg(volume_coletado_l) AS mean_litres,
                avg(distancia_percorrida_km) AS mean_km,
                avg(temperatura_c) AS mean_temperature_c,
                avg(EXISTS (
                    FROM fact_processamento
                    WHERE status_lote = 'Rejeitado' AND id_veiculo = p.id_veiculo
                        AND data_recebimento = p.data_hora_coleta::DATE
                )::INT) AS rejected_share
            FROM fact_coleta p SEMI JOIN dim_cooperado USING (id_cooperado)
            GROUP BY id_cooperado
        ) WHERE COLUMNS(*) IS NOT NULL
    """
    actual_df = queries.producer_segments(spark, odd_dir).drop("segment")

    assert_same_rows(actual_df.toArrow(), run_sql(odd_dir, expected_sql))


def test_identical_producers_share_a_segment(spark, tmp_path):
    farms = (1, 2, 3)
    data_dir = write_extract(
        tmp_path,
        dim_cooperado=map(producer, farms),
        fact_coleta=[pickup(farm=n) for n in farms],
    )

    assert (
        collect_sorted_tuples(
            queries.producer_segments(spark, data_dir).select("segment")
        )
        == [(0,)] * 3
    )


def test_injected_anomalies_are_detected_with_correct_cause(spark, tmp_path):
    def make_night_pickup(key="usual", day=1, hour=None, **overrides) -> tuple:
        defaults = {
            "litres": 1000.0 + 10 * day,
            "celsius": 3.5 + day % 5 / 10,
            "km": 20.0 + day % 3,
        }
        time = f"2025-01-{day:02d} {hour or ('23:50', '00:10')[day % 2]}"
        return pickup(key, time=time, **{**defaults, **overrides})

    rows = [make_night_pickup(day=day) for day in range(1, 31)]
    rows += [
        pickup("large farm", farm=2, litres=10_000.0),
        pickup("no farm", farm=None),
    ]
    rows += [pickup("no values", time=None, litres=None, celsius=None, km=None)]
    rows += [
        make_night_pickup("distance", km=-20.0),
        make_night_pickup("hour", hour="12:00"),
        make_night_pickup("temperature", celsius=9.0),
        make_night_pickup("volume", litres=10_000.0),
    ]

    scored_df = queries.pickup_anomaly_model(
        spark, write_extract(tmp_path, fact_coleta=rows)
    )

    assert scored_df.filter("anomaly_score >= 0").count() == len(rows)
    flagged_df = scored_df.filter("is_anomaly").select("id_coleta", "main_cause")
    assert collect_sorted_tuples(flagged_df) == [(row[0], row[0]) for row in rows[-4:]]


def test_sample_anomalies_are_rare_and_include_non_positive_volumes(spark, medium_dir):
    overall_rate, invalid_volume_recall = (
        queries.pickup_anomaly_model(spark, medium_dir)
        .selectExpr(
            "avg(int(is_anomaly))",
            "avg(int(is_anomaly)) FILTER (WHERE volume_coletado_l <= 0)",
        )
        .first()
    )

    assert overall_rate < 0.07 and invalid_volume_recall > 0.9
