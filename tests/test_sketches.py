"""Approximate distinct counts and quantiles stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from milkrun.catalog import JOBS
from tests.rows import collect_sorted_tuples


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def column(data_dir, table_name, column_name) -> list:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")[column_name].to_pylist()


def assert_close_count(estimate, values):
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_close_rank(estimate, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_volume_quantiles(spark, data_dir):
    volumes = defaultdict(list)
    columns = (
        column(data_dir, "fact_coleta", c)
        for c in ("id_cooperado", "volume_coletado_l")
    )
    for producer_id, litres in zip(*columns, strict=True):
        if None not in (producer_id, litres):
            volumes[producer_id].append(litres)

    actual_rows = collect_sorted_tuples(
        JOBS["approx_volume_quantiles"](spark, data_dir)
    )

    assert [row[0] for row in actual_rows] == sorted(volumes)
    for producer_id, count, minimum, *estimates, maximum in actual_rows:
        sorted_values = sorted(volumes[producer_id])
        assert (count, minimum, maximum) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_close_rank(estimate, sorted_values, quantile)


def test_active_counts_roll_up_from_stored_daily_summaries(spark, data_dir):
    ids_by_period = defaultdict(list)
    column_names = ("data_hora_coleta", "id_cooperado", "id_veiculo")
    for timestamp, *ids in zip(
        *(column(data_dir, "fact_coleta", c) for c in column_names), strict=True
    ):
        if timestamp:
            day = timestamp.date()
            ids_by_period["day", day].append(ids)
            ids_by_period["week", day - timedelta(day.weekday())].append(ids)
            ids_by_period["month", day.replace(day=1)].append(ids)

    counts_df = JOBS["approx_active_counts"](spark, data_dir)

    assert all("/daily_activity/" in path for path in counts_df.inputFiles())
    actual_rows = collect_sorted_tuples(counts_df)
    assert [row[:2] for row in actual_rows] == sorted(ids_by_period)
    for grain, period_start, pickup_count, producer_count, truck_count in actual_rows:
        producer_ids, truck_ids = zip(*ids_by_period[grain, period_start], strict=True)
        assert pickup_count == len(producer_ids)
        assert_close_count(producer_count, producer_ids)
        assert_close_count(truck_count, truck_ids)


def test_raw_profile(spark, data_dir):
    actual_rows = collect_sorted_tuples(JOBS["approx_raw_profile"](spark, data_dir))

    assert len(actual_rows) == 22
    for (
        table_name,
        column_name,
        row_count,
        null_count,
        distinct_count,
        minimum,
        median,
        maximum,
    ) in actual_rows:
        values = column(data_dir, table_name, column_name)
        sorted_values = sorted(value for value in values if value is not None)
        assert (row_count, null_count) == (len(values), values.count(None))
        assert_close_count(distinct_count, values)
        if isinstance(sorted_values[0], int | float):
            assert (minimum, maximum) == (
                float(sorted_values[0]),
                float(sorted_values[-1]),
            )
            assert_close_rank(median, [float(value) for value in sorted_values], 0.5)
        else:
            assert minimum is median is maximum is None
