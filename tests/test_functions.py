"""Tests for rounding, calendar arithmetic, scratch directories and Spark session helpers."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from milkrun.functions.calendar import day_bitmap_agg, elapsed_seconds, hour_start
from milkrun.functions.numeric import round_to
from milkrun.schemas import PICKUPS
from milkrun.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    estimate_partitions,
    repartition_if_small,
    with_shuffle_partitions,
)
from milkrun.sources.replay import split_by_time
from milkrun.sources.scratch import materialize, shared_root
from tests.plans import get_physical_plan
from tests.rows import at, pickup, collect_sorted_tuples


def test_rounds_stored_double_half_away_from_zero(spark):
    values = (0.125, -0.125, 1.005, -0.001, None)
    rounded = (
        spark.range(1)
        .select([round_to(F.lit(v).cast("double"), 2) for v in values])
        .first()
    )

    assert repr(tuple(rounded)) == "(0.13, -0.13, 1.0, 0.0, None)"


def test_wall_clock_arithmetic_ignores_daylight_saving(table):
    df = table(PICKUPS, [pickup(time=f"2025-03-09 0{hour}:30") for hour in (1, 2, 3)])
    time_col = "data_hora_coleta"

    actual = collect_sorted_tuples(
        df.select(hour_start(time_col), elapsed_seconds(time_col) % 86400)
    )

    assert actual == [
        (at(f"2025-03-09 0{hour}:00"), 3600 * hour + 1800) for hour in (1, 2, 3)
    ]


def test_day_bitmap_sets_one_bit_per_day_of_31_day_month(table):
    times = [f"2025-01-{day:02d} 06:00" for day in range(1, 32)] * 2 + [None]
    df = table(PICKUPS, [pickup(time=time) for time in times])

    assert (
        df.agg(F.bit_count(day_bitmap_agg("date(data_hora_coleta)"))).first()[0] == 31
    )


@pytest.mark.parametrize("days", [[], [None], [5] * 6, [None, *range(1, 13)]])
def test_split_by_time_returns_all_rows_in_consecutive_batches(table, days):
    df = table(
        PICKUPS, [pickup(time=day and f"2025-01-{day:02d} 06:00") for day in days]
    )

    batches = split_by_time(df, "data_hora_coleta", 3)

    days_by_batch = [
        sorted(row[3].day if row[3] else 0 for row in collect_sorted_tuples(batch_df))
        for batch_df in batches
    ]
    assert len(days_by_batch) == 3
    assert sum(days_by_batch, []) == [day or 0 for day in days]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert shared_root(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert shared_root(make_stub_session("local[2]", None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn", None))


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3)).inputFiles()

    assert files and all(
        shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_with_shuffle_partitions_copies_config_without_changing_original_session(
    spark, settings
):
    settings(
        {SHUFFLE_PARTITIONS: 500, "spark.sql.session.timeZone": "America/Sao_Paulo"}
    )

    new_session = with_shuffle_partitions(
        spark, estimate_partitions(spark.range(9, numPartitions=300))
    )

    assert [
        session.conf.get(SHUFFLE_PARTITIONS) for session in (spark, new_session)
    ] == ["500", "300"]
    assert new_session.conf.get("spark.sql.session.timeZone") == "America/Sao_Paulo"
    assert SparkSession.builder.getOrCreate().conf.get(SHUFFLE_PARTITIONS) == "500"
    assert SparkSession.active().conf.get(SHUFFLE_PARTITIONS) == "500"


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)

    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        "Exchange"
        in get_physical_plan(repartition_if_small(spark.range(100, numPartitions=1)))
    ) == (parallelism > 1)


def test_run_concurrently_raises_only_after_all_actions_finish(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )

    assert results == [5]
