"""Test ordered operations against brute-force results, with and without hot group splitting."""

import random
from collections import Counter
from itertools import accumulate
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from milkrun.operators.ordered import (
    HOT_GROUP_ROWS,
    OrderedGroups,
    with_global_row_number,
)
from milkrun.sources.warehouse import summary_table
from tests.plans import get_physical_plan
from tests.rows import collect_sorted_tuples

_rng = random.Random(7)
GROUP_SIZES = {"hot": 120, "one": 1, "small": 6, None: 40}
GROUPS = {
    key: [_rng.choice([None, 1.0, 1.0, 2.5, -4.0, 7.25]) for _ in range(size - 1)]
    + [3.0]
    for key, size in GROUP_SIZES.items()
}
ROWS = [
    (key, index, value)
    for key, values in GROUPS.items()
    for index, value in enumerate(values)
]


@pytest.fixture(params=["whole", "split"])
def rows(request, spark, settings):
    if request.param == "split":
        settings(
            {HOT_GROUP_ROWS: 7, "spark.sql.adaptive.coalescePartitions.enabled": False}
        )
    shuffled = random.Random(1).sample(ROWS, len(ROWS))
    return summary_table(spark, shuffled, "key string, place int, value double")


def test_running_sum(rows):
    amount = F.expr("coalesce(value, 0)")
    actual_df = OrderedGroups(rows, ["key"]).running_sum(
        rows, ["place"], amount, "so_far"
    )

    expected = [
        total
        for values in GROUPS.values()
        for total in accumulate(v or 0 for v in values)
    ]
    assert [row[3] for row in collect_sorted_tuples(actual_df)] == expected


@pytest.mark.parametrize("span", [1, 5, 9])
def test_trailing_mean(rows, span):
    actual_df = OrderedGroups(rows, ["key"]).trailing(
        rows, ["place"], span, F.avg("value"), "recent"
    )

    windows = (
        [v for v in GROUPS[key][:index][-span:] if v is not None]
        for key, index, _ in ROWS
    )
    assert [row[3] for row in collect_sorted_tuples(actual_df)] == [
        fmean(w) if w else None for w in windows
    ]


def test_quantiles(rows):
    probabilities = {"least": 0, "q1": 0.25, "odd": 0.61, "greatest": 1}
    actual_df = OrderedGroups(rows, ["key"]).quantiles(rows, "value", probabilities)

    assert {key: quantiles for key, *quantiles in collect_sorted_tuples(actual_df)} == {
        key: pytest.approx(
            np.nanquantile(np.array(values, float), list(probabilities.values()))
        )
        for key, values in GROUPS.items()
    }


def test_group_total(rows):
    groups = OrderedGroups(rows, ["key"])

    with groups.cached(rows) as cached_df:
        actual = collect_sorted_tuples(groups.with_totals(cached_df, size=F.count("*")))

    assert actual == [(*row, GROUP_SIZES[row[0]]) for row in ROWS]
    assert not cached_df.is_cached


def test_duplicate_rows_get_distinct_row_numbers(rows):
    numbered_df = with_global_row_number(
        rows.select("key"), [F.asc_nulls_last("key")], "position"
    )

    assert collect_sorted_tuples(numbered_df) == [
        (row[0], position) for position, row in enumerate(ROWS, start=1)
    ]


def test_groups_are_split_only_when_data_is_skewed(spark):
    def is_split(key_expr: str) -> bool:
        df = spark.range(300_000).selectExpr("id", f"{key_expr} AS key")
        return "_range" in get_physical_plan(
            OrderedGroups(df, ["key"]).numbered(df, ["id"], "n")
        )

    assert is_split("IF(id % 3 = 0, -1, id % 100)")
    assert not is_split("id % 100")


def test_attach_matches_left_join(spark, rows):
    left_df = spark.sql(
        "VALUES ('hot'), ('hot'), ('small'), ('absent'), (NULL) AS t(key)"
    )

    actual_df = OrderedGroups(rows, ["key"]).attach(rows, to=left_df)

    assert Counter(actual_df.collect()) == Counter(
        left_df.join(rows, "key", "left").collect()
    )


def test_attach_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            HOT_GROUP_ROWS: 5_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )

    joined_df = OrderedGroups(skewed_df, ["key"]).attach(
        skewed_df, to=spark.range(100).toDF("key")
    )

    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in joined_rows if row.key == 0)
    assert (
        partition_counts.total() == 20_000 and max(partition_counts.values()) <= 5_000
    )
