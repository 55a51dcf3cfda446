"""Tests for join operators: null keys, key skew and Bloom filters."""

import pytest
from pyspark.sql import functions as F

from milkrun.operators import joins
from milkrun.operators.joins import (
    with_match_flag,
    semi_join,
    anti_join,
    bloom_filter_matches,
    skew_join,
    bloom_filter_misses,
)
from tests.plans import get_physical_plan
from tests.rows import collect_sorted_tuples


def test_null_matching_is_opt_in_and_duplicate_keys_do_not_fan_out(spark):
    left_df = spark.sql("VALUES (1), (1), (2), (NULL) AS t(key)")
    right_df = spark.sql("VALUES (1), (1), (NULL) AS t(key)")

    assert collect_sorted_tuples(semi_join(left_df, right_df, "key")) == [(1,), (1,)]
    assert collect_sorted_tuples(anti_join(left_df, right_df, "key")) == [(2,), (None,)]
    assert collect_sorted_tuples(
        anti_join(left_df, right_df, "key", nulls_match=True)
    ) == [(2,)]
    flagged_df = with_match_flag(left_df, right_df, "key", "found")
    assert collect_sorted_tuples(flagged_df) == [
        (1, True),
        (1, True),
        (2, False),
        (None, False),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    dim_df = spark.range(900).groupBy(F.expr("id % 800 AS key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))

    result_df = aggregate_by_key(skew_join(fact_df, dim_df, "key", how))

    assert sorted(result_df.collect()) == sorted(
        aggregate_by_key(fact_df.join(dim_df, "key", how)).collect()
    )
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("words", "most"), [(joins.FILTER_WORDS, 1_010), (200, 2_500), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)

    candidates_df = bloom_filter_matches(df, keys_df, "id")
    unmatched_df = bloom_filter_misses(df, keys_df, "id")

    true_positives, candidate_count = candidates_df.selectExpr(
        "count_if(id % 100 = 0)", "count(*)"
    ).first()
    assert true_positives == 1_000 and candidate_count <= most
    assert (
        candidates_df.union(unmatched_df)
        .selectExpr("count(*)", "count(DISTINCT id)")
        .first()
        == (100_000,) * 2
    )
