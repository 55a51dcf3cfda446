"""Skew-tolerant running sums, trailing windows and exact quantiles.

A plain window sorts each group in a single task, which is the best plan for regular groups and is
used for them. Hot groups are range-partitioned, processed in parallel and then combined, with the
same result.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milkrun.operators.joins import anti_join, skew_join, union_by_name
from milkrun.session import SHUFFLE_PARTITIONS, estimate_partitions
from milkrun.sources.scratch import materialize

HOT_GROUP_ROWS = "spark.milkrun.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 50_000

# Expected number of rows sampled from a group at the hot threshold when estimating group sizes.
_HOT_GROUP_SAMPLE_ROWS = 200

Order = Sequence[Column | str]


def _cumulative_window(window: WindowSpec, order: Order) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


class OrderedGroups:
    """Order-dependent operations within the groups defined by `keys`.

    The constructor runs a small sampling job over the key columns of `df` to detect hot groups.
    The methods accept any DataFrame with those keys. The estimate only selects the execution
    strategy; every row is processed either way. A group is hot above `hot_threshold` rows, which
    the `HOT_GROUP_ROWS` session config overrides.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        hot_threshold: int = _DEFAULT_HOT_GROUP_ROWS,
    ):
        conf = df.sparkSession.conf
        self._keys = list(keys)
        self._limit = int(conf.get(HOT_GROUP_ROWS, str(hot_threshold)))
        num_partitions = int(conf.get(SHUFFLE_PARTITIONS))
        self._hot = self._find_hot(df, num_partitions)
        # Size by row count, because identical rows compress too well for Spark's byte-based sizing.
        self._ranges = min(
            num_partitions, math.ceil(2 * sum(self._hot.values()) / self._limit)
        )

    def _find_hot(self, df: DataFrame, num_partitions: int) -> dict[int, float]:
        """Return estimated row counts by key hash for the `num_partitions` largest hot groups.

        Any group past that cap is smaller than an average partition, so it causes no straggler.
        """
        fraction = min(1.0, _HOT_GROUP_SAMPLE_ROWS / self._limit)
        sampled_keys = df.select(F.xxhash64(*self._keys).alias("key")).sample(
            fraction, seed=0
        )
        sizes = sampled_keys.groupBy("key").agg(
            F.expr(f"count(*) / {fraction}D AS size")
        )
        return dict(
            sizes.filter(f"size > {self._limit}")
            .orderBy(F.desc("size"))
            .take(num_partitions)
        )

    def _is_hot(self) -> Column:
        return F.xxhash64(*self._keys).isin(*self._hot)

    def by_size(
        self,
        df: DataFrame,
        regular_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `regular_fn` to regular groups and `hot_fn` to hot ones, then union the results."""
        if not self._hot:
            return regular_fn(df)
        is_hot = self._is_hot()
        return regular_fn(df.filter(~is_hot)).unionByName(hot_fn(df.filter(is_hot)))

    def _sums_per_group(self, df: DataFrame, order: Order, amount: Column) -> DataFrame:
        window = Window.partitionBy(*self._keys)
        total = F.sum(amount)
        return df.withColumns(
            {
                "_running": total.over(_cumulative_window(window, order)),
                "_total": total.over(window),
            }
        )

    def _sums_per_range(self, df: DataFrame, order: Order, amount: Column) -> DataFrame:
        # The input partition ID breaks ties, so even identical rows are spread across partitions.
        # Materialize the ranges because both consumers must see the same boundaries.
        ranges = materialize(
            df.withColumn("_range", F.spark_partition_id())
            .repartitionByRange(self._ranges, *self._keys, *order, "_range")
            .withColumn("_range", F.spark_partition_id())
        )
        range_keys = [*self._keys, "_range"]
        subtotals = ranges.groupBy(range_keys).agg(F.sum(amount).alias("_subtotal"))
        window = Window.partitionBy(*self._keys)
        preceding_window = window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = subtotals.select(
            *range_keys,
            F.coalesce(F.sum("_subtotal").over(preceding_window), F.lit(0)).alias(
                "_carried"
            ),
            F.sum("_subtotal").over(window).alias("_total"),
        )
        local_sum = F.sum(amount).over(
            _cumulative_window(Window.partitionBy(*range_keys), order)
        )
        # Safe to broadcast: one row per range and hot group, at most twice the shuffle partitions.
        return (
            skew_join(ranges, F.broadcast(offsets), range_keys, nulls_match=True)
            .withColumn("_running", local_sum + F.col("_carried"))
            .drop("_range", "_carried")
        )

    def _sums(self, df: DataFrame, order: Order, amount: Column) -> DataFrame:
        """Add the running sum (`_running`) and group total (`_total`) of `amount`."""
        return self.by_size(
            df,
            lambda subset: self._sums_per_group(subset, order, amount),
            lambda subset: self._sums_per_range(subset, order, amount),
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

        def aggregate_over_window(subset: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self._keys)
            return subset.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        def aggregate_and_join(subset: DataFrame) -> DataFrame:
            agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
            # Safe to broadcast: one row per hot group, capped at the number of shuffle partitions.
            totals = F.broadcast(subset.groupBy(self._keys).agg(*agg_exprs))
            return skew_join(subset, totals, self._keys, nulls_match=True)

        return self.by_size(df, aggregate_over_window, aggregate_and_join)

    def attach(self, right: DataFrame, to: DataFrame) -> DataFrame:
        """Left join `to` with `right` on the group keys.

        Spark cannot split skewed partitions on the right side of a left join, so hot groups use an
        inner join, where both sides can be split, plus an anti join for unmatched rows.
        """
        if not self._hot:
            return skew_join(to, right, self._keys, "left")
        is_hot = self._is_hot()
        hot_left = to.filter(is_hot)
        hot_right = right.filter(is_hot)
        return union_by_name(
            [
                skew_join(
                    to.filter(~is_hot), right.filter(~is_hot), self._keys, "left"
                ),
                skew_join(hot_left, hot_right, self._keys),
                anti_join(hot_left, hot_right, self._keys),
            ]
        )

    @contextmanager
    def cached(self, df: DataFrame) -> Iterator[DataFrame]:
        """Cache a materialized DataFrame partitioned by group, so repeated windows need no shuffle.

        Repartitioning is skipped if there are hot groups, as it would put each in a single task.
        """
        if not self._hot:
            partitioned_df = df.repartition(estimate_partitions(df), *self._keys)
            df = partitioned_df.sortWithinPartitions(*self._keys)
        try:
            yield df.persist()
        finally:
            df.unpersist()

    def running_sum(
        self, df: DataFrame, order: Order, amount: Column, name: str
    ) -> DataFrame:
        """Add the running sum of a non-null `amount` per group, including the current row."""
        return (
            self._sums(df, order, amount)
            .drop("_total")
            .withColumnRenamed("_running", name)
        )

    def numbered(self, df: DataFrame, order: Order, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(df, order, F.lit(1), name)

    def trailing(
        self, df: DataFrame, order: Order, lookback: int, aggregate: Column, name: str
    ) -> DataFrame:
        """Add an aggregate over the `lookback` rows that precede each row in its group."""

        def aggregate_per_group(subset: DataFrame) -> DataFrame:
            window = (
                Window.partitionBy(*self._keys)
                .orderBy(*order)
                .rowsBetween(-lookback, -1)
            )
            return subset.withColumn(name, aggregate.over(window))

        def aggregate_per_block(subset: DataFrame) -> DataFrame:
            # Replicate the last rows of each block into the next to fill its lookback window.
            size = max(self._limit, lookback)
            block_id = f"_running DIV {size}"
            overlap_id = f"(_running + {lookback}) DIV {size}"
            window = Window.partitionBy(*self._keys, "_block").orderBy("_running")
            return (
                self._sums_per_range(subset, order, F.lit(1))
                .withColumn(
                    "_block", F.expr(f"explode(sequence({block_id}, {overlap_id}))")
                )
                .withColumn(name, aggregate.over(window.rowsBetween(-lookback, -1)))
                .filter(f"_block = {block_id}")
                .drop("_running", "_total", "_block")
            )

        return self.by_size(df, aggregate_per_group, aggregate_per_block)

    def quantiles(
        self,
        df: DataFrame,
        value_col: str,
        fractions: Mapping[str, float],
        *extra_aggs: Column,
    ) -> DataFrame:
        """Compute exact, linearly interpolated quantiles of the non-null values, one row per group.

        `extra_aggs` are additional aggregates of `value_col` to compute in the same pass.
        """
        values = df.select(*self._keys, value_col).filter(f"{value_col} IS NOT NULL")
        aggs = list(extra_aggs)
        for name, fraction in fractions.items():
            position = f"(1 + {float(fraction)}D * (_total - 1))"
            lower = f"max({value_col}) FILTER (WHERE _running = floor({position}))"
            upper = f"max({value_col}) FILTER (WHERE _running = ceil({position}))"
            aggs.append(
                F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1) AS {name}")
            )
        return self._sums(values, [value_col], F.lit(1)).groupBy(self._keys).agg(*aggs)


def with_global_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a 1-based row number across the whole DataFrame, regardless of its size."""
    keyed_df = df.withColumn("_table", F.lit(0))
    return (
        OrderedGroups(keyed_df, ["_table"])
        .numbered(keyed_df, order, name)
        .drop("_table")
    )
