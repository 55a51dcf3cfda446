"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass uses a seeded hash to distribute rows uniformly across buckets that fit in memory.
The second applies Fisher-Yates to each bucket. Concatenating the buckets gives a uniformly random
permutation of the corpus (Rao, 1961; Sandelius, 1962), which is split into equal-sized shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.llm.columns import group_by_bucket
from milkrun.operators.joins import bloom_filter_matches, bloom_filter_misses
from milkrun.operators.ordered import OrderedGroups
from milkrun.sources.scratch import materialize, materialize_with_metrics

# Lower bound on the bucket count, so that even a small corpus uses all cores.
MIN_BUCKETS = 64


def fisher_yates(length: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(length)`."""
    order = list(range(length))
    for i, j in enumerate(rng.integers(np.arange(length), length).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _add_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Wrap all columns in a `row` struct and add its seeded hash `key` and estimated `bytes`."""
    values = [
        F.col("row")[name] if dtype == "binary" else F.col("row")[name].cast("string")
        for name, dtype in docs.dtypes
    ]
    key = F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))
    size = sum(
        F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + 8
        for value in values
    )
    return docs.select(F.struct("*").alias("row")).withColumns(
        {"key": key, "bytes": size}
    )


def _rekey_duplicates(keyed: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt each occurrence of a `key` after the first, in the rows and their materialized keys.

    Duplicate rows have the same hash, so all epochs of a document would otherwise land in one
    bucket. Duplicates are interchangeable, so the order they are numbered in does not matter.
    """
    duplicate_keys, metrics = materialize_with_metrics(
        keys.groupBy("key").count().filter("count > 1"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return keyed, keys
    key_groups = OrderedGroups(keys, ["key"])
    salted_key = F.expr("IF(copy = 1, key, xxhash64(key, copy))")

    def salt_keys(df: DataFrame) -> DataFrame:
        candidates = key_groups.numbered(
            bloom_filter_matches(df, duplicate_keys, "key"), ["key"], "copy"
        )
        unique_rows = bloom_filter_misses(df, duplicate_keys, "key")
        return unique_rows.unionByName(
            candidates.withColumn("key", salted_key).drop("copy")
        )

    return salt_keys(keyed.select("row", "key")), salt_keys(keys.select("key"))


def _permute_rows(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Return each `row` with its `position` in a random permutation, and the total row count."""
    keyed = _add_shuffle_keys(docs, seed)
    keys, totals = materialize_with_metrics(
        keyed.select("key", "bytes"), rows=F.count("*"), bytes=F.sum("bytes")
    )
    keyed, keys = _rekey_duplicates(keyed, keys)
    num_buckets = max(MIN_BUCKETS, math.ceil((totals["bytes"] or 0) / bucket_bytes))
    bucket = F.pmod("key", F.lit(num_buckets)).cast("int").alias("bucket")
    bucket_sizes = materialize(keys.groupBy(bucket).count()).withColumn("all", F.lit(0))
    bucket_ends = OrderedGroups(bucket_sizes, ["all"]).running_sum(
        bucket_sizes, ["bucket"], F.col("count"), "end"
    )

    def shuffle_bucket(rows: pa.Table, bucket_stats: pa.Table) -> pa.Table:
        if [len(rows)] != bucket_stats["count"].to_pylist():
            raise ValueError(
                "the input changed between the passes; store it before sharding"
            )
        bucket_id = bucket_stats["bucket"][0].as_py()
        end = bucket_stats["end"][0].as_py()
        # Rows arrive in arbitrary order, so sort by key first to make retries deterministic.
        key_order = np.argsort(rows["key"].to_numpy())
        order = key_order[
            fisher_yates(len(rows), np.random.default_rng([seed, bucket_id]))
        ]
        positions = np.arange(end - len(rows), end)
        return pa.table({"row": rows["row"].take(order), "position": positions})

    schema = keyed.select("row", F.col("key").alias("position")).schema.toNullable()
    bucketed = keyed.select(F.col("row").cast(schema["row"].dataType), "key", bucket)
    cogrouped = group_by_bucket(bucketed, num_buckets).cogroup(
        group_by_bucket(bucket_ends, num_buckets)
    )
    return cogrouped.applyInArrow(shuffle_bucket, schema), totals["rows"]


def _shard_and_slot(num_rows: int, num_shards: int) -> tuple[Column, Column]:
    """Map `position` to a shard and slot. Shard `s` starts at `ceil(s * num_rows / num_shards)`."""
    shard = f"(position * {num_shards} DIV {max(num_rows, 1)})"
    start = f"(({shard} * {num_rows} + {num_shards - 1}) DIV {num_shards})"
    return F.expr(shard).cast("int"), F.expr(f"position - {start}")


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within it.

    Shard sizes differ by at most one row. Rows are shuffled once, and each task holds one bucket
    of about `bucket_bytes`. The result depends only on the rows, `seed` and `bucket_bytes`, not
    on the cluster or on retries.

    No column is required or treated specially, so nulls and empty or very long texts are handled
    like any other value. Exact duplicates are placed independently of each other, which costs a
    second shuffle for them and for any Bloom filter false positives. Existing `shard` and `slot`
    columns are replaced. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted, num_rows = _permute_rows(docs.drop("shard", "slot"), seed, bucket_bytes)
    shard, slot = _shard_and_slot(num_rows, num_shards)
    return permuted.select("row.*", shard.alias("shard"), slot.alias("slot"))


def store_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to `<path>/shard=<n>` as Parquet files, each sorted by `slot`."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Shuffle `docs` into shards, write them to the new directory `path`, and read them back."""
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    store_shards(sharded, path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
