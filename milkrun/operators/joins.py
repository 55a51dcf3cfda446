"""Joins for skewed keys, such as a collective account with a tenth of all pickups."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 21
_BLOOM_FILTER_WORDS = 1 << 18


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def not_null(*columns: str) -> str:
    """Build a SQL predicate that all columns are non-null. Supports Parquet predicate pushdown."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that spreads hot keys of `left` across tasks.

    No join strategy is forced: Spark broadcasts a small side, and otherwise shuffles and lets
    adaptive query execution (AQE) split skewed partitions. AQE does not split a join that shares
    its shuffle with an upstream or downstream aggregation, which is the usual case here. Comparing
    `greatest(key, key)` with `least(key, key)` keeps the same values but gives each side its own
    shuffle. `left` keeps its partitioning only if it was itself just joined on these keys.

    This can add a shuffle, so use a plain join when `left` has few rows per key.
    """
    keys = _as_list(on)
    if not nulls_match:
        right = right.filter(not_null(*keys))
        if how in ("inner", "left_semi"):
            left = left.filter(not_null(*keys))
    right_keys = {key: f"_right_{key}" for key in keys}
    eq_operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"greatest({key}, {key}) {eq_operator} least({right_key}, {right_key})"
        for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows whose join key exists in `other`. Duplicates in `other` have no effect."""
    return skew_join(
        rows, other.select(_as_list(on)).distinct(), on, "left_semi", nulls_match
    )


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows with no matching join key in `other`, the complement of `semi_join`."""
    return skew_join(
        rows, other.select(_as_list(on)).distinct(), on, "left_anti", nulls_match
    )


def with_match_flag(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether the row's join key exists in `other`."""
    keys_df = other.select(_as_list(on)).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, keys_df, on, "left").withColumn(
        flag_col, F.expr(not_null(flag_col))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _probe_bloom_filter(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str, size: int
) -> DataFrame:
    """Add each key's bitmask (`_bits`) and its word from the Bloom filter of `other` (`_set`)."""
    key_hash = F.xxhash64(*_as_list(on))
    mask_sql = " | ".join(
        f"shiftleft(1L, int((_hash >> {pos}) & 63))" for pos in range(40, 64, 6)
    )
    cols = {"_word": F.expr(f"pmod(_hash, {size})"), "_bits": F.expr(mask_sql)}
    key_masks = other.select(key_hash.alias("_hash")).withColumns(cols)
    words = key_masks.groupBy("_word").agg(F.expr("bit_or(_bits) AS _set"))
    return (
        rows.withColumn("_hash", key_hash)
        .withColumns(cols)
        .join(F.broadcast(words), "_word", how)
    )


def bloom_filter_matches(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `other`, plus false positives, without shuffling `rows`.

    The keys of `other` set bits in a Bloom filter, one word per key. The filter has at most
    `FILTER_WORDS` rows, so it can always be broadcast. More keys only raise the false positive
    rate, which is about 1% at ten million keys.
    """
    probed = _probe_bloom_filter(rows, other, on, "inner", FILTER_WORDS)
    return probed.filter("_bits & _set = _bits").select(rows.columns)


def bloom_filter_misses(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the complement of `bloom_filter_matches`."""
    probed = _probe_bloom_filter(rows, other, on, "left", FILTER_WORDS)
    return probed.filter("_bits & coalesce(_set, 0) != _bits").select(rows.columns)


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches in `other` and definite misses.

    The split depends only on the key, so equal keys go to the same side in any table, and nulls
    match. The filter is a few megabytes at most, with about 1% false positives at a million keys.
    """
    probed = _probe_bloom_filter(rows, other, on, "left", _BLOOM_FILTER_WORDS)
    is_hit = F.expr("_bits & coalesce(_set, 0) = _bits")
    return probed.filter(is_hit).select(rows.columns), probed.filter(~is_hit).select(
        rows.columns
    )


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Like `semi_join`, but apply a Bloom filter before the shuffle. Use when few rows match."""
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    return skew_join(
        split_by_bloom_filter(rows, other, on)[0],
        other.select(_as_list(on)).distinct(),
        on,
    )
