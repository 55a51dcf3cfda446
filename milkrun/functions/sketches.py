"""SQL expressions for mergeable sketches whose size is bounded regardless of row count."""

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def distinct_sketch(column: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values in a column of any type."""
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"


def quantile_estimate(value: str, fractions: str) -> str:
    """Return SQL for approximate quantiles at the given fraction or array of fractions."""
    return f"percentile_approx({value}, {fractions}, {_RANK_ACCURACY})"
