"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike `rand(seed)`, these values do not change with partitioning or task retries, so the same seed
produces identical tables on any cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


class RandomDraws:
    """Random value generator for rows identified by `keys`. Different tags are independent."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def _salt(self, tag: str) -> Column:
        return F.lit(f"{self._seed}/{tag}")

    def _bits(self, tag: str) -> Column:
        return F.xxhash64(self._salt(tag), *self._keys)

    def chance(self, tag: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        mantissa = F.shiftrightunsigned(self._bits(tag), 64 - _MANTISSA_BITS)
        return mantissa < int(probability * 2**_MANTISSA_BITS)

    def integer(self, tag: str, low: int, high: Column | int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return F.pmod(self._bits(tag), F.lit(high - low + 1)) + low

    def amount(self, tag: str, low: float, high: Column | float, places: int) -> Column:
        """Sample a number with `places` decimals uniformly from `low` to `high`, inclusive."""
        scale = 10**places
        scaled_high = F.rint(F.lit(high) * scale).cast("long")
        return self.integer(tag, round(low * scale), scaled_high) / scale

    def in_either_band(
        self,
        tag: str,
        low_range: tuple[float, float],
        high_range: tuple[float, float],
        places: int,
    ) -> Column:
        """Pick one of two ranges with equal probability and sample a number uniformly from it."""
        return F.when(
            self.chance(f"{tag}/side", 0.5), self.amount(tag, *low_range, places)
        ).otherwise(self.amount(tag, *high_range, places))

    def choice(self, tag: str, options: Sequence) -> Column:
        """Sample uniformly from a short sequence of literal values."""
        return F.element_at(
            F.lit(list(options)), self.integer(tag, 1, len(options)).cast("int")
        )

    def character(self, tag: str, first: str, last: str) -> Column:
        """Sample an ASCII character from `first` to `last`, inclusive."""
        return F.char(self.integer(tag, ord(first), ord(last)))

    def uuid(self, tag: str) -> Column:
        """Generate a version 4 UUID as a lowercase string."""
        high, low = (
            F.lpad(F.hex(self._bits(f"{tag}/{half}")), 16, "0") for half in (1, 2)
        )
        groups = (
            high.substr(1, 8),
            high.substr(9, 4),
            F.concat(F.lit("4"), high.substr(13, 3)),
            F.concat(F.lit("8"), low.substr(1, 3)),
            low.substr(4, 12),
        )
        return F.lower(F.concat_ws("-", *groups))
