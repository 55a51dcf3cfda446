"""Date and timezone-naive timestamp expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def elapsed_seconds(timestamp: str) -> Column:
    """Return the whole seconds from 0001-01-01 to a date or timezone-naive timestamp."""
    return F.expr(
        f"CAST(CAST({timestamp} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '0001-01-01' AS BIGINT)"
    )


def day_bitmap_agg(day: str) -> Column:
    """Aggregate the dates of one month into a bitmap, ignoring nulls.

    Bitmaps for the same month can be merged with `bit_or` and counted with `bit_count`. This makes
    an exact count of distinct days as cheap to pre-aggregate, store and update as a sum.
    """
    return F.expr(f"coalesce(bit_or(shiftleft(1, dayofmonth({day}) - 1)), 0)")


def explode_day_bitmap(month_start: str, bitmap: str) -> Column:
    """Explode a `day_bitmap_agg` bitmap back into dates, given the first day of its month."""
    offsets = f"filter(sequence(0, 30), offset -> getbit({bitmap}, offset) = 1)"
    return F.expr(
        f"explode(transform({offsets}, offset -> date_add({month_start}, offset)))"
    )
