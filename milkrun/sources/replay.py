"""Split a stored feed into consecutive batches for incremental replay."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.functions.calendar import elapsed_seconds, timestamp_ntz_literal


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split all rows into batches of roughly equal size, in chronological order.

    Rows with equal timestamps share a batch, and null timestamps go in the first. Each batch is a
    range filter directly on `time_col`, so Parquet scans can skip unrelated files and row groups.
    """
    if num_batches == 1:
        return [df]
    probabilities = [i / num_batches for i in range(1, num_batches)]
    seconds_df = df.select(elapsed_seconds(time_col).alias("moment"))
    cutoffs = seconds_df.approxQuantile("moment", probabilities, 0.01) or [0] * len(
        probabilities
    )
    cutoff_filters = [
        F.col(time_col).isNotNull()
        & (
            F.col(time_col)
            > timestamp_ntz_literal(datetime.min + timedelta(seconds=cutoff))
        )
        for cutoff in cutoffs
    ]
    bounds = [F.lit(True), *cutoff_filters, F.lit(False)]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(bounds)
    ]
