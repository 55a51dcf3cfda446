"""Inject known faults into pickups to exercise cleansing and data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.functions.draws import RandomDraws
from milkrun.operators.joins import skew_join
from milkrun.operators.ordered import OrderedGroups

# The fraction of temperatures set to null, the outlier rate among the rest, and the outlier ranges.
MISSING_RATE = 0.05
OUTLIER_RATE = 0.05
OUTLIER_BANDS_C = ((-5, 2), (7, 12))

# The number of pickups given an unknown producer id, and its maximum offset from the last valid id.
ORPHANS = 2
MAX_ORPHAN_OFFSET = 99

_MAX_ID = 2**63 - 1
_IDENTITY_COLUMNS = ["id_coleta", "id_cooperado", "temperatura_c"]
_ROW_KEY = [*_IDENTITY_COLUMNS, "_copy"]


def inject_faults(
    pickups: DataFrame,
    last_producer_id: int,
    seed: int,
    missing_rate: float = MISSING_RATE,
    outlier_rate: float = OUTLIER_RATE,
    orphan_count: int = ORPHANS,
    unique_ids: bool = False,
) -> DataFrame:
    """Add `new_temperatura_c` and `new_id_cooperado` with injected faults, keeping the originals.

    `temperature_fault` is `missing`, `outlier` or `none`. `orphaned` flags the first `orphan_count`
    rows by id, which get an unknown producer. Duplicates are numbered so that each copy gets
    independent random values. If ids are known to be unique, set `unique_ids` to skip that shuffle.
    """
    sort_order = [F.asc_nulls_last(column) for column in _IDENTITY_COLUMNS]
    if unique_ids:
        numbered = pickups.withColumn("_copy", F.expr("1L"))
    else:
        numbered = OrderedGroups(pickups, _IDENTITY_COLUMNS).numbered(
            pickups, ["id_coleta"], "_copy"
        )

    duplicate_window = Window.partitionBy(_IDENTITY_COLUMNS).orderBy("id_coleta")
    first_rows = (
        pickups.select(_IDENTITY_COLUMNS).orderBy(sort_order).limit(orphan_count)
    )
    orphan_keys = first_rows.withColumns(
        {"_copy": F.row_number().over(duplicate_window), "orphaned": F.lit(True)}
    )

    draws = RandomDraws(seed, *_ROW_KEY)
    fault_type = (
        F.when(draws.chance("missing", missing_rate), "missing")
        .when(draws.chance("outlier", outlier_rate), "outlier")
        .otherwise("none")
    )
    temperature = F.when(
        F.expr("temperature_fault = 'none'"), F.col("temperatura_c")
    ).when(
        F.expr("temperature_fault = 'outlier'"),
        draws.in_either_band("wild", *OUTLIER_BANDS_C, 1),
    )
    max_offset = min(MAX_ORPHAN_OFFSET, _MAX_ID - last_producer_id)
    unknown_producer_id = draws.integer("orphan", 1, max_offset) + last_producer_id
    return (
        skew_join(numbered, orphan_keys, _ROW_KEY, "left", nulls_match=True)
        .withColumn("temperature_fault", fault_type)
        .select(
            *pickups.columns,
            "temperature_fault",
            temperature.alias("new_temperatura_c"),
            F.expr("orphaned IS NOT NULL AS orphaned"),
            F.when(F.col("orphaned"), unknown_producer_id)
            .otherwise(F.col("id_cooperado"))
            .alias("new_id_cooperado"),
        )
    )
