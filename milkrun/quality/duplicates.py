"""Detection of duplicate keys and near-duplicate pickups that inflate the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.functions.calendar import elapsed_seconds
from milkrun.operators.joins import semi_join, not_null, skew_join, union_by_name
from milkrun.plans.truck_days import TRUCK_DAY, with_lot_date, with_pickup_date
from milkrun.schemas import LOTS, RAW_TABLES, Tables, get_primary_key
from milkrun.sources.scratch import materialize

_STOP_KEY = ["id_cooperado", "id_veiculo", "volume_coletado_l"]

ENTRIES_PER_BLOCK = 100


def find_duplicate_values(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return duplicated non-null keys with their total and distinct row counts."""
    return (
        df.filter(not_null(*key_columns))
        .groupBy(df.columns)
        .agg(F.expr("count(*) AS _copies"))
        .groupBy(key_columns)
        .agg(F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS distinct_rows"))
        .filter("row_count > 1")
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate primary keys in the raw tables, and truck-days with multiple lots."""
    keys = [
        (table, get_primary_key(table), [get_primary_key(table)])
        for table in RAW_TABLES
    ]
    keys.append((LOTS, "truck_day", ["id_veiculo", "data_recebimento"]))
    return union_by_name(
        find_duplicate_values(tables[table], columns).select(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("key_name"),
            F.concat_ws("|", *columns).alias("key_value"),
            "row_count",
            "distinct_rows",
        )
        for table, name, columns in keys
    )


def find_near_duplicate_pickups(pickups: DataFrame, minutes: int = 10) -> DataFrame:
    """Find pairs of pickup IDs with the same producer, truck and volume, at most `minutes` apart.

    Timestamps are bucketed into slots of that length, and each row is joined only to its own slot
    and the next. The cost therefore scales with the pairs found rather than quadratically with a
    producer's pickups. Skewed slots are salted into blocks to spread the join across tasks.
    """
    records = pickups.select(*_STOP_KEY, "id_coleta", "data_hora_coleta")
    records = records.filter(not_null(*records.columns))
    duplicate_keys = records.groupBy(_STOP_KEY).count().filter("count > 1")
    slot = F.floor(elapsed_seconds("data_hora_coleta") / max(60 * minutes, 1))
    candidates = materialize(
        semi_join(records, duplicate_keys, _STOP_KEY)
        .distinct()
        .withColumn("slot", slot)
    )

    join_keys = [*_STOP_KEY, "slot"]
    first = candidates.selectExpr(
        *_STOP_KEY,
        "id_coleta AS first_id",
        "data_hora_coleta AS first_time",
        "explode(array(slot, slot + 1)) AS slot",
    )
    second = candidates.selectExpr(
        *join_keys, "id_coleta AS second_id", "data_hora_coleta AS second_time"
    )
    # Skip slots with a single distinct ID, such as device retries: they cannot produce a pair.
    block_counts = materialize(
        first.groupBy(join_keys)
        .agg(
            F.expr("min(first_id) < max(first_id) AS mixed"),
            F.expr(f"ceil(count(*) / {ENTRIES_PER_BLOCK}) AS blocks"),
        )
        .filter("mixed")
        .drop("mixed")
    )
    salt = F.expr("pmod(xxhash64(first_id, first_time), blocks)")
    first = skew_join(first, block_counts, join_keys).withColumn("block", salt)
    all_salts = F.expr("explode(sequence(0, blocks - 1))")
    second = skew_join(second, block_counts, join_keys).withColumn("block", all_salts)
    # Repartition explicitly, or Spark would reuse the unsalted partitioning from the joins above.
    salted_keys = [*join_keys, "block"]
    return (
        first.drop("blocks")
        .repartition(*salted_keys)
        .join(second.drop("blocks").repartition(*salted_keys), salted_keys)
        .filter("first_id != second_id")
        .filter(
            "first_time < second_time OR (first_time = second_time AND first_id < second_id)"
        )
        .filter(f"second_time - first_time <= INTERVAL {minutes} MINUTES")
        .drop("slot", "block")
    )


def double_counted_litres(
    pickups: DataFrame, lots: DataFrame, producers: DataFrame
) -> DataFrame:
    """Return the excess volume by cause for each producer that the supplier mart overcounts.

    `litres` counts each distinct pickup row once. Adding the excess from duplicate pickups,
    truck-days with multiple lots and duplicate producer rows gives `mart_litres`. The producer
    dimension is joined twice (in silver and gold), so its fan-out is squared.
    """
    extra_lots = (
        with_lot_date(lots)
        .groupBy(TRUCK_DAY)
        .agg(F.expr("count(*) - 1 AS extra_lots"))
        .filter("extra_lots > 0")
    )
    producer_fanout = producers.groupBy("id_cooperado").agg(
        F.expr("count(*) * count(*) AS factor")
    )
    distinct_pickups = (
        pickups.filter(not_null("id_cooperado", "volume_coletado_l"))
        .groupBy(pickups.columns)
        .agg(F.expr("count(*) AS copies"))
    )
    joined_litres_expr = "(litres + from_copied_pickups_l + from_several_lots_l)"
    return (
        skew_join(with_pickup_date(distinct_pickups), extra_lots, TRUCK_DAY, "left")
        .fillna({"extra_lots": 0})
        .groupBy("id_cooperado")
        .agg(
            F.expr("sum(volume_coletado_l) AS litres"),
            F.expr("sum(volume_coletado_l * (copies - 1)) AS from_copied_pickups_l"),
            F.expr(
                "sum(volume_coletado_l * copies * extra_lots) AS from_several_lots_l"
            ),
            F.expr("bool_or(copies > 1 OR extra_lots > 0) AS repeated"),
        )
        .join(producer_fanout, "id_cooperado")
        .filter("repeated OR factor > 1")
        .withColumn(
            "from_repeated_register_l", F.expr(f"{joined_litres_expr} * (factor - 1)")
        )
        .withColumn("mart_litres", F.expr(f"{joined_litres_expr} * factor"))
        .drop("repeated", "factor")
    )
