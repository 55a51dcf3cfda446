"""The silver layer: pickups of registered producers, with null temperatures imputed and flagged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.domain import DEFAULT_STATE, DEFAULT_TEMPERATURE_C
from milkrun.operators.joins import (
    anti_join,
    not_null,
    split_by_bloom_filter,
    skew_join,
    union_by_name,
)

SILVER_PICKUPS = "silver_fact_coleta"
SILVER_LOTS = "silver_fact_processamento"


def with_default_state(producers: DataFrame) -> DataFrame:
    """Fill null `estado` values with the default state, adding the column if it is missing."""
    if "estado" not in producers.columns:
        return producers.withColumn("estado", F.lit(DEFAULT_STATE))
    return producers.fillna({"estado": DEFAULT_STATE})


def fill_failed_sensors(
    pickups: DataFrame, default_c: float = DEFAULT_TEMPERATURE_C
) -> DataFrame:
    """Select the silver columns, flagging null temperatures and filling them with `default_c`."""
    return pickups.selectExpr(
        "id_coleta",
        "id_cooperado",
        "id_veiculo",
        "data_hora_coleta",
        "volume_coletado_l",
        f"coalesce(temperatura_c, {float(default_c)}D) AS temperatura_c",
        "CAST(temperatura_c IS NULL AS INT) AS flag_sensor_falho",
        "distancia_percorrida_km",
    )


def cleanse_pickups(
    pickups: DataFrame, producers: DataFrame, default_c: float = DEFAULT_TEMPERATURE_C
) -> DataFrame:
    """Build silver pickups by filling null temperatures and inner joining the producer dimension.

    Pickups of unknown producers are dropped, and duplicate producer rows duplicate their pickups.
    No other validation is applied. `pickups` may be a streaming DataFrame.
    """
    producer_ids = producers.select("id_cooperado")
    return skew_join(
        fill_failed_sensors(pickups, default_c), producer_ids, "id_cooperado"
    )


def split_by_registration(
    rows: DataFrame, producers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into the few that the producer join may drop or duplicate, and the rest.

    Nearly every producer has exactly one dimension row, so its rows need no join or shuffle. The
    trade-off is scanning `rows` more than once. Rows with a null producer ID are in neither output.
    """
    non_null_rows = rows.filter(not_null("id_cooperado"))
    key_dfs = [
        non_null_rows.select("id_cooperado"),
        producers.selectExpr("id_cooperado", "1 AS entry"),
    ]
    match_counts = (
        union_by_name(key_dfs)
        .groupBy("id_cooperado")
        .agg(F.expr("count(entry) AS entries"))
    )
    return split_by_bloom_filter(
        non_null_rows, match_counts.filter("entries != 1"), "id_cooperado"
    )


def cleanse_stored_pickups(
    pickups: DataFrame, producers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `cleanse_pickups` result in two parts: the few shuffled rows, and the rest."""
    rows_to_join, passthrough_rows = split_by_registration(pickups, producers)
    return cleanse_pickups(rows_to_join, producers), fill_failed_sensors(
        passthrough_rows
    )


def orphan_pickups(pickups: DataFrame, producers: DataFrame) -> DataFrame:
    """Return the pickups dropped for having no matching producer, with the silver schema."""
    return anti_join(fill_failed_sensors(pickups), producers, "id_cooperado")


def adjust_totals_to_silver(
    rows: DataFrame, producers: DataFrame, *measures: str
) -> DataFrame:
    """Convert totals over raw pickups to the equivalent totals over silver pickups.

    Unknown producers are dropped and `measures` are multiplied by the producer's dimension row
    count. This lets reports aggregate before joining and avoids fan-out from duplicate keys.
    """
    producer_counts = producers.groupBy("id_cooperado").agg(
        F.expr("count(*) AS _copies")
    )
    weighted = {measure: F.expr(f"{measure} * _copies") for measure in measures}
    return (
        skew_join(rows, producer_counts, "id_cooperado")
        .withColumns(weighted)
        .drop("_copies")
    )


def reconcile_counts(raw: int, valid: int) -> dict[str, int]:
    """Return raw, valid and discarded counts. Duplicate producers can make `discarded` negative."""
    return {"raw": raw, "valid": valid, "discarded": raw - valid}
