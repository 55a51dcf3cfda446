"""Same-day service that ingests CSV files into raw tables, silver pickups and alerts.

A single streaming query monitors both landing directories, and each micro-batch commits all
tables in one load. A file's alerts and raw rows therefore become visible atomically, and a
restart causes no data loss or duplicates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milkrun.operators.joins import union_by_name
from milkrun.plans.raw import parse_pickup_lines, raw_name
from milkrun.plans.silver import SILVER_PICKUPS, cleanse_pickups
from milkrun.schemas import LOTS, SCHEMAS, Tables, get_columns
from milkrun.sources.csv_files import DIALECT
from milkrun.sources.csv_lines import BAD_VALUE, OK
from milkrun.sources.loads import LoadStore
from milkrun.streaming import ingest
from milkrun.streaming.backfill import BATCH_BYTES, create_stream_reader
from milkrun.streaming.pickups import ALERTS, build_alerts
from milkrun.streaming.sinks import start_multi_table_sink

RAW_LOTS = raw_name(LOTS)
MALFORMED_LOTS = "malformed_lots"


def _read_lot_stream(spark: SparkSession, inbox: str, batch_bytes: int) -> DataFrame:
    """Stream lots from CSV files with headers, keeping the text of malformed rows in `linha`."""
    reader = create_stream_reader(spark, batch_bytes).options(
        **DIALECT, multiLine=True, enforceSchema=False, recursiveFileLookup=True
    )
    lots = reader.csv(
        inbox,
        f"{SCHEMAS[LOTS].toDDL()}, linha string",
        columnNameOfCorruptRecord="linha",
    )
    parse_status = F.expr(f"IF(linha IS NULL, '{OK}', '{BAD_VALUE}') AS parse_status")
    return lots.select("*", parse_status, ingest.file_name(spark, inbox))


def _build_output_tables(producers: DataFrame, landed: DataFrame) -> Tables:
    tables = ingest.sorted_out(landed.filter("is_pickup"))
    pickups = tables[ingest.RAW_PICKUPS]
    parsed_lots = landed.filter("NOT is_pickup")
    is_valid = F.col("parse_status") == OK
    valid_lots = parsed_lots.filter(is_valid).select(*get_columns(LOTS), "arquivo")
    return {
        **tables,
        RAW_LOTS: valid_lots,
        MALFORMED_LOTS: parsed_lots.filter(~is_valid).select("arquivo", "linha"),
        SILVER_PICKUPS: cleanse_pickups(pickups, producers),
        ALERTS: build_alerts(pickups, valid_lots, "id_cooperado", "volume_coletado_l"),
    }


def start_service(
    store: LoadStore,
    pickup_inbox: str,
    lot_inbox: str,
    producers: DataFrame,
    every: str | None = None,
    line_end: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Ingest files from both landing directories into raw, quarantine, silver and alert tables."""
    lines = ingest.read_line_stream(store.spark, pickup_inbox, line_end, batch_bytes)
    streams = [
        parse_pickup_lines(lines).withColumn("is_pickup", F.lit(True)),
        _read_lot_stream(store.spark, lot_inbox, batch_bytes).withColumn(
            "is_pickup", F.lit(False)
        ),
    ]
    return start_multi_table_sink(
        store, union_by_name(streams), partial(_build_output_tables, producers), every
    )


def service_records(store: LoadStore) -> DataFrame:
    """Return all stored silver pickups and alerts in a common schema."""
    version = store.version()
    cleansed = version.read(SILVER_PICKUPS).selectExpr(
        "'silver' AS record_type",
        "id_coleta AS source_id",
        "id_cooperado",
        "id_veiculo",
        "CAST(data_hora_coleta AS DATE) AS data_operacao",
        "volume_coletado_l",
        "temperatura_c AS reading",
        "flag_sensor_falho",
    )
    column_mapping = {"alert_type": "record_type", "alert_day": "data_operacao"}
    return union_by_name(
        [
            cleansed,
            version.read(ALERTS).withColumnsRenamed(column_mapping).drop("priority"),
        ]
    )
