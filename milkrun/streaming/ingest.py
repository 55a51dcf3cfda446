"""Exactly-once ingestion of pickup CSV files from a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milkrun.plans.raw import parse_pickup_lines, raw_name
from milkrun.schemas import PICKUPS, get_columns
from milkrun.sources.csv_lines import OK, SKIPPED
from milkrun.sources.files import Folder
from milkrun.sources.loads import LoadStore
from milkrun.streaming.backfill import BATCH_BYTES, create_stream_reader
from milkrun.streaming.sinks import start_multi_table_sink

RAW_PICKUPS = raw_name(PICKUPS)
MALFORMED_LINES = "malformed_lines"
LEDGER = "file_ledger"

_MALFORMED = f"parse_status NOT IN ('{OK}', '{SKIPPED}')"

# Spark does not support custom output file names, so a restored file's name is stored in its
# partition folder name, hex-encoded so that any name yields a valid path.
_RESTORED_FOLDER = "restored"
_RESTORED_NAME = f"/{_RESTORED_FOLDER}=x([0-9A-F]*)/[^/]*$"


def restore_files(lines: DataFrame, landing_path: str, wave: int) -> None:
    """Write archived lines to the landing folder as one wave, with one file per `arquivo`."""
    (
        lines.withColumn(_RESTORED_FOLDER, F.expr("concat('x', hex(arquivo))"))
        .repartition(_RESTORED_FOLDER)
        .sortWithinPartitions(_RESTORED_FOLDER, "id_linha")
        .select(_RESTORED_FOLDER, "linha")
        .write.partitionBy(_RESTORED_FOLDER)
        .mode("overwrite")
        .text(f"{landing_path}/wave-{wave}")
    )


def file_name(spark: SparkSession, landing_path: str) -> Column:
    """Return each row's file path relative to `landing_path`, or its original name if restored."""
    path = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', '')"
    relative_path = f"regexp_replace({path}, '^([^/]*/){{{Folder(spark, landing_path).depth()}}}', '')"
    return F.expr(f"""IF(
            {path} RLIKE '{_RESTORED_NAME}',
            string(unhex(regexp_extract({path}, '{_RESTORED_NAME}'))),
            url_decode(replace({relative_path}, '+', '%2B'))
        ) AS arquivo""")


def read_line_stream(
    spark: SparkSession,
    landing_path: str,
    line_end: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream files under `landing_path` recursively as file name (`arquivo`) and line (`linha`).

    Lines are split on any standard line break, or only on `line_end` if given.
    """
    lines = create_stream_reader(spark, batch_bytes).text(
        landing_path, lineSep=line_end, recursiveFileLookup=True
    )
    return lines.select(file_name(spark, landing_path), F.expr("value AS linha"))


def sorted_out(parsed: DataFrame) -> dict[str, DataFrame]:
    """Return the raw pickups, malformed lines and per-file ledger rows, keyed by table name."""
    return {
        RAW_PICKUPS: parsed.filter(f"parse_status = '{OK}'").select(
            *get_columns(PICKUPS), "arquivo"
        ),
        MALFORMED_LINES: parsed.filter(_MALFORMED).select(
            "arquivo", "parse_status", "linha"
        ),
        LEDGER: parsed.groupBy("arquivo").agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"count_if(parse_status = '{SKIPPED}') AS skipped"),
            F.expr(f"count_if(parse_status = '{OK}') AS loaded"),
            F.expr(f"count_if({_MALFORMED}) AS malformed"),
            F.expr("coalesce(sum(volume_coletado_l), 0) AS litres"),
        ),
    }


def start_ingest(
    store: LoadStore, lines: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append typed pickups, malformed lines and one ledger row per file in one atomic load."""
    return start_multi_table_sink(
        store, parse_pickup_lines(lines), sorted_out, trigger_interval
    )
