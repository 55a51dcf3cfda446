"""Write pages to web archives (WARC 1.1, ISO 28500) and read them back as complete captures.

A crawler stores one fetch as several records, often in different files: the request, the response
or a revisit of an earlier response, and metadata. These are linked by `WARC-Concurrent-To`.
`assemble_captures` joins on those references to produce one nested row per fetch.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milkrun.llm.columns import text_or_empty
from milkrun.operators.joins import skew_join
from milkrun.session import releasing_shuffles
from milkrun.sources.files import Folder
from milkrun.sources.scratch import materialize

RESPONSE = "response"
REVISIT = "revisit"
REQUEST = "request"
METADATA = "metadata"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "content_type": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_CRLF = "\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_LEVEL = 3
_BATCH_BYTES = 8 << 20


def _uuid_urn(digest: Column) -> Column:
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null headers."""
    headers = {**headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in headers.items()
    ]
    record = F.concat_ws(
        _CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), block, F.lit(_CRLF)
    )
    return record.cast("binary")


def _build_capture_records(date: str) -> Column:
    """Build the request, response (or revisit) and metadata records for a page."""
    safe_url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    uri = F.coalesce(F.nullif(safe_url, F.lit("")), F.lit("about:blank"))
    capture_id = F.col("record_id")
    is_revisit = F.col("original") != F.col("record_id")

    def build_headers(
        record_type: Column | str, record_id: Column, content_type: str
    ) -> dict[str, Column | str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        record_id = _uuid_urn(F.md5(F.concat(F.lit(record_type), capture_id)))
        return _record(
            build_headers(record_type, record_id, content_type)
            | {"WARC-Concurrent-To": capture_id},
            block,
        )

    target, host = (
        F.regexp_extract(uri, "://([^/?#]*)/?([^#]*)", group) for group in (2, 1)
    )
    request = F.format_string(
        f"GET /%s HTTP/1.1{_CRLF}Host: %s{_CRLF * 2}", target, host
    )
    http_head = F.format_string(
        f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"
        f"Content-Length: %d{_CRLF * 2}",
        F.octet_length("html"),
    )
    response_type = F.when(is_revisit, REVISIT).otherwise(RESPONSE)
    response_headers = build_headers(
        response_type, capture_id, "application/http; msgtype=response"
    ) | {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    return F.array(
        build_concurrent_record(REQUEST, "application/http; msgtype=request", request),
        _record(
            response_headers,
            F.when(is_revisit, http_head).otherwise(F.concat(http_head, "html")),
        ),
        build_concurrent_record(METADATA, "application/json", F.col("about")),
    )


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Compress a record as a gzip member and strip the trailing zero byte.

    Spark's text writer restores that byte as its line separator. A record of 16 MiB or more may
    produce a non-zero final byte, in which case an empty member is appended first.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to `.warc.gz` files in the new directory `path`.

    Identical HTML of at least `min_revisit_bytes` is deduplicated: the page with the largest
    `page_id` is written as a response and the others as revisits of it. The metadata record holds
    the ID and the exact URL. There is one file per task, committed by Spark, and one gzip member
    per record.

    Null HTML is treated as empty, a null URL is archived as `about:blank`, and null IDs sort first.
    Pages are never split across records. Duplicate rows get the same record IDs, so they read back
    as one. Other columns are ignored. Empty input produces an archive with no records.
    """
    metadata_json = F.to_json(F.struct("page_id", "url"))
    html = text_or_empty("html")
    pages_with_ids = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        F.sha1(html).alias("digest"),
        metadata_json.alias("about"),
    ).withColumn("record_id", _uuid_urn(F.md5(F.concat("about", "digest"))))
    originals = (
        pages_with_ids.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("last"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .selectExpr("digest", "last.record_id AS original")
    )

    @F.arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip_without_trailing_zero(record.as_py()) for record in records),
            pa.binary(),
        )

    (
        skew_join(pages_with_ids, materialize(originals), "digest", "left")
        .select(F.explode(_build_capture_records(date)).alias("record"))
        .select(compress_records("record").cast("string"))
        .write.text(path, compression="none", lineSep="\0")
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def _read_fields(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    """Parse a record's headers, keyed by lower-case name. Supports folded and repeated fields."""
    fields: dict[str, list[str]] = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return fields


def parse_archive(name: str, content: bytes | pa.Buffer) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive. Raises `ValueError` if it is malformed."""
    compression = "gzip" if bytes(content[:2]) == b"\x1f\x8b" else None
    stream = io.BufferedReader(
        pa.input_stream(pa.py_buffer(content), compression), 1 << 16
    )
    for line in stream:
        if line.isspace():
            continue
        fields = _read_fields(stream)
        headers = {field: values[0] for field, values in fields.items()}
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"{name} has something other than a record at {line[:40]!r}"
            )
        http_head = None
        payload = stream.read(int(headers["content-length"]))
        if len(payload) < int(headers["content-length"]):
            raise ValueError(f"{name} ends within a record")
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head, _, payload = payload.partition(b"\r\n\r\n")
        yield {
            "archive": name,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type", "").lower(),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": headers.get("warc-refers-to"),
            "content_type": headers.get("content-type"),
            "http_head": (
                None if http_head is None else http_head.decode(errors="replace")
            ),
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
        }


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for name, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record in parse_archive(name, content.as_buffer()):
                buffer.append(record)
                buffered_bytes += record["payload_bytes"] + 1000
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path` as one `RECORD_SCHEMA` row per record.

    Each task holds one compressed file and streams its records. `payload` excludes the HTTP
    headers; its size and SHA-1 are computed from the bytes read, not taken from a header.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options).select("path", "content")
    return files.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each `record_id` linked to a response or revisit to the corresponding `capture_id`.

    References may point in either direction, and metadata may link indirectly via the request.
    """
    references = records.selectExpr(
        "record_id AS near", "explode(concurrent_to) AS far"
    )
    links = references.selectExpr(
        "inline(array(struct(near, far), struct(far AS near, near AS far)))"
    )

    def select_ids_by_type(*record_types: str) -> DataFrame:
        return records.where(F.col("record_type").isin(*record_types)).selectExpr(
            "record_id AS near"
        )

    direct_links = materialize(
        skew_join(links, select_ids_by_type(RESPONSE, REVISIT), "near", "left_semi")
        .selectExpr("near AS capture_id", "far AS near")
        .distinct()
    )
    requests = skew_join(direct_links, select_ids_by_type(REQUEST), "near", "left_semi")
    indirect_links = skew_join(links, requests, "near").where("far != capture_id")
    capture_links = direct_links.union(indirect_links.select("capture_id", "far"))
    return capture_links.toDF("capture_id", "record_id").distinct()


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, `payload`, `requests` and `metadata`.

    `records` is the output of `read_records` and should be materialized first, since several joins
    each read a few of its columns. Payloads are shuffled only once. A response or revisit with no
    concurrent records gets empty arrays. An orphaned request or metadata record becomes its own
    capture with a null `response`. Records are deduplicated by ID, and other types are dropped.
    """
    fallback_id = F.concat_ws(
        " ", "archive", "record_type", "target_uri", "date", "payload_digest"
    )
    records = records.withColumn("record_id", F.coalesce("record_id", fallback_id))
    detail_columns = [
        name for name in RECORD_SCHEMA.names if name not in ("payload", "concurrent_to")
    ]

    def select_unique_records(*record_types: str) -> DataFrame:
        return records.where(F.col("record_type").isin(*record_types)).dropDuplicates(
            ["record_id"]
        )

    def collect_records(record_type: str) -> Column:
        record = F.when(
            F.col("record_type") == record_type, F.struct(*detail_columns, "payload")
        )
        return F.sort_array(F.collect_list(record))

    concurrent_records = (
        select_unique_records(REQUEST, METADATA)
        .join(_map_records_to_captures(records), "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records(REQUEST).alias("requests"),
            collect_records(METADATA).alias("metadata"),
        )
    )
    responses = select_unique_records(RESPONSE, REVISIT).select(
        F.col("record_id").alias("capture_id"),
        F.struct(*detail_columns).alias("response"),
        "payload",
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("requests", "metadata")
    }
    return responses.join(
        materialize(concurrent_records), "capture_id", "full"
    ).withColumns(non_null_arrays)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read captures from the archives under `path`, decompressing and parsing each file once."""
    with releasing_shuffles(spark):
        return assemble_captures(
            materialize(read_records(spark, path), compression="zstd")
        )


def restore_pages(captures: DataFrame) -> DataFrame:
    """Reconstruct the pages passed to `write_archives`, resolving each revisit to its payload.

    Returns `page_id`, `url`, `html`, `payload_bytes`, `payload_digest`, `record_type` and, for
    revisits, the original page's ID as `refers_to`. If a revisit's response is missing, the
    columns taken from that response are null.
    """
    metadata_json = F.get("metadata.payload", 0).cast("string")
    page_metadata = F.from_json(metadata_json, "page_id long, url string")
    pages = captures.where("response IS NOT NULL").select(
        "capture_id",
        page_metadata.alias("about"),
        "response.record_type",
        F.coalesce("response.refers_to", "capture_id").alias("holder"),
        F.col("payload").cast("string").alias("html"),
        "response.payload_bytes",
        "response.payload_digest",
    )
    content_columns = ("html", "payload_bytes", "payload_digest")
    responses = pages.where(F.col("record_type") == RESPONSE).selectExpr(
        "capture_id AS holder", "about.page_id AS held_by", *content_columns
    )
    return skew_join(
        pages["about", "record_type", "holder"], responses, "holder", "left"
    ).select(
        "about.*",
        *content_columns,
        "record_type",
        F.when(F.col("record_type") == REVISIT, F.col("held_by")).alias("refers_to"),
    )
