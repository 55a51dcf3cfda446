"""Queries that run each corpus operator on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and
`benchmark` (item_id, text) as `<table>.parquet`. Each query returns one audit row per input row,
with digests in place of texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    pii,
    quality,
    repeats,
    sharding,
    urls,
    warc,
)
from milkrun.llm.columns import text_or_empty
from milkrun.sources.files import Folder
from milkrun.sources.scratch import resolve_output_folder

NEAR_DUPLICATES = near_duplicates.SimilarityConfig(threshold=0.85, bands=32, rows=6)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
SHARDS = 8
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for costly per-row work, rebalancing across cores if small and in few files."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < parallelism
    should_rebalance = (
        has_few_files
        and Folder(spark, f"{data_dir}/{name}.parquet").size() < _SMALL_TABLE_BYTES
    )
    return df.hint("rebalance") if should_rebalance else df


def is_held_out() -> Column:
    """Flag the one third of documents held out from training the language identifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Build the mixing plan for `docs` using the production weights and budget."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_BUDGET, MIX_EPOCHS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality limits learned for its language and source."""
    evaluated = quality.evaluate_quality(
        _read_repartitioned(spark, data_dir, "documents")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "reasons")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the strict spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        matching_spans = F.filter(strict_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    strict_spans = F.filter("pii_spans", lambda span: span["strict"])
    return pii.find_personal_data(
        _read_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read the captures back into one audit row per page."""
    archive_dir = resolve_output_folder(spark, out_dir) + "/archives"
    warc.write_archives(_read_repartitioned(spark, data_dir, "pages"), archive_dir)
    return warc.restore_pages(warc.read_captures(spark, archive_dir)).drop(
        "url", "html"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 50-byte substrings that also occur in an earlier one."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% five-word shingle similarity; keep the first of each."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, NEAR_DUPLICATES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    return plan_production_mix(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams that also occur in the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into equal-sized shards and list the rows written."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(
        docs, resolve_output_folder(spark, out_dir) + "/shards", SHARDS
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded_docs.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model fitted on `labelled_urls`."""
    classified = urls.classify_urls(pages, urls.fit_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
