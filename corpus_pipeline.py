"""From raw documents to shuffled training shards.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage's output is checkpointed
to Parquet and read by the next, so losing an executor only recomputes part of one stage, and an
interrupted run resumes after the last completed stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    queries,
    sharding,
)
from milkrun.session import build_session
from milkrun.sources.files import Journal
from milkrun.sources.scratch import resolve_output_folder

# Keep a document if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATES = near_duplicates.SimilarityConfig(threshold=0.8, shingle_words=5)


def _pack_document(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `document` struct to avoid name collisions."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a low language confidence score."""
    model = language.fit_language_model(docs.filter(~queries.is_held_out()))
    predictions = language.identify_language(_pack_document(docs), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate cluster, and all texts with no words."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_DUPLICATES)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents.

    `n_chars` is recomputed for cleaned text. Documents with no match or null text are unchanged.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    decontaminated = decontamination.decontaminate(_pack_document(docs), benchmark)
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withField("n_chars", length)
    document = F.when(F.col("n_hit") > 0, cleaned).otherwise(F.col("document"))
    filtered_docs = decontaminated.filter("n_hit = 0 OR n_hit < n_words")
    return filtered_docs.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target.

    Null counts as its own source. Texts with no words are included only if their entire source is.
    """
    return mixing.apply_mix(docs, queries.plan_production_mix(docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Randomly assign a `shard` and `slot` to every row, including duplicates and nulls."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents` and return the final stage's output.

    Writes one directory per stage under `out_dir`, the last partitioned by shard. Stages already
    recorded in the journal are skipped, so new data needs a new output directory. Extra columns
    pass through unchanged unless named `shard` or `slot`. Empty input produces empty output.
    """
    output_root = resolve_output_folder(spark, out_dir)
    journal = Journal(spark, f"{output_root}/_journal")
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        if stage_index == len(journal):
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            stage_df = stage(spark, docs, sf_dir)
            if stage is shuffle_into_shards:
                sharding.store_shards(stage_df, f"{output_root}/{attempt_dir}")
            else:
                stage_df.write.parquet(f"{output_root}/{attempt_dir}")
            schema = stage_df.schema.toDDL()
            journal.write(
                stage_index, {"input": sf_dir, "output": attempt_dir, "schema": schema}
            )
        entry = journal.read(stage_index)
        if entry["input"] != sf_dir:
            raise ValueError(f"{output_root} holds a run over {entry['input']}")
        docs = spark.read.schema(entry["schema"]).parquet(
            f"{output_root}/{entry['output']}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args()
    shards = run(build_session(), args.data_dir, args.out_dir)
    shards.groupBy("shard").count().orderBy("shard").show()


if __name__ == "__main__":
    main()
