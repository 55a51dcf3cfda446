"""Exact substring deduplication across documents, using a distributed suffix array.

Sampled splitters range-partition the suffixes into buckets that fit in memory. Each bucket is
sorted with multikey quicksort, which makes equal suffixes adjacent. A splitter is the last suffix
of its bucket and is also compared against the next bucket, so a passage shared by a third of the
corpus is spread over many buckets and still detected in all of them.

Bytes are compared rather than hashes, so the result is exact. See `suffixes` for the sort order.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.llm import arrays
from milkrun.llm.columns import group_by_bucket, text_or_empty, unpack_row
from milkrun.llm.suffixes import (
    ANCHOR_BYTES,
    Runs,
    as_strings,
    multikey_quicksort,
    iter_suffix_runs,
)
from milkrun.session import releasing_shuffles
from milkrun.sources.scratch import materialize, materialize_with_metrics

SAMPLES_PER_BUCKET = 32
# Splitters are broadcast, at about 200 bytes each. Past this limit, buckets grow instead.
MAX_SPLITTERS = 1 << 20
# Number of runs a task buffers before partitioning them, and number it splits at a time.
RUNS_PER_BLOCK = 300_000
RUNS_PER_SPLIT = 10_000

_SPAN_SCHEMA = "doc long, start long, end long"
_TEXT_POSITIONS = 1 << 32


def _merge_spans(
    doc_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans and return them sorted by document and start."""
    order = np.lexsort((start, doc_ids))
    doc_ids, start, end = doc_ids[order], start[order], end[np.lexsort((end, doc_ids))]
    is_new_span = arrays.run_starts(doc_ids)
    is_new_span[1:] |= start[1:] > end[:-1]
    return doc_ids[is_new_span], start[is_new_span], end[np.roll(is_new_span, -1)]


def _runs_to_spans(runs: Runs) -> dict[str, np.ndarray]:
    return dict(
        zip(
            ("doc", "start", "end"),
            _merge_spans(runs.doc, *runs.extents()),
            strict=True,
        )
    )


def _min_doc_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document ID in each row's group."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids]


def _in_multiple_docs(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    has_multiple_docs = np.zeros(len(group_ids), bool)
    has_multiple_docs[group_ids[doc_ids > _min_doc_per_group(group_ids, doc_ids)]] = (
        True
    )
    return has_multiple_docs[group_ids]


def _is_duplicate_run(runs: Runs) -> np.ndarray:
    """Flag runs that are identical to a run from a document with a lower ID.

    These are known duplicates and are not needed to detect any others.
    """
    words = runs.text[:, : runs.text.shape[1] // 8 * 8].view(np.uint64)
    group_ids, _ = pd.factorize(
        words @ arrays.mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64))
    )
    is_duplicate = runs.doc > _min_doc_per_group(group_ids, runs.doc)
    original_idx = np.zeros(len(runs), np.int64)
    original_idx[group_ids[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    candidates = runs[is_duplicate]
    originals = runs[original_idx[group_ids[is_duplicate]]]
    same_extent = (candidates.before == originals.before) & (
        candidates.after == originals.after
    )
    is_duplicate[np.flatnonzero(is_duplicate)] = same_extent & (
        candidates.text == originals.text
    ).all(axis=1)
    return is_duplicate


def _find_repeats_in_bucket(runs: Runs) -> Iterator[Runs]:
    """Yield the suffixes that also occur in a lower-ID document within the same bucket.

    Each pass sorts on a longer key, and only over the runs still shared by multiple documents.
    """
    is_duplicate = _is_duplicate_run(runs)
    yield runs[is_duplicate]
    runs = runs[~is_duplicate]

    anchor_ranks = multikey_quicksort(runs.around_anchors())
    shared_idx = np.flatnonzero(_in_multiple_docs(anchor_ranks, runs.doc))
    shared_idx = shared_idx[np.argsort(anchor_ranks[shared_idx])]
    runs, anchor_ranks = runs[shared_idx], anchor_ranks[shared_idx]

    # Every suffix covers at least half of `runs.reach` on one side of its anchor.
    halves = runs.around_anchors(before=runs.reach // 2), runs.around_anchors(
        after=runs.reach // 2
    )
    left_shared, right_shared = (
        _in_multiple_docs(multikey_quicksort(half), runs.doc) for half in halves
    )
    runs, anchor_ranks = (
        runs[left_shared | right_shared],
        anchor_ranks[left_shared | right_shared],
    )

    chunk_starts = np.unique(
        np.searchsorted(anchor_ranks, anchor_ranks[::RUNS_PER_SPLIT])
    ).tolist()
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], len(runs)]):
        suffixes = runs[chunk].split()
        ranks = multikey_quicksort(suffixes.first_suffixes())
        yield suffixes[suffixes.doc > _min_doc_per_group(ranks, suffixes.doc)]


def _iter_run_blocks(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[Runs]:
    """Yield the suffix runs of (`doc`, `origin`, `bytes`) rows, about `RUNS_PER_BLOCK` at a time."""
    buffer: list[Runs] = []
    for batch in batches:
        doc_ids = batch["doc"].to_numpy()
        origins = batch["origin"].to_numpy()
        for runs in iter_suffix_runs(batch["bytes"], doc_ids, origins, length):
            buffer.append(runs)
            if sum(map(len, buffer)) >= RUNS_PER_BLOCK:
                block, buffer = Runs.concat(buffer), []
                yield block
    if buffer:
        yield Runs.concat(buffer)


def _sample_splitters(texts: DataFrame, length: int, bucket_bytes: int) -> Runs | None:
    """Sample sorted splitters spaced about `bucket_bytes` suffixes apart in the global order."""
    step = max(bucket_bytes // SAMPLES_PER_BUCKET, 1)
    first = F.pmod(F.xxhash64("doc", "origin"), F.lit(step))
    last = F.length("bytes") - length
    sampled_suffixes = F.transform(
        F.when(first <= last, F.sequence(first, last, F.lit(step))),
        lambda offset: F.struct(
            (F.col("origin") + offset).alias("origin"),
            F.substr("bytes", offset + 1, F.lit(length)).alias("bytes"),
        ),
    )

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_run_blocks(batches, length):
            yield pa.record_batch(
                {
                    "key": pa.array(runs.sort_keys().tolist(), pa.binary()),
                    "doc": runs.doc,
                    "origin": runs.at - runs.before,
                    "bytes": pa.array(map(bytes, runs.first_suffixes()), pa.binary()),
                }
            )

    def select_splitters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Suffixes sharing a splitter's anchor are shuffled individually, so split hot anchors finer.
        for batch in batches:
            anchors = np.array(batch["key"].to_pylist(), f"S{ANCHOR_BYTES}")
            is_on_stride = np.arange(len(batch)) % SAMPLES_PER_BUCKET == 0
            yield batch.filter(is_on_stride | ~arrays.run_starts(anchors))

    schema = "key binary, doc long, origin long, bytes binary"
    sample = materialize(
        texts.select("doc", F.inline(sampled_suffixes)).mapInArrow(
            add_sort_keys, schema
        )
    )
    candidates = sample.orderBy("key").mapInArrow(select_splitters, schema).drop("key")
    splitter_table = (
        candidates.orderBy(F.xxhash64("doc", "origin")).limit(MAX_SPLITTERS).toArrow()
    )
    if not splitter_table.num_rows:
        return None
    splitters = Runs.concat(list(_iter_run_blocks(splitter_table.to_batches(), length)))
    return splitters[np.unique(splitters.sort_keys(), return_index=True)[1]]


def _partition_runs(
    runs: Runs, splitter_keys: np.ndarray
) -> Iterator[tuple[int, Runs]]:
    """Range-partition runs so that bucket `b` covers (splitter `b - 1`, splitter `b`]."""
    splitter_anchors = splitter_keys.astype(f"S{ANCHOR_BYTES}")
    anchors = as_strings(runs.around_anchors())
    buckets = np.searchsorted(splitter_anchors, anchors)
    needs_split = buckets < len(splitter_keys)
    needs_split[np.flatnonzero(needs_split)] = (
        splitter_anchors[buckets[needs_split]] == anchors[needs_split]
    )

    def iter_buckets(
        source: Runs, row_idx: np.ndarray, bucket_ids: np.ndarray
    ) -> Iterator[tuple[int, Runs]]:
        order = np.argsort(bucket_ids, kind="stable")
        group_starts = np.flatnonzero(arrays.run_starts(bucket_ids[order]))
        for group in np.split(order, group_starts)[1:]:
            yield int(bucket_ids[group[0]]), source[row_idx[group]]

    yield from iter_buckets(runs, np.flatnonzero(~needs_split), buckets[~needs_split])
    split_idx = np.flatnonzero(needs_split)
    for start in range(0, len(split_idx), RUNS_PER_SPLIT):
        suffixes = runs[split_idx[start : start + RUNS_PER_SPLIT]].split()
        exact_buckets = np.searchsorted(splitter_keys, suffixes.sort_keys())
        yield from iter_buckets(suffixes, np.arange(len(suffixes)), exact_buckets)


def _find_repeated_spans(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping spans (`doc`, `start`, `end`) covering all repeated suffixes."""
    splitters = _sample_splitters(texts, length, bucket_bytes)
    n_buckets = len(splitters or ()) + 1
    sc = texts.sparkSession.sparkContext
    keys_bc = sc.broadcast(splitters.sort_keys() if splitters else np.empty(0, "S1"))
    splitters_bc = sc.broadcast(vars(splitters) if splitters else None)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_run_blocks(batches, length):
            # Resolve duplicates within the block map-side, so only their spans are shuffled.
            is_duplicate = _is_duplicate_run(runs)
            spans = _runs_to_spans(runs[is_duplicate])
            null_runs = pa.nulls(len(spans["doc"]), pa.binary())
            span_buckets = (spans["doc"] % n_buckets).astype(np.int32)
            yield pa.record_batch({"bucket": span_buckets, "runs": null_runs, **spans})

            partitions = [
                (bucket, part.pack())
                for bucket, part in _partition_runs(runs[~is_duplicate], keys_bc.value)
            ]
            yield pa.record_batch(
                {
                    "bucket": pa.array(
                        [bucket for bucket, _ in partitions], pa.int32()
                    ),
                    "runs": pa.array([packed for _, packed in partitions], pa.binary()),
                    **dict.fromkeys(spans, pa.nulls(len(partitions), pa.int64())),
                }
            )

    def find_bucket_spans(table: pa.Table) -> pa.Table:
        span_tables = [table.select(["doc", "start", "end"]).drop_null()]
        parts = [Runs.unpack(packed.as_py()) for packed in table["runs"].drop_null()]
        if bucket := table["bucket"][0].as_py():
            parts.append(Runs(**splitters_bc.value)[bucket - 1 : bucket])
        if parts:
            repeats = _find_repeats_in_bucket(Runs.concat(parts))
            parts.clear()
            span_tables += [pa.table(_runs_to_spans(runs)) for runs in repeats]
        return pa.concat_tables(span_tables)

    bucketed = texts.mapInArrow(
        assign_buckets, f"bucket int, runs binary, {_SPAN_SCHEMA}"
    )
    return group_by_bucket(bucketed, n_buckets).applyInArrow(
        find_bucket_spans, _SPAN_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove `spans` from each text, returning byte counts, merged spans and remaining bytes."""
    data, offsets = arrays.flatten_to_bytes(texts)
    row_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    row_idx, start, end = _merge_spans(
        row_idx, *(field.to_numpy() for field in spans.flatten().flatten())
    )
    boundaries = np.stack([start, end], axis=1) + offsets[row_idx, None]
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    n_removed = np.bincount(row_idx, end - start, len(texts)).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets - arrays.lengths_to_offsets(n_removed)),
        pa.py_buffer(kept_bytes),
    ]
    columns = {
        "n_bytes": pa.array(np.diff(offsets)),
        "n_removed": pa.array(n_removed),
        "removed_spans": arrays.to_list_array(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays([start, end], ["start", "end"]),
        ),
        "kept_bytes": pa.Array.from_buffers(
            pa.large_binary(), len(texts), buffers
        ).cast("binary"),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _assign_text_origins(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each `row` with its `doc` and `origin` (base offset), plus the total text bytes.

    Distinct texts that share an ID get different origins so that their spans cannot collide.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(np.iinfo(np.int64).max))
    key_cols = [doc_id.alias("doc"), F.xxhash64(text_or_empty()).alias("print")]
    fingerprints, metrics = materialize_with_metrics(
        docs.select(*key_cols, F.octet_length(text_or_empty()).alias("size")),
        size=F.sum("size"),
    )
    variant_idx = F.row_number().over(Window.partitionBy("doc").orderBy("print")) - 1
    origins = (
        fingerprints.drop("size")
        .distinct()
        .withColumn("origin", variant_idx * _TEXT_POSITIONS)
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *key_cols)
    keyed_docs = keyed_docs.join(
        materialize(origins.where("origin > 0")), ["doc", "print"], "left"
    )
    return (
        keyed_docs.withColumn("origin", F.coalesce("origin", F.lit(0))),
        metrics["size"] or 0,
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every `min_bytes`-long substring that also occurs under a lower `doc_id`.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are all computed
    on the original input. Adds `n_bytes`, `n_removed`, the merged `removed_spans` (end exclusive),
    `kept_bytes`, and its decoded form `kept_text`, where partially removed characters become U+FFFD.

    Each task sorts the suffixes of about `bucket_bytes` of text, using roughly 25 times as much
    memory; the setting does not affect the result. Null texts are treated as empty, and long texts
    are processed in overlapping slices. Rows sharing a `doc_id`, including duplicate rows, are not
    deduplicated against each other, and null IDs sort last. Existing columns with the output names
    are replaced; empty input gives empty output.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}")
    spark = docs.sparkSession
    keyed_docs, total_bytes = _assign_text_origins(docs)
    text_bytes = text_or_empty("row.text").cast("binary")
    texts = keyed_docs.select("doc", "origin", text_bytes.alias("bytes"))
    bucket_bytes = min(
        bucket_bytes, total_bytes // (2 * spark.sparkContext.defaultParallelism)
    )
    with releasing_shuffles(spark):
        spans = materialize(_find_repeated_spans(texts, min_bytes, bucket_bytes))

    relative_offsets = {
        name: (F.col(name) % _TEXT_POSITIONS).alias(name) for name in ("start", "end")
    }
    origin = F.col("start") - F.col("start") % _TEXT_POSITIONS
    spans_by_text = spans.groupBy("doc", origin.alias("origin")).agg(
        F.collect_list(F.struct(*relative_offsets.values())).alias("spans")
    )

    @F.arrow_udf(
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>,"
        " kept_bytes binary"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (arrays.map_slices(_remove_spans, *columns) for columns in batches)

    docs_with_spans = keyed_docs.join(spans_by_text, ["doc", "origin"], "left")
    deduplicated = unpack_row(docs_with_spans, remove_spans_udf(text_bytes, "spans"))
    return deduplicated.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
