import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milkrun.llm import repeats
from milkrun.llm.suffixes import Runs, multikey_quicksort, iter_suffix_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)


def reference_repeat_removal(rows, length):
    """Yield the expected ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    first_doc_by_window = {}
    for sort_key, data in sorted(texts):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], sort_key)
    for (doc_id, _), (sort_key, data) in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if first_doc_by_window[data[offset : offset + length]] < sort_key:
                removed_mask[offset : offset + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(data), spans.tolist(), bytes(
            itertools.compress(data, ~removed_mask)
        )


def assert_matches_reference(docs, rows, length, **options):
    results = repeats.remove_repeats(docs, length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(list, r.removed_spans)), r.kept_bytes)
        for r in results
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_repeat_removal(rows, length), key=repr
    )
    assert all(row.n_removed == row.n_bytes - len(row.kept_bytes) for row in results)
    return results


def all_runs(texts, length):
    doc_ids = np.arange(len(texts))
    return Runs.concat(
        list(iter_suffix_runs(pa.array(texts), doc_ids, 0 * doc_ids, length))
    )


@given(st.lists(st.text("\x00a\xff", min_size=11, max_size=11), max_size=40))
def test_multikey_quicksort_ranks_match_builtin_sort(texts):
    texts = [text.encode("latin-1") for text in texts]

    ranks = multikey_quicksort(np.frombuffer(b"".join(texts), np.uint8).reshape(-1, 11))

    assert ranks.tolist() == [sorted(texts).index(text) for text in texts]


def test_packed_runs_contain_each_suffix_exactly_once():
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"ab\0", k=size)) for size in (0, 49, 50, 300_000, 51, 0)
    ]

    suffixes = Runs.unpack(all_runs(texts, 50).pack()).split()

    actual = zip(
        suffixes.doc, suffixes.extents()[0], map(bytes, suffixes.first_suffixes())
    )
    assert sorted(actual) == [
        (n, offset, text[offset : offset + 50])
        for n, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]


@pytest.mark.parametrize(
    "length, bucket_bytes", [(50, 1 << 20), (50, 3_000), (17, 9_000)]
)
def test_repeat_removal_matches_reference_across_bucket_sizes(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    passages = [
        " ".join(random_words(rng, n, "é a 😀 bc \0 de")) for n in (7, 9, 12, 30, 60)
    ]

    def random_text():
        excerpts = [
            rng.choice(passages)[rng.randrange(9) :] for _ in range(rng.randrange(3))
        ]
        return " ".join(random_words(rng, 5)).join(["", *excerpts, ""])

    texts = (
        [random_text() for _ in range(150)]
        + [passages[3]] * 80
        + ["a" * 49, "a" * 50, "a" * 300]
    )
    texts += EDGE_CASE_TEXTS + ["ab" * 90, "ba" * 26]
    rng.shuffle(texts)
    rows = [(n * 2**40 - 2**45, text) for n, text in enumerate(texts)]
    rows += [
        rows[5],
        (7, "x" + passages[4]),
        (7, "yz" * 9 + passages[3]),
        (None, passages[2]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "doc", "origin", "spans", "n_bytes"
    )

    results = assert_matches_reference(docs, rows, length, bucket_bytes=bucket_bytes)

    assert results[0].origin == "mine"


def test_frequent_suffix_is_partitioned_across_buckets():
    runs = all_runs([b"the one passage that all these documents share, whole"] * 90, 50)
    splitters = np.sort(runs.split()[np.isin(runs.split().doc, [29, 59])].sort_keys())

    bucket_sizes = [
        len(bucket) for _, bucket in repeats._partition_runs(runs, splitters)
    ]

    assert sum(bucket_sizes) == 4 * 90 and max(bucket_sizes) <= 60


def test_handles_long_texts_and_split_multibyte_characters(spark):
    long_text = " ".join(random_words(random.Random(1), 50_000))
    rows = [(1, long_text + "é"), (2, "other " + long_text[1000:] + "è")]

    results = assert_matches_reference(documents(spark, rows), rows, 50)

    assert {row.doc_id: row.kept_text for row in results}[2].endswith("\ufffd")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_short_texts(spark, rows):
    assert_matches_reference(documents(spark, rows), rows, 50)
