import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from milkrun.llm.decontamination import SuffixAutomaton, decontaminate
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_dataframe,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, min_words, min_coverage):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        ngram_size = min(min_words, math.ceil(min_coverage * len(item)))
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if item
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        [word for i, word in enumerate(doc_words) if i not in hit_positions],
    )


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton()
    for item in items:
        automaton.add(list(item))

    match_lengths = [length for _, length in automaton.matches(list(text), longest=99)]

    assert match_lengths == [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in i for i in items)
        )
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    "min_words, min_coverage, part_bytes",
    [(10, 1.0, 1 << 20), (6, 0.5, 1 << 20), (10, 1.0, 250)],
)
def test_decontamination_matches_reference(spark, min_words, min_coverage, part_bytes):
    rng = random.Random(min_words)

    def random_text(length):
        return "".join(
            rng.choice("abBé") + rng.choice([" ", ",\n", "_"]) for _ in range(length)
        )

    items = [
        (n, random_text(length))
        for n, length in enumerate([4, 5, 7, 9, 10, 11, 25, 40, 40, 6, 30])
    ]
    items += [
        items[0],
        (11, items[6][1]),
        (None, random_text(5)),
        (12, None),
        (13, "?!"),
        (14, "x"),
    ]
    texts = EDGE_CASE_TEXTS + [random_text(60_000) + items[7][1]]
    passages = [item[rng.randrange(9) :] for _, item in rng.choices(items[:11], k=200)]
    texts += [random_text(20) + passage + random_text(9) for passage in passages]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "n_hit", "clean_text"
    )
    benchmark = with_conflicting_columns(
        make_dataframe(spark, BENCHMARK_SCHEMA, items), "part"
    )

    rows_by_id = collect_by_id(
        decontaminate(docs, benchmark, min_words, min_coverage, part_bytes)
    )

    for doc_id, row in rows_by_id.items():
        expected = reference_contamination(
            texts[doc_id], items, min_words, min_coverage
        )
        assert (row.n_words, row.n_hit, row.item_ids, words(row.clean_text)) == expected
        assert row.n_hit or row.clean_text == texts[doc_id]
    assert len(rows_by_id) == len(texts) and rows_by_id[0].found == "mine"


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    benchmark = make_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, "a b c"), (2, "d e f")], partitions=1
    )
    rows = [(1, "a b"), (2, "c"), (3, "b c d e")] + [(None, "Ä: A, b... C! z")] * 2

    result_df = decontaminate(
        documents(spark, rows).orderBy("doc_id").coalesce(1), benchmark, 3
    )

    assert [row.clean_text for row in result_df.collect()] == ["Ä: ! z"] * 2 + [
        "a b",
        "c",
        "b c d e",
    ]


def test_runs_udf_once_without_shuffle(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")

    result_df = decontaminate(docs, make_dataframe(spark, BENCHMARK_SCHEMA, [])).filter(
        "n_hit > 0"
    )

    assert result_df.collect() == []
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count(") ArrowEvalPython") == 1
    )
    assert (
        decontaminate(
            documents(spark, []), make_dataframe(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
