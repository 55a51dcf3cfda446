import random
import re
from collections import Counter

import numpy as np
import pytest

from milkrun.llm import quality
from milkrun.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_without_python_udf(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é\n", "#* ", "\n", "\r\n", "😀\t", "A "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)
    ]
    texts += [
        "a a a a a",
        "a a a a a a",
        "go " * 50_000,
        " ".join(random_words(rng, 100_000)),
    ]

    metrics_df = quality.add_text_metrics(
        with_conflicting_columns(documents(spark, enumerate(texts)), "N_WORDS")
    )

    rows_by_id = collect_by_id(metrics_df)
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows_by_id[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text)
    assert (
        rows_by_id[0]["row"] == rows_by_id[0]["a.b"] == "mine"
        and "N_WORDS" not in metrics_df.columns
    )
    assert "Python" not in get_physical_plan(metrics_df)


def test_merged_sketches_estimate_overall_quartiles(spark):
    rng = random.Random(2)
    texts = [
        " ".join(w * rng.randint(1, 9) for w in random_words(rng, 12))
        for _ in range(400)
    ]
    metrics_df = quality.add_text_metrics(
        documents(spark, [(n, t, "xx", "s") for n, t in enumerate(texts)])
    )
    sketches = [
        quality.build_sketches(metrics_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]

    estimate = collect_by_id(
        quality.estimate_quartiles(quality.merge_sketches(*sketches)), "signal"
    )["word_length"]

    mean_word_lengths = [reference_metrics(text)[1] / 12 for text in texts]
    exact = np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf")
    assert estimate.documents == 400
    assert [estimate.q1, estimate.q3] == pytest.approx(
        exact, rel=quality.RELATIVE_ERROR * 1.001
    )


def test_detects_outliers_per_group(spark):
    rng = random.Random(3)

    def make_plain_text():
        return " ".join(random_words(rng, 60))

    def make_long_word_text():
        return " ".join(word * 3 for word in random_words(rng, 60))

    def make_markup_text():
        return " ".join(f"<{word[1:]}" for word in random_words(rng, 60))

    rows = [(n, make_plain_text(), "en", "news") for n in range(100, 200)]
    rows += [(n, make_long_word_text(), None, None) for n in range(200, 300)]
    rows += [(n, make_markup_text(), "en", "code") for n in range(300, 400)]
    long_word_text = make_long_word_text()
    markup = make_markup_text()
    rows += [
        (1, long_word_text, "en", "news"),
        (2, long_word_text, None, None),
        (3, markup, "en", "news"),
    ]
    rows += [(4, markup, "en", "code"), (5, long_word_text, "en", "tiny")]
    rows += [(6, None), (6, None), (None, "")]

    results = quality.evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "limits")
    ).collect()

    drop_reasons = {row.doc_id: row.reasons for row in results if not row.kept}
    assert len(results) == len(rows)
    assert drop_reasons.pop(6) == drop_reasons.pop(None) == ""
    assert drop_reasons == {
        1: "word_length",
        3: "symbols,non_letters",
        5: "word_length",
    }


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    docs, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )

    result_df = (
        quality.evaluate_quality(docs)
        .join(labels_df, "doc_id")
        .selectExpr("quality", "int(kept)")
    )

    pass_rates = dict(result_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.93 and pass_rates[0] < 0.07


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
