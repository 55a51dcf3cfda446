import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milkrun.llm import mixing
from milkrun.llm.queries import plan_production_mix
from milkrun.operators.ordered import HOT_GROUP_ROWS
from tests.llm.corpus import documents, with_conflicting_columns


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 250),
)
def test_bounded_knapsack_matches_brute_force(counts_by_length, budget):
    lengths, counts = (
        np.array(list(values), np.int64)
        for values in (counts_by_length, counts_by_length.values())
    )

    selected_counts = mixing.bounded_knapsack(lengths, counts, budget)

    sums = [
        lengths @ choice
        for choice in itertools.product(*(range(n + 1) for n in counts))
    ]
    assert (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_and_samples_lengths_proportionally():
    lengths = np.arange(3, 5000)
    counts = 10**10 // lengths**2
    budget = int(lengths @ counts) * 3 // 10 + 1

    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=0)

    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.03)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["B"] * 20
        + ["a"] * 150
        + ["é"] * 400
        + ["\uffff"] * 60
        + ["😀"] * 300
        + [None] * 70
    )
    rows = [
        (n, "w " * rng.choice([7, rng.randrange(60)]), "xx", s)
        for n, s in enumerate(sources)
    ]
    return rows + [
        (-1, None, None, "a"),
        (-2, "", None, "é"),
        (None, "w\n" * 3_000, None, "é"),
    ]


def test_plan_meets_weighted_targets_to_nearest_word(spark, rows):
    rows = rows + rows[200:203]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(
        zip(["B", "a", "é", "\uffff", "😀", None], itertools.cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        remaining = {s: w for s, w in weights.items() if s not in targets}
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, w in remaining.items()
            if words_per_weight * w > 2 * sizes[s]
        }
        targets |= capped or {s: words_per_weight * w for s, w in remaining.items()}
        if not capped:
            break

    plan = plan_production_mix(
        with_conflicting_columns(documents(spark, rows), "size", "weight")
    ).collect()

    assert len(plan) == len(rows) and {row.copies for row in plan} == {0, 1, 2}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 0.5
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert source_rows[0].source_size == sizes[source]


def test_mix_depends_on_seed_not_partitioning(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "copies")
    weights = spark.createDataFrame(
        [("é", 1.0), (None, 1.0), ("a", None)], ["source", "weight"]
    )

    def build_plan(df, seed):
        return mixing.plan_mix(df, weights, 0.3, 2, F.length("text"), seed)

    baseline_plan = build_plan(docs, 1)
    expected_copies = +Counter(
        {row.doc_id: row.copies for row in baseline_plan.collect()}
    )
    mixed_df = mixing.apply_mix(docs, baseline_plan)

    assert Counter(baseline_plan.collect()) == Counter(
        build_plan(docs.repartition(7), 1).collect()
    )
    assert Counter(baseline_plan.collect()) != Counter(build_plan(docs, 2).collect())
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    assert {row.source for row in mixed_df.collect()} == {
        "é",
        None,
    } and mixed_df.columns == docs.columns


def test_mix_meets_word_targets_with_duplicate_ids(spark, settings):
    settings({HOT_GROUP_ROWS: 100})
    rows = [(7, "one row many times", None, "a")] * 400
    rows += [(None, f"w{n} " * (1 + n % 9), None, None) for n in range(180)]
    docs = with_conflicting_columns(documents(spark, rows), "size", "rank", "extra")
    weights = spark.createDataFrame([("a", 7.0), (None, 3.0)], ["source", "weight"])
    plan = mixing.plan_mix(docs, weights, 1.0, 2)

    mixed_rows = mixing.apply_mix(docs, plan).collect()

    word_counts = Counter(row.source for row in mixed_rows for _ in row.text.split())
    # The targets are 1750 and 750, but four-word rows cannot get closer to 1750 than 1748.
    assert word_counts == {"a": 1748, None: 750}
    assert word_counts == dict(
        plan.groupBy("source").agg(F.expr("sum(size * copies)")).collect()
    )
    assert Counter(mixed_rows) == Counter(
        mixing.apply_mix(docs.repartition(5), plan).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, " ", None, "a")]])
def test_corpus_without_words_has_zero_targets_and_copies(spark, rows):
    plan = plan_production_mix(documents(spark, rows)).collect()

    assert [(row.target, row.copies) for row in plan] == [(0.0, 0)] * len(rows)
