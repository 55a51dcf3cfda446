import itertools
import random
import re

import numpy as np
import pytest

from milkrun.llm import near_duplicates
from milkrun.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    min_max_signatures,
)
from milkrun.llm.queries import NEAR_DUPLICATES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_components(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= threshold_percent * len(
            shingles_a | shingles_b
        ):
            low, high = sorted((component[a], component[b]))
            component = {n: low if c == high else c for n, c in component.items()}
    return sorted(
        (n, len(shingle_sets[n]), component[n], component[n] == n) for n, _ in rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def replace_random_words(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_words(rng, 1)[0]
        return words

    template, passage, chain, long_text = (
        random_words(rng, n) for n in (120, 60, 600, 80_000)
    )
    texts = [replace_random_words(template, rng.randrange(4)) for _ in range(150)]
    texts += [passage + random_words(rng, rng.randrange(3, 30)) for _ in range(100)]
    texts += [chain[i : i + 100] for i in range(0, 400, 6)]
    texts += [long_text, replace_random_words(long_text, 50), long_text[:40_000]]
    # Sets of 20, 17 and 14 shingles: the first two have a Jaccard similarity of exactly 85%.
    texts += [list("abcdefghijklmnopqrstuvwx"[:n]) for n in (24, 21, 18)]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["A  b", "a\nB", "b a", "É", "é"]
    )
    rng.shuffle(texts)
    doc_rows = list(enumerate(texts, -20))
    return doc_rows + doc_rows[:9]


@pytest.mark.parametrize(
    "similarity, percent, tile_shingles",
    [(NEAR_DUPLICATES, 85, 1500), (SimilarityConfig(), 80, 1 << 19)],
)
def test_components_match_all_pairs_reference(
    spark, rows, similarity, percent, tile_shingles
):
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "size", "print", "kept"
    )

    result_df = find_near_duplicates(docs, similarity, tile_shingles)

    assert sorted(map(tuple, result_df.collect())) == reference_components(
        rows, percent
    )


def test_finds_edge_when_bucket_leader_matches_neither_endpoint(spark):
    members_df = spark.createDataFrame(
        [
            (7, node, 20, component)
            for node, component in [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)]
        ],
        "bucket long, node long, size long, component long",
    )
    starts = {1: 0, 2: 1, 3: 100, 4: 101, 5: 105}
    shingles_df = spark.createDataFrame(
        [(node, list(range(start, start + 20))) for node, start in starts.items()],
        "node long, shingles array<long>",
    )

    candidates_df = near_duplicates._prune_candidates(
        members_df, shingles_df, NEAR_DUPLICATES
    )
    edges_df = near_duplicates._find_cross_component_edges(
        members_df, shingles_df, NEAR_DUPLICATES, tile_shingles=25
    )

    assert {row.node for row in candidates_df.collect()} == {3, 4}
    assert {frozenset(edge) for edge in edges_df.collect()} == {frozenset((3, 4))}


def test_shuffles_only_candidate_texts(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "-id AS print"
    )
    nodes_df = texts_df.filter("doc_id < 10").selectExpr(
        "doc_id AS node", "doc_id", "print"
    )

    shingles_df = near_duplicates._compute_node_shingles(
        nodes_df, texts_df, NEAR_DUPLICATES
    )

    assert sorted(row.node for row in shingles_df.collect()) == list(range(10))
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(shingles_df)
    )
    assert max(map(float, shuffle_row_counts)) < 20


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hashes = np.random.default_rng(1).integers(0, 2**63, (500, 50)).astype(np.uint64)
    starts = np.arange(500) * 40

    signatures_a, signatures_b = (
        min_max_signatures(s.ravel(), starts, 48)
        for s in (hashes[:, :40], hashes[:, 10:])
    )

    matches = signatures_a == signatures_b
    assert [matches[:, :48].mean(), matches[:, 48:].mean()] == pytest.approx(
        [0.6, 0.6], abs=0.015
    )
    assert matches.mean(axis=1).var() < 1.15 * 0.6 * 0.4 / 96
    assert NEAR_DUPLICATES.miss_rate < 1e-6


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(None, "a b"), (4, "a b"), (4, "c"), (5, "c"), (None, "d"), (6, None)]
    )

    actual = sorted(map(tuple, find_near_duplicates(docs).collect()), key=repr)

    assert actual == [
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 0, 6, True),
        (None, 1, 4, False),
        (None, 1, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).collect() == []
