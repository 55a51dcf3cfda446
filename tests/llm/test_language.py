import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from milkrun.llm import language, queries
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ba ce di fo gu an",
    "bb": "sch ü ein ge an ba",
    "cc": "ко ми ля ст an ба",
}


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_prediction(counts, text):
    log_scores = np.zeros(len(SYLLABLES))
    for word in text.lower().split():
        for order in (0, *language.GRAM_LENGTHS):
            tables = [counts[lang, order] for lang in SYLLABLES]
            known_ngrams = [
                ngram
                for ngram in features(word, order)
                if any(ngram in t for t in tables)
            ]
            for lang_index, table in enumerate(tables):
                frequencies = [
                    table[g] / table.total() or language.UNSEEN_FREQUENCY
                    for g in known_ngrams
                ]
                log_scores[lang_index] += sum(map(math.log, frequencies)) / max(
                    len(known_ngrams), 1
                )
            if known_ngrams:
                break
    log_scores /= math.sqrt(len(text.split()))
    return (
        list(SYLLABLES)[log_scores.argmax()],
        1 / np.exp(log_scores - log_scores.max()).sum(),
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    langs = ["aa"] * 12 + ["bb"] * 10 + ["cc"] * 8
    return [
        (n, " ".join(random_words(rng, 30, SYLLABLES[lang])), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    edge_cases = [(100, None, "aa"), (101, "zzz qqq", None), (None, "", "aa")]
    return language.fit_language_model(
        with_conflicting_columns(documents(spark, training + edge_cases), "language")
    )


def test_predictions_match_reference_backoff_model(spark, training, model):
    counts = defaultdict(Counter)
    for _, text, lang in training:
        for order in (0, *language.GRAM_LENGTHS):
            counts[lang, order].update(
                g for word in text.split() for g in features(word, order)
            )
    rng = random.Random(2)
    mixed_syllables = " ".join(SYLLABLES.values()) + " x BA Ü"
    texts = [
        " ".join(random_words(rng, rng.randint(1, 4), mixed_syllables))
        for _ in range(200)
    ]

    predictions = collect_by_id(
        language.identify_language(documents(spark, enumerate(texts)), model)
    )

    for doc_id, text in enumerate(texts):
        lang, score = reference_prediction(counts, text)
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(score, 1e-4),
        )


def test_handles_edge_case_texts(spark, model):
    expected = dict.fromkeys([None, "", "12 !? 😀", "\u0301"], ("und", 0.0))
    expected |= {
        "漢字": ("aa", pytest.approx(1 / 3)),
        "1 " * 200_000 + "коми " * 99: ("cc", 1.0),
    }
    docs = with_conflicting_columns(
        documents(spark, [(1, text, "bb") for text in expected] * 2), "score"
    )

    predictions = language.identify_language(docs, model).collect()

    assert [(row.lang_pred, row.score) for row in predictions] == [
        expected[row.text] for row in predictions
    ]
    assert len(predictions) == 2 * len(expected)


def test_fit_respects_sample_and_model_size_limits(spark):
    rows = [(n, chr(0x4E00 + n), "aa") for n in range(300)] + [
        (300, "a a a b b c", "bb")
    ]
    docs = documents(spark, rows)

    sampled_model = language.fit_language_model(
        docs.filter("lang = 'aa'"), documents_per_language=7
    )
    pruned_model = language.fit_language_model(docs, max_entries=24)

    # A one-letter word yields five features: the word, a trigram, two bigrams and a unigram.
    assert len(sampled_model.gain) == 7 * 5
    assert 0 < len(pruned_model.gain) <= 24


def test_empty_training_set_predicts_undetermined_language(spark):
    model = language.fit_language_model(documents(spark, []))

    predictions_df = language.identify_language(documents(spark, [(1, "a")]), model)

    assert predictions_df.first().lang_pred == "und"
    assert language.identify_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )

    assert np.mean([row.lang_pred == row.lang for row in held_out_df.collect()]) > 0.98
