"""Word-level language identification with character n-gram backoff for out-of-vocabulary words.

Implements the method of Jauhiainen, Lindén and Jauhiainen (2016). A word seen in any language is
scored by its log frequency in each. An out-of-vocabulary word is scored by the mean over its known
5-grams, backing off to 4-grams if there are none, and so on down to single characters.
"""

import functools
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milkrun.llm import arrays
from milkrun.llm.columns import text_or_empty, with_fields
from milkrun.operators.joins import skew_join
from milkrun.sources.scratch import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
GRAM_LENGTHS = (5, 4, 3, 2, 1)
MAX_LANGUAGES = 10_000

# Smoothing: the relative frequency assumed for a feature that was not seen in a language.
UNSEEN_FREQUENCY = 1e-8

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Sparse feature-by-language matrix of log-frequency gains over the unseen-feature baseline.

    The entries `offsets[i]:offsets[i + 1]` of `language` and `gain` belong to `features[i]`.
    `languages` is sorted by descending document count, so ties resolve to the most common one.
    """

    languages: tuple[str, ...]
    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray


class _Vocabulary:
    """Distinct lowercased words in a batch of texts. A word is a run of Unicode letters and marks.

    `words[offsets[i]:offsets[i + 1]]` holds the word IDs of text `i`.
    """

    def __init__(self, texts: pa.Array):
        padded = [f" {text} " for text in texts.to_pylist()]
        text_offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)

        char_counts = np.bincount(code_points)
        lowercase_map = np.full(len(char_counts), _SPACE, np.uint32)
        is_letter = np.zeros(len(char_counts), bool)
        for code in np.flatnonzero(char_counts).tolist():
            category = unicodedata.category(chr(code))[0]
            if category in "LM":
                lowercase_map[code], is_letter[code] = (
                    ord(chr(code).lower()[0]),
                    category == "L",
                )

        self._chars = lowercase_map[code_points]
        self.has_letter = np.logical_or.reduceat(
            is_letter[code_points], text_offsets[:-1]
        )
        starts, lengths, self.offsets = arrays.find_words(
            self._chars != _SPACE, text_offsets
        )
        self.words, self._hashes = pd.factorize(
            arrays.hash_spans(self._chars, starts, lengths)
        )
        self.size = len(self._hashes)
        self._starts, self._lengths = np.empty((2, self.size), np.int64)
        self._starts[self.words], self._lengths[self.words] = starts, lengths

    def features(
        self, word_ids: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature hashes of the given order for `word_ids`, and the word ID of each.

        N-grams include the space on either side of the word. Unigrams exclude it, because the
        space occurs in every language.
        """
        if order == WHOLE_WORD:
            return arrays.mix64(self._hashes[word_ids]).view(np.int64), word_ids
        padding = int(order > 1)
        counts = np.maximum(self._lengths[word_ids] + 2 * padding - order + 1, 0)
        starts = arrays.span_indices(self._starts[word_ids] - padding, counts)
        hashes = arrays.hash_spans(self._chars, starts, np.full(len(starts), order))
        return hashes.view(np.int64), np.repeat(word_ids, counts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["language"].to_numpy()
        for language_id in np.unique(labels):
            texts = batch["text"].filter(labels == language_id)
            for row_range in arrays.row_ranges(texts):
                vocabulary = _Vocabulary(texts[row_range])
                word_counts = np.bincount(vocabulary.words)
                for order in (WHOLE_WORD, *GRAM_LENGTHS):
                    hashes, word_ids = vocabulary.features(
                        np.arange(vocabulary.size), order
                    )
                    feature_ids, features = pd.factorize(hashes)
                    yield pa.record_batch(
                        {
                            "language": np.full(len(features), language_id, np.int32),
                            "order": np.full(len(features), order, np.int32),
                            "feature": features,
                            "uses": np.bincount(
                                feature_ids, word_counts[word_ids]
                            ).astype(np.int64),
                        }
                    )


def _sample_training_data(
    labelled_docs: DataFrame, limit: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Sample the documents with the `limit` lowest `doc_id` hashes in each language.

    Return the language labels and a DataFrame of `language` index and `text`.
    """
    hashed_docs = labelled_docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53).alias("draw"),
    )
    doc_counts = materialize(
        hashed_docs.groupBy("lang").agg(F.count("*").alias("documents"))
    )
    # Prefilter to bound the window partition size. The lowest hashes almost certainly pass.
    candidates = skew_join(
        hashed_docs.select("lang", "draw"), doc_counts, "lang"
    ).where(F.col("draw") * F.col("documents") <= 2 * limit + 100)
    cutoffs = (
        candidates.withColumn(
            "rank", F.rank().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= limit)
        .groupBy("lang")
        .agg(F.max("documents").alias("documents"), F.max("draw").alias("cutoff"))
        .orderBy(F.desc("documents"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; it cannot be a language label"
        )
    language_lookup = labelled_docs.sparkSession.createDataFrame(
        pa.table(
            {
                "lang": pa.array([row.lang for row in cutoffs], pa.string()),
                "language": pa.array(range(len(cutoffs)), pa.int32()),
                "cutoff": pa.array([row.cutoff for row in cutoffs], pa.float64()),
            }
        )
    )
    sample = hashed_docs.join(F.broadcast(language_lookup), "lang").where(
        "draw <= cutoff"
    )
    return tuple(row.lang for row in cutoffs), sample.select("language", "text")


def _select_top_features(feature_counts: DataFrame, limit: int) -> DataFrame:
    """Return the `gain` of up to `limit` most frequent features per language and n-gram order.

    The cutoff comes from a small histogram of feature counts, so no task has to rank a language's
    whole vocabulary. Tied features that straddle the cutoff are all dropped.
    """
    keys = ["language", "order"]
    window = Window.partitionBy(keys)
    cutoffs = (
        feature_counts.groupBy(*keys, "uses")
        .agg(F.count("*").alias("features"))
        .withColumn("so_far", F.sum("features").over(window.orderBy(F.desc("uses"))))
        .groupBy(keys)
        .agg(
            F.min(F.when(F.col("so_far") <= limit, F.col("uses"))).alias("least"),
            F.sum(F.col("uses") * F.col("features")).alias("total"),
        )
    )
    gain = F.log(F.col("uses") / F.col("total")) - math.log(UNSEEN_FREQUENCY)
    return (
        feature_counts.join(F.broadcast(cutoffs), keys)
        .where("uses >= least")
        .select(
            "feature",
            "language",
            F.greatest(gain, F.lit(0.0)).cast("float").alias("gain"),
        )
    )


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Fit a language identification model on the `text` of documents with a non-null `lang`.

    At most `documents_per_language` values of `doc_id` are sampled per language, by hash.
    The model holds at most `max_entries` frequencies of 24 bytes each, split evenly across
    languages and n-gram orders. Words too rare to be included are scored by their n-grams.
    """
    languages, sample = _sample_training_data(labelled_docs, documents_per_language)
    feature_counts = (
        sample.mapInArrow(
            _count_features, "language int, order int, feature long, uses long"
        )
        .groupBy("language", "order", "feature")
        .agg(F.sum("uses").alias("uses"))
    )
    limit = max_entries // (max(len(languages), 1) * (len(GRAM_LENGTHS) + 1))
    entries = (
        _select_top_features(materialize(feature_counts), limit)
        .toArrow()
        .sort_by("feature")
    )
    features, entry_counts = np.unique(
        entries["feature"].to_numpy(), return_counts=True
    )
    language_ids = entries["language"].to_numpy()
    gains = entries["gain"].to_numpy()
    return LanguageModel(
        languages,
        pd.Index(features),
        arrays.lengths_to_offsets(entry_counts),
        language_ids,
        gains,
    )


def _word_scores(vocabulary: _Vocabulary, model: LanguageModel) -> np.ndarray:
    """Return a word-by-language matrix of the mean gain of each word's longest known features."""
    n_languages = len(model.languages)
    scores = np.zeros((vocabulary.size, n_languages))
    unscored_ids = np.arange(vocabulary.size)
    for order in (WHOLE_WORD, *GRAM_LENGTHS):
        hashes, word_ids = vocabulary.features(unscored_ids, order)
        feature_ids = model.features.get_indexer(hashes)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        match_counts = np.bincount(word_ids, minlength=vocabulary.size)
        entry_counts = model.offsets[feature_ids + 1] - model.offsets[feature_ids]
        entry_ids = arrays.span_indices(model.offsets[feature_ids], entry_counts)
        word_ids = np.repeat(word_ids, entry_counts)
        flat_indices = word_ids * n_languages + model.language[entry_ids]
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            model.gain[entry_ids] / match_counts[word_ids],
        )
        unscored_ids = unscored_ids[match_counts[unscored_ids] == 0]
    return scores


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    predicted_ids = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    vocabulary = _Vocabulary(texts)
    if model.languages and vocabulary.size:
        n_words = np.diff(vocabulary.offsets)
        nonempty_rows = np.flatnonzero(n_words)
        word_scores = _word_scores(vocabulary, model)[vocabulary.words]
        # Words in a text are far from independent, so divide their sum by sqrt(word count).
        logits = np.add.reduceat(word_scores, vocabulary.offsets[nonempty_rows])
        logits /= np.sqrt(n_words[nonempty_rows])[:, None]
        predicted_ids[nonempty_rows] = logits.argmax(axis=1)
        confidence[nonempty_rows] = 1 / np.exp(
            logits - logits.max(axis=1)[:, None]
        ).sum(axis=1)
        predicted_ids[~vocabulary.has_letter], confidence[~vocabulary.has_letter] = (
            len(model.languages),
            0,
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(confidence)], ["lang_pred", "score"]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score` over the model's languages.

    Reads only `text`, without truncation, and needs no shuffle. Null texts and texts without
    letters get `und` with score 0, as do all texts if the model has no languages. A text with no
    known features gets the most common language with uniform probability. Identical texts get
    identical results. Existing columns with these names are replaced, and empty input gives
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_slice = functools.partial(
            _predict, LanguageModel(**broadcast_model.value)
        )
        return (arrays.map_slices(predict_slice, texts) for texts in batches)

    return with_fields(docs, predict(text_or_empty()))
