"""Quality filtering with adaptive limits per language and source, using only DataFrame functions.

Fixed limits on word length or capitalization do not generalize across languages. Instead, each
signal's distribution is summarized in a quantile sketch per language and source, limits are set
well outside the quartiles, and documents are joined to the limits for their group.

The sketch is DDSketch (Masson, Rim and Lee, 2019), a histogram with geometrically growing bins.
It is stored as a plain table, is merged by summing counts, and is independent of partitioning.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milkrun.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    unpack_row,
    with_fields,
)
from milkrun.operators.joins import skew_join, union_by_name
from milkrun.sources.scratch import materialize

GROUP_KEYS = ["lang", "source"]
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Relative error bound for quantile estimates. Values below `_MIN_SKETCH_VALUE` are clamped to it.
RELATIVE_ERROR = 0.01
_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_SKETCH_VALUE = 1e-6


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two `text_counts` fields.

    Some signals are exactly 0 for most documents, so `least_spread` sets a lower bound on the
    interquartile range (IQR). Only `two_sided` signals can also fail for being too low.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


SIGNALS: Mapping[str, Signal] = {
    "word_length": Signal("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.025),
    "non_letters": Signal("n_non_letters", "word_chars", 0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.04),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.085),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.045),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def ngram_at(_: Column, i: Column) -> Column:
        return F.concat_ws(" ", *(words[i + offset] for offset in range(WINDOW_WORDS)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
        )
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    return let(F.transform(first_words, ngram_at), count_repeats)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used to compute the signals. `text` must be non-null.

    `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an earlier one.
    `n_repeat_words` counts words in repeated 5-grams, including the first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the `text_counts` columns and the `base_failed` flag.

    The flag marks texts that are too short or repetitive regardless of language. A null text has
    no words, so it fails. Existing columns with these names are replaced.
    """
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = with_fields(docs, text_counts(text_or_empty()))
    return metrics.withColumn("base_failed", too_short | too_repetitive)


def build_sketches(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Count `documents` per `lang`, `source`, `signal` and `bin`, excluding `base_failed` rows."""
    bins = [
        F.struct(
            F.lit(name).alias("signal"),
            F.ceil(
                F.log(F.greatest(signal.value, F.lit(_MIN_SKETCH_VALUE)))
                / math.log(_BIN_GROWTH_FACTOR)
            ).alias("bin"),
        )
        for name, signal in signals.items()
    ]
    binned = metrics.filter("NOT base_failed").select(
        *GROUP_KEYS, F.inline(F.array(*bins))
    )
    return binned.groupBy(*GROUP_KEYS, "signal", "bin").agg(
        F.count("*").alias("documents")
    )


def merge_sketches(*sketches: DataFrame, by: list[str] = GROUP_KEYS) -> DataFrame:
    """Merge sketches from multiple crawls or finer-grained groups into one per `by` group."""
    return (
        union_by_name(sketches)
        .groupBy(*by, "signal", "bin")
        .agg(F.sum("documents").alias("documents"))
    )


def estimate_quartiles(sketches: DataFrame, by: list[str] = GROUP_KEYS) -> DataFrame:
    """Return the `documents` count and estimated quartiles `q1` and `q3` per `by` and `signal`."""
    window = Window.partitionBy(*by, "signal")
    cdf = F.sum("documents").over(window.orderBy("bin")) / F.sum("documents").over(
        window
    )
    bin_value = 2 * F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") / (1 + _BIN_GROWTH_FACTOR)
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*by, "signal")
        .agg(
            F.sum("documents").alias("documents"),
            F.min(F.when(F.col("reached") >= 0.25, bin_value)).alias("q1"),
            F.min(F.when(F.col("reached") >= 0.75, bin_value)).alias("q3"),
        )
    )


def compute_adaptive_limits(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return one row per `lang` and `source`, with each signal's `low` and `high` in `limits`.

    Limits are set `iqr_multiplier` IQRs beyond the quartiles, so only a group's outliers, if any,
    are rejected. A source with fewer than `min_documents` in a language falls back to the
    language-level quartiles.
    """
    lang_quartiles = estimate_quartiles(merge_sketches(sketches, by=["lang"]), ["lang"])
    fallback = lang_quartiles.select(
        "lang", "signal", F.struct("q1", "q3").alias("language")
    )
    joined = skew_join(
        estimate_quartiles(sketches), fallback, ["lang", "signal"], nulls_match=True
    )
    has_enough_docs = F.col("documents") >= min_documents
    quartiles = F.when(has_enough_docs, F.struct("q1", "q3")).otherwise(
        F.col("language")
    )

    def build_signal_limits(name: str, signal: Signal) -> Column:
        margin = iqr_multiplier * F.greatest(
            quartiles["q3"] - quartiles["q1"], F.lit(signal.least_spread)
        )
        low = quartiles["q1"] - margin if signal.two_sided else F.lit(0.0)
        limits = F.struct(low.alias("low"), (quartiles["q3"] + margin).alias("high"))
        return F.max(F.when(F.col("signal") == name, limits)).alias(name)

    limit_cols = [build_signal_limits(name, signal) for name, signal in signals.items()]
    return joined.groupBy(GROUP_KEYS).agg(F.struct(*limit_cols).alias("limits"))


def apply_limits(
    metrics: DataFrame, limits: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Add the `kept` flag and `reasons`, which lists the signals outside the group's limits.

    Limits are inclusive. For groups without limits, only `base_failed` is checked.
    """

    def flag_violation(name: str, signal: Signal) -> Column:
        bounds = F.col("limits")[name]
        return F.when(~signal.value.between(bounds["low"], bounds["high"]), name)

    packed = metrics.select(F.struct("*").alias("row"), *GROUP_KEYS)
    joined = skew_join(packed, limits, GROUP_KEYS, "left", nulls_match=True)
    count_cols = sorted(
        {name for signal in signals.values() for name in (signal.part, signal.whole)}
    )
    reasons = F.concat_ws(
        ",", *(flag_violation(name, signal) for name, signal in signals.items())
    )
    passes_checks = ~F.col("row.base_failed") & (reasons == "")
    return unpack_row(
        joined.select("row", "limits", *(f"row.{name}" for name in count_cols)),
        F.struct(passes_checks.alias("kept"), reasons.alias("reasons")),
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return `doc_id`, the group keys, text counts, `kept` and `reasons` for each input row.

    Texts are read once and never truncated or shuffled. A null language or source forms its own
    group, null or empty texts fail, and limits are inclusive. Duplicate rows are each counted and
    get the same result. Other columns are ignored; empty input gives empty output.
    """
    metrics = materialize(
        add_text_metrics(docs.select("doc_id", *GROUP_KEYS, "text")).drop("text")
    )
    limits = compute_adaptive_limits(
        materialize(build_sketches(metrics, signals)),
        signals,
        iqr_multiplier,
        min_documents,
    )
    return apply_limits(metrics, materialize(limits), signals)
