"""Classify URLs with explicit rules, falling back to a trained model. Uses only the DataFrame API.

The model is a logistic regression on hashed character n-grams of the host and path, so it
generalizes from a few labelled sites to new spellings of their names.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.llm.columns import ascii_lower, let, text_or_empty, with_fields
from milkrun.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """A `verdict` for URLs on a lower-case `host` or its subdomains with path prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased.

    Returns an empty string if the URL has no `://`.
    """
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`, or an empty string if there is no `://`."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _extract_features(url: Column, num_features: int) -> Column:
    """Build a sparse (`slot`, `value`) vector of distinct hashed n-grams. Slot 0 is the intercept.

    Host and path features are L2-normalized separately, so a long path cannot dominate the host.
    """

    def hash_ngrams(name: str, part: Column) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in GRAM_LENGTHS
        ]
        hashed = F.transform(
            F.concat(*ngrams),
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), num_features - 1) + 1,
        )

        def normalize(slots: Column) -> Column:
            value = (1 / F.sqrt(F.size(slots))).alias("value")
            return F.transform(slots, lambda slot: F.struct(slot.alias("slot"), value))

        return let(F.array_distinct(hashed), normalize)

    intercept = F.array(F.struct(F.lit(0).alias("slot"), F.lit(1.0).alias("value")))
    return F.concat(
        intercept,
        hash_ngrams("host", extract_host(url)),
        hash_ngrams("path", extract_path(url)),
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per hash slot. Its size is independent of the data."""

    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these features should be blocked."""
        weights_csv = F.lit(",".join(f"{weight:.6g}" for weight in self.weights))
        weights = F.split(weights_csv, ",").cast("array<double>")
        margin = F.aggregate(
            features, F.lit(0.0), lambda acc, f: acc + f["value"] * weights[f["slot"]]
        )
        return 1 / (1 + F.exp(-margin))

    def score(self, url: Column) -> Column:
        """Return the probability that a non-null URL should be blocked."""
        return self.probability(_extract_features(url, len(self.weights)))


def fit_url_model(
    labelled: DataFrame,
    num_features: int = 1 << 15,
    max_examples: int = 2_000,
    steps: int = 15,
    learning_rate: float = 0.3,
    l2: float = 1e-4,
) -> UrlModel:
    """Fit the model on `url` and boolean `blocked` columns using full-batch AdaGrad.

    Up to `max_examples` distinct URLs per class are sampled by hash, and the classes are weighted
    equally. Spark computes each step's gradient; only that vector of `num_features` values is
    collected to the driver. Rows with nulls are ignored. With no rows, every URL scores 0.5.
    """
    valid_rows = (
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    blocked, allowed = (
        valid_rows.filter(F.col("blocked") == label)
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_examples)
        for label in (True, False)
    )
    examples, class_counts = materialize_with_metrics(
        blocked.union(allowed).select(
            "blocked", _extract_features(F.col("url"), num_features).alias("features")
        ),
        blocked=F.count_if("blocked"),
        allowed=F.count_if(~F.col("blocked")),
    )
    class_size = F.when(F.col("blocked"), class_counts["blocked"]).otherwise(
        class_counts["allowed"]
    )

    weights = [0.0] * num_features
    squared_grad_sums = [1e-6] * num_features
    for _ in range(steps):
        predicted = UrlModel(tuple(weights)).probability(F.col("features"))
        error = F.try_divide(
            predicted - F.col("blocked").cast("double"), 2 * class_size
        )
        gradient = (
            examples.coalesce(1)
            .select(error.alias("error"), "features")
            .select("error", F.inline("features"))
            .groupBy("slot")
            .agg(F.sum(F.col("error") * F.col("value")))
        )
        for slot, grad in gradient.collect():
            grad += l2 * weights[slot]
            squared_grad_sums[slot] += grad * grad
            weights[slot] -= learning_rate * grad / math.sqrt(squared_grad_sums[slot])
    return UrlModel(tuple(weights))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Block rules win ties."""

    def match_rule(rule: Rule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the `verdict` and the model's `block_score`.

    A matching rule sets the verdict; otherwise scores above `threshold` are blocked. A null or
    malformed `url` has an empty host and path and is scored by the intercept alone. Long URLs are
    not truncated. Rows are classified independently, without a shuffle, so duplicates get the same
    result. Existing columns with these names are replaced. Empty input returns an empty DataFrame.
    """

    def classify(parts: Column) -> Column:
        host = parts["host"]
        path = parts["path"]
        score = parts["score"]
        rule = _match_longest_rule(host, path, rules)
        model_verdict = F.when(score > threshold, BLOCK).otherwise(ALLOW)
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], model_verdict).alias("verdict"),
            score.alias("block_score"),
        )

    url = text_or_empty("url")
    parts = F.struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        model.score(url).alias("score"),
    )
    return with_fields(pages, let(parts, classify))
