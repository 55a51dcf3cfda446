"""Mix data sources according to target weights, with token-level precision.

Each source is repeated for as many full epochs as fit in its target. Filling the remainder is a
subset-sum problem over the source's documents. Documents of equal length are interchangeable, so
it is solved on a small histogram of document lengths. A seeded hash then selects which documents
of each length to include.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun.llm.columns import text_or_empty, word_count
from milkrun.operators.joins import skew_join
from milkrun.operators.ordered import OrderedGroups, with_global_row_number
from milkrun.sources.scratch import materialize, materialize_with_metrics

# Tokens reserved for the knapsack solver; the rest of a budget is split proportionally by length.
KNAPSACK_TOKENS = 1 << 14

_LENGTH_CLASS = ["source", "size"]
_DOC_KEY = ["doc_id", "source"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "rank")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    weight_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


def _allocate_token_budget(
    sources: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's capacity.

    Uses water-filling: every uncapped source gets the same number of tokens per unit of weight.
    That rate never decreases, and it has converged once no further source reaches capacity.
    """
    capacity = (max_epochs * F.col("source_size")).cast("double")
    tokens_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = capacity <= tokens_per_weight * F.col("weight")
        totals = sources.agg(
            F.count_if(is_capped).alias("full"),
            F.sum("source_size").alias("tokens"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_tokens"
            ),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.full == prev_capped_count or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(capacity, tokens_per_weight * F.col("weight"))
            )
        remaining = budget_fraction * totals.tokens - max_epochs * totals.full_tokens
        tokens_per_weight = max(tokens_per_weight, remaining / totals.open_weight)
        prev_capped_count = totals.full


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many items of each length, up to `counts`, give the sum closest to `budget`.

    Lengths must be positive. Ties resolve to the smaller sum. Lengths are tried in input order,
    and the search stops once the budget is met exactly.
    """
    max_sum = budget + min(budget, int(lengths.max(initial=0)))
    # For each reachable sum, the index of the bundle that first reached it.
    backpointers = np.full(max_sum + 1, -1)
    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    bundles: list[tuple[int, int]] = []
    for index, (length, count) in enumerate(
        zip(lengths.tolist(), counts.tolist(), strict=True)
    ):
        remaining = min(count, max_sum // length)
        copies = 1
        while remaining and not reachable[budget]:
            copies = min(copies, remaining)
            weight = copies * length
            new_sums = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_sums], backpointers[new_sums] = True, len(bundles)
            bundles.append((index, copies))
            remaining, copies = remaining - copies, 2 * copies

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while total:
        index, copies = bundles[backpointers[total]]
        selected_counts[index] += copies
        total -= copies * lengths[index]
    return selected_counts


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select to fill `budget` tokens.

    All but the last `KNAPSACK_TOKENS` are allocated proportionally across lengths, longest first
    and carrying the rounding error forward, to preserve the source's length distribution.
    """
    total_tokens = int(lengths @ counts)
    proportional_budget = max(budget - KNAPSACK_TOKENS, 0)
    quotas = np.zeros(len(lengths), np.int64)
    cumulative_tokens = 0
    allocated_tokens = 0
    longest_first = np.argsort(-lengths)
    for index in longest_first.tolist():
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        quotas[index] = min(
            count,
            (cumulative_tokens * proportional_budget // total_tokens - allocated_tokens)
            // length,
        )
        allocated_tokens += int(quotas[index]) * length

    order = np.random.default_rng(seed).permutation(longest_first)
    quotas[order] += bounded_knapsack(
        lengths[order], (counts - quotas)[order], budget - allocated_tokens
    )
    return quotas


def _length_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add each length class's full `epochs` and the `quota` of documents that get an extra copy.

    Each group holds one source's length classes: at most `sqrt(2 n) + 1` rows for `n` tokens.
    """

    def compute_quotas(group: pa.Table) -> pa.Table:
        lengths = group["size"].to_numpy()
        counts = group["documents"].to_numpy()
        quotas = np.zeros(len(lengths), np.int64)
        has_tokens = lengths > 0
        quotas[has_tokens] = fit_budget(
            lengths[has_tokens], counts[has_tokens], group["quota"][0].as_py(), seed
        )
        return group.set_column(
            group.column_names.index("quota"), "quota", pa.array(quotas)
        )

    target_tokens = F.round("target").cast("bigint")
    epochs = F.coalesce(F.floor(F.try_divide(target_tokens, "source_size")), F.lit(0))
    budgets = targets.select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (target_tokens - epochs * F.col("source_size")).alias("quota"),
    )
    length_counts = skew_join(length_counts, budgets, "source", nulls_match=True)
    return length_counts.groupBy("source").applyInArrow(
        compute_quotas, length_counts.schema.toNullable()
    )


def _sample_copies(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add `copies`: `epochs`, plus one for the `quota` lowest seeded hashes in each length class."""
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    ranked = OrderedGroups(doc_sizes, _LENGTH_CLASS).numbered(
        doc_sizes, sort_keys, "rank"
    )
    copies = F.expr("int(epochs + int(rank <= quota))")
    return skew_join(ranked, quotas, _LENGTH_CLASS, nulls_match=True).withColumn(
        "copies", copies
    )


def _size(token_count: Column | None) -> Column:
    token_count = (
        word_count(text_or_empty())
        if token_count is None
        else F.greatest(token_count, F.lit(0))
    )
    return token_count.cast("bigint").alias("size")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan how many copies of each document to include in the mix.

    Return one row per input row: `doc_id`, `source`, `size`, `source_size`, `target`, `copies`.

    The budget is `budget_fraction` times the total token count, split by each `source`'s `weight`
    in `weights`. A source is capped at `max_epochs` times its size, and the excess is redistributed.
    `size` is a document's token count and defaults to its word count. The text column is not
    shuffled, and the plan is deterministic for the same rows and seed.

    A null source is treated as its own source, and sources without a positive weight get no tokens.
    Null or empty texts have size 0 and are included only in full epochs. Texts are never truncated,
    so a source with a few long ones gets the total closest to its target, the smaller on a tie.
    Duplicate rows count as separate documents. Other columns are ignored, and empty input gives
    empty output.
    """
    doc_sizes = materialize(docs.select(*_DOC_KEY, _size(size)))
    length_counts = materialize(
        doc_sizes.groupBy(_LENGTH_CLASS).agg(F.count("*").alias("documents"))
    )
    source_sizes = length_counts.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = skew_join(
        source_sizes, source_weights, "source", "left", nulls_match=True
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = _allocate_token_budget(sources, budget_fraction, max_epochs)
    quotas = materialize(_length_quotas(length_counts, targets, seed))
    columns = ("doc_id", "source", "size", "source_size", "target", "copies")
    return _sample_copies(doc_sizes, quotas, seed).select(*columns)


def _select_extra_copies(
    docs: DataFrame, extra_copies: DataFrame, size: Column | None
) -> DataFrame:
    """Select as many rows per ID, source and size as `extra_copies` has, ranked by content hash."""
    join_keys = [*_DOC_KEY, "size"]
    extra_counts = extra_copies.groupBy(join_keys).agg(F.count("*").alias("extra"))
    keyed_docs = docs.select(F.struct("*").alias("row"), *_DOC_KEY, _size(size))
    candidates = materialize(
        skew_join(keyed_docs, extra_counts, join_keys, nulls_match=True)
    )
    sort_keys = [F.xxhash64(F.col("row").cast("string"))]
    ranked = OrderedGroups(candidates, join_keys).numbered(
        candidates, sort_keys, "rank"
    )
    return ranked.filter("rank <= extra").select("row.*")


def apply_mix(
    docs: DataFrame, plan: DataFrame, size: Column | None = None
) -> DataFrame:
    """Replicate each row of `docs`, unchanged, by its number of `copies` in a `plan_mix` plan.

    Rows with the same `doc_id` and `source` (compared null-safely) are matched to the plan by
    `size`, which must be the expression used to build the plan. This ensures each source gets
    exactly its planned token count.
    """
    plan = materialize(plan.select(*_DOC_KEY, "size", "copies"))
    copy_bounds, metrics = materialize_with_metrics(
        plan.groupBy(_DOC_KEY).agg(
            F.min("copies").alias("least"), F.max("copies").alias("most")
        ),
        uneven=F.expr("count_if(least < most)"),
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *_DOC_KEY)
    selected_docs = skew_join(
        keyed_docs, copy_bounds.filter("least > 0"), _DOC_KEY, nulls_match=True
    )
    mixed_docs = selected_docs.select(F.inline(F.array_repeat("row", "least")))
    if not metrics["uneven"]:
        return mixed_docs
    extra_copies = skew_join(plan, copy_bounds, _DOC_KEY, nulls_match=True).filter(
        "copies > least"
    )
    return mixed_docs.union(_select_extra_copies(docs, extra_copies, size))
