"""Distributed ridge regression for coefficient vectors too large for one machine.

MLlib keeps the coefficient vector in a single process and broadcasts it on every iteration. With
one coefficient per producer that vector grows with the data, so here it is stored as a DataFrame
and never broadcast.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.operators.joins import skew_join, union_by_name
from milkrun.operators.ordered import OrderedGroups
from milkrun.session import estimate_partitions
from milkrun.sources.scratch import (
    alternating_folders,
    materialize,
    materialize_with_metrics,
)

_VECTORS = ("scale", "coefficient", "residual", "step", "direction", "direction_image")

# A row of A adds quadratically many terms to the Gram matrix, so wider rows are not expanded.
MAX_NARROW_ROW_ENTRIES = 32

GramOperator = Callable[[DataFrame], DataFrame]


def _compute_gram_entries(
    entries: DataFrame, row: Sequence[str], column: str
) -> DataFrame:
    """Compute the upper triangle of AᵀA: a `weight` per co-occurring column pair `low`, `high`."""
    return (
        entries.groupBy(*row)
        .agg(F.expr(f"collect_list(struct({column} AS key, value)) AS cells"))
        .selectExpr("explode(cells) AS one", "cells")
        .selectExpr("one", "explode(cells) AS other")
        .filter("one.key <= other.key")
        .groupBy(F.expr("one.key AS low"), F.expr("other.key AS high"))
        .agg(F.expr("sum(one.value * other.value) AS weight"))
    )


@contextmanager
def _gram_operator(
    entries: DataFrame, row: Sequence[str], column: str
) -> Iterator[GramOperator]:
    """Yield a function that maps the `step` vector to rows whose `image` sums to AᵀA·step.

    The Gram matrix of the narrow rows is partitioned by column and cached, so the join shuffles
    only the vector. Wide rows are multiplied in two passes without being expanded.
    """
    row_groups = OrderedGroups(entries, row)
    valid_df = entries.select(*row, column, "value").filter(f"{column} IS NOT NULL")
    df = row_groups.with_totals(valid_df, width=F.count("*"))
    is_narrow = F.col("width") <= MAX_NARROW_ROW_ENTRIES
    upper_triangle = materialize(
        _compute_gram_entries(df.filter(is_narrow), row, column)
    )
    wide_df, metrics = materialize_with_metrics(
        df.filter(~is_narrow).drop("width"), cells=F.count("*")
    )
    triangles = [
        upper_triangle.selectExpr(f"low AS {column}", "high AS other", "weight"),
        upper_triangle.filter("low < high").selectExpr(
            f"high AS {column}", "low AS other", "weight"
        ),
    ]
    gram_matrix = union_by_name(triangles).repartition(
        estimate_partitions(upper_triangle), column
    )
    gram_matrix = gram_matrix.sortWithinPartitions(column).persist()

    def matvec(vector: DataFrame) -> DataFrame:
        vector = vector.hint("merge")
        products = gram_matrix.join(vector, column).selectExpr(
            f"other AS {column}", "weight * step AS image"
        )
        if not metrics["cells"]:
            return products
        joined_df = skew_join(wide_df, vector, column)
        fitted_df = row_groups.with_totals(
            joined_df, fitted=F.expr("sum(value * step)")
        )
        return products.unionByName(
            fitted_df.selectExpr(column, "value * fitted AS image")
        )

    try:
        yield matvec
    finally:
        gram_matrix.unpersist()


def _apply_normal_matrix(
    matvec: GramOperator, state: DataFrame, column: str
) -> DataFrame:
    """Add `image`, the product (AᵀA + I)·step."""
    return (
        union_by_name(
            [
                state.selectExpr("*", "step AS image"),
                matvec(state.select(column, "step")),
            ]
        )
        .groupBy(column)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in (*_VECTORS, "image")))
    )


def _update_state(
    state: DataFrame, column: str, beta: float, alpha: float
) -> DataFrame:
    """Take a conjugate gradient step of size `alpha`; `beta` weights the previous direction."""
    direction = f"(step + {beta!r}D * direction)"
    direction_image = f"(image + {beta!r}D * direction_image)"
    residual = f"(residual - {alpha!r}D * {direction_image})"
    return state.selectExpr(
        column,
        "scale",
        f"coefficient + {alpha!r}D * {direction} AS coefficient",
        f"{residual} AS residual",
        f"{residual} / scale AS step",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )


def fit_ridge(
    entries: DataFrame,
    row: Sequence[str],
    column: str,
    tolerance: float = 1e-8,
    max_iterations: int = 2000,
) -> DataFrame:
    """Return the `coefficient` per `column` that minimises ‖target − A·x‖² + ‖x‖².

    `entries` is a materialized table of the non-zero entries of A, as `value`, each with its row's
    `target`. Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which computes
    all inner products together: each iteration is one query and returns only three scalars to the
    driver. Stops when no preconditioned residual exceeds `tolerance`.
    """
    state = materialize(
        entries.groupBy(column).agg(
            F.expr("sum(value * target) AS residual"),
            F.expr("1 + sum(abs(value)) AS scale"),
        )
    ).selectExpr(
        "*",
        "residual / scale AS step",
        *(f"0D AS {name}" for name in ("coefficient", "direction", "direction_image")),
    )
    folders = alternating_folders(entries.sparkSession)
    prev_norm, alpha = math.inf, 1.0
    with _gram_operator(entries, row, column) as matvec:
        for _ in range(max_iterations):
            state, metrics = next(folders).hold_measuring(
                _apply_normal_matrix(matvec, state, column),
                norm=F.expr("sum(residual * step)"),
                curvature=F.expr("sum(image * step)"),
                worst=F.expr("coalesce(max(abs(step)), 0)"),
            )
            if metrics["worst"] <= tolerance:
                return state.select(column, "coefficient")
            norm = metrics["norm"]
            beta = norm / prev_norm
            prev_norm, alpha = norm, norm / (metrics["curvature"] - beta * norm / alpha)
            state = _update_state(state, column, beta, alpha)
    raise ArithmeticError(
        f"no convergence to {tolerance} in {max_iterations} iterations"
    )
