"""Matching of free-text municipality names to the official reference list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milkrun.functions.text import normalise_name
from milkrun.operators.joins import with_match_flag, skew_join
from milkrun.plans.silver import with_default_state


def _build_normalized_lookup(municipalities: DataFrame) -> DataFrame:
    return (
        municipalities.withColumn("folded", normalise_name("municipio"))
        .groupBy("folded")
        .agg(F.expr("min(municipio) AS listed_municipio"))
    )


def conform_municipalities(
    producers: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Apply the default state and add each producer's official municipality name.

    `match_type` is `exact`, `folded` (equal after normalizing case, accents, Unicode form and
    surrounding spaces) or `unknown`. Each distinct spelling is normalized once.
    """
    producers_with_state = with_default_state(producers)
    spellings = producers_with_state.select("municipio").distinct()
    flagged = with_match_flag(spellings, municipalities, "municipio", "exact")
    normalized = flagged.withColumn("folded", normalise_name("municipio"))
    matched = normalized.join(
        _build_normalized_lookup(municipalities), "folded", "left"
    )
    return skew_join(producers_with_state, matched, "municipio", "left").selectExpr(
        *producers_with_state.columns,
        "CASE WHEN exact THEN 'exact' WHEN listed_municipio IS NOT NULL THEN 'folded'"
        " ELSE 'unknown' END AS match_type",
        "IF(exact, municipio, listed_municipio) AS listed_municipio",
    )


def suggest_municipalities(
    producers: DataFrame, municipalities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest official name for each spelling `conform_municipalities` cannot match.

    The suggestion is null if no name is within a Levenshtein distance of `max_edits`. That distance
    also bounds the difference in length, so only names of similar length are compared.
    """
    spellings = (
        producers.filter("municipio IS NOT NULL")
        .groupBy("municipio")
        .agg(F.expr("count(*) AS producer_rows"))
        .withColumn("typed", normalise_name("municipio"))
        .withColumn("letters", F.length("typed"))
    )
    lengths = F.explode(
        F.sequence(F.length("folded") - max_edits, F.length("folded") + max_edits)
    )
    candidates = _build_normalized_lookup(municipalities).withColumn("letters", lengths)
    best_match_expr = (
        "min(struct(edits, listed_municipio)) FILTER (WHERE edits >= 0) AS nearest"
    )
    return (
        skew_join(spellings, candidates, "letters", "left")
        .withColumn("edits", F.expr(f"levenshtein(typed, folded, {max_edits})"))
        .groupBy("municipio", "producer_rows")
        .agg(F.expr(best_match_expr))
        .filter("nearest IS NULL OR nearest.edits > 0")
        .selectExpr(
            "municipio",
            "producer_rows",
            "nearest.listed_municipio AS suggestion",
            "nearest.edits AS edit_distance",
        )
    )
