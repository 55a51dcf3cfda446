"""Tests for URL classification. All URLs are synthetic."""

import random

from milkrun.llm import urls
from milkrun.llm.queries import URL_RULES
from tests.llm.corpus import (
    PAGES_SCHEMA,
    collect_by_id,
    make_dataframe,
    random_words,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan

LABELLED_SCHEMA = "url string, blocked boolean"
NEUTRAL_MODEL = urls.UrlModel((0.0,) * 8)

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://A.Example.NET/en/x?q=/de/": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/#a/b": ("example.net", "/EN/", "net/", "block"),
    "http://example.net?x/": ("example.net", "", None, "allow"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://É.example.com/de/\nz": (
        "É.example.com",
        "/de/\nz",
        "example.com/de/",
        "block",
    ),
    "a?b://c.org/fr/d://e.net/": ("c.org", "/fr/d://e.net/", "org/fr/", "allow"),
    "http://a.net/" + "é" * 100_000: ("a.net", "/" + "é" * 100_000, "net/", "block"),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [(None, url) for url in CASES] * 2),
        "host",
        "rule",
    )

    results = urls.classify_urls(pages, NEUTRAL_MODEL, URL_RULES).collect()

    assert len(results) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == CASES


def test_block_rule_wins_length_ties_and_rules_override_model(spark):
    rules = [urls.Rule("allow", "a.b", "/"), urls.Rule("block", "b", "/xy")]
    pages = make_dataframe(
        spark, PAGES_SCHEMA, [(1, "x://a.b/xy"), (2, "x://a.b/"), (3, "x://c/")]
    )

    rows_by_id = collect_by_id(
        urls.classify_urls(pages, urls.UrlModel((5.0, 0.0)), rules), "page_id"
    )

    assert [rows_by_id[n].verdict for n in (1, 2, 3)] == ["block", "allow", "block"]


def test_model_generalizes_to_unseen_sites(spark):
    rng = random.Random(1)

    def make_labelled_url():
        name, suffix, page = random_words(rng, 3)
        kind = rng.randrange(6)
        host = (
            f"{name}-{rng.choice(['casino', 'pills']) if kind == 0 else suffix}.example"
        )
        page = "jackpot-bonus" if kind == 1 else page
        return f"https://{host}/{page}/{rng.randrange(999)}", kind < 2

    train = [make_labelled_url() for _ in range(600)]
    held_out = [make_labelled_url() for _ in range(400)]
    edge_cases = [(None, True), ("x://a/", None), train[0]]
    model = urls.fit_url_model(
        spark.createDataFrame(train + edge_cases, LABELLED_SCHEMA)
    )

    result_df = urls.classify_urls(
        make_dataframe(
            spark, PAGES_SCHEMA, [(int(blocked), url) for url, blocked in held_out]
        ),
        model,
    )

    assert (
        sum((row.verdict == "block") == row.page_id for row in result_df.collect())
        >= 0.98 * 400
    )


def test_handles_empty_tables_and_uses_no_python_udf_or_shuffle(spark, small_dir):
    model = urls.fit_url_model(spark.createDataFrame([], LABELLED_SCHEMA), 16, steps=2)
    result_df = urls.classify_urls(
        spark.read.parquet(f"{small_dir}/pages.parquet"), model
    )

    assert {(row.block_score, row.verdict) for row in result_df.collect()} == {
        (0.5, "allow")
    }
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert (
        urls.classify_urls(
            make_dataframe(spark, PAGES_SCHEMA, []), model, URL_RULES
        ).collect()
        == []
    )
