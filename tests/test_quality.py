"""Test data quality rules at their boundary values and verify the persisted results."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from milkrun.plans.silver import with_default_state
from milkrun.quality import (
    contract,
    duplicates,
    municipalities,
    queries,
    rules,
    timeliness,
)
from milkrun.schemas import (
    LOTS,
    MUNICIPALITIES,
    PICKUP_FEED,
    PICKUPS,
    PRODUCER_FEED,
    PRODUCERS,
    VEHICLES,
    get_columns,
)
from milkrun.sources.extract import Extract
from tests.rows import (
    at,
    change_event,
    lot,
    pickup,
    producer,
    collect_sorted_tuples,
    uuid,
    vehicle,
    write_extract,
)

VALID_ROWS = {
    PRODUCERS: producer(),
    VEHICLES: vehicle(),
    PICKUPS: pickup(),
    LOTS: lot(),
}
NOON = at("2025-01-01 12:00")

# Each case is (rule, passing values, failing values).
CASES = [
    (contract.MEASURE_RANGES[0], [0.01, 14999.99, None], [0.0, 15000.0]),
    (contract.POSITIVE_VOLUME, [0.01, None], [-1.0, 0.0]),
    (contract.SAFE_TEMPERATURE, [2.0, 6.0, None], [1.99, 6.01]),
    (contract.PH_MATCHES_STATUS, [6.6, 6.8, None], [6.59, 6.81]),
    (contract.REASON_MATCHES_STATUS, [None], ["", "Acidez"]),
    (contract.ALLOWED_VALUES[0], [5000, 15000, None], [0, 7500]),
    (contract.ALLOWED_VALUES[1], ["Rejeitado", None], ["", "Rejeitado ", "rejeitado"]),
    (contract.FORMATS[0], ["ABC1D23", None], ["ABC1234", "ABC1D23\n", "abc1d23"]),
    (
        contract.PICKUP_ID_FORMAT,
        [uuid(1).upper(), None],
        [uuid(1)[:-1], f"{{{uuid(1)}}}"],
    ),
    (contract.not_in_future(NOON), [NOON, None], [at("2025-01-01 12:00:00.000001")]),
    (contract.WITHIN_TANK_CAPACITY, [5000.0, None], [5000.01]),
    (contract.KNOWN_PRODUCER, [1, None], [2]),
    (contract.PRIMARY_KEYS[2], ["A", "a ", None, None], ["a", "a"]),
]


@pytest.mark.parametrize(
    ("rule", "passing", "failing"),
    CASES,
    ids=[f"{r.column}-{r.name}" for r, _, _ in CASES],
)
def test_rule_boundary_values(table, rule, passing, failing):
    valid_row = dict(zip(get_columns(rule.table), VALID_ROWS[rule.table], strict=True))
    rows = [
        tuple({**valid_row, rule.column: value}.values()) for value in passing + failing
    ]
    tables = {name: table(name, [row]) for name, row in VALID_ROWS.items()}
    tables[rule.table] = table(rule.table, rows)

    assert collect_sorted_tuples(rule.violations(tables).select(rule.column)) == [
        (value,) for value in failing
    ]
    assert rule.failures(tables).agg(F.sum("count")).first()[0] == len(failing)


def test_count_failures_supports_custom_rules(table):
    daylight_rule = rules.Check(
        PICKUPS, "data_hora_coleta", "daylight", lambda time: F.hour(time) < 5
    )
    tables = {PICKUPS: table(PICKUPS, [pickup(), pickup(time="2025-01-01 03:00")])}

    report_df = rules.count_failures(tables, [daylight_rule])

    assert collect_sorted_tuples(report_df) == [
        (PICKUPS, "data_hora_coleta", "daylight", 2, 1)
    ]


def test_union_of_valid_and_quarantined_pickups_equals_input(spark, odd_dir, tmp_path):
    quarantined_df = queries.quarantine_pickups(spark, odd_dir, tmp_path)

    output_df = spark.read.parquet(str(tmp_path / "screened_fact_coleta"))
    assert collect_sorted_tuples(
        output_df.select(get_columns(PICKUPS))
    ) == collect_sorted_tuples(Extract(spark, odd_dir).pickups)
    assert dict(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "screening_counts")))
    ) == {
        "screened_fact_coleta/quarantine": quarantined_df.count(),
        "screened_fact_coleta/valid": output_df.count() - quarantined_df.count(),
    }


def test_daily_feed_is_stale_one_microsecond_after_24_hours(table):
    feeds = {
        PRODUCER_FEED: table(
            PRODUCER_FEED, [change_event(1, "2025-03-08 12:00", producer())]
        )
    }

    def is_stale(as_of: str) -> bool:
        return timeliness.check_freshness(feeds, at(as_of)).first().stale

    assert not is_stale("2025-03-09 12:00")
    assert is_stale("2025-03-09 12:00:00.000001")
    assert is_stale("2025-03-08 11:59")


def test_only_stale_feeds_raise_an_alert(spark, tmp_path):
    fresh_event = change_event(1, "2025-04-07 09:00", pickup(time="2025-04-07 08:00"))
    data_dir = write_extract(tmp_path / "in", **{PICKUP_FEED: [fresh_event]})

    queries.freshness_report(spark, data_dir, tmp_path)

    alerts_df = spark.read.parquet(str(tmp_path / "freshness_alerts")).select(
        "table_name"
    )
    assert collect_sorted_tuples(alerts_df) == [
        ("cooperado_incremento",),
        ("processamento_incremento",),
    ]


def test_suggestions_use_character_edit_distance_and_break_ties_by_code_point(table):
    reference_df = table(
        MUNICIPALITIES, [(name, "MG") for name in ("Arcos", "Arcas", "Pompéu")]
    )
    raw_names = [
        unicodedata.normalize("NFD", " POMPÉU"),
        "Arcis",
        "Pompeu🐄🐄",
        "Pompeu🐄🐄🐄",
        None,
    ]

    actual_df = municipalities.suggest_municipalities(
        table(PRODUCERS, [producer(town=t) for t in raw_names]), reference_df
    )

    assert collect_sorted_tuples(actual_df) == [
        ("Arcis", 1, "Arcas", 1),
        ("Pompeu🐄🐄", 1, "Pompéu", 2),
        ("Pompeu🐄🐄🐄", 1, None, None),
    ]


def test_default_state_is_added_when_column_is_missing(table):
    no_state_df = table(PRODUCERS, [producer()]).drop("estado")

    assert with_default_state(no_state_df).first().estado == "MG"


def test_near_duplicates_match_across_midnight_within_ten_minutes_inclusive(table):
    times = {
        "a": "2025-01-01 23:55",
        "b": "2025-01-02 00:05",
        "c": "2025-01-02 00:15:00.000001",
    }
    rows = [pickup(key, time=time) for key, time in times.items()] * 2

    pairs_df = duplicates.find_near_duplicate_pickups(table(PICKUPS, rows))

    assert collect_sorted_tuples(pairs_df.select("first_id", "second_id")) == [
        ("a", "b")
    ]
