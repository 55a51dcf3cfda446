"""Test reports on a small extract against hand-calculated results.

Producer 2 has two dimension rows, so its volume is double-counted, and producer 9 has none.
Truck 1 has two dimension rows and two rejected lots on the first Monday. Pickup d is an exact
duplicate, f has a null volume, and g has a null truck and timestamp. The status of L3 is misspelt,
and one of the two L4 rows has no matching pickup.
"""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from milkrun.analytics import cold_chain
from milkrun.catalog import JOBS
from milkrun.schemas import PICKUPS
from tests.rows import (
    at,
    change_event,
    lot,
    parse_date,
    pickup,
    producer,
    collect_sorted_tuples,
    vehicle,
    write_extract,
)

JAN = parse_date("2025-01-01")
FEB = parse_date("2025-02-01")
MON = parse_date("2025-01-06")
TUE = parse_date("2025-01-07")
NEXT_MON = parse_date("2025-01-13")
DAY_29 = parse_date("2025-02-04")
DAY_30 = parse_date("2025-02-05")
COPY_1 = parse_date("2025-01-02")
COPY_2 = parse_date("2025-01-10")

EXTRACT = {
    "dim_cooperado": [
        producer(1, "Boa Vista", "Arcos", "MG", 2000.0),
        producer(2, "Serra", "Arcos", None, 1000.0),
        producer(2, "Serra", "Luz", "SP", 4000.0),
        producer(3, "Recanto", None, "MG", 0.0),
        producer(4, "Parada", " ARCÓS ", "MG", None),
    ],
    "dim_veiculo": [
        vehicle(1, tank=5000, cost=2.0),
        vehicle(1, tank=None, cost=3.0),
        vehicle(2, tank=5000, cost=1.0),
        vehicle(3, tank=10000, cost=4.0),
    ],
    "fact_coleta": [
        pickup("a", 1, 1, "2025-01-06 06:00", 1000.0, 4.0, 10.0),
        pickup("b", 2, 1, "2025-01-06 07:00", 2250.0, 6.1, 20.0),
        pickup("c", 9, 1, "2025-01-06 08:00", 700.0, None, 5.0),
        *[pickup("d", 1, 2, "2025-02-04 06:00", 500.0, 2.0, 30.0)] * 2,
        pickup("e", 1, 3, "2025-02-05 23:59", 4000.0, -0.5, 25.0),
        pickup("f", 3, 2, "2025-01-07 06:00", None, None, 8.0),
        pickup("g", 3, None, None, 100.0, 5.0, 1.0),
    ],
    "fact_processamento": [
        lot("L1", 1, "2025-01-06", 6.5, "Rejeitado", "Acidez"),
        lot("L2", 1, "2025-01-06", 6.9, "Rejeitado", "Temperatura"),
        lot("L3", 2, "2025-02-04", 6.6, "rejeitado", "Acidez"),
        lot("L4", 1, "2025-01-13", 6.8, "Rejeitado"),
        lot("L4", 2, "2025-01-07", None),
    ],
    "veiculo_snapshot": [
        (*vehicle(truck, cost=cost), snapshot_date)
        for snapshot_date, costs in {
            COPY_1: [(1, 2.0), (2, 1.0)],
            COPY_2: [(1, 2.0), (1, None), (None, 9.0)],
            DAY_29: [(1, 3.0), (2, 1.0), (2, 1.5)],
        }.items()
        for truck, cost in costs
    ],
    "coleta_incremento": [
        change_event(
            1, "2025-04-02 10:00", pickup(time="2025-04-02 10:00", celsius=6.0)
        ),
        change_event(
            2,
            "2025-04-02 10:59:59",
            pickup(farm=9, time="2025-04-01 23:59", celsius=None),
        ),
        change_event(
            3,
            "2025-04-02 11:00",
            pickup(truck=9, time="2025-03-29", litres=0.0, celsius=6.1),
        ),
        change_event(4, "2025-04-02 11:00", pickup(farm=2, time="2025-04-03")),
        change_event(5, "2025-04-02 11:30", pickup(farm=None, time=None)),
    ],
    "processamento_incremento": [
        change_event(1, "2025-04-03 00:00", lot(day="2025-04-03"))
    ],
    "ref_municipio": [("Arcos", "MG")],
}

EXPECTED = {
    "daily_volume_lot_status": [
        (1, 1, MON, 1000, "L1", "Rejeitado", "Acidez"),
        (1, 1, MON, 1000, "L2", "Rejeitado", "Temperatura"),
        (1, 2, DAY_29, 1000, "L3", "rejeitado", "Acidez"),
        (1, 3, DAY_30, 4000, None, None, None),
        (2, 1, MON, 4500, "L1", "Rejeitado", "Acidez"),
        (2, 1, MON, 4500, "L2", "Rejeitado", "Temperatura"),
        (3, 2, TUE, None, "L4", "Aprovado", None),
        (3, None, None, 100, None, None, None),
    ],
    "trace_rejected_lots": [
        ("L1", 1, MON, "Acidez", 1, 1, 1000, 2 / 11),
        ("L1", 1, MON, "Acidez", 2, 2, 4500, 9 / 11),
        ("L2", 1, MON, "Temperatura", 1, 1, 1000, 2 / 11),
        ("L2", 1, MON, "Temperatura", 2, 2, 4500, 9 / 11),
        ("L4", 1, NEXT_MON, None, None, 0, None, None),
    ],
    "rejection_loss_by_reason": [
        ("Acidez", 1, 1, 5500, 150),
        ("Temperatura", 1, 1, 5500, 150),
        (None, 1, 1, 0, 0),
    ],
    "monthly_loss_statement": [
        (JAN, 3250, 90, 0, 8125, 90, 0, 8215),
        (FEB, 5000, 160, 0, 0, 0, 108, 108),
    ],
    "producer_rejection_rate": [(1, 3, 1, 1 / 3), (2, 1, 1, 1), (3, 1, 0, 0)],
    "monthly_risk_rollup": [
        ("month", JAN, None, None, 2, 5500, 5500, 100),
        ("month", FEB, None, None, 1, 5000, 0, 0),
        ("municipality", JAN, "MG", "Arcos", 2, 3250, 3250, 100),
        ("municipality", JAN, "SP", "Luz", 1, 2250, 2250, 100),
        ("municipality", FEB, "MG", "Arcos", 1, 5000, 0, 0),
        ("state", JAN, "MG", None, 2, 3250, 3250, 100),
        ("state", JAN, "SP", None, 1, 2250, 2250, 100),
        ("state", FEB, "MG", None, 1, 5000, 0, 0),
        ("total", None, None, None, 2, 10500, 5500, 5500 / 105),
    ],
    "top_risk_producers": [("Arcos", 1, 2, 4500), ("Arcos", 2, 1, 1000)],
    "rolling_producer_risk": [
        (1, MON, 1000, 1000, 100),
        (1, DAY_29, 2000, 1000, 50),
        (1, DAY_30, 5000, 0, 0),
        (2, MON, 4500, 4500, 100),
    ],
    "volume_anomalies": [("e", 1, at("2025-02-05 23:59"), 4000, 500, 1750, "high")],
    "producer_idle_capacity": [
        (1, 2000, 3, 6000, 0),
        (2, 4000, 1, 4500, -0.125),
        (3, 0, 1, 100, None),
        (4, None, 0, None, None),
    ],
    "moving_average_temperature_fill": [
        ("a", 1, at("2025-01-06 06:00"), 4.0, 0, "sensor"),
        ("b", 1, at("2025-01-06 07:00"), 6.1, 0, "sensor"),
        ("c", 1, at("2025-01-06 08:00"), 5.05, 1, "average"),
        *[("d", 2, at("2025-02-04 06:00"), 2.0, 0, "sensor")] * 2,
        ("e", 3, at("2025-02-05 23:59"), -0.5, 0, "sensor"),
        ("f", 2, at("2025-01-07 06:00"), 4.0, 1, "default"),
        ("g", None, None, 5.0, 0, "sensor"),
    ],
    "collection_gaps": [(1, DAY_29, 1000, 2.0, MON, False, 29)],
    "rejection_by_temperature": [
        (2, 1, 0, 0, 0, 6.6),
        (7, 2, 2, 1, 1, 6.7),
        (None, 2, 1, 0, 0.5, 6.8),
    ],
    "weekly_acidity_monitor": [
        (1, MON, 2, 1, 1, 6.5, 6.7, 6.9, None),
        (1, NEXT_MON, 1, 0, 0, 6.8, 6.8, 6.8, 6.7),
        (2, parse_date("2025-02-03"), 1, 0, 0, 6.6, 6.6, 6.6, None),
    ],
    "truck_day_load": [
        (1, MON, 5000, 3, 5500, 110, at("2025-01-06 07:00")),
        (2, DAY_29, 5000, 2, 1000, 20, None),
        (3, DAY_30, 10000, 1, 4000, 40, None),
    ],
    "fleet_peer_comparison": [
        (1, 5000, 110, 3 / 110, 65, (3 / 110 + 0.06) / 2, False, False),
        (2, 5000, 20, 0.06, 65, (3 / 110 + 0.06) / 2, True, True),
        (3, 10000, 40, 0.025, 40, 0.025, False, False),
    ],
    "tank_right_sizing": [
        (1, 5000, 1, 5500, 10000, "larger"),
        (2, 5000, 1, 1000, 5000, "keep"),
        (3, 10000, 1, 4000, 5000, "smaller"),
    ],
    "producer_freight_allocation": [
        (1, 6000, 160 + 300 / 11, 300 / 11, (160 + 300 / 11) / 6000),
        (2, 4500, 1350 / 11, 1350 / 11, 3 / 110),
    ],
    "vehicle_cost_history": [
        (1, COPY_1, DAY_29, 2.0, False),
        (1, DAY_29, None, 3.0, True),
        (2, COPY_1, COPY_2, 1.0, False),
        (2, DAY_29, None, 1.5, True),
    ],
    "freight_at_historic_cost": [
        (1, JAN, 3, 0, 35, 70, 105),
        (2, JAN, 1, 0, 8, 8, 8),
        (2, FEB, 2, 0, 60, 90, 60),
        (3, FEB, 1, 1, 25, None, 100),
    ],
    "late_arrival_report": [
        ("coleta_incremento", parse_date("2025-04-02"), 5, 1, 2, 1, 1, 4, 2.5),
        (
            "processamento_incremento",
            parse_date("2025-04-03"),
            1,
            1,
            0,
            0,
            0,
            None,
            None,
        ),
    ],
    "stream_contract_monitor": [
        (at("2025-04-02 10:00"), 2, 0, 1, 0, 0, 0, 1, 0),
        (at("2025-04-02 11:00"), 3, 1, 0, 1, 1, 1, 0, 1),
    ],
    "fault_profile": [
        (False, MON, 3, 1, 1, 2, 2, 2),
        (False, TUE, 1, 1, 0, 1, 0, 0),
        (False, NEXT_MON, 0, 0, 0, 1, 1, 0),
        (False, DAY_29, 2, 0, 0, 1, 0, 0),
        (False, DAY_30, 1, 0, 0, 0, 0, 0),
        (False, None, 1, 0, 0, 0, 0, 0),
        (True, None, 8, 2, 1, 5, 3, 2),
    ],
    "pickup_lot_reconciliation": [
        (1, MON, 3, 2, 3950, "several_lots"),
        (1, NEXT_MON, 0, 1, None, "no_pickup"),
        (2, TUE, 1, 1, None, "matched"),
        (2, DAY_29, 2, 1, 1000, "matched"),
        (3, DAY_30, 1, 0, 4000, "no_lot"),
    ],
    "double_counted_litres": [
        (1, 5500, 500, 1000, 0, 7000),
        (2, 2250, 0, 2250, 13500, 18000),
    ],
    "duplicate_key_violations": [
        ("dim_cooperado", "id_cooperado", "2", 2, 2),
        ("dim_veiculo", "id_veiculo", "1", 2, 2),
        ("fact_coleta", "id_coleta", "d", 2, 1),
        ("fact_processamento", "id_lote_recebimento", "L4", 2, 2),
        ("fact_processamento", "truck_day", "1|2025-01-06", 2, 2),
    ],
    "conform_producers": [
        (1, "Boa Vista", "Arcos", "MG", 2000, "exact", "Arcos"),
        (2, "Serra", "Arcos", "MG", 1000, "exact", "Arcos"),
        (2, "Serra", "Luz", "SP", 4000, "unknown", None),
        (3, "Recanto", None, "MG", 0, "unknown", None),
        (4, "Parada", " ARCÓS ", "MG", None, "folded", "Arcos"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_extract(tmp_path_factory.mktemp("by_hand"), **EXTRACT)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda job: collect_sorted_tuples(job(spark, data_dir)), JOBS[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_result(results, name):
    actual = [
        tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row)
        for row in results[name].result()
    ]

    assert actual == EXPECTED[name]


def test_fault_episode_spans_midnight_and_ends_when_reading_type_changes(table):
    readings = [7.0, 6.1, 9.0, 6.0, 7.0, 7.0, 1.9, None, None, None]
    times = [f"2025-01-{day:02} 23:00" for day in range(1, 11)]
    rows = [
        pickup(time=t, celsius=c, litres=c)
        for t, c in zip(times, readings, strict=True)
    ]
    rows += [pickup(truck=None, celsius=9.0)] * 3

    assert collect_sorted_tuples(
        cold_chain.find_fault_episodes(table(PICKUPS, rows))
    ) == [
        (1, 1, "warm", at(times[0]), at(times[2]), 3, pytest.approx(22.1)),
        (1, 2, "no_reading", at(times[7]), at(times[9]), 3, None),
    ]


def test_out_of_range_timestamps_are_flagged_as_clock_faults_not_gaps(table):
    times = ["1999-01-01", "2025-01-01", "2025-01-04", "2025-01-08", "2035-01-01"]
    pickups = table(PICKUPS, [pickup(time=time) for time in times])

    gaps_df = cold_chain.find_pickup_gaps(pickups, at("2025-01-01"), at("2025-04-01"))

    assert collect_sorted_tuples(
        gaps_df.select("data_operacao", "clock_fault", "days_waited")
    ) == [
        (parse_date("2025-01-01"), True, None),
        (parse_date("2025-01-08"), False, 4),
        (parse_date("2035-01-01"), True, None),
    ]


def test_maintenance_flags_faulty_trucks_without_false_positives(table):
    rng = random.Random(1)
    fault_weights = {1: [0.05, 0.25, 0.70], 2: [0.25, 0.04, 0.71]}
    rows = [
        pickup(truck=truck, celsius=celsius)
        for truck in range(1000)
        for celsius in rng.choices(
            [None, 9.0, 4.0], fault_weights.get(truck, [0.05, 0.0475, 0.9025]), k=150
        )
    ]

    flagged_df = cold_chain.flag_trucks_for_maintenance(table(PICKUPS, rows))

    actual_df = flagged_df.select(
        "id_veiculo", "service_refrigeration", "service_sensor"
    )
    assert collect_sorted_tuples(actual_df) == [(1, True, False), (2, False, True)]
