"""Generate a small extract covering the edge cases that the schemas allow.

It includes nulls in any column, duplicate rows and keys, tied timestamps, boundary values, 64-bit
IDs and key skew (one producer and one vehicle each account for a third of the pickups). All data,
including the corrupt text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from milkrun import schemas
from tests.rows import uuid

LARGE_ID = 2**62 + 1
PRODUCER_IDS = [1] * 12 + [*range(2, 22), -3, LARGE_ID, LARGE_ID + 1, 777]
VEHICLE_IDS = [1] * 5 + [*range(2, 9), LARGE_ID, LARGE_ID + 1, 777]
DAYS = [
    date(2025, 1, 26) + timedelta(n)
    for n in (0, 1, 2, 5, 6, 7, 8, 29, 30, 33, 34, 42, 52)
]
EDGE_CASE_DAYS = [date(1969, 12, 31), date(2025, 4, 1), date(2035, 2, 11)]
# 02:30 on 2025-03-09 falls in a daylight saving gap in the test session's time zone.
TIMES = [
    "00:00",
    "00:05",
    "02:30",
    "06:00",
    "06:10",
    "06:10:00.000001",
    "23:55",
    "23:59:59.999999",
]
VOLUMES = [
    100.0,
    100.0,
    250.5,
    999.99,
    1200.25,
    2500.0,
    5000.0,
    5000.01,
    16000.0,
    0.0,
    -100.0,
]
TEMPERATURES = [None, None, None, 1.9, -99.9, 2.0, 3.3, 4.0, 6.0, 6.1, 7.0, 9.5, 85.0]

MUNICIPALITIES = ["Arcos", "Arcas", "Pompéu", "Pompeu", "Córrego d'Anta", "Luz"]
RAW_MUNICIPALITIES = [
    *MUNICIPALITIES,
    " ARCOS ",
    "Pompe\u0301u",
    "Arcis",
    "Lz",
    "",
    "Longe",
]
NAMES = [
    "Boa Vista",
    "Boa Vista",
    "boa vista",
    ' a, "b" \\',
    "two\nlines",
    "cr\r\nlf",
    " ",
    "🐄",
]
PLATES = ["AAA1A11", "AAA1A11", "BBB2B22", "CCC3C33", "ABC1234", "abc1d23", "DDD4D44\n"]
STATUSES = (
    ["Aprovado"] * 4 + ["Rejeitado"] * 4 + ["rejeitado", "Rejeitado ", "Em análise"]
)
REJECTION_REASONS = (
    [None] * 4
    + ["Acidez"] * 2
    + ["Temperatura", "Contaminação", "acidez", " ", "É" * 3000]
)

CSV_HEADER = ",".join(schemas.get_columns(schemas.PICKUPS))
CSV_LINES = [
    CSV_HEADER,
    "\ufeff" + CSV_HEADER,
    "",
    " ",
    ",,,,,,",
    '"","","","","","",""',
    "a,1,2,2024-12-25 02:27:00,1907.99,3.2,17.5",
    '"a, 2ª via","1","2","2025-03-09 02:30:00.5","-1","0.0","007"',
    '"say ""hi""",9223372036854775807,-9223372036854775808,2024-02-29 23:59:59.999999,1,,2',
    " a ,1,2,,5,,",
    "a,9223372036854775808,2,2024-12-25 02:27:00,1,2,3",
    "a, 1,2,2024-12-25 02:27:00,1,2,3",
    "a,1.0,2,2024-12-25 02:27:00,1,2,3",
    "a,1,2,2025-02-29 02:27:00,1,2,3",
    "a,1,2,2024-12-25 24:00:00,1,2,3",
    "a,1,2,2024-12-25 23:59:60,1,2,3",
    "a,1,2,2024-12-25T02:27:00,1,2,3",
    "a,1,2,2024-12-25 02:27:00.1234567,1,2,3",
    "a,1,2,25/12/2024 05:02,1,2,3",
    'a,1,2,2024-12-25 02:27:00,"126,16",2,3',
    "a,1,2,2024-12-25 02:27:00,1e3,2,3",
    "a,1,2,2024-12-25 02:27:00,1,NaN,3",
    "a,1,2,2024-12-25 02:27:00,1,2,3\r",
    "a,1,2,2024-12-25 02:27:00,١٢,2,3",
    "a,1,2,2024-12-25 02:27:00,803,52,3.8,101.6",
    "a,1",
    '"' + 'long, ""text"" ' * 20000 + '",1,2,,3,,',
]


def make_edge_case_tables(seed: int, num_pickups: int = 400) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def inject_nulls(*values) -> tuple:
        return tuple(None if rng.random() < 0.05 else value for value in values)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + rng.choices(rows, k=len(rows) // 10)
            + [choice(rows)] * (len(rows) // 20)
        )

    def make_timestamp(days) -> datetime:
        return datetime.fromisoformat(f"{choice(days)} {choice(TIMES)}")

    def make_id(num_ids: int) -> str:
        base_id = uuid(rng.randrange(num_ids))
        return choice(
            [base_id] * 20 + [base_id.upper(), base_id + " ", base_id + "\n", "￮", "🐄"]
        )

    def make_producer(key) -> tuple:
        capacity = choice([800.0, 2000.0, 14999.99, 15000.0, 0.0, -1.0])
        return inject_nulls(
            key,
            choice(NAMES),
            choice(RAW_MUNICIPALITIES),
            choice(["MG", "SP", None]),
            capacity,
        )

    def make_vehicle(key) -> tuple:
        capacity = choice([5000, 5000, 10000, 10000, 15000, 7500, 0])
        return inject_nulls(
            key, choice(PLATES), capacity, choice([2.5, 2.5, 4.0, 4.0, 7.67, 0.0, -1.0])
        )

    def make_pickup(days, num_ids: int) -> tuple:
        distance_km = choice([5.0, 12.3, 80.5, 250.0, 0.0, -4.0])
        return inject_nulls(
            make_id(num_ids),
            choice(PRODUCER_IDS),
            choice(VEHICLE_IDS),
            make_timestamp(days),
            choice(VOLUMES),
            choice(TEMPERATURES),
            distance_km,
        )

    def make_lot(num_ids: int) -> tuple:
        ph = choice([6.6, 6.65, 6.7, 6.8, 6.59, 6.81, 5.5, 67.0])
        return inject_nulls(
            make_id(num_ids),
            choice(VEHICLE_IDS),
            choice(DAYS),
            ph,
            choice(STATUSES),
            choice(REJECTION_REASONS),
        )

    feed_days = [date(2025, 3, 9), *(date(2025, 4, day) for day in (4, 5, 6, 7))]

    def make_change_feed(rows: list[tuple]) -> list[tuple]:
        event_ids = rng.sample(range(10 * len(rows)), len(rows))
        return [
            (event_id, make_timestamp(feed_days), *row)
            for event_id, row in zip(event_ids, rows, strict=True)
        ]

    producer_ids, vehicle_ids = (
        sorted(set(ids) - {777}) for ids in (PRODUCER_IDS, VEHICLE_IDS)
    )
    file_names = ["posto 1.csv", "_é+%41/=.csv", ""]
    return {
        schemas.PRODUCERS: add_duplicates(
            [make_producer(key) for key in [*producer_ids, 2, 3, 900]]
        ),
        schemas.VEHICLES: add_duplicates(
            [make_vehicle(key) for key in [*vehicle_ids, 1, 2, 900]]
        ),
        schemas.PICKUPS: add_duplicates(
            [
                make_pickup(DAYS * 5 + EDGE_CASE_DAYS, 3 * num_pickups)
                for _ in range(num_pickups)
            ]
        ),
        schemas.LOTS: add_duplicates(
            [make_lot(num_pickups) for _ in range(num_pickups // 2)]
        ),
        schemas.PRODUCER_FEED: make_change_feed(
            [make_producer(choice([*PRODUCER_IDS, 777, 777, 901])) for _ in range(30)]
        ),
        schemas.PICKUP_FEED: make_change_feed(
            [
                make_pickup(feed_days * 5 + DAYS[:2] + EDGE_CASE_DAYS, 80)
                for _ in range(num_pickups // 2)
            ]
        ),
        schemas.LOT_FEED: make_change_feed(
            [make_lot(50) for _ in range(num_pickups // 5)]
        ),
        schemas.VEHICLE_SNAPSHOTS: [
            (*make_vehicle(key), day)
            for day in DAYS[2:9]
            for key in VEHICLE_IDS[3:]
            if rng.random() < 0.8
        ],
        schemas.PICKUP_LINES: [
            (n, choice(file_names), line)
            for n, line in enumerate(CSV_LINES + CSV_LINES[:9])
        ],
        schemas.MUNICIPALITIES: [
            (municipality, "MG") for municipality in MUNICIPALITIES
        ],
    }
