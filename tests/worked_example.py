"""Test dataset of nine pickups, with expected mart rows calculated by hand.

Producers 1 and 3 share a name. Producer 4 and truck 4 have no pickups. c1 and c2 are two stops on
the same day, c3 exceeds the temperature limit, c5 has no matching lot, c6 references an unknown
producer, c7 references an unknown truck, and c8 has zero volume.
"""

from tests.rows import lot, pickup, producer, vehicle

PRODUCER_ROWS = [
    producer(1, "Boa Vista", "Arcos"),
    producer(2, "Santa Fé", "Luz"),
    producer(3, "Boa Vista", "Arcos"),
    producer(4, "Recanto", "Córrego d'Anta", None),
    producer(5, "Serra", "Moema"),
]
VEHICLE_ROWS = [
    vehicle(1, "AAA1A11", 5000, 2.5),
    vehicle(2, "BBB2B22", 10000, 4.0),
    vehicle(3, "CCC3C33", 15000, 3.0),
    vehicle(4, "DDD4D44", 5000, 5.0),
]
PICKUP_ROWS = [
    pickup("c1", 1, 1, "2026-01-01 06:00", 1000.0, 4.0, 10.0),
    pickup("c2", 1, 1, "2026-01-01 23:59:59.999999", 500.0, None, 20.0),
    pickup("c3", 2, 1, "2026-01-01 09:00", 4500.0, 9.5, 30.0),
    pickup("c4", 3, 2, "2026-01-02 00:00", 2000.0, 2.0, 40.0),
    pickup("c5", 2, 2, "2026-01-03 07:00", 1000.0, 6.0, 50.0),
    pickup("c6", 99, 2, "2026-01-02 08:00", 700.0, None, 60.0),
    pickup("c7", 2, 77, "2026-01-03 10:00", 500.0, 3.0, 70.0),
    pickup("c8", 5, 3, "2026-01-04 05:00", 0.0, 5.0, 5.0),
    pickup("c9", 1, 2, "2026-01-04 06:00", 1500.0, 3.5, 15.0),
]
LOT_ROWS = [
    lot("p1", 1, "2026-01-01", 6.5, "Rejeitado", "Acidez"),
    lot("p2", 2, "2026-01-02", 6.6, "Rejeitado", "Temperatura"),
    lot("p3", 3, "2026-01-04", 6.8),
    lot("p4", 2, "2026-01-04", 6.7),
]
TABLES = {
    "dim_cooperado": PRODUCER_ROWS,
    "dim_veiculo": VEHICLE_ROWS,
    "fact_coleta": PICKUP_ROWS,
    "fact_processamento": LOT_ROWS,
}

SUPPLIER_ROWS = [
    ("Santa Fé", "Luz", 2, 6000.0, 4500.0, 75.0, 1, "Acidez"),
    ("Boa Vista", "Arcos", 3, 5000.0, 3500.0, 70.0, 2, "Acidez"),
    ("Serra", "Moema", 1, 0.0, 0.0, None, 0, None),
]
LOGISTICS_ROWS = [
    ("AAA1A11", 5000, 3, 1, 60.0, 150.0, 120.0, 0.025, 1),
    ("BBB2B22", 10000, 3, 3, 105.0, 420.0, 15.0, 0.0933, 0),
    ("CCC3C33", 15000, 1, 1, 5.0, 15.0, 0.0, None, 0),
]
