"""Builders for small source tables. All rows here and in the tests are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from milkrun.schemas import SCHEMAS, get_columns


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def uuid(number: int) -> str:
    return f"{number:08x}-0000-4000-8000-00000000abcd"


def producer(
    key=1, name="Boa Vista", town="Arcos", state="MG", capacity=2000.0
) -> tuple:
    return key, name, town, state, capacity


def vehicle(key=1, plate="AAA1A11", tank=5000, cost=2.5) -> tuple:
    return key, plate, tank, cost


def pickup(
    key=uuid(1),
    farm=1,
    truck=1,
    time="2025-01-01 06:00",
    litres=100.0,
    celsius=4.0,
    km=10.0,
) -> tuple:
    return key, farm, truck, at(time), litres, celsius, km


def lot(
    key="lot", truck=1, day="2025-01-01", ph=6.7, status="Aprovado", reason=None
) -> tuple:
    return key, truck, parse_date(day), ph, status, reason


def change_event(event_id: int, received_at: str, row: tuple) -> tuple:
    return event_id, at(received_at), *row


def arrow_table(table_name: str, rows) -> pa.Table:
    records = [dict(zip(get_columns(table_name), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def write_extract(output_dir: Path, **tables) -> str:
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in ascending order, with nulls last."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
