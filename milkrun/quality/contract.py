"""The data contract: constraints that every row of the four raw tables should satisfy."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkrun import domain
from milkrun.quality import rules
from milkrun.quality.rules import AtMost, Check, ForeignKey, Rule, Unique
from milkrun.schemas import (
    LOTS,
    MUNICIPALITIES,
    PICKUPS,
    PRODUCERS,
    RAW_TABLES,
    SCHEMAS,
    VEHICLES,
    get_columns,
    get_primary_key,
)

OPTIONAL_COLUMNS = ("estado", "temperatura_c", "motivo_rejeicao")
REQUIRED_VALUES = tuple(
    rules.required(table, column)
    for table in RAW_TABLES
    for column in get_columns(table)
    if column not in OPTIONAL_COLUMNS
)

PRIMARY_KEYS = tuple(
    Unique(table, get_primary_key(table), "unique") for table in RAW_TABLES
)

KNOWN_PRODUCER = ForeignKey(PICKUPS, "id_cooperado", "foreign_key", PRODUCERS)
KNOWN_TRUCK = ForeignKey(PICKUPS, "id_veiculo", "foreign_key", VEHICLES)
KNOWN_LOT_TRUCK = ForeignKey(LOTS, "id_veiculo", "foreign_key", VEHICLES)
FOREIGN_KEYS = (KNOWN_PRODUCER, KNOWN_TRUCK, KNOWN_LOT_TRUCK)
LISTED_MUNICIPALITY = ForeignKey(PRODUCERS, "municipio", "foreign_key", MUNICIPALITIES)

POSITIVE_VOLUME = rules.positive(PICKUPS, "volume_coletado_l")
POSITIVE_DISTANCE = rules.positive(PICKUPS, "distancia_percorrida_km")
MEASURE_RANGES = (
    rules.positive(
        PRODUCERS, "capacidade_litros_dia", below=domain.FARM_CAPACITY_LIMIT_L
    ),
    rules.positive(VEHICLES, "custo_fixo_km"),
    POSITIVE_VOLUME,
    POSITIVE_DISTANCE,
)

ALLOWED_VALUES = (
    rules.one_of(VEHICLES, "capacidade_carga_l", domain.TANK_SIZES_L),
    rules.one_of(LOTS, "status_lote", (domain.APPROVED, domain.REJECTED)),
)

PICKUP_ID_FORMAT = rules.matches_pattern(PICKUPS, "id_coleta", domain.UUID_PATTERN)
FORMATS = (
    rules.matches_pattern(VEHICLES, "placa", domain.PLATE_PATTERN),
    PICKUP_ID_FORMAT,
)

WITHIN_TANK_CAPACITY = AtMost(
    PICKUPS,
    "volume_coletado_l",
    "capacity",
    VEHICLES,
    key="id_veiculo",
    limit="capacidade_carga_l",
)
SAFE_TEMPERATURE = rules.between(
    PICKUPS, "temperatura_c", domain.MIN_TEMPERATURE_C, domain.MAX_TEMPERATURE_C
)
VALID_PH = rules.between(LOTS, "acidez_ph", domain.MIN_PH, domain.MAX_PH)


def _is_unrejected_bad_ph(ph: Column) -> Column:
    return VALID_PH.breaks(ph) & ~F.col("status_lote").eqNullSafe(domain.REJECTED)


def _is_reason_inconsistent(reason: Column) -> Column:
    status = F.col("status_lote")
    missing = (status == domain.REJECTED) & reason.isNull()
    unexpected = (status == domain.APPROVED) & reason.isNotNull()
    return missing | unexpected


PH_MATCHES_STATUS = Check(LOTS, "acidez_ph", "verdict", _is_unrejected_bad_ph)
REASON_MATCHES_STATUS = Check(
    LOTS, "motivo_rejeicao", "verdict", _is_reason_inconsistent
)


def not_in_future(as_of: datetime) -> Check:
    """Return a check that no pickup timestamp is later than the extract time `as_of`."""
    return rules.not_after(PICKUPS, "data_hora_coleta", as_of)


def all_rules(as_of: datetime) -> list[Rule]:
    """Return all contract rules for data extracted at `as_of`."""
    return [
        *REQUIRED_VALUES,
        *PRIMARY_KEYS,
        *FOREIGN_KEYS,
        LISTED_MUNICIPALITY,
        *MEASURE_RANGES,
        SAFE_TEMPERATURE,
        VALID_PH,
        not_in_future(as_of),
        *ALLOWED_VALUES,
        *FORMATS,
        WITHIN_TANK_CAPACITY,
        PH_MATCHES_STATUS,
        REASON_MATCHES_STATUS,
    ]


def pickup_quarantine_rules(as_of: datetime) -> dict[str, tuple[Rule, ...]]:
    """Return the pickup quarantine rules, keyed by reason in alphabetical order.

    Temperature is excluded: a high reading is valid data that should trigger an alert.
    """
    return {
        "bad_distance": (POSITIVE_DISTANCE,),
        "bad_id": (PICKUP_ID_FORMAT,),
        "bad_volume": (POSITIVE_VOLUME,),
        "duplicate_id": PRIMARY_KEYS,
        "future_time": (not_in_future(as_of),),
        "missing_value": REQUIRED_VALUES,
        "over_capacity": (WITHIN_TANK_CAPACITY,),
        "unknown_producer": (KNOWN_PRODUCER,),
        "unknown_vehicle": (KNOWN_TRUCK,),
    }


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types differ from its declared schema."""


def validate_schema(table: str, df: DataFrame) -> None:
    """Raise `SchemaMismatch` listing all differences if `df` does not match the declared schema."""
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    actual = dict(df.dtypes)
    differences = [
        f"{column} is {actual.get(column, 'absent')}, should be {expected.get(column, 'absent')}"
        for column in {**expected, **actual}
        if expected.get(column) != actual.get(column)
    ]
    if differences:
        raise SchemaMismatch(f"{table}: {'; '.join(differences)}")
