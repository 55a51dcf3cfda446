"""Names and declared schemas of the source tables.

The source system does not enforce keys or constraints, so every column is nullable here. Data
quality rules are defined in `milkrun.quality.contract`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

PRODUCERS = "dim_cooperado"
VEHICLES = "dim_veiculo"
PICKUPS = "fact_coleta"
LOTS = "fact_processamento"
RAW_TABLES = (PRODUCERS, VEHICLES, PICKUPS, LOTS)

PRODUCER_FEED = "cooperado_incremento"
PICKUP_FEED = "coleta_incremento"
LOT_FEED = "processamento_incremento"
FEED_BY_TABLE = {PRODUCERS: PRODUCER_FEED, PICKUPS: PICKUP_FEED, LOTS: LOT_FEED}
FEED_ORDER = ("recebido_em", "id_evento")

VEHICLE_SNAPSHOTS = "veiculo_snapshot"
PICKUP_LINES = "coleta_csv"
MUNICIPALITIES = "ref_municipio"


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_PRODUCER = _fields(
    id_cooperado=LongType(),
    nome_fazenda=StringType(),
    municipio=StringType(),
    estado=StringType(),
    capacidade_litros_dia=DoubleType(),
)
_VEHICLE = _fields(
    id_veiculo=LongType(),
    placa=StringType(),
    capacidade_carga_l=LongType(),
    custo_fixo_km=DoubleType(),
)
_PICKUP = _fields(
    id_coleta=StringType(),
    id_cooperado=LongType(),
    id_veiculo=LongType(),
    data_hora_coleta=TimestampNTZType(),
    volume_coletado_l=DoubleType(),
    temperatura_c=DoubleType(),
    distancia_percorrida_km=DoubleType(),
)
_LOT = _fields(
    id_lote_recebimento=StringType(),
    id_veiculo=LongType(),
    data_recebimento=DateType(),
    acidez_ph=DoubleType(),
    status_lote=StringType(),
    motivo_rejeicao=StringType(),
)
_FEED_METADATA = _fields(id_evento=LongType(), recebido_em=TimestampNTZType())

SCHEMAS = {
    PRODUCERS: StructType(_PRODUCER),
    VEHICLES: StructType(_VEHICLE),
    PICKUPS: StructType(_PICKUP),
    LOTS: StructType(_LOT),
    PRODUCER_FEED: StructType(_FEED_METADATA + _PRODUCER),
    PICKUP_FEED: StructType(_FEED_METADATA + _PICKUP),
    LOT_FEED: StructType(_FEED_METADATA + _LOT),
    VEHICLE_SNAPSHOTS: StructType(_VEHICLE + _fields(data_snapshot=DateType())),
    PICKUP_LINES: StructType(
        _fields(id_linha=LongType(), arquivo=StringType(), linha=StringType())
    ),
    MUNICIPALITIES: StructType(_fields(municipio=StringType(), estado=StringType())),
}


def get_columns(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return SCHEMAS[table].fieldNames()


def get_primary_key(table: str) -> str:
    """Return the primary key column of one of the four raw tables."""
    return get_columns(table)[0]
