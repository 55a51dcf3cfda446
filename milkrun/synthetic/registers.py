"""Generate synthetic producer and truck registers with sequential ids starting at 1."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.domain import DEFAULT_STATE, TANK_SIZES_L
from milkrun.functions.draws import RandomDraws
from milkrun.operators.joins import skew_join
from milkrun.operators.ordered import with_global_row_number
from milkrun.sources.scratch import materialize_with_metrics
from milkrun.sources.warehouse import summary_table

# Municipalities in the Minas Gerais dairy region, used when no list is provided.
DAIRY_BASIN = (
    "Sete Lagoas",
    "Pompéu",
    "Pará de Minas",
    "Arcos",
    "Formiga",
    "Luz",
    "Cachoeira da Prata",
    "Itaguara",
    "Córrego d'Anta",
    "Mateus Leme",
    "Piracema",
    "Bom Despacho",
    "Moema",
    "Resende Costa",
    "Divinópolis",
)

# Farm names combine one word from each list.
_FARM_PREFIXES = ("Chácara", "Estância", "Fazenda", "Granja", "Retiro", "Sítio")
_PLACES = (
    "Aurora",
    "Barreiro",
    "Campina",
    "Cedro",
    "Ipê",
    "Lajeado",
    "Mirante",
    "Vereda",
)
_SURNAMES = (
    "Alves",
    "Campos",
    "Duarte",
    "Faria",
    "Lopes",
    "Nunes",
    "Rocha",
    "Teixeira",
)

FARM_CAPACITY_L = (500, 14999)
COST_PER_KM = (2.5, 8.0)

# Mercosul license plate format, where L is a letter and D is a digit.
_PLATE_FORMAT = "LLLDLDD"


def default_municipalities(spark: SparkSession) -> DataFrame:
    """Return the default municipalities as a DataFrame."""
    rows = [(name, DEFAULT_STATE) for name in DAIRY_BASIN]
    return summary_table(spark, rows, "municipio string, estado string")


def index_options(
    df: DataFrame, order_column: str, index_column: str
) -> tuple[DataFrame, int]:
    """Add a 1-based index to distinct rows for sampling by join. Return them and their count."""
    indexed, metrics = materialize_with_metrics(
        with_global_row_number(df, [order_column], index_column), options=F.count("*")
    )
    return indexed, metrics["options"]


def make_producers(municipalities: DataFrame, count: int, seed: int) -> DataFrame:
    """Generate `count` producers, uniformly distributed across the given municipalities."""
    names = municipalities.select("municipio").dropna().distinct()
    indexed_names, municipality_count = index_options(names, "municipio", "place")
    if count and not municipality_count:
        raise ValueError("producers need at least one municipality")
    draws = RandomDraws(seed, "id_cooperado")
    name_parts = {"estate": _FARM_PREFIXES, "place": _PLACES, "family": _SURNAMES}
    producers = (
        municipalities.sparkSession.range(1, count + 1)
        .toDF("id_cooperado")
        .withColumn("place", draws.integer("municipality", 1, municipality_count))
    )
    return skew_join(producers, indexed_names, "place").select(
        "id_cooperado",
        F.concat_ws(" ", *(draws.choice(*part) for part in name_parts.items())).alias(
            "nome_fazenda"
        ),
        "municipio",
        F.lit(DEFAULT_STATE).alias("estado"),
        draws.amount("farm capacity", *FARM_CAPACITY_L, 2).alias(
            "capacidade_litros_dia"
        ),
    )


def tank_capacity(seed: int) -> Column:
    """Compute the tank capacity that `make_vehicles` assigns to `id_veiculo`, without a join."""
    return RandomDraws(seed, "id_veiculo").choice("tank", TANK_SIZES_L).cast("bigint")


def make_vehicles(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate `count` trucks with valid plates, standard tank sizes and realistic costs."""
    draws = RandomDraws(seed, "id_veiculo")
    plate_chars = [
        draws.character(f"plate {position}", *("AZ" if char_type == "L" else "09"))
        for position, char_type in enumerate(_PLATE_FORMAT)
    ]
    return (
        spark.range(1, count + 1)
        .toDF("id_veiculo")
        .select(
            "id_veiculo",
            F.concat(*plate_chars).alias("placa"),
            tank_capacity(seed).alias("capacidade_carga_l"),
            draws.amount("cost", *COST_PER_KM, 2).alias("custo_fixo_km"),
        )
    )
