"""Text expressions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalise_string(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return unaccented.strip(" ").lower()


def _normalise_batch(names: pd.Series) -> pd.Series:
    normalised = {name: _normalise_string(name) for name in set(names.dropna())}
    return pd.Series([normalised.get(name) for name in names], dtype=object)


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and trim spaces, consistently across Unicode forms.

    Spark has no built-in Unicode decomposition, so a pandas UDF normalises the distinct names in
    each batch.
    """
    return F.pandas_udf(_normalise_batch, StringType())(name)
