"""Strict parsing of CSV lines into typed columns, with a parse status for each line.

Spark's CSV reader trims numbers, accepts formats such as `1e3` or `NaN`, and does not report why
it rejected a line. Files from the field need those diagnostics, so their lines are parsed with
column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OK = "ok"
SKIPPED = "skipped"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_BYTE_ORDER_MARK = "\ufeff"

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear on long lines.
_FIELD = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Accepted format for each type. More than 308 integer digits would overflow a double.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    LongType(): r"-?\d++",
    DoubleType(): r"-?(?=\.?\d)0*+\d{0,308}+(\.\d*+)?",
    DateType(): _DATE,
    TimestampNTZType(): _DATE + r" \d{2}:\d{2}:\d{2}(\.\d{1,6})?",
}


def _split_fields(line_col: str) -> Column:
    regex_split = f"regexp_extract_all(concat({line_col}, ','), '{_FIELD}')"
    return F.expr(
        f"IF(contains({line_col}, '\"'), {regex_split}, split({line_col}, ','))"
    )


def _extract_field_text(position: int) -> Column:
    field = f"get(_fields, {position})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(IF({field} LIKE '"%"', {unquoted}, {field}), '')""")


def _cast_field(field: StructField) -> Column:
    text_col = f"_text_{field.name}"
    if field.dataType == StringType():
        return F.expr(text_col)
    matches_format = rf"{text_col} RLIKE r'\A{_TYPE_PATTERNS[field.dataType]}\z'"
    return F.expr(
        f"IF({matches_format}, try_cast({text_col} AS {field.dataType.simpleString()}), NULL)"
    )


def is_skipped(line_col: str, schema: StructType) -> Column:
    """Return a predicate matching empty lines and headers anywhere in a file."""
    header = ",".join(schema.fieldNames())
    return F.col(line_col).isin("", header, _BYTE_ORDER_MARK + header)


def parse_lines(lines: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Add `parse_status` and the columns of `schema`, which are null unless the status is `ok`.

    The status is `skipped` for empty lines and headers, `field_count` for the wrong number of
    fields, and `bad_value` if a field cannot be parsed as its type. Empty fields become null.
    """
    names = schema.fieldNames()
    has_bad_value = " OR ".join(
        f"(_text_{name} IS NOT NULL AND {name} IS NULL)" for name in names
    )
    status = (
        F.when(is_skipped(line_col, schema), SKIPPED)
        .when(F.size("_fields") != len(names), FIELD_COUNT)
        .when(F.expr(has_bad_value), BAD_VALUE)
        .otherwise(OK)
    )
    return (
        lines.withColumn("_fields", _split_fields(line_col))
        .withColumns(
            {
                f"_text_{name}": _extract_field_text(position)
                for position, name in enumerate(names)
            }
        )
        .withColumns({field.name: _cast_field(field) for field in schema})
        .withColumn("parse_status", status)
        .selectExpr(
            *lines.columns,
            "parse_status",
            *(f"IF(parse_status = '{OK}', {name}, NULL) AS {name}" for name in names),
        )
    )
