"""Looking at physical plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan; the final one if the frame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()
