"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(value: Column | str, places: int) -> Column:
    """Round a double column or SQL expression, with ties rounded away from zero.

    The value is scaled first, so rounding applies to the stored double rather than its shortest
    decimal representation: 1.005 is stored as slightly less than 1.005 and rounds to 1.0.
    """
    scale = 10.0**places
    value = F.expr(value) if isinstance(value, str) else value
    return F.round(value * scale) / scale


def binomial_surprisal(successes: str, trials: str, rate: float) -> Column:
    """Compute a surprisal such that `P(X >= successes) <= exp(-surprisal)` at the given `rate`.

    Uses the Chernoff bound, which also holds for small samples. Returns 0 when `successes` does not
    exceed the expected count.
    """
    k, n = f"double({successes})", f"double({trials})"
    success_term = f"{k} * ln({k} / ({n} * {rate}D))"
    failure_term = (
        f"IF({k} = {n}, 0, ({n} - {k}) * ln(({n} - {k}) / ({n} * {1 - rate}D)))"
    )
    return F.expr(f"IF({k} <= {n} * {rate}D, 0, {success_term} + {failure_term})")
