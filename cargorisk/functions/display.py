"""Format measures for display on report cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def format_measure(measure: str, decimals: int, unit: str = "") -> Column:
    """Format a column with a fixed number of decimals and a unit, or as 'N/A' if it is null.

    The value is cast to double and rounded HALF_EVEN. A negative value keeps its sign even if it
    rounds to zero.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    formatted = F.expr(f"format_number(CAST({measure} AS DOUBLE), '{pattern}')")
    return F.coalesce(F.concat(formatted, F.lit(unit)), F.lit(NOT_AVAILABLE))
