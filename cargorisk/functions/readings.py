"""Validation and conversion rules for individual weather service readings.

Each function takes and returns Spark SQL expression strings, so the same rule works on both
columns and array elements. None of the expressions raise, regardless of input. Spark orders NaN
above every number, so each upper bound also rejects NaN.
"""

from __future__ import annotations

from cargorisk.policy import PLAUSIBLE_HUMIDITY_PCT, PLAUSIBLE_TEMP_F


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return f"abs({value}) < CAST('Infinity' AS DOUBLE)"


def fits_code(value: str) -> str:
    """Check whether a double, truncated toward zero, fits in a 16-bit integer."""
    return f"({value} > -32769D AND {value} < 32768D)"


def to_code(value: str) -> str:
    """Cast a double to an integer weather code, or null if out of range."""
    return f"IF({fits_code(value)}, CAST({value} AS BIGINT), NULL)"


def fits_measure(value: str) -> str:
    """Check whether a double is below 1000 in magnitude after rounding to two decimals."""
    return f"abs(rint({value} * 100D)) < 100000D"


def round_measure(value: str) -> str:
    """Round a double to two decimals (HALF_EVEN), or return null if out of range for a measure."""
    return f"IF({fits_measure(value)}, rint({value} * 100D) / 100D, NULL)"


def to_hundredths(value: str) -> str:
    """Return the ``round_measure`` value as integer hundredths, so sums are exact and fast."""
    return f"IF({fits_measure(value)}, CAST(rint({value} * 100D) AS INT), NULL)"


def to_measure(value: str) -> str:
    """``rounded`` as DECIMAL(5,2); null if it does not fit.

    Going through whole hundredths avoids the slow cast from double to decimal.
    """
    return from_hundredths(to_hundredths(value))


def from_hundredths(value: str) -> str:
    """Whole hundredths as DECIMAL(5,2)."""
    return f"CAST({value} * 0.01 AS DECIMAL(5,2))"


def all_between(bounds: tuple[int, int], *arrays: str) -> str:
    """Build a predicate that is true only if every array element is a number within the bounds.

    ``array_min`` and ``array_max`` ignore nulls, so ``array_contains`` is used to catch them: it
    returns null when there is no match and the array has a null element.
    """
    low, high = bounds
    return " AND ".join(
        f"array_min({array}) >= {low} AND array_max({array}) <= {high} "
        f"AND NOT array_contains({array}, {high + 1}D)"
        for array in arrays
    )


def has_implausible_temperature(*temperatures: str) -> str:
    """Check whether any temperature is outside the plausible range."""
    low, high = PLAUSIBLE_TEMP_F
    return (
        "("
        + " OR ".join(f"{value} < {low} OR {value} > {high}" for value in temperatures)
        + ")"
    )


def is_implausible_humidity(humidity: str) -> str:
    """Check whether a relative humidity is outside the physically possible range."""
    low, high = PLAUSIBLE_HUMIDITY_PCT
    return f"({humidity} < {low} OR {humidity} > {high})"
