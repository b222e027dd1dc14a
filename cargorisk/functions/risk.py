"""Column expressions for risk scores and levels.

Jobs work with integer scores, which are cheap to shuffle and compare, and convert them to level
names as late as possible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargorisk.functions.expressions import sql_array
from cargorisk.policy import (
    ACTIONS,
    EXCESS_BANDS,
    LEVELS,
    LOW,
    PRECIPITATION_BANDS,
    UNKNOWN,
)


def excess_score(actual: Column, maximum: Column) -> Column:
    """Score how far a measure exceeds its safe maximum, or return Unknown if either is null.

    A value exactly at a threshold stays in the lower band. Minimum limits are never scored, so
    frost is Low risk even for cargo that must not freeze.
    """
    excess = actual - maximum
    return _score_by_band(
        excess, {score: excess > threshold for score, threshold in EXCESS_BANDS.items()}
    )


def precipitation_score(probability: Column) -> Column:
    """Score a precipitation probability. A value exactly at a threshold is in the higher band."""
    conditions = {
        score: probability >= threshold
        for score, threshold in PRECIPITATION_BANDS.items()
    }
    return _score_by_band(probability, conditions)


def score_to_level(score: Column | str) -> Column:
    """Map a risk score to its level name."""
    return F.get(F.expr(sql_array(LEVELS)), score)


def level_to_score(level: Column | str) -> Column:
    """Map a level name to its risk score. Null and unrecognized names score as Unknown."""
    level_col = F.col(level) if isinstance(level, str) else level
    position = F.array_position(F.expr(sql_array(LEVELS)), level_col)
    return F.greatest(position - 1, F.lit(UNKNOWN)).cast("int")


def score_to_action(score: Column | str) -> Column:
    """Map a risk score to its recommended action."""
    return F.get(F.expr(sql_array(ACTIONS[level] for level in LEVELS)), score)


def classify_excess(actual: Column, maximum: Column) -> Column:
    """Return the ``excess_score`` level for untyped input. NaN and non-numeric text are Unknown."""
    return score_to_level(excess_score(_number(actual), _number(maximum)))


def classify_precipitation(probability: Column) -> Column:
    """Return the ``precipitation_score`` level for untyped input."""
    return score_to_level(precipitation_score(_number(probability)))


def _score_by_band(value: Column, conditions: Mapping[int, Column]) -> Column:
    case_expr = F.when(value.isNull(), UNKNOWN)
    for score in sorted(conditions, reverse=True):
        case_expr = case_expr.when(conditions[score], score)
    return case_expr.otherwise(LOW)


def _number(value: Column) -> Column:
    return value.try_cast("DECIMAL(37,15)")
