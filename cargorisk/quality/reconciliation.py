"""Reconcile stored assessments against those recomputed from current master data and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns
from cargorisk.operators.keyed import with_is_orphan
from cargorisk.schema import (
    ASSESSMENT_KEY,
    DAILY_FORECASTS,
    FOREIGN_KEYS,
    LEVEL_COLUMNS,
    RISK_ASSESSMENTS,
    TableSource,
)
from cargorisk.scoring.inventory import SCORE_COLUMNS, Inventory, with_levels

_FINDING = f"""CASE
    WHEN stored_rows > 1 THEN 'duplicate'
    WHEN stored_rows IS NULL THEN 'missing'
    WHEN stored.is_orphan THEN 'orphan'
    WHEN risk_level IS NULL THEN 'unexpected'
    WHEN stored.forecast_id <> forecast_id THEN 'other_forecast'
    WHEN {" OR ".join(f"NOT stored.{name} <=> {name}" for name in LEVEL_COLUMNS)} THEN 'outdated'
    END"""


def reconcile(source: TableSource) -> DataFrame:
    """Return one row per mismatched warehouse, cargo type and date, with its first ``finding``.

    Stored assessments are not modified: an 'outdated' level still records what operators were given.
    """
    stored_df = source.read(RISK_ASSESSMENTS)
    orphan_flags = []
    for child, column, parent in FOREIGN_KEYS:
        if child is RISK_ASSESSMENTS:
            orphan_flags.append(f"unknown_{column}")
            flagged_df = with_is_orphan(
                stored_df, source.read(parent), column, spread_by="risk_id"
            )
            stored_df = flagged_df.withColumnRenamed("is_orphan", orphan_flags[-1])
    fields = (
        "risk_id",
        "forecast_id",
        *LEVEL_COLUMNS,
        f"{' OR '.join(orphan_flags)} AS is_orphan",
    )
    deduped_df = stored_df.groupBy(*ASSESSMENT_KEY).agg(
        *aliased_columns(
            stored_rows="count(*)", stored=f"min(struct({', '.join(fields)}))"
        )
    )
    current_df = Inventory.of(source).assess(source.read(DAILY_FORECASTS))
    current_df = current_df.select(
        *ASSESSMENT_KEY, "forecast_id", *SCORE_COLUMNS.values()
    )
    return (
        with_levels(deduped_df.join(current_df, list(ASSESSMENT_KEY), "full"))
        .selectExpr(
            *ASSESSMENT_KEY,
            f"{_FINDING} AS finding",
            "coalesce(stored_rows, 0) AS stored_rows",
            "stored.risk_id",
            "stored.risk_level AS stored_level",
            "risk_level AS current_level",
        )
        .filter("finding IS NOT NULL")
    )
