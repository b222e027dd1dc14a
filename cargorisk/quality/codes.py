"""Placeholders for weather codes that appear in forecasts but not yet in the lookup table.

The reporting views join forecasts to weather codes, so without a placeholder those forecasts
would be dropped from every report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.operators.keyed import find_missing_keys
from cargorisk.policy import PLACEHOLDER_ATTRIBUTES, PLACEHOLDER_DESCRIPTION
from cargorisk.schema import WEATHER_CODES
from cargorisk.sources.store import Store

log = logging.getLogger(__name__)


def add_placeholders(store: Store, forecasts_df: DataFrame) -> list[int]:
    """Insert placeholders for missing codes and return the codes (16-bit, so safe to collect)."""
    existing_df = store.read(WEATHER_CODES)
    missing_df = find_missing_keys(forecasts_df, existing_df, "weather_code_id")
    missing_codes = sorted(code for (code,) in missing_df.collect())
    if missing_codes:
        log.warning(
            "Added placeholders for weather codes %s; please describe them",
            missing_codes,
        )
        placeholders_df = missing_df.withColumns(
            {
                "description": F.format_string(
                    PLACEHOLDER_DESCRIPTION, "weather_code_id"
                ),
                **{
                    name: F.lit(value) for name, value in PLACEHOLDER_ATTRIBUTES.items()
                },
            }
        )
        store.replace(
            WEATHER_CODES,
            existing_df.unionByName(WEATHER_CODES.conform(placeholders_df)),
        )
    return missing_codes
