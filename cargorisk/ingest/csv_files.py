"""Parse ad hoc CSV files stored as text, one file per row.

The files are saved and sometimes edited by hand, so headers can differ. Columns are resolved by
name for each file, and an invalid value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.functions import csv_text
from cargorisk.operators.keyed import latest_patches
from cargorisk.operators.skew import HotKeys
from cargorisk.schema import LOCATIONS, MEASURES

FORECAST_FILE_COLUMNS = ("forecast_date", "weather_code_id", *MEASURES)

_LOCATION_JOIN_KEY = ("city", "state")


def parse_forecast_lines(
    files_df: DataFrame, keep_empty_files: bool = False
) -> DataFrame:
    """Parse forecast files into one typed row per data line, with ``line_no`` and ``header``.

    With ``keep_empty_files``, a file without data lines produces one row with a null ``line_no``.
    """
    code_expr = csv_text.to_integer("weather_code_id", "SMALLINT")
    return _extract_text_fields(
        files_df, "forecast", FORECAST_FILE_COLUMNS, keep_empty_files
    ).selectExpr(
        "file_id",
        "saved_at",
        "header",
        "line_no",
        f"{csv_text.to_date('forecast_date')} AS forecast_date",
        f"CAST({code_expr} AS BIGINT) AS weather_code_id",
        *(
            f"{csv_text.to_decimal(name, 'DECIMAL(5,2)')} AS {name}"
            for name in MEASURES
        ),
    )


def resolve_file_locations(files_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Match each forecast file to the lowest location id with the same city and state.

    ``matches`` is the number of matching locations. If there are none, ``location_id`` is null.
    """
    file_keys_df = files_df.filter("kind = 'forecast'").selectExpr(
        "file_id", *_LOCATION_JOIN_KEY
    )
    lookup_df = locations_df.groupBy(*_LOCATION_JOIN_KEY).agg(
        F.expr("min(location_id) AS location_id"), F.expr("count(*) AS matches")
    )
    return (
        HotKeys(file_keys_df, _LOCATION_JOIN_KEY)
        .join(file_keys_df, lookup_df, spread_by="file_id", how="left")
        .selectExpr(
            "file_id",
            *_LOCATION_JOIN_KEY,
            "location_id",
            "coalesce(matches, 0) AS matches",
        )
    )


def build_location_patches(files_df: DataFrame) -> DataFrame:
    """Build one merged patch per location from the location files, for ``keyed.apply_patches``.

    A line updates only the columns in its file's header, so each column is taken from the latest
    line that supplies it. Lines without a valid id are skipped.
    """
    column_exprs = {
        name: (
            csv_text.to_decimal(name, data_type)
            if data_type.startswith("DECIMAL")
            else name
        )
        for name, data_type in LOCATIONS.columns.items()
        if name not in LOCATIONS.key
    }
    column_exprs["location_id"] = csv_text.to_integer("location_id", "BIGINT")
    lines_df = (
        _extract_text_fields(files_df, "locations", LOCATIONS.columns)
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .filter("location_id IS NOT NULL")
    )
    patches_df = latest_patches(
        lines_df, LOCATIONS.key, ["saved_at", "file_id", "line_no"]
    )
    return patches_df.select(*LOCATIONS.columns)


def _extract_text_fields(
    files_df: DataFrame,
    file_kind: str,
    columns: Iterable[str],
    keep_empty_files: bool = False,
) -> DataFrame:
    """Explode files of the given kind into one row per data line, with ``columns`` as strings."""
    explode_fn = "posexplode_outer" if keep_empty_files else "posexplode"
    file_cols = ("file_id", "saved_at")
    return (
        files_df.filter(F.col("kind") == file_kind)
        .selectExpr(
            *file_cols, f"coalesce({csv_text.lines('content')}, array()) AS lines"
        )
        .selectExpr(
            "*", f"coalesce({csv_text.fields('get(lines, 0)')}, array()) AS header"
        )
        .selectExpr(
            *file_cols,
            "header",
            f"{explode_fn}(slice(lines, 2, size(lines))) AS (index, line)",
        )
        .selectExpr(
            *file_cols,
            "header",
            "index + 1 AS line_no",
            f"{csv_text.fields('line')} AS fields",
        )
        .selectExpr(
            "* EXCEPT (fields)",
            *(
                f"{csv_text.get_field_by_name('header', 'fields', name)} AS {name}"
                for name in columns
            ),
        )
    )
