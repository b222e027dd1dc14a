"""Clustering of locations into regional heat events and climate profiles."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns
from cargorisk.operators.clustering import k_means
from cargorisk.operators.components import connected_components
from cargorisk.operators.keyed import union_by_name
from cargorisk.policy import PLAUSIBLE_HUMIDITY_PCT, PLAUSIBLE_TEMP_F
from cargorisk.sources.scratch import written

HEAT_THRESHOLD_F = 85

_CELL_KEY = ["day", "lat", "lon"]

# Adjacency is symmetric, so only half of a cell's 26 neighbors need to be checked.
_FORWARD_NEIGHBOR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]

# All cells in an aligned 2 x 2 x 2 block are mutually adjacent, so each block is one graph node.
_BLOCK_ID_SQL = (
    "(shiftright(day, 1) * 2048L + shiftright(lat, 1)) * 2048 + shiftright(lon, 1)"
)


def detect_heat_events(
    forecasts: DataFrame,
    locations: DataFrame,
    warehouses: DataFrame,
    threshold_f: int = HEAT_THRESHOLD_F,
) -> DataFrame:
    """Return one row per connected component of hot cells, with location and warehouse counts.

    A cell is a one-degree grid square on one day. Neighbors are found by an equi-join on fixed
    offsets in space and time, which avoids comparing locations pairwise.
    """
    location_grid = locations.selectExpr(
        "location_id", "int(floor(latitude)) AS lat", "int(floor(longitude)) AS lon"
    ).dropna()
    hot_days = (
        forecasts.filter(f"temp_max_f BETWEEN {threshold_f} AND {PLAUSIBLE_TEMP_F[1]}")
        .join(location_grid, "location_id")
        .selectExpr(
            "location_id", "unix_date(forecast_date) AS day", "lat", "lon", "temp_max_f"
        )
    )
    cells = written(
        hot_days.groupBy(*_CELL_KEY).agg(
            *aliased_columns(peak="max(temp_max_f)", node=_BLOCK_ID_SQL)
        )
    )
    cells = written(
        cells.join(
            connected_components(_build_block_edges(cells)), "node", "left"
        ).selectExpr(*_CELL_KEY, "peak", "coalesce(component, node) AS event")
    )
    affected_locations = (
        hot_days.join(cells, _CELL_KEY)
        .select("event", "location_id")
        .distinct()
        .join(warehouses.groupBy("location_id").count(), "location_id", "left")
    )
    agg_exprs = {
        "end_date": "date_from_unix_date(max(cell.day))",
        "cell_count": "count(cell)",
        "location_count": "count(location_id)",
        "warehouse_count": "coalesce(sum(count), 0)",
        "peak_temp_f": "max(peak)",
    }
    return (
        union_by_name(
            [
                cells.selectExpr("event", "peak", "(day, lat, lon) AS cell"),
                affected_locations,
            ]
        )
        .groupBy("event")
        .agg(*aliased_columns(start="min(cell)", **agg_exprs))
        .selectExpr(
            "date_from_unix_date(start.day) AS start_date",
            "start.lat AS start_lat",
            "start.lon AS start_lon",
            *agg_exprs,
        )
    )


def cluster_climate_profiles(forecasts: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster locations by mean high and mean humidity, excluding days with implausible values."""
    feature_cols = {"mean_temp": "temp_max_f", "mean_humidity": "humidity_avg_pct"}
    valid_forecasts = forecasts.filter(
        forecasts.temp_max_f.between(*PLAUSIBLE_TEMP_F)
        & forecasts.humidity_avg_pct.between(*PLAUSIBLE_HUMIDITY_PCT)
    )
    # Scale to integers before dividing so that equal means are bit-for-bit identical.
    mean_exprs = {
        name: f"double(sum({column}) * 100) / (count(*) * 100)"
        for name, column in feature_cols.items()
    }
    features = valid_forecasts.groupBy("location_id").agg(
        *aliased_columns(**mean_exprs)
    )
    return k_means(
        features,
        list(feature_cols),
        num_clusters,
        start_order=["mean_temp", "location_id"],
    )


def _build_block_edges(cells: DataFrame) -> DataFrame:
    neighbors_sql = ", ".join(
        f"named_struct('day', day + {day_offset}, 'lat', lat + {lat_offset}, 'lon', lon + {lon_offset})"
        for day_offset, lat_offset, lon_offset in _FORWARD_NEIGHBOR_OFFSETS
    )
    candidate_neighbors = cells.selectExpr(
        "node AS src", f"inline(array({neighbors_sql}))"
    )
    return candidate_neighbors.join(cells, _CELL_KEY).selectExpr("src", "node AS dst")
