"""Synthetic data for one location, with a week of forecasts at the risk-level thresholds."""

from __future__ import annotations

from tests.builders import day, payload

# Typical storage ranges (°F, % humidity) and regulators for five cargo types.
CARGO = [
    (1, "Pharmaceuticals", 35.6, 46.4, 30, 60, "FDA"),
    (2, "Fresh Produce", 32.0, 39.2, 85, 95, "USDA"),
    (3, "Frozen Goods", -99.0, -0.4, 0, 100, "FDA"),
    (4, "Dairy", 33.8, 39.2, 70, 80, "FDA"),
    (5, "Vaccines & Biologics", 35.6, 46.4, 35, 55, "WHO"),
]
CARGO_BY_WAREHOUSE = {1: (1, 5), 2: (2, 3, 4), 3: (2, 3, 4), 4: (1, 5), 5: (1, 5)}
PAIRS = [
    (warehouse, cargo)
    for warehouse, cargo_ids in CARGO_BY_WAREHOUSE.items()
    for cargo in cargo_ids
]
WAREHOUSES = [
    (warehouse, f"Depot {warehouse}", f"{warehouse} Quay", 1)
    for warehouse in CARGO_BY_WAREHOUSE
]
LOCATIONS = [(1, "Ashby", "Mereland", 38.2, -85.7, "UTC")]
CODES = [(code, f"Sky {code}") for code in (0, 1, 2, 3, 61, 71, 95)]
UNLISTED_CODE = 66

# Code, high, low, humidity, precipitation; then expected risk levels for precipitation, cargo 1-5.
WEEK = [
    (0, -0.40, -10.0, 55.00, 39.99, "L", "LLLLL"),
    (71, 19.60, 5.0, 65.00, 40.00, "M", "MLHLM"),
    (3, 39.20, 25.0, 75.00, 59.99, "M", "HLVLH"),
    (61, 46.40, 33.0, 70.00, 60.00, "H", "MMVMH"),
    (UNLISTED_CODE, 56.40, 31.0, 80.01, 79.99, "H", "VHVHV"),
    (95, 66.41, 50.0, 50.00, 80.00, "V", "VVVVV"),
    (2, 49.21, 38.0, 58.00, 0.00, "L", "MHVHM"),
]
DATES = [day("2024-03-01", offset) for offset in range(len(WEEK))]
_LEVELS = {"L": "Low", "M": "Moderate", "H": "High", "V": "Very High"}


def expected_levels() -> list[tuple]:
    """Return (warehouse, cargo, date, precipitation level, overall level) for all 84 assessments."""
    return sorted(
        (
            warehouse,
            cargo,
            date,
            _LEVELS[precip_level],
            _LEVELS[overall_levels[cargo - 1]],
        )
        for date, (*_, precip_level, overall_levels) in zip(DATES, WEEK, strict=True)
        for warehouse, cargo in PAIRS
    )


def build_stored_tables() -> dict[str, list]:
    """Build the master data and forecasts as stored tables, with every weather code listed."""
    return {
        "locations": LOCATIONS,
        "weather_codes": [*CODES, (UNLISTED_CODE, "Sleet", "🌨")],
        "cargo_types": CARGO,
        "warehouses": WAREHOUSES,
        "warehouse_cargo": PAIRS,
        "daily_forecasts": [
            (n, 1, DATES[n], *weather[:5]) for n, weather in enumerate(WEEK)
        ],
    }


def build_input_tables(**overrides: list) -> dict[str, list]:
    """Build one feed delivery and one forecast payload; ``overrides`` replace whole tables."""
    code, high, low, humidity, precip, *_ = zip(*WEEK, strict=True)
    week_payload = payload(
        1, code=code, high=high, low=low, humidity=humidity, precip=precip
    )
    tables = {
        "locations": LOCATIONS,
        "forecast_payloads": [week_payload],
        "warehouse_feed": WAREHOUSES,
        "cargo_feed": CARGO,
        "pair_feed": PAIRS,
        "code_feed": CODES,
        **overrides,
    }
    return {
        name: (
            [(n, 1, *row) for n, row in enumerate(rows)]
            if name.endswith("_feed")
            else rows
        )
        for name, rows in tables.items()
    }
