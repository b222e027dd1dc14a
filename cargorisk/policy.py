"""Business rules: risk bands, recommended actions and forecast plausibility thresholds."""

# Risk levels from least to most severe. A level's index is its score.
LEVELS = ("Unknown", "Low", "Moderate", "High", "Very High")
UNKNOWN, LOW, MODERATE, HIGH, VERY_HIGH = range(len(LEVELS))

# Minimum scores for a risk to require action and to be reported as elevated.
ACTIONABLE = MODERATE
ELEVATED = HIGH

# A band applies when a measure exceeds the cargo's maximum by more than this (°F or % points).
EXCESS_BANDS = {VERY_HIGH: 20, HIGH: 10, MODERATE: 0}

# Minimum daily precipitation probability for each band (%, inclusive).
PRECIPITATION_BANDS = {VERY_HIGH: 80, HIGH: 60, MODERATE: 40}

# Recommended operator action for each risk level.
ACTIONS = {
    "Very High": (
        "IMMEDIATE ACTION REQUIRED — halt warehouse intake/dispatch for this cargo type. "
        "Contact operations manager and initiate emergency temperature/humidity controls."
    ),
    "High": (
        "Escalate to operations manager. Inspect active cargo for signs of spoilage or "
        "degradation. Increase monitoring to every 30 minutes and prepare contingency cooling."
    ),
    "Moderate": (
        "Increase monitoring frequency. Verify refrigeration units are operating within spec "
        "and review cargo placement to minimise ambient exposure."
    ),
    "Low": "Normal operations. Continue standard monitoring schedule.",
    "Unknown": (
        "Risk could not be assessed — verify sensor data and cargo threshold records before "
        "resuming normal operations."
    ),
}

# Forecasts outside these inclusive ranges, or with a different horizon, load with a warning.
PLAUSIBLE_TEMP_F = (-30, 130)
PLAUSIBLE_HUMIDITY_PCT = (0, 100)
HORIZON_DAYS = 7

# Placeholder values for weather codes that appear in forecasts but not yet in the lookup table.
PLACEHOLDER_DESCRIPTION = "WMO code %d — description pending review"
PLACEHOLDER_ATTRIBUTES = {
    "icon": "🌡️",
    "severity_level": 2,
    "category": "Other",
    "color_hex": "#808080",
}

# Maximum length of each stored text column, in characters.
TEXT_LIMITS = {
    "city": 100,
    "state": 50,
    "timezone": 100,
    "description": 255,
    "icon": 10,
    "category": 50,
    "color_hex": 7,
    "warehouse_name": 255,
    "street_address": 255,
    "cargo_name": 255,
    "regulatory_body": 100,
    "temp_risk": 20,
    "humidity_risk": 20,
    "precip_risk": 20,
    "risk_level": 20,
}

# Thresholds (exclusive) for flagging a late payload and a fetch outage at a location.
LATE_AFTER_HOURS = 1
OUTAGE_AFTER_HOURS = 48
