"""Date and time arithmetic that is independent of the session time zone.

Each function takes and returns Spark SQL expression strings. Wall-clock times are represented as
seconds since 1970-01-01 00:00 local time, so adding a day always gives the next date, even across
a daylight saving time (DST) transition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DAY_SECONDS = 86_400
HOUR_MICROS = 3_600_000_000

# IANA names missing from Java's zone list. Spark supports all of them except ROC.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST", "ROC")


def is_iana_zone_name(spark: SparkSession, zone: str) -> str:
    """Check whether a string is an exact IANA zone name, rather than an offset or abbreviation."""
    zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    names = {
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    return f"{zone} IN ('" + "', '".join(sorted(names.union(_UNLISTED_ZONES))) + "')"


def wall_clock_seconds(epoch_seconds: str, zone: str) -> str:
    """Convert epoch seconds to wall-clock seconds in ``zone``, which must be a valid time zone."""
    spark_zone = f"IF({zone} = 'ROC', 'Asia/Taipei', {zone})"
    return f"unix_seconds(from_utc_timestamp(timestamp_seconds({epoch_seconds}), {spark_zone}))"


def wall_clock_time(seconds: str) -> str:
    """Convert wall-clock seconds to a TIMESTAMP_NTZ."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({seconds}) * INTERVAL '1' SECOND"


def wall_clock_date(seconds: str) -> str:
    """Convert wall-clock seconds to a date."""
    return f"date_from_unix_date(CAST(floor(({seconds}) / {DAY_SECONDS}) AS INT))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return wall_clock_date(f"unix_seconds({timestamp})")


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed time between two timestamps, in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"
