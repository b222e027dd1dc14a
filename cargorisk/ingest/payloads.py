"""Parse and validate weather service responses (payloads).

A payload contains a time axis and five parallel arrays. Every check except the location lookup is
computed within the payload's row, so validation needs no shuffle and invalid payloads are never
exploded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Observation

from cargorisk.functions import clock, packing, readings
from cargorisk.functions.expressions import aliased_columns
from cargorisk.operators.keyed import first_per_key, last_per_key, with_is_orphan
from cargorisk.operators.skew import SHARD, HotKeys
from cargorisk.policy import HORIZON_DAYS, PLAUSIBLE_HUMIDITY_PCT, PLAUSIBLE_TEMP_F
from cargorisk.schema import DAY_KEY, FORECAST_PAYLOADS, VARIABLES
from cargorisk.session import run_concurrently
from cargorisk.sources.scratch import written

# Payload rejection reasons, in the order they are checked.
REJECTION_REASONS = (
    "no_response",
    "bad_axis",
    "missing_variable",
    "bad_length",
    "missing_value",
    "unknown_location",
)

VALIDATION_COLUMNS = (
    "payload_id",
    "accepted",
    "fault",
    "days",
    "null_values",
    "temp_warnings",
    "humidity_warnings",
    "horizon_warning",
)

HAS_WARNING = "(temp_warnings > 0 OR humidity_warnings > 0 OR horizon_warning)"

# Sort orders for selecting the first payload when several cover the same day.
FETCH_ORDER = ("fetched_at", "payload_id")
ARRIVAL_ORDER = ("landed_at", "payload_id")

# 2100-01-01 in epoch seconds. An axis that ends later was sent in a different unit.
_LATEST_AXIS_END = 4_102_444_800

_PAYLOADS_PER_SHARD = 2_000

CODES = "weather_code"
HIGHS = "temperature_2m_max"
LOWS = "temperature_2m_min"
HUMIDITIES = "relative_humidity_2m_mean"

# Payload columns copied to each daily row, and all columns needed to build those rows.
_PAYLOAD_METADATA_COLUMNS = ("payload_id", "location_id", "fetched_at", "landed_at")
_DAY_SOURCE_COLUMNS = (
    *_PAYLOAD_METADATA_COLUMNS,
    "local_start",
    "day_length",
    *VARIABLES,
)
_FORECAST_DATE_SQL = clock.wall_clock_date(
    "local_start + CAST(day AS BIGINT) * day_length"
)


def find_skewed_locations(payloads: DataFrame) -> HotKeys:
    """Find locations with so many payloads that joins on their revisions must be sharded."""
    return HotKeys(payloads, ["location_id"], _PAYLOADS_PER_SHARD)


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id``, since a response can land more than once."""
    return payloads.dropDuplicates(["payload_id"])


def expand_series(payloads: DataFrame) -> DataFrame:
    """Explode well-formed payloads into one row per time step, with local time and raw values."""
    element_exprs = {name: f"get(daily.{name}, seq)" for name in VARIABLES}
    local_time = clock.wall_clock_time(
        "local_start + CAST(seq AS BIGINT) * daily.interval_s"
    )
    return (
        _validate_time_axis(deduplicate_payloads(payloads))
        .selectExpr(
            "*", f"posexplode(IF(shape_fault IS NULL, daily.{CODES}, NULL)) AS (seq, _)"
        )
        .selectExpr(
            "payload_id",
            "seq",
            "location_id",
            f"{local_time} AS local_time",
            *(
                f"IF({readings.is_finite(value)}, {value}, NULL) AS {name}"
                for name, value in element_exprs.items()
            ),
        )
    )


def normalize_days(payloads: DataFrame) -> DataFrame:
    """Return daily rows in the storage schema for every well-formed payload, accepted or not."""
    return to_stored_values(
        _explode_days(deduplicate_payloads(inspect_payloads(payloads)), "true")
    )


def get_days_with_warnings(payloads: DataFrame) -> DataFrame:
    """Return normalized days for the few payloads with range warnings, shuffling only those."""
    days = _explode_days(
        inspect_payloads(payloads), "temp_warnings + humidity_warnings > 0"
    )
    return to_stored_values(days).distinct()


def validate_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``inspect_payloads`` columns and ``VALIDATION_COLUMNS`` to each payload row."""
    fault = """CASE WHEN shape_fault IS NOT NULL THEN shape_fault
                    WHEN null_values > 0 THEN 'missing_value'
                    WHEN is_orphan THEN 'unknown_location' END"""
    inspected = with_is_orphan(
        inspect_payloads(payloads), locations, "location_id", spread_by="payload_id"
    )
    return inspected.selectExpr(
        "*", f"{fault} AS fault", f"{fault} IS NULL AS accepted"
    )


def select_first_daily_forecasts(
    payloads: DataFrame,
    locations: DataFrame,
    order_by: Sequence[str] = FETCH_ORDER,
    variables: Iterable[str] = tuple(VARIABLES),
) -> DataFrame:
    """Return one row per location and date, from the first accepted payload that covers it.

    ``order_by`` names a timestamp column and a tiebreaker ID. Revisions are dropped before the
    location join, so frequently fetched locations do not skew it. Pass fewer ``variables`` to
    keep the rest out of the shuffle.
    """
    candidates = explode_ranked_days(
        inspect_payloads(payloads), "null_values = 0", order_by
    )
    return filter_known_locations(
        _select_first_complete_days(candidates, order_by, variables), locations
    )


def validate_and_select_forecasts(
    payloads: DataFrame,
    locations: DataFrame,
    result_exprs: Sequence[str],
    order_by: Sequence[str] = FETCH_ORDER,
    variables: Sequence[str] = tuple(VARIABLES),
) -> tuple[DataFrame, DataFrame]:
    """Return validation results for each distinct payload, and the first daily forecasts.

    ``result_exprs`` are evaluated on the output of ``validate_payloads``. The forecasts match
    ``select_first_daily_forecasts``.

    The two outputs use separate passes. In a single aggregation, the strings and arrays in the
    validation results would force every task to sort all revisions of its days.
    """
    validated = validate_payloads(payloads, locations)
    all_results = validated.selectExpr(
        "payload_id", f"struct({', '.join(result_exprs)}) AS verdict"
    )
    results = first_per_key(all_results, ["payload_id"], ["verdict"]).select(
        "verdict.*"
    )
    days = _select_first_complete_days(
        explode_ranked_days(validated, "accepted", order_by), order_by, variables
    )
    write_jobs = (partial(written, df) for df in (results, days))
    return tuple(run_concurrently(payloads.sparkSession, *write_jobs))


def split_by_validity(
    payloads: DataFrame,
    locations: DataFrame,
    order_by: Sequence[str],
    metrics: Mapping[str, str],
) -> tuple[DataFrame, DataFrame, dict[str, Any]]:
    """Return first daily forecasts, rejected payloads with ``fault``, and metrics in one pass.

    ``metrics`` are expressions over ``accepted``, ``fault``, ``warned`` and ``steps``, summed
    across distinct payloads. Each location's payloads are sorted by ``order_by``, one compact row
    each. Duplicates are then adjacent, and a day covered by the previous payload cannot be first,
    so only the few remaining days are compared.

    The metrics also include ``refused_since``, the earliest ``landed_at`` of a rejected payload in
    epoch microseconds.
    """
    rejection_struct = f"struct({', '.join(FORECAST_PAYLOADS.columns)}, fault)"
    layout = _packed_column_layout(VARIABLES)
    validated = validate_payloads(payloads, locations).selectExpr(
        "location_id",
        *order_by,
        "accepted",
        "fault",
        f"{HAS_WARNING} AS warned",
        "steps",
        "days",
        "local_start",
        "day_length",
        f"IF(accepted, NULL, {rejection_struct}) AS refusal",
        *(
            f"IF(accepted, {_pack_daily_variables(names)}, NULL) AS {column}"
            for column, names in layout.items()
        ),
    )
    observation = Observation()
    deduplicated_sums = {
        name: f"sum(IF(is_copy, 0, {expr}))" for name, expr in metrics.items()
    }
    earliest_rejection = "min(IF(is_copy, NULL, unix_micros(refusal.landed_at)))"
    is_covered = "(forecast_date BETWEEN covered_from AND covered_to) IS TRUE"
    pruned = written(
        _with_previous_payload(
            find_skewed_locations(payloads).deal(validated, "payload_id"), order_by
        )
        .observe(
            observation,
            *aliased_columns(**deduplicated_sums, refused_since=earliest_rejection),
        )
        .selectExpr("*", f"posexplode_outer({next(iter(layout))}) AS (day, _)")
        .selectExpr("*", f"{_FORECAST_DATE_SQL} AS forecast_date")
        .filter(f"NOT IF(accepted, {is_covered}, is_copy)")
        .selectExpr(
            *DAY_KEY,
            *order_by,
            *(f"get({column}, day) AS {column}" for column in layout),
            "refusal",
        )
    )
    candidates = pruned.filter("forecast_date IS NOT NULL")
    ranked = candidates.selectExpr(
        "*", f"{packing.timestamp_sort_key(*order_by)} AS rank"
    )
    rejected = pruned.filter("forecast_date IS NULL").select("refusal.*")
    return (
        _select_first_packed_values(ranked, order_by, layout),
        rejected,
        observation.get,
    )


def get_latest_payload_days(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Return daily rows from the most recently fetched accepted payload for each location."""
    is_complete = "null_values = 0 AND days > 0"
    inspected = inspect_payloads(payloads).selectExpr(
        *_DAY_SOURCE_COLUMNS, f"{is_complete} AS complete"
    )
    latest = last_per_key(inspected, ["location_id"], ["complete", *FETCH_ORDER])
    return to_stored_values(
        _explode_days(filter_known_locations(latest, locations), "complete")
    )


def get_complete_days(
    payloads: DataFrame, only_if: str = "true", once: bool = False
) -> DataFrame:
    """Return daily rows with raw values from valid payloads, skipping the location check.

    ``lead_days`` is the offset from the payload's first day. ``only_if`` is an extra predicate on
    the output of ``inspect_payloads``. ``once`` deduplicates payloads at the cost of a shuffle,
    which is unnecessary when selecting a first or last row.
    """
    inspected = (
        deduplicate_payloads(inspect_payloads(payloads))
        if once
        else inspect_payloads(payloads)
    )
    return _explode_days(inspected, f"null_values = 0 AND {only_if}")


def explode_ranked_days(
    inspected: DataFrame, condition: str, order_by: Sequence[str]
) -> DataFrame:
    """Explode matching payloads into daily rows with a ``rank`` sort key from ``order_by``."""
    ranked = inspected.selectExpr(
        "*", f"{packing.timestamp_sort_key(*order_by)} AS rank"
    )
    return _explode_days(ranked, condition, "rank")


def to_stored_values(days: DataFrame) -> DataFrame:
    """Convert raw variables to integer weather codes and measures with two decimal places."""
    return days.selectExpr(
        *(_stored_value(name) if name in VARIABLES else name for name in days.columns)
    )


def filter_known_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep the rows whose location exists.

    Location IDs are unique, so an inner join acts as a filter. Spark would push a semi join below
    the steps that reduce its input.
    """
    return rows.join(locations.selectExpr("location_id"), "location_id")


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's arrays downsampled to one value per day, and their quality metrics.

    A malformed payload has a ``shape_fault``, no days and zero for all counts. ``null_<column>``
    counts the days without a valid value for that forecast column.
    """
    high, low, humidity = (
        readings.round_measure(value) for value in ("high", "low", "value")
    )
    temp_warnings = _count_matching(
        f"zip_with({HIGHS}, {LOWS}, (high, low) -> {readings.has_implausible_temperature(high, low)})",
        "value",
        none_if=readings.all_between(PLAUSIBLE_TEMP_F, HIGHS, LOWS),
    )
    humidity_warnings = _count_matching(
        HUMIDITIES,
        readings.is_implausible_humidity(humidity),
        none_if=readings.all_between(PLAUSIBLE_HUMIDITY_PCT, HUMIDITIES),
    )
    null_counts = {
        f"null_{column}": _count_invalid_values(name)
        for name, column in VARIABLES.items()
    }
    return (
        _validate_time_axis(payloads)
        .selectExpr(
            "*", *(f"{_downsample_to_daily(name)} AS {name}" for name in VARIABLES)
        )
        .selectExpr(
            "*",
            f"IF(shape_fault IS NULL, size(daily.{CODES}), 0) AS steps",
            f"greatest(daily.interval_s, {clock.DAY_SECONDS}) AS day_length",
            f"CAST(size({CODES}) AS BIGINT) AS days",
            f"size({CODES}) NOT IN (0, {HORIZON_DAYS}) AS horizon_warning",
            f"{temp_warnings} AS temp_warnings",
            f"{humidity_warnings} AS humidity_warnings",
            *(f"{count} AS {name}" for name, count in null_counts.items()),
        )
        .selectExpr("*", f"{' + '.join(null_counts)} AS null_values")
    )


def _validate_time_axis(payloads: DataFrame) -> DataFrame:
    """Add ``shape_fault`` and, for well-formed payloads, ``local_start`` in wall-clock seconds."""
    valid_axis = f"""daily.time_start >= 0 AND daily.time_start < daily.time_end
        AND daily.time_end <= {_LATEST_AXIS_END} AND daily.interval_s > 0
        AND {clock.is_iana_zone_name(payloads.sparkSession, "timezone")}"""
    n_steps = "ceil(try_divide(CAST(daily.time_end AS DOUBLE) - daily.time_start, daily.interval_s))"
    sizes = ", ".join(f"size(daily.{name})" for name in VARIABLES)
    shape_fault = f"""CASE
        WHEN daily IS NULL THEN 'no_response'
        WHEN ({valid_axis}) IS NOT TRUE THEN 'bad_axis'
        WHEN {" OR ".join(f"daily.{name} IS NULL" for name in VARIABLES)} THEN 'missing_variable'
        WHEN least({sizes}) <> {n_steps} OR greatest({sizes}) <> {n_steps} THEN 'bad_length' END"""
    local_start = clock.wall_clock_seconds("daily.time_start", "timezone")
    return payloads.selectExpr("*", f"{shape_fault} AS shape_fault").selectExpr(
        "*", f"IF(shape_fault IS NULL, {local_start}, NULL) AS local_start"
    )


def _downsample_to_daily(variable: str) -> str:
    """Build SQL that downsamples a variable's array to the first step of each local day."""
    step_time = "local_start + CAST(step AS BIGINT) * daily.interval_s"
    is_day_start = (
        f"step = 0 OR pmod({step_time}, {clock.DAY_SECONDS}) < daily.interval_s"
    )
    return f"""CASE WHEN shape_fault IS NOT NULL THEN array()
                    WHEN daily.interval_s >= {clock.DAY_SECONDS} THEN daily.{variable}
                    ELSE filter(daily.{variable}, (value, step) -> {is_day_start}) END"""


def _explode_days(
    inspected: DataFrame, condition: str, *extra_columns: str
) -> DataFrame:
    """Explode payloads matching ``condition`` into one row per day.

    The condition is evaluated inside the generator. As a filter it would be pushed down to the
    scan, duplicating every expression that ``inspect_payloads`` computes.
    """
    return inspected.selectExpr(
        "*", f"posexplode(IF({condition}, {CODES}, NULL)) AS (day, _)"
    ).selectExpr(
        *_PAYLOAD_METADATA_COLUMNS,
        *extra_columns,
        f"{_FORECAST_DATE_SQL} AS forecast_date",
        f"datediff({_FORECAST_DATE_SQL}, {clock.wall_clock_date('local_start')}) AS lead_days",
        *(f"get({name}, day) AS {name}" for name in VARIABLES),
    )


def _with_previous_payload(sharded: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Compare each validated payload with the previous one by location, shard and ``accepted``.

    Adds the duplicate flag ``is_copy``, and the previous payload's date range as ``covered_from``
    and ``covered_to`` if that range has no gaps.
    """
    order_sql = ", ".join(order_by)
    window = f"OVER (PARTITION BY location_id, {SHARD}, accepted ORDER BY {order_sql})"
    first_date = f"IF(day_length = {clock.DAY_SECONDS}, {clock.wall_clock_date('local_start')}, NULL)"
    is_duplicate = " AND ".join(
        f"lag({name}) {window} <=> {name}" for name in ("accepted", *order_by)
    )
    return sharded.selectExpr(
        "*",
        f"{is_duplicate} AS is_copy",
        f"lag({first_date}) {window} AS covered_from",
        f"lag(date_add({first_date}, int(days) - 1)) {window} AS covered_to",
    )


def _select_first_complete_days(
    candidates: DataFrame, order_by: Sequence[str], variables: Iterable[str]
) -> DataFrame:
    """Return the stored values of the first candidate for each location and date.

    ``candidates`` are rows from ``explode_ranked_days`` with no missing values. The values are
    packed so that a task holds one entry per day instead of every revision.
    """
    layout = _packed_column_layout(variables)
    packed = candidates.selectExpr(
        "*",
        *(f"{_pack_variables(names)} AS {column}" for column, names in layout.items()),
    )
    return _select_first_packed_values(packed, order_by, layout)


def _select_first_packed_values(
    candidates: DataFrame, order_by: Sequence[str], layout: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select the row with the lowest ``rank`` per location and date, and unpack its values."""
    timestamp_column, id_column = order_by
    aggregates = {
        timestamp_column: packing.earliest_timestamp(timestamp_column),
        id_column: f"min_by({id_column}, rank)",
    }
    value_exprs = []
    for column, names in layout.items():
        aggregates[column] = f"min_by({column}, rank)"
        for field_index, name in enumerate(names):
            field = packing.unpack_field(column, field_index)
            value = (
                f"bigint({field})" if name == CODES else readings.from_hundredths(field)
            )
            value_exprs.append(f"{value} AS {VARIABLES[name]}")
    return (
        candidates.groupBy(*DAY_KEY)
        .agg(*aliased_columns(**aggregates))
        .selectExpr(*DAY_KEY, *order_by, *value_exprs)
    )


def _packed_column_layout(variables: Iterable[str]) -> dict[str, tuple[str, ...]]:
    """Map each packed column name to the variables it holds."""
    groups = batched(variables, packing.FIELDS_PER_WORD)
    return {f"word_{index}": names for index, names in enumerate(groups)}


def _pack_variables(variables: Sequence[str], day: int | str | None = None) -> str:
    """Build SQL that packs valid values of ``variables``. For arrays, pass the ``day`` index."""
    values = {
        name: name if day is None else f"get({name}, {day})" for name in variables
    }
    return packing.pack_fields(
        *(
            value if name == CODES else readings.to_hundredths(value)
            for name, value in values.items()
        )
    )


def _pack_daily_variables(variables: Sequence[str]) -> str:
    """Build SQL for an array with one ``_pack_variables`` value per day.

    The usual one-week horizon is unrolled because Spark lambdas are slow.
    """
    unrolled = ", ".join(_pack_variables(variables, day) for day in range(HORIZON_DAYS))
    fallback = f"transform({CODES}, (_, day) -> {_pack_variables(variables, 'day')})"
    return f"IF(days = {HORIZON_DAYS}, array({unrolled}), {fallback})"


def _stored_value(variable: str) -> str:
    convert = readings.to_code if variable == CODES else readings.to_measure
    return f"{convert(variable)} AS {VARIABLES[variable]}"


def _count_invalid_values(variable: str) -> str:
    fits_type = readings.fits_code if variable == CODES else readings.fits_measure
    all_in_range = readings.all_between((-999, 999), variable)
    return _count_matching(
        variable, f"({fits_type('value')}) IS NOT TRUE", none_if=all_in_range
    )


def _count_matching(array_expr: str, condition: str, none_if: str) -> str:
    """Build SQL that counts the array elements matching ``condition``.

    Spark interprets lambdas instead of compiling them, so the cheap ``none_if`` check
    short-circuits when nothing can match. Nearly every payload takes this fast path.
    """
    return f"IF({none_if}, 0L, size(filter({array_expr}, value -> {condition})))"
