"""The four reporting views as DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.expressions import aliased_columns, sum_columns
from cargorisk.functions.risk import score_to_level
from cargorisk.operators.keyed import with_is_orphan
from cargorisk.operators.skew import HotKeys
from cargorisk.policy import HIGH, LEVELS, LOW, MODERATE, UNKNOWN, VERY_HIGH
from cargorisk.reports.filters import filter_by_values
from cargorisk.schema import (
    ASSESSMENT_KEY,
    DAILY_FORECASTS,
    DAY_KEY,
    LEVEL_COLUMNS,
    MEASURES,
    PAIR_KEY,
    RISK_ASSESSMENTS,
    WEATHER_CODES,
    WEATHER_COLUMNS,
    TableSource,
)
from cargorisk.scoring.inventory import Inventory, with_levels, with_stored_scores
from cargorisk.sources.store import is_imported

# The count columns of the views. Unknown has none; it shows only in totals.
COUNT_COLUMNS = {
    VERY_HIGH: "very_high_count",
    HIGH: "high_count",
    MODERATE: "moderate_count",
    LOW: "low_count",
}
ALL_COUNT_COLUMNS = {**COUNT_COLUMNS, UNKNOWN: "unknown_count"}

_FORECAST_COLUMNS = ["forecast_id", "forecast_date"]

_MEASURE_ALIASES = {
    "temp_max_f": "actual_temp",
    "humidity_avg_pct": "actual_humidity",
    "precipitation_prob_pct": "actual_precip_prob",
}

VIEW_NAMES = (
    "daily_forecast",
    "risk_assessments",
    "warehouse_summary",
    "executive_kpis",
)

DETAIL_COLUMNS = (
    "warehouse_id",
    "cargo_type_id",
    "forecast_date",
    "location_id",
    "warehouse_name",
    "street_address",
    "cargo_name",
    "regulatory_body",
    "cargo_temp_threshold",
    "cargo_humidity_threshold",
    *_MEASURE_ALIASES.values(),
    *LEVEL_COLUMNS,
    "recommended_action",
    "weather_description",
    "weather_icon",
    "weather_category",
)


class Views:
    """The views over forecasts that are scored as they are read, under the current limits.

    No assessment table is involved: names, limits and weather travel through the one join that
    scores, and a filter on dates or names reaches the scans.

    Besides the four views there are three working tables for the report pages, from the finest to
    the coarsest: ``detail``, ``tally`` and ``day_counts``. A panel takes the coarsest that will do.
    ``location_ids``, if any are given, narrow all of them.
    """

    # What puts the rows of ``detail`` in a definite order.
    DETAIL_KEY: tuple[str, ...] = ASSESSMENT_KEY

    def __init__(self, source: TableSource, location_ids: Collection[int] = ()):
        self._source = source
        self.forecasts = filter_by_values(
            source.read(DAILY_FORECASTS), location_id=location_ids
        )

    @cached_property
    def daily_forecast(self) -> DataFrame:
        """Each forecast day with its weather code's attributes; an unlisted code drops the day."""
        return self._with_weather(self.forecasts)

    @cached_property
    def risk_assessments(self) -> DataFrame:
        """Every assessment with its warehouse, cargo limits, forecast values and weather."""
        scored = with_levels(self._inventory.assess_with_ids(self.daily_forecast))
        return scored.withColumnsRenamed(_MEASURE_ALIASES).selectExpr(
            "risk_id", *DETAIL_COLUMNS
        )

    @cached_property
    def warehouse_summary(self) -> DataFrame:
        """Level counts per day and warehouse name, whatever the weather code."""
        return summarize_warehouses(self._by_warehouse)

    @cached_property
    def executive_kpis(self) -> DataFrame:
        """Each location's daily weather beside its level counts, which are 0 without cargo."""
        return self.day_counts.selectExpr(
            *DAY_KEY,
            *MEASURES,
            "weather_description",
            "weather_icon",
            f"{total_count_sql(ALL_COUNT_COLUMNS)} AS total_assessments",
            *COUNT_COLUMNS.values(),
            f"coalesce({worst_score(ALL_COUNT_COLUMNS)}, {UNKNOWN}) AS max_risk_score",
        )

    @cached_property
    def detail(self) -> DataFrame:
        """The rows of ``risk_assessments``, with the score of each level and without an id."""
        return with_levels(
            self._inventory.assess(self.daily_forecast)
        ).withColumnsRenamed(_MEASURE_ALIASES)

    @cached_property
    def tally(self) -> DataFrame:
        """``detail`` without the warehouse: a row stands for ``assessments`` equal rows of it."""
        scored = with_levels(self._inventory.assess_sites(self.daily_forecast))
        return scored.withColumnsRenamed(
            {**_MEASURE_ALIASES, "warehouse_count": "assessments"}
        )

    @cached_property
    def day_counts(self) -> DataFrame:
        """``daily_forecast`` with the number of assessments at each of the five levels."""
        return self._with_weather(self.counted_forecasts, *ALL_COUNT_COLUMNS.values())

    @cached_property
    def detail_counts(self) -> DataFrame:
        """``day_counts`` of only the rows in ``detail``. A day without a forecast has a null id."""
        return self.day_counts

    @cached_property
    def counted_forecasts(self) -> DataFrame:
        """Every forecast, whatever its weather code, with its five level counts."""
        rated = self._inventory.assess_sites(self.forecasts, keep_unassessed=True)
        counts = _level_count_aggregates(
            ALL_COUNT_COLUMNS, weight="coalesce(warehouse_count, 0)"
        )
        # As aggregates rather than keys, the measures that a panel does not use are never read.
        weather = aliased_columns(
            **{name: f"first({name})" for name in WEATHER_COLUMNS}
        )
        return rated.groupBy("location_id", *_FORECAST_COLUMNS).agg(*weather, *counts)

    @cached_property
    def assessed_holdings(self) -> DataFrame:
        """The warehouses and cargo types that occur in ``detail``, found without scoring."""
        return self._inventory.holdings_at(
            self.daily_forecast.select("location_id").distinct()
        )

    @cached_property
    def _by_warehouse(self) -> DataFrame:
        return self._inventory.assess(self.forecasts)

    @cached_property
    def _inventory(self) -> Inventory:
        return Inventory.of(self._source)

    def _with_weather(self, forecasts: DataFrame, *others: str) -> DataFrame:
        return forecasts.join(
            self._source.read(WEATHER_CODES), "weather_code_id"
        ).selectExpr(
            "forecast_id",
            *DAY_KEY,
            *MEASURES,
            "description AS weather_description",
            "icon AS weather_icon",
            "category AS weather_category",
            "severity_level AS weather_severity",
            "color_hex",
            *others,
        )


class StoredViews(Views):
    """The views over stored assessments: levels as they were scored, beside today's limits.

    Every stored row counts, also where a day was assessed twice. Its location is that of its
    forecast, even if its warehouse has moved since. A row whose warehouse, cargo type, forecast or
    weather code is unknown is not in the detail, though the other views may count it.
    """

    DETAIL_KEY = (*ASSESSMENT_KEY, "risk_id")

    def __init__(self, source: TableSource, location_ids: Collection[int] = ()):
        super().__init__(source, location_ids)
        self._assessments = source.read(RISK_ASSESSMENTS)
        self._tally_lock = Lock()
        # A load stores each row with its forecast's date and location. Joining on those too
        # lets filters prune both tables. Of imported rows, only the forecast id can be relied on.
        self._imported = is_imported(source, RISK_ASSESSMENTS)
        self._link = (
            ["forecast_id"] if self._imported else ["location_id", *_FORECAST_COLUMNS]
        )
        if not self._imported:
            self._assessments = filter_by_values(
                self._assessments, location_id=location_ids
            )
            return
        self._assessments = self._assessments.drop("location_id")
        if location_ids:
            self._assessments = self._assessments.join(
                self.forecasts, self._link, "left_semi"
            )

    @cached_property
    def risk_assessments(self) -> DataFrame:
        return self.detail.selectExpr("risk_id", *DETAIL_COLUMNS)

    @cached_property
    def detail(self) -> DataFrame:
        hot = (
            HotKeys(self._assessments, self._link)
            if self._imported
            else self._inventory.hubs
        )
        # Limits are joined first, so that a filter on the cargo applies before any shuffle.
        rows = self._with_limits(self._assessments).join(
            self._warehouses, "warehouse_id"
        )
        return hot.join(
            rows, self._weather, spread_by="warehouse_id", also_on=self._link[1:]
        )

    @property
    def tally(self) -> DataFrame:
        # Building it runs a job, which pages that are built side by side should share.
        with self._tally_lock:
            return self._tally

    @cached_property
    def detail_counts(self) -> DataFrame:
        counts = self.tally.groupBy(*DAY_KEY).agg(
            *_level_count_aggregates(ALL_COUNT_COLUMNS, "assessments")
        )
        return _fill_null_counts(
            self.daily_forecast.join(counts, list(DAY_KEY), "full")
        )

    @cached_property
    def counted_forecasts(self) -> DataFrame:
        per_forecast = with_stored_scores(self._assessments).groupBy(*self._link)
        counts = per_forecast.agg(*_level_count_aggregates(ALL_COUNT_COLUMNS))
        return _fill_null_counts(self.forecasts.join(counts, self._link, "left"))

    @cached_property
    def assessed_holdings(self) -> DataFrame:
        pairs = self._with_known(self._weather, self._link).select(*PAIR_KEY).distinct()
        named_pairs = pairs.join(self._inventory.warehouses, "warehouse_id")
        return named_pairs.join(self._inventory.limits, "cargo_type_id")

    @cached_property
    def _by_warehouse(self) -> DataFrame:
        return with_stored_scores(self._assessments).join(
            self._warehouses, "warehouse_id"
        )

    @cached_property
    def _tally(self) -> DataFrame:
        """Each stored row stands for itself, since grouping them would take a second shuffle."""
        rows = self._with_limits(self._with_known(self._warehouses, ["warehouse_id"]))
        return rows.join(self._weather, self._link).selectExpr(
            "* EXCEPT (risk_id, warehouse_id, recommended_action)", "1L AS assessments"
        )

    @cached_property
    def _warehouses(self) -> DataFrame:
        return self._inventory.warehouses.drop("location_id")

    @cached_property
    def _weather(self) -> DataFrame:
        """``daily_forecast`` as the assessments join it, each of which keeps its own date."""
        days = self.daily_forecast.withColumnsRenamed(_MEASURE_ALIASES)
        return days.drop("forecast_date") if self._imported else days

    def _with_limits(self, assessments: DataFrame) -> DataFrame:
        return with_stored_scores(assessments).join(
            self._inventory.limits, "cargo_type_id"
        )

    def _with_known(self, parents: DataFrame, key: list[str]) -> DataFrame:
        """The assessments that refer to one of the parents.

        Imported rows look up the dangling ids, and so need no shuffle. Finding those reads every
        date, which for a load's own rows would undo the pruning by date and location.
        """
        if not self._imported:
            return self._assessments.join(parents, key, "left_semi")
        flagged = with_is_orphan(self._assessments, parents, *key, spread_by="risk_id")
        return flagged.filter("NOT is_orphan").drop("is_orphan")


def total_count_sql(scores: Iterable[int]) -> str:
    """SQL text of the sum of the count columns of some scores."""
    return (
        "(" + " + ".join(["0L", *(ALL_COUNT_COLUMNS[score] for score in scores)]) + ")"
    )


def worst_score(scores: Iterable[int]) -> str:
    """SQL text of the highest of some scores whose count is above 0; null if there is none."""
    present = (f"IF({ALL_COUNT_COLUMNS[score]} > 0, {score}, NULL)" for score in scores)
    return f"array_max(array({', '.join(['CAST(NULL AS INT)', *present])}))"


def unpivot_level_counts(rows: DataFrame, key: str) -> DataFrame:
    """Turn the four count columns into four rows of ``risk_level`` and ``assessments``."""
    cells = ", ".join(
        f"'{LEVELS[score]}', {name}" for score, name in COUNT_COLUMNS.items()
    )
    levels = f"stack({len(COUNT_COLUMNS)}, {cells}) AS (risk_level, assessments)"
    return rows.selectExpr(key, levels)


def summarize_warehouses(
    scored: DataFrame, by: Sequence[str] = ("warehouse_name",)
) -> DataFrame:
    """Count scored rows by level, per day and ``by``. By default, namesakes merge.

    ``worst_level_by_score`` is the most severe level present. ``worst_risk_level`` is the last in
    alphabetical order, which is not the same; it is there for clients that already read it.
    """
    group = ["forecast_date", *by]
    # Sets of 64 neighbouring cargo ids are kept as bits. That counts distinct types exactly while
    # shuffling about one row per group, where COUNT(DISTINCT) would shuffle every assessment.
    blocks = scored.groupBy(*group, F.expr("shiftright(cargo_type_id, 6)")).agg(
        *aliased_columns(
            cargo_bits="bit_or(shiftleft(1L, CAST(cargo_type_id & 63 AS INT)))",
            score_bits="bit_or(shiftleft(1, risk_score))",
            max_risk_score="max(risk_score)",
        ),
        *_level_count_aggregates(COUNT_COLUMNS),
    )
    last_present = " ".join(
        f"WHEN getbit(bit_or(score_bits), {LEVELS.index(level)}) = 1 THEN '{level}'"
        for level in sorted(LEVELS, reverse=True)
    )
    return (
        blocks.groupBy(*group)
        .agg(
            *aliased_columns(cargo_types_stored="sum(bit_count(cargo_bits))"),
            *sum_columns(*COUNT_COLUMNS.values()),
            *aliased_columns(max_risk_score="max(max_risk_score)"),
            *aliased_columns(worst_risk_level=f"CASE {last_present} END"),
        )
        .withColumn("worst_level_by_score", score_to_level("max_risk_score"))
    )


def _fill_null_counts(counted: DataFrame) -> DataFrame:
    return counted.fillna(0, list(ALL_COUNT_COLUMNS.values()))


def _level_count_aggregates(
    columns: Mapping[int, str], weight: str = "1L"
) -> list[Column]:
    """An aggregate for each count column, over rows that stand for ``weight`` assessments."""
    return aliased_columns(
        **{
            name: f"sum(IF(risk_score = {score}, {weight}, 0L))"
            for score, name in columns.items()
        }
    )
