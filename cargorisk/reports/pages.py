"""The three report pages. Each applies one set of filters and returns a DataFrame per panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.display import NOT_AVAILABLE, format_measure
from cargorisk.functions.expressions import aliased_columns, sum_columns
from cargorisk.functions.risk import score_to_level
from cargorisk.operators.keyed import first_per_key, union_by_name
from cargorisk.policy import ACTIONABLE, ELEVATED, LEVELS, VERY_HIGH
from cargorisk.reports.filters import (
    Day,
    filter_date_range,
    get_max_date,
    get_latest_day,
    filter_by_values,
    filter_by_date,
)
from cargorisk.reports.views import (
    ALL_COUNT_COLUMNS,
    COUNT_COLUMNS,
    Views,
    unpivot_level_counts,
    total_count_sql,
    worst_score,
)
from cargorisk.schema import ASSESSMENT_KEY, DAY_KEY, LEVEL_COLUMNS, PAIR_KEY
from cargorisk.scoring.inventory import SCORE_COLUMNS, with_levels
from cargorisk.session import run_concurrently
from cargorisk.sources.scratch import checkpoint


class Page:
    """Base class for report pages. ``PANELS`` lists the methods that build the panels."""

    PANELS: tuple[str, ...] = ()

    def panels(self) -> dict[str, DataFrame]:
        """Return each panel's DataFrame with all its columns, keyed by panel name."""
        return {name: getattr(self, name)() for name in self.PANELS}


def union_panels(panels: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union the panels with a ``panel`` discriminator column, filling missing columns with null."""
    labelled_dfs = (
        df.selectExpr(f"'{name}' AS panel", "*") for name, df in panels.items()
    )
    return union_by_name(labelled_dfs).selectExpr("panel", *columns)


class ExecutivePage(Page):
    """Executive report: headline KPIs, risk timeline, latest risk distribution and weather strip.

    The date range applies to every panel. The level filter applies to assessments in every panel
    except the timeline.
    """

    PANELS = (
        "headline_kpis",
        "risk_timeline",
        "risk_distribution",
        "weather_risk_strip",
    )

    def __init__(
        self,
        views: Views,
        start: Day | None = None,
        end: Day | None = None,
        levels: Collection[str] = (),
    ):
        self._weather = filter_date_range(views.daily_forecast, start, end)
        self._days = filter_date_range(views.detail_counts, start, end)
        self._all_counts = None
        if views.day_counts is not views.detail_counts:
            self._all_counts = filter_date_range(views.day_counts, start, end)
        self._scores = [
            score for score, name in enumerate(LEVELS) if not levels or name in levels
        ]

    def panels(self) -> dict[str, DataFrame]:
        """Return all four panels, checkpointing the daily counts so scoring runs only once."""
        self._days = checkpoint(self._days)
        return super().panels()

    def headline_kpis(self) -> DataFrame:
        """Return each location's KPIs for the latest date and its assessment count over all dates."""
        total = total_count_sql(self._scores)
        elevated = total_count_sql(score for score in self._scores if score >= ELEVATED)
        is_latest = F.col("forecast_date") == F.lit(self._latest_date)
        latest_row = F.when(is_latest & F.isnotnull("forecast_id"), F.struct("*"))
        kpis_df = (
            self._days.groupBy("location_id")
            .agg(
                F.max(latest_row).alias("latest"),
                *aliased_columns(assessments=f"sum({total})"),
            )
            .filter("latest IS NOT NULL")
            .selectExpr("latest.*", "assessments")
        )
        return kpis_df.select(
            *DAY_KEY,
            format_measure("temp_max_f", 1, "°F").alias("max_temp_text"),
            format_measure("humidity_avg_pct", 0, "%").alias("humidity_text"),
            format_measure("precipitation_prob_pct", 0, "%").alias("precip_text"),
            F.concat_ws(" ", "weather_icon", "weather_description").alias(
                "weather_text"
            ),
            self._worst_level(NOT_AVAILABLE).alias("worst_level"),
            *aliased_columns(
                elevated_pct=f"CAST(rint({elevated} / greatest({total}, 1) * 100) AS INT)"
            ),
            "assessments",
        )

    def risk_timeline(self) -> DataFrame:
        """Count assessments per date and risk level, zero-filled for every date with a forecast."""
        counts_df = self._days if self._all_counts is None else self._all_counts
        per_date_df = counts_df.groupBy("forecast_date").agg(
            *sum_columns(*COUNT_COLUMNS.values())
        )
        return unpivot_level_counts(per_date_df, "forecast_date")

    def risk_distribution(self) -> DataFrame:
        """Count the latest date's assessments for all five risk levels, most severe first."""
        most_severe_first = sorted(ALL_COUNT_COLUMNS.items(), reverse=True)
        counts = (
            f"sum({name})" if n in self._scores else "0L"
            for n, name in most_severe_first
        )
        levels_df = (
            filter_by_date(self._days, self._latest_date)
            .groupBy("forecast_date")
            .agg(*aliased_columns(counts=f"array({', '.join(counts)})"))
            .filter("array_max(counts) > 0")
            .selectExpr("forecast_date", "posexplode(counts) AS (rank, assessments)")
        )
        return levels_df.select(
            score_to_level(VERY_HIGH - levels_df["rank"]).alias("risk_level"),
            *aliased_columns(position="rank + 1"),
            "forecast_date",
            "assessments",
        )

    def weather_risk_strip(self, default_level: str = "Low") -> DataFrame:
        """Return formatted weather values and the worst risk level per location and date."""
        return self._days.filter("forecast_id IS NOT NULL").select(
            *DAY_KEY,
            "weather_icon",
            "weather_description",
            format_measure("temp_max_f", 1).alias("max_temp_text"),
            format_measure("humidity_avg_pct", 0).alias("humidity_text"),
            format_measure("precipitation_prob_pct", 0).alias("precip_text"),
            self._worst_level(default_level).alias("risk_level"),
        )

    def _worst_level(self, default: str) -> Column:
        return F.coalesce(
            score_to_level(F.expr(worst_score(self._scores))), F.lit(default)
        )

    @cached_property
    def _latest_date(self) -> dt.date | None:
        return get_max_date(self._weather)


class WarehousePage(Page):
    """Warehouse report for the latest date: risk matrix, level counts, thresholds and actions.

    The name filter applies to every panel. The level filter does not apply to the level counts, but
    does affect which date is the latest. The action queue is sorted by descending severity unless
    ``by_severity`` is False.
    """

    PANELS = (
        "risk_matrix_cells",
        "risk_matrix_pivot",
        "warehouse_level_counts",
        "threshold_proximity",
        "action_queue",
    )

    def __init__(
        self,
        views: Views,
        names: Collection[str] = (),
        levels: Collection[str] = (),
        by_severity: bool = True,
    ):
        self._views = views
        self._by_severity = by_severity
        self._names = names
        detail_df = filter_by_values(
            views.detail, warehouse_name=names, risk_level=levels
        ).selectExpr(
            *views.DETAIL_KEY,
            "warehouse_name",
            "cargo_name",
            "actual_temp",
            "cargo_temp_threshold",
            *SCORE_COLUMNS.values(),
        )
        self._latest_date, self._latest = get_latest_day(detail_df, views.forecasts)

    def risk_matrix_cells(self) -> DataFrame:
        """Return one risk level per warehouse name and cargo name, deduplicated by lowest IDs."""
        name_columns = ("warehouse_name", "cargo_name")
        id_columns = self._views.DETAIL_KEY
        df = self._latest.selectExpr(*name_columns, *id_columns, "risk_score").dropna(
            subset=name_columns
        )
        return first_per_key(df, name_columns, id_columns).select(
            *name_columns,
            score_to_level("risk_score").alias("risk_level"),
            "risk_score",
        )

    def risk_matrix_pivot(self) -> DataFrame:
        """Pivot the cells into a dense matrix, filling missing scores with 0 and labels with ''.

        The cargo axis is an array, bounded by the size of the cargo catalogue. Pivoting to columns
        would not work: cargo names are case-sensitive, but Spark column names are not.
        """
        cells_df = self.risk_matrix_cells()
        cargo_names = cells_df.selectExpr(
            "sort_array(collect_set(cargo_name))"
        ).scalar()
        cell_map_sql = (
            "map_from_entries(collect_list((cargo_name, (risk_score, risk_level))))"
        )
        return (
            cells_df.groupBy("warehouse_name")
            .agg(*aliased_columns(cells=cell_map_sql))
            .withColumn("cargo_names", cargo_names)
            .selectExpr(
                "*",
                "transform(cargo_names, name -> try_element_at(cells, name)) AS line",
            )
            .selectExpr(
                "warehouse_name",
                "cargo_names",
                "transform(line, cell -> coalesce(cell.risk_score, 0)) AS scores",
                "transform(line, cell -> coalesce(cell.risk_level, '')) AS labels",
            )
        )

    def warehouse_level_counts(self) -> DataFrame:
        """Return assessment counts per warehouse name and risk level."""
        summary_df = filter_by_values(
            self._views.warehouse_summary, warehouse_name=self._names
        )
        return unpivot_level_counts(
            filter_by_date(summary_df, self._latest_date), "warehouse_name"
        )

    def threshold_proximity(self) -> DataFrame:
        """Return each cargo's distinct forecast temperatures and its maximum safe temperature."""
        points_df = self._latest.selectExpr(
            "cargo_name", "actual_temp", "cargo_temp_threshold"
        )
        return points_df.distinct()

    def action_queue(self) -> DataFrame:
        """Return assessments at Moderate risk or higher, with the recommended action."""
        df = self._latest.filter(f"risk_score >= {ACTIONABLE}")
        return with_levels(
            _sort_by_severity(df) if self._by_severity else df
        ).selectExpr(
            *PAIR_KEY,
            "warehouse_name",
            "cargo_name",
            "risk_level",
            "temp_risk",
            "humidity_risk",
            "precip_risk",
            "recommended_action",
        )


class CargoPage(Page):
    """Cargo report: risk history, risk drivers, precipitation and assessment detail.

    All three filters apply to every panel. The detail is sorted by descending severity; set
    ``by_severity`` to False to skip the sort.
    """

    PANELS = (
        "cargo_risk_history",
        "risk_drivers",
        "daily_precipitation",
        "temp_humidity_points",
        "assessment_detail",
    )

    def __init__(
        self,
        views: Views,
        names: Collection[str] = (),
        regulators: Collection[str] = (),
        levels: Collection[str] = (),
        by_severity: bool = True,
    ):
        self._views = views
        self._by_severity = by_severity
        self._choices = {
            "cargo_name": names,
            "regulatory_body": regulators,
            "risk_level": levels,
        }

    def panels(self) -> dict[str, DataFrame]:
        """Return all panels. History and precipitation share one checkpointed daily aggregate."""
        self._days, _ = run_concurrently(
            self._days.sparkSession,
            lambda: checkpoint(self._days),
            lambda: self._latest,
        )
        self._scores = self._days
        return super().panels()

    def cargo_risk_history(self) -> DataFrame:
        """Return the maximum risk score per date and cargo name."""
        return (
            self._scores.filter("cargo_name IS NOT NULL")
            .groupBy("forecast_date", "cargo_name")
            .agg(*aliased_columns(risk_score="max(risk_score)"))
        )

    def risk_drivers(self) -> DataFrame:
        """Count elevated temperature and humidity assessments per cargo on the latest date."""
        stack_args = "'Temp Risk', temp_score, 'Humidity Risk', humidity_score"
        return (
            self._latest.selectExpr(
                "*", f"stack(2, {stack_args}) AS (risk_type, score)"
            )
            .filter(f"cargo_name IS NOT NULL AND score >= {ELEVATED}")
            .groupBy("cargo_name", "risk_type")
            .agg(*aliased_columns(assessments="sum(assessments)"))
        )

    def daily_precipitation(self) -> DataFrame:
        """Return the mean precipitation probability and most frequent risk level per date.

        Both are weighted by assessment count. Ties between levels are broken alphabetically.
        """
        per_level_df = self._days.groupBy("forecast_date", "precip_score").agg(
            *sum_columns("rows", "measured", "total")
        )
        return (
            per_level_df.withColumn("level", score_to_level("precip_score"))
            .groupBy("forecast_date")
            .agg(
                *aliased_columns(
                    mean_precip_prob="sum(total) / sum(measured)",
                    precip_risk="min_by(level, (-rows, level))",
                )
            )
        )

    def temp_humidity_points(self) -> DataFrame:
        """Return distinct temperature, humidity and risk values per cargo for the latest date."""
        columns = ("cargo_name", "actual_temp", "actual_humidity")
        df = self._latest.selectExpr(*columns, "risk_score").distinct()
        return df.select(
            *columns, score_to_level("risk_score").alias("risk_level"), "risk_score"
        )

    def assessment_detail(self) -> DataFrame:
        """Return the matching assessments across all dates."""
        columns = (
            *ASSESSMENT_KEY,
            "warehouse_name",
            "cargo_name",
            "regulatory_body",
            "actual_temp",
            "actual_humidity",
            "actual_precip_prob",
        )
        detail_df = filter_by_values(self._views.detail, **self._choices).selectExpr(
            *columns, *SCORE_COLUMNS.values()
        )
        detail_df = _sort_by_severity(detail_df) if self._by_severity else detail_df
        return with_levels(detail_df).selectExpr(*columns, *LEVEL_COLUMNS)

    @cached_property
    def _tally(self) -> DataFrame:
        return filter_by_values(self._views.tally, **self._choices)

    @cached_property
    def _scores(self) -> DataFrame:
        """Input for the risk history, which needs no precipitation aggregates when run alone."""
        return self._tally

    @cached_property
    def _days(self) -> DataFrame:
        return self._tally.groupBy("forecast_date", "cargo_name", "precip_score").agg(
            *aliased_columns(
                risk_score="max(risk_score)",
                rows="sum(assessments)",
                measured="sum(assessments) FILTER (WHERE actual_precip_prob IS NOT NULL)",
                total="sum(CAST(actual_precip_prob AS DOUBLE) * assessments)",
            )
        )

    @cached_property
    def _latest(self) -> DataFrame:
        df = self._tally.selectExpr(
            "forecast_date",
            "cargo_name",
            "actual_temp",
            "actual_humidity",
            "assessments",
            *SCORE_COLUMNS.values(),
        )
        return get_latest_day(df, self._views.forecasts)[1]


def _sort_by_severity(scored_df: DataFrame) -> DataFrame:
    """Sort by descending risk score, then by IDs so that one level can span multiple partitions."""
    return scored_df.orderBy(F.desc("risk_score"), *PAIR_KEY)
