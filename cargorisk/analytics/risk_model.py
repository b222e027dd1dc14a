"""Predict the probability that a day's final risk is elevated, given only its first forecast.

Risk is elevated when the final temperature or humidity exceeds a known threshold, so the model
learns the distribution of forecast revisions, which generalizes to any cargo limit. Revisions are
a two-component mixture. Inliers follow a linear regression whose coefficients and variance depend
on the lead time. Outliers cover rare errors such as unit mix-ups. The mixture is fitted by
expectation-maximization (EM), with one aggregation per iteration.

Pseudo-observations shrink each lead time's fit toward the pooled fit, and the pooled fit toward a
fixed prior. This regularizes the model on small samples without requiring a separate code path
for them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.analytics.revisions import get_revised_days, with_first_and_final_scores
from cargorisk.functions.expressions import json_literal
from cargorisk.policy import ELEVATED, EXCESS_BANDS
from cargorisk.schema import SITE_KEY
from cargorisk.scoring.inventory import Inventory
from cargorisk.sources.scratch import checkpoint

# Maps each measure to the cargo threshold column it is compared against.
_THRESHOLD_COLUMNS = {
    "temp": "cargo_temp_threshold",
    "humidity": "cargo_humidity_threshold",
}

_FIT_ITERATIONS = 4
_PRIOR_WEIGHT_DAYS = 20

# With this scale factor, the logistic function approximates the normal CDF to within 0.01.
_LOGISTIC_SCALE = 1.702
_MIN_DISPERSION = 0.001


class SufficientStats(NamedTuple):
    """Weighted sums over days, where ``x`` is the first forecast and ``y`` is its revision.

    The first six fields are weighted by inlier probability, the last two by outlier probability.
    """

    usual: float
    x: float
    y: float
    xx: float
    xy: float
    yy: float
    wild: float
    wild_yy: float

    def drawn_toward(self, prior: SufficientStats) -> SufficientStats:
        """Shrink toward ``prior`` by adding ``_PRIOR_WEIGHT_DAYS`` pseudo-observations from it."""
        scale = _PRIOR_WEIGHT_DAYS / (prior.usual + prior.wild)
        return SufficientStats(
            *(
                stat + scale * prior_stat
                for stat, prior_stat in zip(self, prior, strict=True)
            )
        )

    def line(self) -> list[float]:
        """Return the inliers' least squares intercept, slope and residual standard deviation."""
        _, x, y, xx, xy, yy, *_ = (total / self.usual for total in self)
        slope = (xy - x * y) / max(xx - x * x, _MIN_DISPERSION)
        residual_variance = max(yy - y * y - slope * (xy - x * y), _MIN_DISPERSION**2)
        return [y - slope * x, slope, math.sqrt(residual_variance)]


# Assumes a first forecast of 60 +/- 20, revised by 0 +/- 3 (inliers) or 0 +/- 50 (1% outliers).
_PRIOR = SufficientStats(
    usual=1, x=60, y=0, xx=60**2 + 20**2, xy=0, yy=3**2, wild=0.01, wild_yy=25
)


@dataclass(frozen=True)
class RevisionStats:
    """Pooled and per-lead-time ``SufficientStats`` for the revisions of one measure."""

    measure: str
    pooled: SufficientStats
    by_lead: Mapping[int, SufficientStats]

    @classmethod
    def of(
        cls, measure: str, sums_by_lead: Mapping[int, Sequence[float]]
    ) -> RevisionStats:
        """Build regularized statistics from the result of ``totals`` for each lead time."""
        overall = SufficientStats(
            *map(math.fsum, zip([0] * len(_PRIOR), *sums_by_lead.values()))
        )
        pooled = overall.drawn_toward(_PRIOR)
        by_lead = {
            lead: SufficientStats(*sums).drawn_toward(pooled)
            for lead, sums in sums_by_lead.items()
        }
        return cls(measure, pooled, by_lead)

    def with_line(self, df: DataFrame) -> DataFrame:
        """Add the regression parameters for each row's lead time, required by the other methods."""
        params_by_lead = {lead: stats.line() for lead, stats in self.by_lead.items()}
        lead_params = json_literal(params_by_lead, "MAP<STRING, ARRAY<DOUBLE>>")[
            F.col("lead_days").cast("string")
        ]
        pooled_params = json_literal(self.pooled.line(), "ARRAY<DOUBLE>")
        return df.withColumn(
            f"{self.measure}_line", F.coalesce(lead_params, pooled_params)
        )

    def totals(self) -> Column:
        """Return the aggregate for new ``SufficientStats``, weighted by this model (the E-step)."""
        x = self._value("first")
        y = self._value("final") - x
        inlier_log_prob, outlier_log_prob = (
            math.log(mixture_weight) - F.log(stddev) - ((y - mean) / stddev) ** 2 / 2
            for mixture_weight, mean, stddev in self._kinds()
        )
        inlier_weight = 1 / (1 + F.exp(outlier_log_prob - inlier_log_prob))
        terms = [inlier_weight * term for term in (1, x, y, x * x, x * y, y * y)]
        return F.array(
            *map(F.sum, [*terms, 1 - inlier_weight, (1 - inlier_weight) * y * y])
        ).alias(self.measure)

    def chance_at_most(self, threshold: Column) -> Column:
        """Return the probability that the final value is at most ``threshold``."""
        margin = threshold - self._value("first")
        return sum(
            mixture_weight / (1 + F.exp(_LOGISTIC_SCALE * (mean - margin) / stddev))
            for mixture_weight, mean, stddev in self._kinds()
        )

    def _kinds(self) -> list[tuple[float, Column, Column]]:
        """Return the weight, mean and standard deviation of the inlier and outlier components."""
        params, (inlier_count, *_, outlier_count, outlier_yy) = (
            F.col(f"{self.measure}_line"),
            self.pooled,
        )
        return [
            (
                inlier_count / (inlier_count + outlier_count),
                params[0] + params[1] * self._value("first"),
                params[2],
            ),
            (
                outlier_count / (inlier_count + outlier_count),
                F.lit(0),
                F.lit(math.sqrt(outlier_yy / outlier_count)),
            ),
        ]

    def _value(self, version: str) -> Column:
        return F.col(f"{version}_{self.measure}").cast("double")


@dataclass(frozen=True)
class RevisionModel:
    """Forecast revision model holding ``RevisionStats`` for temperature and humidity."""

    measures: Sequence[RevisionStats]

    @classmethod
    def learn(cls, revised_days: DataFrame) -> RevisionModel:
        """Fit on all ``get_revised_days`` rows. Each iteration collects one row per lead time."""
        model = cls([RevisionStats.of(measure, {}) for measure in _THRESHOLD_COLUMNS])
        for _ in range(_FIT_ITERATIONS):
            grouped_by_lead = model._with_lines(revised_days).groupBy("lead_days")
            rows = grouped_by_lead.agg(
                *(stats.totals() for stats in model.measures)
            ).collect()
            sums = {
                measure: {row.lead_days: row[measure] for row in rows}
                for measure in _THRESHOLD_COLUMNS
            }
            model = cls(
                [
                    RevisionStats.of(measure, sums[measure])
                    for measure in _THRESHOLD_COLUMNS
                ]
            )
        return model

    def predict(self, exposures: DataFrame) -> DataFrame:
        """Add the ``probability`` of elevated risk to first forecasts joined with cargo limits."""
        prob_not_elevated = F.lit(1.0)
        for stats in self.measures:
            threshold = (
                F.col(_THRESHOLD_COLUMNS[stats.measure]) + EXCESS_BANDS[ELEVATED]
            )
            # A measure with a null limit cannot raise the risk.
            prob_not_elevated *= F.least(stats.chance_at_most(threshold), F.lit(1.0))
        probability = (1 - prob_not_elevated).alias("probability")
        return self._with_lines(exposures).select(*exposures.columns, probability)

    def _with_lines(self, df: DataFrame) -> DataFrame:
        for stats in self.measures:
            df = stats.with_line(df)
        return df


def backtest(
    inventory: Inventory, payloads: DataFrame, locations: DataFrame, split_date: dt.date
) -> DataFrame:
    """Train on days before ``split_date`` and return predictions and actuals for the holdout."""
    revised_days = checkpoint(get_revised_days(payloads, locations))
    is_held_out = revised_days.forecast_date >= split_date
    model = RevisionModel.learn(revised_days.filter(~is_held_out))
    exposures = revised_days.filter(is_held_out).join(
        inventory.sites.hint("merge"), "location_id"
    )
    return with_first_and_final_scores(model.predict(exposures)).selectExpr(
        *SITE_KEY,
        "forecast_date",
        f"first_score >= {ELEVATED} AS first_elevated",
        f"final_score >= {ELEVATED} AS final_elevated",
        "probability",
    )
