"""Warehouse cargo inventory and its risk scoring against forecasts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.risk import (
    score_to_action,
    excess_score,
    score_to_level,
    precipitation_score,
    level_to_score,
)
from cargorisk.operators.skew import SHARD, HotKeys
from cargorisk.schema import (
    CARGO_TYPES,
    PAIR_KEY,
    SITE_KEY,
    WAREHOUSE_CARGO,
    WAREHOUSES,
    TableSource,
)

WAREHOUSES_PER_SHARD = 64

# The 63-bit derived ID supports about 10^12 pairs and all dates through the year 9999.
_HASH_BITS, _RANK_BITS, _DAY_BITS = 30, 11, 22

# Grouping assessments by these columns is equivalent to grouping by warehouse ID, without a shuffle.
WAREHOUSE_GROUP = ("location_id", SHARD, "warehouse_id")

# Maps each risk level column to its score column.
SCORE_COLUMNS = {
    "temp_risk": "temp_score",
    "humidity_risk": "humidity_score",
    "precip_risk": "precip_score",
    "risk_level": "risk_score",
}


class Inventory:
    """Warehouses, the cargo types they hold, and the limits of each cargo type.

    A score depends only on location, cargo type and date, so results are available at two grains:
    ``assess`` returns a row per warehouse, and ``assess_sites`` returns one row for all warehouses
    at a location that hold a cargo type. Use the latter for aggregations, since its size does not
    grow with the number of warehouses. Both deduplicate warehouse-cargo pairs and exclude those
    with an unknown warehouse or cargo type.
    """

    def __init__(
        self, warehouses: DataFrame, warehouse_cargo: DataFrame, cargo_types: DataFrame
    ):
        self.warehouses = warehouses.selectExpr(*WAREHOUSES.data_columns)
        # Repartition so that deduplication and the warehouse join share a single shuffle.
        self.pairs = (
            warehouse_cargo.selectExpr(*PAIR_KEY).repartition("warehouse_id").distinct()
        )
        self.limits = cargo_types.selectExpr(
            "cargo_type_id",
            "cargo_name",
            "regulatory_body",
            "temp_max_f AS cargo_temp_threshold",
            "humidity_max_pct AS cargo_humidity_threshold",
            "temp_min_f AS cargo_temp_floor",
            "humidity_min_pct AS cargo_humidity_floor",
        )

    @classmethod
    def of(cls, source: TableSource) -> Inventory:
        """Build an inventory from the tables in ``source``."""
        return cls(*map(source.read, (WAREHOUSES, WAREHOUSE_CARGO, CARGO_TYPES)))

    @cached_property
    def sites(self) -> DataFrame:
        """One row per location and cargo type held there, with ``warehouse_count`` and limits."""
        counts_df = self._placed_pairs.groupBy(*SITE_KEY).agg(
            F.expr("count(*) AS warehouse_count")
        )
        return counts_df.join(self.limits, "cargo_type_id")

    @cached_property
    def pairs_per_location(self) -> DataFrame:
        """The ``pair_count`` of each location, which equals its number of assessments per day."""
        valid_pairs_df = self._placed_pairs.join(
            self.limits, "cargo_type_id", "left_semi"
        )
        return valid_pairs_df.groupBy("location_id").agg(
            F.expr("count(*) AS pair_count")
        )

    def assess(self, forecasts_df: DataFrame) -> DataFrame:
        """Score each forecast row for every warehouse and cargo type at its location."""
        return with_scores(self.holdings_at(forecasts_df))

    def assess_with_ids(self, forecasts_df: DataFrame) -> DataFrame:
        """Score forecasts like ``assess`` and add a unique, deterministic ``risk_id``.

        The ID bit-packs the pair's hash, its rank among pairs with that hash, and the date. Ranking
        happens on the small side of the join, so filters on the result are still pushed down to
        the scans.
        """
        pair_key_sql = ", ".join(PAIR_KEY)
        rank_expr = f"row_number() OVER (PARTITION BY _hash ORDER BY {pair_key_sql})"
        checked_rank_expr = f"IF(_rank < {2**_RANK_BITS}, _rank, raise_error('Too many pairs to number'))"
        pair_ids_df = (
            self.pairs.selectExpr(
                "*", f"pmod(xxhash64({pair_key_sql}), {2**_HASH_BITS}) AS _hash"
            )
            .selectExpr("*", f"{rank_expr} AS _rank")
            .selectExpr(
                *PAIR_KEY,
                f"shiftleft(_hash, {_RANK_BITS}) + {checked_rank_expr} AS _pair",
            )
        )
        day_offset_expr = "datediff(forecast_date, DATE '0001-01-01')"
        return with_scores(
            self._holdings_at(self._placed(pair_ids_df), forecasts_df)
        ).selectExpr(
            f"shiftleft(_pair, {_DAY_BITS}) + {day_offset_expr} AS risk_id",
            "* EXCEPT (_pair)",
        )

    def assess_sites(
        self, forecasts_df: DataFrame, keep_unassessed: bool = False
    ) -> DataFrame:
        """Score each forecast row once for every cargo type held at its location.

        With ``keep_unassessed``, forecasts with no cargo are kept with a null ``warehouse_count``.
        The result is partitioned by location, so grouping it by site needs no further shuffle.
        """
        join_type = "left" if keep_unassessed else "inner"
        return with_scores(
            forecasts_df.join(self.sites.hint("merge"), "location_id", join_type)
        )

    def holdings_at(self, location_df: DataFrame) -> DataFrame:
        """Join location-level rows to each warehouse-cargo pair there, including cargo limits."""
        return self._holdings_at(self._placed_pairs, location_df)

    def to_warehouses(self, site_df: DataFrame) -> DataFrame:
        """Expand rows keyed by location and cargo type to one row per matching warehouse."""
        return self.hubs.join(
            self._placed_pairs,
            site_df,
            spread_by="warehouse_id",
            also_on=["cargo_type_id"],
        )

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot keys: locations with so many warehouses that joins need salting to avoid skew."""
        return HotKeys(self.warehouses, ["location_id"], WAREHOUSES_PER_SHARD)

    @cached_property
    def _placed_pairs(self) -> DataFrame:
        return self._placed(self.pairs)

    def _placed(self, pairs_df: DataFrame) -> DataFrame:
        return pairs_df.join(
            self.warehouses.filter("location_id IS NOT NULL"), "warehouse_id"
        )

    def _holdings_at(
        self, pairs_with_location_df: DataFrame, location_df: DataFrame
    ) -> DataFrame:
        holdings_df = pairs_with_location_df.join(self.limits, "cargo_type_id")
        return self.hubs.join(holdings_df, location_df, spread_by="warehouse_id")


def overall_score(
    temp_column: str,
    humidity_column: str,
    temp_limit_column: str = "cargo_temp_threshold",
    humidity_limit_column: str = "cargo_humidity_threshold",
) -> Column:
    """Compute ``risk_score`` as in ``with_scores``, from the given measure and limit columns."""
    return F.greatest(
        excess_score(F.col(temp_column), F.col(temp_limit_column)),
        excess_score(F.col(humidity_column), F.col(humidity_limit_column)),
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Add the three factor scores and ``risk_score`` to rows with measures and cargo limits.

    The overall score is the higher of the temperature and humidity scores. Precipitation has no
    limit per cargo type, so it is reported separately and does not affect the overall score.
    """
    factor_scores = {
        "temp_score": excess_score(F.col("temp_max_f"), F.col("cargo_temp_threshold")),
        "humidity_score": excess_score(
            F.col("humidity_avg_pct"), F.col("cargo_humidity_threshold")
        ),
        "precip_score": precipitation_score(F.col("precipitation_prob_pct")),
    }
    return df.withColumns(factor_scores).withColumn(
        "risk_score", F.greatest("temp_score", "humidity_score")
    )


def with_stored_scores(assessments_df: DataFrame) -> DataFrame:
    """Add score columns derived from the four risk level columns of stored assessments."""
    scores = {score: level_to_score(level) for level, score in SCORE_COLUMNS.items()}
    return assessments_df.withColumns(scores)


def with_levels(scored_df: DataFrame) -> DataFrame:
    """Add a risk level for each score column present, and the action for ``risk_score``."""
    input_columns = scored_df.columns
    new_columns = {
        level: score_to_level(score)
        for level, score in SCORE_COLUMNS.items()
        if score in input_columns
    }
    if "risk_score" in input_columns:
        new_columns["recommended_action"] = score_to_action("risk_score")
    return scored_df.withColumns(new_columns)
