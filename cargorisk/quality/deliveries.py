"""Validation of master data, which operators send in deliveries of four files.

Each delivery is accepted or rejected as a whole, independently of the others. Each check can
report its own violations; ``DeliveryReview`` runs them all to decide which deliveries to load.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import (
    aliased_columns,
    matching_condition_names,
    sum_columns,
)
from cargorisk.operators.keyed import (
    is_supplied,
    join_lookup,
    union_by_name,
    with_is_orphan,
)
from cargorisk.policy import TEXT_LIMITS
from cargorisk.schema import (
    CARGO_FEED,
    CODE_FEED,
    FEEDS,
    LIMITS,
    LOCATIONS,
    PAIR_FEED,
    PAIR_KEY,
    WAREHOUSE_FEED,
    Table,
    TableSource,
)
from cargorisk.sources.scratch import checkpoint, checkpoint_with_totals
from cargorisk.sources.store import Store

log = logging.getLogger(__name__)

# Validation result columns that count critical failures.
DELIVERY_FAULTS = ("null_values", "duplicate_keys", "missing_ids", "broken_constraints")

REJECTED_LINES = Table(
    "refused_lines",
    {
        "table_name": "STRING",
        "line_id": "BIGINT",
        "delivery_id": "BIGINT",
        "line": "STRING",
        "reasons": "ARRAY<STRING>",
    },
    key=("table_name", "line_id"),
)


class QualityError(RuntimeError):
    """Raised when critical data quality checks fail.

    ``failures`` has one message per failure type. For delivery failures, ``refused`` holds
    every rejected delivery with its reasons, without truncation.
    """

    def __init__(self, failures: list[str], rejected_df: DataFrame | None = None):
        super().__init__("Critical quality checks failed:\n  " + "\n  ".join(failures))
        self.failures = failures
        self.refused = rejected_df


@dataclass(frozen=True)
class Rule:
    """A row-level rule on one feed column. ``condition`` is true when the rule is violated."""

    feed: Table
    column: str
    violation: str
    condition: str


_REQUIRED_COLUMNS = {
    WAREHOUSE_FEED: ("warehouse_id", "warehouse_name"),
    CARGO_FEED: ("cargo_type_id", "cargo_name", "temp_max_f", "humidity_max_pct"),
    PAIR_FEED: PAIR_KEY,
}

# Not-null rules for the columns required for scoring.
REQUIRED_VALUE_RULES = tuple(
    Rule(feed, name, "missing_value", f"{name} IS NULL")
    for feed, names in _REQUIRED_COLUMNS.items()
    for name in names
)

# Constraints of the target tables.
CONSTRAINTS = (
    *(
        Rule(feed, name, "too_long", f"length({name}) > {TEXT_LIMITS[name]}")
        for feed in FEEDS
        for name in feed.columns
        if name in TEXT_LIMITS
    ),
    *(
        Rule(CARGO_FEED, name, "out_of_range", f"abs({name}) >= 1000")
        for name in LIMITS
    ),
    *(
        Rule(CODE_FEED, name, "not_null", f"{name} IS NULL")
        for name in ("weather_code_id", "description")
    ),
    Rule(
        WAREHOUSE_FEED,
        "location_id",
        "unknown_reference",
        "location_id IS NOT NULL AND is_orphan",
    ),
)

# Key column of each parent feed, referenced by the pair feed.
_ID_COLUMN_BY_FEED = {WAREHOUSE_FEED: "warehouse_id", CARGO_FEED: "cargo_type_id"}

# A rejected delivery with its reasons uses about as much memory as this many key-only rows.
_MAX_KEYS_PER_REJECTION = 20

# A delivery gets a warning for each of these files that is empty.
_EXPECTED_FILES = (WAREHOUSE_FEED, CARGO_FEED, PAIR_FEED)


def with_location_checked(lines_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``is_orphan`` flag used by the warehouse feed's ``location_id`` foreign key check."""
    return with_is_orphan(lines_df, locations, "location_id", spread_by="line_id")


def rule_violations_sql(feed: Table, lines_df: DataFrame, rules: Iterable[Rule]) -> str:
    """Build a SQL array expression with a 'feed.column.violation' entry per violated rule.

    Rules on columns absent from the file are skipped.
    """
    return matching_condition_names(
        {
            f"{feed.name}.{rule.column}.{rule.violation}": (
                f"{rule.condition} AND {is_supplied(lines_df, rule.column)}"
            )
            for rule in rules
            if rule.feed is feed and rule.column in lines_df.columns
        }
    )


def to_rejected_lines(feed: Table, lines_df: DataFrame) -> DataFrame:
    """Convert lines with ``reasons`` to the ``REJECTED_LINES`` schema, encoding values as JSON."""
    columns_sql = ", ".join(name for name in feed.columns if name in lines_df.columns)
    return lines_df.selectExpr(
        f"'{feed.name}' AS table_name",
        "line_id",
        "delivery_id",
        f"to_json(struct({columns_sql})) AS line",
        "reasons",
    )


class Deliveries:
    """Reads and validates the four master data feeds of a source."""

    def __init__(self, source: TableSource, locations: DataFrame | None = None):
        self._source = source
        self._locations = locations
        self._feeds: dict[Table, DataFrame] = {}

    def lines(self, feed: Table) -> DataFrame:
        """Return a feed's lines. Files are listed once, so all steps see the same deliveries."""
        if feed not in self._feeds:
            self._feeds[feed] = self._source.read(feed)
        return self._feeds[feed]

    def missing_values(self) -> DataFrame:
        """Count the nulls in each required column, per delivery."""
        return (
            self._line_findings(_REQUIRED_COLUMNS, REQUIRED_VALUE_RULES)
            .groupBy("delivery_id", "table_name", "column_name")
            .agg(*aliased_columns(violations="count(*)"))
        )

    def broken_constraints(self) -> DataFrame:
        """Return one row per line and column that violates a target table constraint."""
        return self._line_findings(FEEDS, CONSTRAINTS)

    def duplicate_keys(self) -> DataFrame:
        """Return warehouse and cargo ids duplicated within a delivery; nulls compare as equal."""
        return (
            self._id_census(with_pairs=False)
            .filter("definitions > 1")
            .selectExpr(
                "delivery_id",
                "table_name",
                "id AS key_value",
                "definitions - 1 AS violations",
            )
        )

    def missing_ids(self) -> DataFrame:
        """Return ids referenced by pairs but absent from the delivery's warehouse or cargo file."""
        return (
            self._id_census(with_pairs=True)
            .filter("definitions = 0 AND id IS NOT NULL")
            .selectExpr(
                "delivery_id", "column_name", "id AS missing_id", "uses AS pair_lines"
            )
        )

    def verdicts(self) -> DataFrame:
        """Return one row per delivery with its violation counts, ``accepted`` and ``reasons``."""
        line_results_df = self._line_findings(
            FEEDS, (*REQUIRED_VALUE_RULES, *CONSTRAINTS), keep_sound=True
        )
        line_results_df = line_results_df.selectExpr(
            "delivery_id",
            "table_name AS delivered",
            "concat(table_name, '.', column_name, '.', violation) AS reason",
            "IF(violation = 'missing_value', 1L, 0L) AS null_values",
            "IF(violation <> 'missing_value', 1L, 0L) AS broken_constraints",
        )
        key_violations_df = (
            self._id_census(with_pairs=True)
            .filter("definitions > 1 OR (definitions = 0 AND id IS NOT NULL)")
            .selectExpr(
                "delivery_id",
                f"""IF(definitions > 1, concat(table_name, '.', column_name, '.duplicate_key'),
                       concat('{PAIR_FEED.name}.', column_name, '.missing_id')) AS reason""",
                "greatest(definitions - 1, 0L) AS duplicate_keys",
                "IF(definitions = 0, 1L, 0L) AS missing_ids",
            )
        )
        empty_files_sql = " + ".join(
            f"IF(count_if(delivered = '{feed.name}') = 0, 1, 0)"
            for feed in _EXPECTED_FILES
        )
        # Pre-aggregate by reason so that collect_set only receives a few rows per delivery.
        return (
            union_by_name([line_results_df, key_violations_df])
            .groupBy("delivery_id", "delivered", "reason")
            .agg(*sum_columns(*DELIVERY_FAULTS))
            .groupBy("delivery_id")
            .agg(
                *aliased_columns(
                    **{name: f"coalesce(sum({name}), 0)" for name in DELIVERY_FAULTS},
                    empty_files=empty_files_sql,
                    accepted="count(reason) = 0",
                    reasons="sort_array(collect_set(reason))",
                )
            )
        )

    def _line_findings(
        self, feeds: Iterable[Table], rules: tuple[Rule, ...], keep_sound: bool = False
    ) -> DataFrame:
        """Return one row per violation; ``keep_sound`` adds valid lines with a null violation."""
        explode_function = "explode_outer" if keep_sound else "explode"

        def check_feed(feed: Table) -> DataFrame:
            lines_df = self.lines(feed)
            violations_sql = rule_violations_sql(feed, lines_df, rules)
            if "is_orphan" in violations_sql:
                lines_df = with_location_checked(lines_df, self._known_locations())
            return lines_df.selectExpr(
                f"'{feed.name}' AS table_name",
                "line_id",
                "delivery_id",
                f"{explode_function}({violations_sql}) AS rule",
            )

        return union_by_name(map(check_feed, feeds)).selectExpr(
            "table_name",
            "line_id",
            "split_part(rule, '.', 2) AS column_name",
            "delivery_id",
            "split_part(rule, '.', 3) AS violation",
        )

    def _id_census(self, with_pairs: bool) -> DataFrame:
        """Count the lines that define each id and the pair lines that reference it, per delivery.

        One aggregation serves both the primary and foreign key checks. Unlike a join, it combines
        duplicate ids before the shuffle.
        """

        def select_ids(
            lines_df: DataFrame, feed: Table, is_definition: bool
        ) -> DataFrame:
            return lines_df.selectExpr(
                "delivery_id",
                f"'{feed.name}' AS table_name",
                f"'{_ID_COLUMN_BY_FEED[feed]}' AS column_name",
                f"{_ID_COLUMN_BY_FEED[feed]} AS id",
                f"{is_definition} AS defining",
            )

        id_dfs = [
            select_ids(self.lines(feed), feed, True) for feed in _ID_COLUMN_BY_FEED
        ]
        if with_pairs:
            id_dfs += [
                select_ids(self.lines(PAIR_FEED), feed, False)
                for feed in _ID_COLUMN_BY_FEED
            ]
        return (
            union_by_name(id_dfs)
            .groupBy("delivery_id", "table_name", "column_name", "id")
            .agg(
                *aliased_columns(
                    definitions="count_if(defining)", uses="count_if(NOT defining)"
                )
            )
        )

    def _known_locations(self) -> DataFrame:
        return (
            self._source.read(LOCATIONS) if self._locations is None else self._locations
        )


class DeliveryReview:
    """Delivery validation results, computed once and shared by all steps of a load."""

    def __init__(self, deliveries: Deliveries):
        self._deliveries = deliveries
        self.verdicts, totals = checkpoint_with_totals(
            deliveries.verdicts(),
            refusals="count_if(NOT accepted)",
            incomplete="count_if(empty_files > 0)",
        )
        self.refused = self.verdicts.filter("NOT accepted").selectExpr(
            "delivery_id", "reasons"
        )
        self._refusals = totals["refusals"]
        self._incomplete = totals["incomplete"]

    def accepted_lines(self, feed: Table) -> DataFrame:
        """Return a feed's lines from accepted deliveries."""
        return self._with_reasons(feed).filter("reasons IS NULL").drop("reasons")

    @cached_property
    def accepted_pairs(self) -> DataFrame:
        """The distinct warehouse-cargo pairs from accepted deliveries."""
        return checkpoint(
            self.accepted_lines(PAIR_FEED).selectExpr(*PAIR_KEY).distinct()
        )

    def keep_refused(self, store: Store) -> None:
        """Quarantine each line of a rejected delivery once, with all of that delivery's reasons."""
        if self._refusals:
            lines_df = union_by_name(
                to_rejected_lines(feed, self._with_reasons(feed)) for feed in FEEDS
            )
            store.append_absent(REJECTED_LINES, lines_df.filter("reasons IS NOT NULL"))

    def report(self) -> int:
        """Log a warning for rejected deliveries and empty files, and return the rejected count."""
        if self._refusals or self._incomplete:
            message = "%d deliveries refused; %d have an empty file"
            log.warning(message, self._refusals, self._incomplete)
        return self._refusals

    def failures(self) -> list[str]:
        """Return one message per critical failure type, bounded by the number of rules."""
        reason_stats_df = (
            self.refused.selectExpr("delivery_id", "explode(reasons) AS reason")
            .groupBy("reason")
            .agg(*aliased_columns(deliveries="count(*)", first="min(delivery_id)"))
        )
        return [
            f"{reason} in {count} deliveries, first in {first_delivery_id}"
            for reason, count, first_delivery_id in sorted(reason_stats_df.collect())
        ]

    def raise_if_refused(self) -> None:
        """Raise one ``QualityError`` for all critical failures (strict mode), ignoring warnings."""
        if failures := self.failures():
            raise QualityError(failures, self.refused)

    def _with_reasons(self, feed: Table) -> DataFrame:
        lines_df = self._deliveries.lines(feed)
        lookup_size = self._refusals * _MAX_KEYS_PER_REJECTION
        return join_lookup(
            lines_df, self.refused, "delivery_id", "line_id", lookup_size
        )
