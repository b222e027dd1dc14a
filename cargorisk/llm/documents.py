"""Shared helpers for operators on DataFrames with ``doc_id`` and ``text`` columns.

Results are computed on a narrow projection and joined back to the documents on ``DOC_KEY``. The
join key is never null and includes a hash of the text, so rows with duplicate or null ids do not
cause incorrect matches or partition skew. Input columns are packed into a single struct to avoid
name collisions with intermediate columns.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.sources.scratch import written

DOC_KEY = ["row_id", "row_hash"]
NULL_ID_SENTINEL = -(2**63)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOC_KEY`` and ``columns``. ``row_id`` is the id, or ``NULL_ID_SENTINEL`` if null."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "row_id"
        ),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        *columns,
    )


def original_id() -> Column:
    """Recover ``doc_id`` from ``row_id``, mapping the sentinel back to null."""
    return F.nullif(F.col("row_id"), F.lit(NULL_ID_SENTINEL)).alias("doc_id")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left join ``results`` on ``DOC_KEY``."""
    return select_with_key(docs, F.struct("*").alias("doc")).join(
        results, DOC_KEY, "left"
    )


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Replace the text in the ``doc`` struct and unpack it into columns. Null text stays null."""
    text = F.when(F.col("doc.text").isNotNull(), text)
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array of any length as one plan node. Values must not contain commas."""
    elements = F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "")
    return elements.cast(f"array<{element_type}>")


def merge_spans(ranges: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per ``DOC_KEY``.

    ``covered`` is their total length. Additional ``aggregates`` are computed over the same groups.
    """
    preceding_rows = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start_sql = (
        "IF(reached IS NULL OR start > reached, struct(start, reached), NULL)"
    )
    span_sql = (
        "struct(first.start, coalesce(get(openings, i + 1).reached, last_end) AS end)"
    )
    return (
        ranges.withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy(*DOC_KEY)
        .agg(
            F.expr(f"sort_array(collect_list({span_start_sql})) AS openings"),
            F.max("end").alias("last_end"),
            F.expr("sum(greatest(end - greatest(start, reached), 0)) AS covered"),
            *aggregates,
        )
        .withColumn("spans", F.expr(f"transform(openings, (first, i) -> {span_sql})"))
        .drop("openings", "last_end")
    )


def map_span_gaps(
    length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(start, count)`` to each gap around and between ``spans`` (1-based start)."""

    def slice_gap(index: Column) -> Column:
        start = F.coalesce(F.get("spans", index - 1)["end"], F.lit(0))
        return slice_fn(
            start + 1, F.coalesce(F.get("spans", index)["start"], length) - start
        )

    return F.transform(
        F.sequence(F.lit(0), F.coalesce(F.array_size("spans"), F.lit(0))), slice_gap
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
