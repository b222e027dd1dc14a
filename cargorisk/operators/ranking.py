"""Row numbering and pagination without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.sources.scratch import checkpoint

Ordering = Sequence[Column | str]

# Slices ending at or before this position use a bounded top-k; later ones number every row.
TOP_K_DEPTH = 10_000


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Ordering, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``.

    Spark applies a small limit inside each task before the shuffle, so large groups are cheap.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {k}")


def with_position(
    rows: DataFrame, order: Ordering, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` within each group, scaling to groups of any size.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of
    the preceding partitions. ``order`` should have no ties.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_columns = [*group, "_range"]
    cumulative_window = Window.partitionBy(*group).orderBy("_range")
    offsets = (
        partitioned.groupBy(*partition_columns)
        .count()
        .select(
            F.struct(*partition_columns).alias("_piece"),
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    numbered = partitioned.withColumn(
        "_piece", F.struct(*partition_columns)
    ).withColumn(
        "_number", F.row_number().over(Window.partitionBy("_piece").orderBy(*order))
    )
    joined = numbered.join(offsets, "_piece")
    return joined.selectExpr(*rows.columns, "_offset + _number AS position")


def sorted_slice(rows: DataFrame, order: Ordering, skip: int, take: int) -> DataFrame:
    """Return the rows at positions ``skip + 1`` to ``skip + take``, with their ``position``."""
    end = skip + take
    if end <= TOP_K_DEPTH:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = rows.orderBy(*order).limit(end).withColumn("position", position)
    else:
        numbered = with_position(rows, order)
    return numbered.filter(f"position > {skip} AND position <= {end}").orderBy(
        "position"
    )
