"""Salted joins for skewed data, where a few keys account for most of the rows.

Adaptive query execution splits a skewed join only when its *input* partitions are large and come
directly from a shuffle. It does not help when the skew is in the output, as when one location's
forecasts join to a third of all warehouses, or when the other side is an aggregate on the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = "shard"

# Limits the broadcast size. A key outside the top 10,000 accounts for under 0.01% of the rows and
# is joined without salting.
MAX_SPLIT_KEYS = 10_000
MAX_SHARDS_PER_KEY = 32_768


class HotKeys:
    """The most frequent keys of a table and the number of shards (salt buckets) for each.

    The default ``rows_per_shard`` suits a simple lookup. Lower it for joins that fan out.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], rows_per_shard: int = 10_000
    ):
        self._key = list(key)
        shard_count_expr = (
            f"least(ceil(count(*) / {rows_per_shard}), {MAX_SHARDS_PER_KEY}) AS _shards"
        )
        self._shards = F.broadcast(
            rows.groupBy(*key)
            .agg(F.expr(shard_count_expr))
            .filter("_shards > 1")
            .orderBy(F.desc("_shards"), *key)
            .limit(MAX_SPLIT_KEYS)
        )

    def join(
        self,
        skewed: DataFrame,
        other: DataFrame,
        spread_by: str,
        also_on: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Return the result of a regular inner or left join on the key, plus a ``shard`` column.

        A hot key's rows in ``skewed`` are salted by the hash of ``spread_by``, and its rows in
        ``other`` are replicated to each shard. Other keys are neither salted nor replicated.
        Grouping the result by the join columns, ``shard`` and any other columns needs no shuffle.
        """
        salted = self.deal(skewed, spread_by)
        replicated = self._with_shard(
            other, "explode(sequence(0L, coalesce(_shards, 1) - 1))"
        )
        return salted.join(replicated.hint("merge"), [*self._key, *also_on, SHARD], how)

    def deal(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add the ``shard`` salt column. Rows with the same key and ``spread_by`` share a shard."""
        # Null keys never match in a join, so their rows can go to any shard.
        is_null_key = " OR ".join(f"{name} IS NULL" for name in self._key)
        shard_count_expr = (
            f"IF({is_null_key}, {MAX_SHARDS_PER_KEY}, coalesce(_shards, 1))"
        )
        return self._with_shard(
            rows, f"pmod(xxhash64({spread_by}), {shard_count_expr})"
        )

    def _with_shard(self, rows: DataFrame, shard_expr: str) -> DataFrame:
        return rows.join(self._shards, self._key, "left").selectExpr(
            "* EXCEPT (_shards)", f"{shard_expr} AS {SHARD}"
        )
