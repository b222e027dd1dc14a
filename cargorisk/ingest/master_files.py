"""Read master data from operator-supplied files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.operators.keyed import HEADER, union_by_name
from cargorisk.operators.ranking import with_position
from cargorisk.schema import (
    CARGO_FEED,
    CARGO_TYPES,
    CODE_FEED,
    FEEDS,
    PAIR_FEED,
    WAREHOUSE_CARGO,
    WAREHOUSE_FEED,
    WAREHOUSES,
    WEATHER_CODES,
    Table,
)
from cargorisk.session import run_concurrently
from cargorisk.sources.dataset import Dataset

log = logging.getLogger(__name__)

# Maps each feed to its file stem in a seed folder.
_SEED_FILES = {
    WAREHOUSE_FEED: WAREHOUSES.name,
    CARGO_FEED: CARGO_TYPES.name,
    PAIR_FEED: WAREHOUSE_CARGO.name,
    CODE_FEED: WEATHER_CODES.name,
}

_LINE_ID_COLUMNS = ["line_id", "delivery_id"]
_LINES_PER_DELIVERY = 2**32


class SeedFolder(Dataset):
    """An input folder containing a single master data delivery as four plain CSV files.

    The files are named after their tables, such as ``warehouses.csv``, and have no line or delivery
    ids. Use a higher ``delivery_id`` for each new version of the files.
    """

    def __init__(self, spark: SparkSession, folder: str, delivery_id: int):
        super().__init__(spark, folder)
        self.delivery_id = delivery_id

    def read(self, table: Table) -> DataFrame:
        """Read a table. Feed lines are numbered by file name, then by position within the file."""
        df = super().read(table)
        if table not in _SEED_FILES:
            return df
        if HEADER in df.columns:
            df = df.withColumn(HEADER, F.array_union(HEADER, F.lit(_LINE_ID_COLUMNS)))
        indexed_df = df.selectExpr(
            "*", "input_file_name() AS _file", "monotonically_increasing_id() AS _line"
        )
        line_no = f"IF(position < {_LINES_PER_DELIVERY}, position, raise_error('Too many lines'))"
        return with_position(indexed_df, ["_file", "_line"]).selectExpr(
            f"{self.delivery_id * _LINES_PER_DELIVERY}L + {line_no} AS line_id",
            f"{self.delivery_id}L AS delivery_id",
            *(name for name in df.columns if name not in _LINE_ID_COLUMNS),
        )

    def _file_stem(self, table: Table) -> str:
        return _SEED_FILES.get(table, table.name)


def read_feeds(inputs: Dataset) -> DataFrame:
    """Union the four feeds into one DataFrame, with ``table_name`` identifying the source feed.

    Fails before reading anything if a feed is missing, and logs the line count of each feed.
    """
    inputs.require(*FEEDS)

    def read_feed(feed: Table) -> DataFrame:
        feed_df = inputs.read(feed)
        log.info("%s: %d lines", feed.name, feed_df.count())
        return feed_df.selectExpr(f"'{feed.name}' AS table_name", "*")

    return union_by_name(
        run_concurrently(inputs.spark, *(partial(read_feed, feed) for feed in FEEDS))
    )
