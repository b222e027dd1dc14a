"""Helpers for running Python over Arrow batches inside Spark tasks, with bounded memory."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cargorisk.llm.arrays import find_run_starts
from cargorisk.sources import filesystem
from cargorisk.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_INPUT_BYTES = 8 * 2**20
_OUTPUT_BYTES = 2**20
_OUTPUT_PIECES = 512
_ROWS_PER_BATCH = 256

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as one list or array per column."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(columns: Sequence) -> pa.RecordBatch:
        typed_columns = zip(columns, arrow_schema.types, strict=True)
        arrays = [pa.array(values, arrow_type) for values, arrow_type in typed_columns]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def batch_weight(batch: pa.RecordBatch) -> int:
        return max(batch.nbytes, _OUTPUT_BYTES // _OUTPUT_PIECES)

    def process_partition(batches: Batches) -> Batches:
        for chunks in batch_by_weight(
            map(to_record_batch, func(batches)), batch_weight, _OUTPUT_BYTES
        ):
            yield pa.concat_batches(chunks)

    return df.mapInArrow(process_partition, schema)


def map_values(
    spark: SparkSession, func: Callable[[list], Sequence], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a list of values to one result per value."""
    _ship_library(spark)
    dtype = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(values: pa.Array) -> pa.Array:
        step = max(1, len(values) * _INPUT_BYTES // max(values.nbytes, 1))
        chunks = (
            values.slice(start, step).to_pylist()
            for start in range(0, len(values), step)
        )
        return pa.chunked_array(
            [pa.array(func(c), dtype) for c in chunks], dtype
        ).combine_chunks()

    return F.arrow_udf(process_batch, result_type)


def iter_records(batches: Batches) -> Iterator[tuple]:
    """Yield rows as named tuples, converting each batch in small slices."""
    for batch in batches:
        record_type = namedtuple("Record", batch.schema.names)
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from map(record_type, *(column.to_pylist() for column in columns))


def rows_to_columns(rows: Iterable[Sequence]) -> Iterator[Sequence]:
    """Transpose rows into columnar batches for ``map_batches``; the inverse of ``iter_records``."""
    return (
        list(zip(*batch))
        for batch in batch_by_weight(rows, lambda _: 1, _ROWS_PER_BATCH)
    )


def iter_groups(batches: Batches, key: str) -> Iterator[Batches]:
    """Group consecutive rows by an integer column, yielding an iterator of batch slices per group."""

    def iter_keyed_slices():
        for batch in batches:
            values = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(values), len(values)]):
                yield values[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def batch_by_weight[T](
    items: Iterable[T], weight: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total weight of ``limit``.

    An item that exceeds the limit gets its own batch.
    """
    batch, total_weight = [], 0
    for item in items:
        item_weight = weight(item)
        if batch and total_weight + item_weight > limit:
            yield batch
            batch, total_weight = [], 0
        batch.append(item)
        total_weight += item_weight
    if batch:
        yield batch


def task_count(spark: SparkSession, n_items: int, items_per_task: int) -> int:
    """Return the session's shuffle partition count, raised if needed to meet ``items_per_task``."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(n_items / items_per_task))


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per SparkContext.

    Skipped if the package was imported from a zip file, since the executors already have it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
