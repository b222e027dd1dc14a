"""Run micro-batch jobs over files arriving in a landing folder.

A job is an idempotent function of one micro-batch, and its only state is the tables it writes.
This makes restarts safe and supports arbitrarily late data, which a watermark would drop and a
state store could only handle by retaining state indefinitely.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cargorisk.schema import Table
from cargorisk.session import run_concurrently
from cargorisk.sources import filesystem, scratch
from cargorisk.sources.text_files import JSON_READ_OPTIONS, write_json

Job = Callable[[DataFrame], object]

# Each row group is read by one task, so large groups limit parallelism for batches with few files.
ROWS_PER_GROUP = 20_000


@dataclass(frozen=True)
class LandingStream:
    """A file stream over one table's landing folder, with the checkpoint of the job reading it.

    Attributes:
        file_format: 'parquet' or 'json'.
        max_batch_files: Maximum files per batch, so a backlog is processed in steps, oldest first.
    """

    spark: SparkSession
    table: Table
    folder: str
    checkpoint: str
    file_format: str = "parquet"
    max_batch_files: int | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, table: Table) -> LandingStream:
        """Create a stream with new landing and checkpoint paths in the shared scratch folder."""
        root = scratch.new_scratch_path(spark, "stream")
        return cls(spark, table, f"{root}/landing", f"{root}/checkpoint")

    def start(self, job: Job, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint.

        With a trigger ``interval`` such as '5 minutes', the query polls for new files. Otherwise,
        it processes the currently available files and stops.
        """
        options = dict(JSON_READ_OPTIONS) if self.file_format == "json" else {}
        if self.max_batch_files:
            options["maxFilesPerTrigger"] = self.max_batch_files
        df = self.spark.readStream.load(
            self.folder, self.file_format, self.table.ddl, **options
        )
        writer = df.writeStream.foreachBatch(lambda batch, _: job(batch))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def catch_up(self, job: Job) -> None:
        """Process all files not yet recorded in the checkpoint, blocking until done."""
        self.start(job).awaitTermination()

    def land(self, df: DataFrame) -> None:
        """Append rows to the landing folder as new files."""
        self._write(df, self.folder)

    def stage(self, batches: Iterable[DataFrame]) -> list[str]:
        """Write each batch to a hidden staging folder and return the paths to pass to ``deliver``.

        Writes run concurrently because each batch of a time-ordered archive spans only a few files.
        """
        batches_by_path = {
            f"{self.folder}/_staged-{uuid.uuid4().hex}": batch for batch in batches
        }
        writes = (
            partial(self._write, batch, folder)
            for folder, batch in batches_by_path.items()
        )
        run_concurrently(self.spark, *writes)
        return list(batches_by_path)

    def deliver(self, staging_path: str) -> None:
        """Move a staged batch's files into the landing folder."""
        for name in filesystem.list_names(self.spark, staging_path):
            filesystem.move(
                self.spark, f"{staging_path}/{name}", f"{self.folder}/{name}"
            )

    def replay(self, batches: Iterable[DataFrame], job: Job) -> None:
        """Replay archived batches in order, processing each before delivering the next."""
        for staging_path in self.stage(batches):
            self.deliver(staging_path)
            self.catch_up(job)

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.file_format == "json":
            write_json(df, folder)
        else:
            writer = df.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP)
            writer.parquet(folder, mode="append")


def in_waves(
    archive: DataFrame, order_by: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split an archive into consecutive batches of similar size by a numeric SQL expression.

    Rows with equal values stay in the same batch, so arrival order is preserved across batches.
    """
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    quantiles = archive.selectExpr(
        f"percentile_approx({order_by}, array({fractions}), 100)"
    ).first()[0]
    boundaries = sorted(set(quantiles or ()))[:-1]
    return [
        archive.filter(
            "true" if lower_bound is None else f"{order_by} > {lower_bound}"
        ).filter("true" if upper_bound is None else f"{order_by} <= {upper_bound}")
        for lower_bound, upper_bound in pairwise([None, *boundaries, None])
    ]
