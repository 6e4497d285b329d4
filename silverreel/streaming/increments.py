"""Micro-batch processing with exactly-once semantics across restarts.

On restart, Spark replays the in-flight micro-batch. To make writes idempotent, tables commit the
batch ID together with the data and skip batches they have already applied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from silverreel.sources.tables import CommitMetadata, Table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a file stream.

    Without ``poll_every`` (an interval such as "5 minutes") a job processes the available data and
    stops, which suits scheduled runs. With it, the job runs until it is stopped.

    The file source tracks every file it has seen. ``forget_after`` (such as "90d") sets a maximum age
    relative to the newest file. Older entries are evicted to bound memory, and new files that old are skipped.
    """

    files_per_increment: int = 10_000
    poll_every: str | None = None
    forget_after: str | None = None

    @property
    def file_options(self) -> dict[str, str]:
        """File source options for this config. Overrides Spark's default ``maxFileAge`` of one week."""
        return {
            "maxFilesPerTrigger": str(self.files_per_increment),
            "maxFileAge": self.forget_after or "36500d",
        }


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    number: int
    rows: DataFrame

    @property
    def notes(self) -> CommitMetadata:
        """Metadata to commit to every table that this batch is written to."""
        return {"increment": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return False if ``table`` already has this batch. Raises if the table and checkpoint are out of sync."""
        latest = table.version()
        if latest is None and self.number <= 0:
            return True
        last_batch_id = latest and latest.notes.get("increment")
        if last_batch_id not in (self.number - 1, self.number):
            raise RuntimeError(
                f"{table.path} is at increment {last_batch_id}, but its stream at {self.number}"
            )
        return last_batch_id < self.number


def run_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    sink: Table,
    config: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. The checkpoint is stored under the ``sink`` table's path."""
    trigger = (
        {"processingTime": config.poll_every}
        if config.poll_every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(MicroBatch(batch_id, df))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{sink.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not sink.exists():
        # No files have arrived yet. Process an empty batch ahead of batch 0 so readers get empty tables.
        process_batch(MicroBatch(-1, sink.spark.read.schema(stream.schema).parquet()))
