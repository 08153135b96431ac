"""Structured Streaming runner that stores state in warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from hazardlake.sources.tables import Source
from hazardlake.storage import Table, Warehouse, by_bucket

# Bucket per-office tables so that a micro-batch only touches the partitions for its offices.
BY_OFFICE = by_bucket("office_id")


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    Each micro-batch reads up to ``files_per_batch`` files, or all new files if unset. With an
    ``interval``, the stream runs until stopped; otherwise it processes available data and exits.
    """

    files_per_batch: int | None = None
    interval: timedelta | None = None

    def trigger(self) -> dict[str, bool | str]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval.total_seconds()} seconds"}


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Stream:
    """A streaming job that updates ``output`` by applying ``step`` to each input micro-batch.

    ``prepare`` applies row-level transformations to the streaming DataFrame, where predicate
    pushdown and column pruning still work. Filters and projections in ``step`` are not pushed down.

    Late rows must never be dropped, which rules out a watermark, so Spark's state store would grow
    without bound on the executors. State is stored in partitioned tables instead, and each
    micro-batch reads only the affected partitions.

    A micro-batch's tables are committed together, then Spark checkpoints its progress in the same
    warehouse. Stopping in between replays the batch, which is safe because every step is idempotent.
    """

    input_name: str
    output: Table
    step: Callable[[Warehouse, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame]

    def run(self, source: Source, warehouse_dir: str | None, pace: Pace) -> DataFrame:
        """Run the streaming query until it terminates and return the output table."""
        root = Warehouse(source.spark, warehouse_dir).root

        def process_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
            with Warehouse(batch_df.sparkSession, root) as warehouse:
                self.step(warehouse, batch_df)

        query = (
            self.prepare(source.stream(self.input_name, pace.files_per_batch))
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{root}/_streams/{self.output.name}")
            .trigger(**pace.trigger())
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not Warehouse(source.spark, root).exists(self.output):
            process_batch(self.prepare(source.table(self.input_name).limit(0)))
        return Warehouse(source.spark, root).serve(self.output)
