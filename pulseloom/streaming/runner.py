"""Run a ``foreachBatch`` streaming query, either over the available input or indefinitely."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from pulseloom.workspace import cached

BatchHandler = Callable[[DataFrame], None]


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and batching settings for a streaming job. Batch sizes never affect results.

    By default the job processes all available input and stops, which suits scheduled runs. With
    ``live``, it triggers a batch every ``interval`` until the query is stopped.
    ``files_per_batch`` splits a backlog by file.

    Files may be out of ``seq`` order, so jobs that keep the first entry or extend a sequence split
    their backlog by ``seq`` instead, into batches of about ``entries_per_batch``. These jobs fail
    on a late entry: one that arrives after a later entry has already been processed in its place.
    Set ``skip_stragglers`` to drop late entries and continue.
    """

    live: bool = False
    interval: str = "60 seconds"
    files_per_batch: int | None = None
    entries_per_batch: int | None = None
    skip_stragglers: bool = False

    def in_seq_order(self, handle_batch: BatchHandler) -> BatchHandler:
        """Return a handler that processes a backlog in ascending ``seq`` ranges."""

        def process_ranges(backlog: DataFrame) -> None:
            num_batches = math.ceil(backlog.count() / self.entries_per_batch)
            if num_batches <= 1:
                return handle_batch(backlog)
            quantiles = [i / num_batches for i in range(1, num_batches)]
            boundaries = backlog.agg(percentile_approx("seq", quantiles)).first()[0]
            for lower, upper in pairwise([None, *sorted(set(boundaries)), None]):
                batch = backlog if lower is None else backlog.filter(col("seq") > lower)
                handle_batch(
                    batch if upper is None else batch.filter(col("seq") <= upper)
                )

        return process_ranges if self.entries_per_batch else handle_batch

    def refuse(self, late_entries: DataFrame) -> None:
        """Raise ``ValueError`` if there are late entries, unless ``skip_stragglers`` is set."""
        if not self.skip_stragglers and (sample := late_entries.select("seq").take(1)):
            raise ValueError(
                f"Entry {sample[0].seq} arrived after later entries had been acted on. Rebuild into"
                " a new output folder, or set skip_stragglers to leave such entries out."
            )


def run_stream(
    stream: DataFrame,
    handle_batch: BatchHandler,
    output_dir: str,
    name: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``handle_batch``, resuming from the checkpoint in ``output_dir``.

    Spark replays the last batch after a failure, so the handler must be idempotent.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            handle_batch(batch)

    trigger = (
        {"processingTime": settings.interval}
        if settings.live
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
