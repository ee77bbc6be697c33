"""Idempotent sinks that are safe under micro-batch retries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame

from ridetide.sources.batch_log import BatchLog
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.job import Sink

PREVIEW_ROWS = 20

# Retain superseded versions of a live table for this many batches so that in-flight reads can finish.
RETAINED_VERSIONS = 20


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for multiple actions. Lost blocks are recomputed from the stream's offsets and state."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def preview(rows: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Print the first ``limit`` rows without truncating values."""
    rows.show(limit, truncate=False)


def build_log_sink(log: BatchLog, preview_rows: int = 0) -> Sink:
    """Build a sink that appends non-empty batches to a log and optionally prints the first rows of every batch."""

    def append(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            # count() evaluates every partition, which a stateful stream needs in order to commit its state.
            has_rows = rows.count() > 0
            if preview_rows:
                preview(rows, preview_rows)
            if has_rows:
                log.append_batch(rows, batch_id)
                log.roll_up_when_due()

    return append


def build_table_sink(
    table: VersionedTable,
    update_fn: Callable[[DataFrame, int], DataFrame],
    cache: bool = True,
) -> Sink:
    """Build a sink that writes ``update_fn(rows, batch_id)`` to a table, unless that batch is already committed.

    Disable ``cache`` if the update reads the batch only once.
    """

    def upsert(rows: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label != table.last_label():
            with cached(rows) if cache else nullcontext():
                table.write(update_fn(rows, batch_id), label)
            table.drop_own_history(RETAINED_VERSIONS)

    return upsert
