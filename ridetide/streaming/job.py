"""Starting, draining and stopping a checkpointed stream."""

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridetide.functions.clock import format_interval
from ridetide.session import session_settings
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.files import Folder
from ridetide.sources.versioned_table import VersionedTable

Sink = Callable[[DataFrame, int], None]

NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# On a local filesystem, the default checkpoint file manager spawns several shell processes per committed file.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# A query copies the session's settings at startup, so queries must not start concurrently.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` sink and checkpoint location.

    A job started on an existing checkpoint resumes with its offsets, state and watermark. An error in the
    sink fails the batch, which is retried on the next start.

    Attributes:
        outputs: The logs and tables that the sink writes to, keyed by batch ID.
        settings: SQL settings that apply only to this query.
    """

    rows: DataFrame
    sink: Sink
    checkpoint: str
    outputs: Sequence[BatchLog | VersionedTable] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    mode: str = "update"

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        spark = self.rows.sparkSession
        checkpoint = Folder(spark, self.checkpoint)
        # A new checkpoint restarts batch IDs at 0, which a previously written output would treat as retries.
        if not checkpoint.find("offsets"):
            if not all(output.is_new() for output in self.outputs):
                raise ValueError(
                    f"The output was written under another checkpoint than {self.checkpoint}."
                )
            for output in self.outputs:
                if isinstance(output, BatchLog):
                    output.start_over()

        writer = self.rows.writeStream.outputMode(self.mode).foreachBatch(self.sink)
        writer = writer.option("checkpointLocation", self.checkpoint)
        # No-data micro-batches close windows and persist the watermark while the source is idle.
        defaults = {
            NO_DATA_BATCHES_CONF: "true",
            **(
                _LOCAL_CHECKPOINT_SETTINGS
                if checkpoint.path.startswith("file:")
                else {}
            ),
        }
        with _start_lock, session_settings(spark, {**defaults, **self.settings}):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_until(
        self, stop_event: threading.Event, every: timedelta = timedelta(seconds=5)
    ) -> None:
        """Process new input at the given trigger interval until ``stop_event`` is set or ``request_stop`` is called.

        An in-progress sink call is allowed to finish first.
        """
        stop_requests = _get_stop_requests_folder(
            self.rows.sparkSession, self.checkpoint
        )
        previous_requests = stop_requests.find("*")
        sink_idle = threading.Event()
        sink_idle.set()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink_idle.clear()
            try:
                self.sink(batch_df, batch_id)
            finally:
                sink_idle.set()

        query = replace(self, sink=process_batch).start(
            processingTime=format_interval(every)
        )
        try:
            while not (
                query.awaitTermination(1)
                or stop_event.is_set()
                or stop_requests.find("*") != previous_requests
            ):
                continue
            sink_idle.wait()
        finally:
            query.stop()


def request_stop(spark: SparkSession, checkpoint: str) -> None:
    """Signal the job running on a checkpoint to stop. Works from any machine and does not affect later runs."""
    _get_stop_requests_folder(spark, checkpoint).mark(uuid.uuid4().hex)


def get_small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for state keyed by zone and window, which stays small regardless of traffic.

    The number of state stores is fixed on the first run, and each store writes files in every batch.
    """
    return {
        _SHUFFLE_PARTITIONS_CONF: str(
            max(spark.sparkContext.defaultParallelism // 32, 2)
        )
    }


def get_large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for per-event or per-user state: one RocksDB store per core, with changelog checkpointing."""
    return {
        _SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }


def _get_stop_requests_folder(spark: SparkSession, checkpoint: str) -> Folder:
    return Folder(spark, f"{checkpoint}/stop_requests")
