"""Replay a stored table as a stream with explicit micro-batch boundaries.

Which events a stream drops as late depends on its batch boundaries, so reproducing a night's output or testing
a job before deployment requires control over those boundaries.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions import floor_div
from ridetide.sources.files import Folder, repartition_if_small
from ridetide.sources.scratch import temporary_path
from ridetide.streaming.job import NO_DATA_BATCHES_CONF, StreamJob


class Replay:
    """Stage a table in a new folder as numbered partitions (deliveries) and feed them to a file stream one at a time.

    Staging is a single parallel write with no shuffle, and a delivery may contain any number of files.
    """

    def __init__(self, rows: DataFrame, delivery_no: Column, path: str) -> None:
        spark = rows.sparkSession
        self._folder = Folder(spark, path)
        writer = rows.withColumn(
            "delivery", delivery_no.cast("long")
        ).write.partitionBy("delivery")
        writer.parquet(self._folder / "staged")
        partition_dirs = self._folder.find("staged/delivery=*")
        self._waiting = sorted(int(name.split("=")[1]) for name in partition_dirs)

        Folder(spark, self._folder / "inbox").create()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = repartition_if_small(
            reader.parquet(self._folder / "inbox"),
            *[self._folder / name for name in partition_dirs],
        )

    def play(self, job: StreamJob) -> None:
        """Run a job on ``stream`` with exactly one micro-batch per remaining delivery, in order."""

        def write_and_advance(batch_df: DataFrame, batch_id: int) -> None:
            job.sink(batch_df, batch_id)
            # The stream blocks on its sink, so it never reads a partial delivery or two deliveries at once.
            self._deliver_next()

        self._deliver_next()
        query = replace(
            job,
            sink=write_and_advance,
            settings={**job.settings, NO_DATA_BATCHES_CONF: "false"},
        ).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def play_one(self, delivery_no: int, job: StreamJob) -> None:
        """Start a job on ``stream``, process one delivery as a single micro-batch, and stop once idle."""
        if delivery_no in self._waiting:
            self._deliver(delivery_no)
        job.drain()

    def _deliver_next(self) -> None:
        if self._waiting:
            self._deliver(self._waiting[0])

    def _deliver(self, delivery_no: int) -> None:
        self._folder.move(f"staged/delivery={delivery_no}", f"inbox/{delivery_no}")
        self._waiting.remove(delivery_no)


@contextmanager
def replaying(rows: DataFrame, delivery_no: Column) -> Iterator[Replay]:
    """Yield a ``Replay`` whose staged copy of the table is deleted on exit."""
    with temporary_path(rows.sparkSession, "replay") as path:
        yield Replay(rows, delivery_no, path)


def bucket_by_range(rows: DataFrame, position: Column, num_buckets: int) -> Column:
    """Return a delivery number that splits the range of an integer column into ``num_buckets`` equal-width buckets."""
    min_position, max_position = rows.agg(F.min(position), F.max(position)).first()
    return (
        position
        if min_position is None
        else floor_div(
            position - min_position, (max_position - min_position) // num_buckets + 1
        )
    )
