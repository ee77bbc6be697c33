"""Tests that operators return the same results after repeated shuffle output loss, simulating executor failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from ridetide.llm import jobs
from tests.helpers import assert_same_rows


@contextmanager
def losing_shuffle_output(spark, every_seconds: float = 1.5) -> Iterator[None]:
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()

    def remove_shuffle_outputs() -> None:
        # Spark aborts a stage after four consecutive failed attempts.
        for _ in range(3):
            if not stop_event.wait(every_seconds):
                tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))

    thread = Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job", [jobs.warc_round_trip, jobs.repeated_passages, jobs.near_duplicate_classes]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    expected = job(spark, sample_dir).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(job(spark, sample_dir).toArrow(), expected)
