"""Micro-batch tests for streaming jobs: late data, restarts, retries and state across batches."""

import threading
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridetide.functions.clock import HOUR, window_index
from ridetide.operators.log_history import get_final_prices
from ridetide.plans import live_views, price_streams
from ridetide.schemas import LOG_ROW, PRICE, RIDE_MESSAGE
from ridetide.sources import tables
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.result_log import ResultLog
from ridetide.sources.scratch import new_scratch_path
from ridetide.sources.topics import FolderTopic
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.acceptances import (
    MATCH_SCHEMA,
    acceptances_job,
    compute_wait_times,
)
from ridetide.streaming.alerts import (
    ALERT_SCHEMA,
    build_alerts_job,
    detect_hotspot_changes,
)
from ridetide.streaming.fleet import session_table, sessions_job, read_merged_sessions
from ridetide.streaming.job import request_stop
from ridetide.streaming.late_events import (
    LATE_MESSAGE_SCHEMA,
    build_lossless_pricing_job,
)
from ridetide.streaming.pricing import (
    board_job,
    closed_windows_job,
    deduplicated_job,
    build_pricing_job,
    sliding_job,
)
from ridetide.streaming.replay import Replay
from tests.helpers import (
    assert_same_rows,
    at,
    event,
    make_df,
    make_log_row,
    message,
    payload,
    get_physical_plan,
    records,
    run_sql,
)


def make_replay(spark, *deliveries) -> Replay:
    """Build a replay with one delivery per event list. ``arrived_at`` defaults to the event time."""
    messages = [
        message(
            100 * delivery_index + event_index,
            record,
            record.get("arrived_at", record["event_time"]),
        )
        for delivery_index, events in enumerate(deliveries)
        for event_index, record in enumerate(events)
    ]
    delivery_no = F.floor(F.col("msg_offset") / 100)
    return Replay(
        make_df(spark, messages, RIDE_MESSAGE),
        delivery_no,
        new_scratch_path(spark, "replay"),
    )


def make_folder_stream(spark, folder, events):
    folder.mkdir()
    (folder / "messages.txt").write_text("\n".join(map(payload, events)))
    return FolderTopic(str(folder)).stream(spark)


def make_requests_at(*minutes: float) -> list[dict]:
    return [event(at(minute)) for minute in minutes]


def crash_after_sink(replay, job) -> None:
    """Run the first delivery and simulate a crash between the sink write and the checkpoint commit."""

    def failing_sink(batch_df, batch_id):
        job.sink(batch_df, batch_id)
        raise OSError("lost power")

    with pytest.raises(StreamingQueryException, match="lost power"):
        replay.play_one(0, replace(job, sink=failing_sink))


@pytest.fixture
def log(spark, tmp_path):
    return ResultLog(spark, str(tmp_path / "log"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def test_late_events_update_window_until_watermark_passes(spark, log, checkpoint):
    replay = make_replay(
        spark,
        *[
            make_requests_at(*minutes)
            for minutes in [(1, 2, 2), (9.5,), (0.5,), (10,), (3,), (4,)]
        ],
    )
    replay.play(build_pricing_job(replay.stream, log, checkpoint))
    assert records(log.read(), "batch_id", "window_start", "demand_count") == [
        (0, at(0), 3),
        (1, at(5), 1),
        (2, at(0), 4),
        (3, at(10), 1),
        (4, at(0), 5),
    ]


def test_closed_windows_are_evicted_from_state(spark, log, checkpoint, tmp_path):
    stream_df = make_folder_stream(
        spark, tmp_path / "topic", make_requests_at(0, 5, 10, 60)
    )
    query = build_pricing_job(stream_df, log, checkpoint).start(availableNow=True)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [4, 1]


def test_batch_retry_and_idle_restart_write_no_duplicates(
    spark, log, checkpoint, tmp_path
):
    replay = make_replay(spark, make_requests_at(1, 2), make_requests_at(3))
    job = build_pricing_job(replay.stream, log, checkpoint)
    crash_after_sink(replay, job)
    job.drain()
    replay.play_one(1, job)
    job.drain()
    assert records(log.read(), "demand_count") == [(2,), (3,)]
    assert len(list(tmp_path.glob("log/delivery=*"))) == 2


def test_log_write_failure_fails_batch_without_data_loss(spark, checkpoint, tmp_path):
    blocking_file = tmp_path / "blocked"
    blocking_file.write_text("a file where the log needs a folder")
    log = ResultLog(spark, str(blocking_file / "log"))
    replay = make_replay(spark, make_requests_at(1))
    job = build_pricing_job(replay.stream, log, checkpoint)
    with pytest.raises(StreamingQueryException):
        replay.play_one(0, job)
    blocking_file.unlink()
    job.drain()
    assert records(log.read(), "batch_id", "demand_count") == [(0, 1)]


def test_non_empty_log_rejects_new_checkpoint(spark, log, checkpoint):
    log.append_batch(make_df(spark, [make_log_row(0, at(), 1, 1)], LOG_ROW), 0)
    with pytest.raises(ValueError, match="another checkpoint"):
        build_pricing_job(make_replay(spark).stream, log, checkpoint).drain()


def test_clearing_log_preserves_window_state_and_allows_new_checkpoint(
    spark, log, tmp_path
):
    replay = make_replay(spark, make_requests_at(1, 2, 6), make_requests_at(3))
    job = build_pricing_job(replay.stream, log, str(tmp_path / "first"))
    replay.play_one(0, job)
    log.clear()
    replay.play_one(1, job)
    assert records(log.read(), "window_start", "demand_count") == [(at(0), 3)]

    log.clear()
    build_pricing_job(replay.stream, log, str(tmp_path / "second")).drain()
    assert records(log.read(), "batch_id", "demand_count") == [(0, 1), (0, 3)]


def test_sliding_windows_start_every_minute(spark, log, checkpoint):
    replay = make_replay(spark, make_requests_at(0, 2))
    replay.play(sliding_job(replay.stream, log, checkpoint))
    expected = [
        (at(minute), demand)
        for minute, demand in zip(range(-4, 3), [1, 1, 2, 2, 2, 1, 1])
    ]
    assert records(log.read(), "window_start", "demand_count") == expected


def test_lossless_stream_matches_standard_output_and_parses_once(
    spark, log, checkpoint, tmp_path
):
    late_log = BatchLog(spark, str(tmp_path / "late"), LATE_MESSAGE_SCHEMA)
    replay = make_replay(
        spark,
        *[
            make_requests_at(*minutes)
            for minutes in [(1, 2, 2), (9.5,), (0.5,), (10,), (3,), (4,)]
        ],
    )
    job = build_lossless_pricing_job(replay.stream, log, late_log, checkpoint)
    assert get_physical_plan(job.rows).count(") StreamingRelation") == 1
    replay.play(job)
    assert records(log.read(), "batch_id", "demand_count") == [
        (0, 3),
        (1, 1),
        (2, 4),
        (3, 1),
        (4, 5),
    ]
    assert records(late_log.read(), "batch_id", "event_time") == [(5, at(4))]
    assert len(list(tmp_path.glob("checkpoint/newest_event/*"))) == 3


def test_preview_prints_twenty_untruncated_rows(spark, log, checkpoint, capsys):
    replay = make_replay(
        spark, [event(at(), zone=f"{'long' * 20}-{index}") for index in range(25)]
    )
    replay.play(build_pricing_job(replay.stream, log, checkpoint, preview_rows=20))
    assert capsys.readouterr().out.count("long" * 20) == 20
    assert log.read().count() == 25


@pytest.mark.parametrize("from_elsewhere", [False, True])
def test_graceful_shutdown_completes_current_batch(
    spark, log, checkpoint, tmp_path, from_elsewhere
):
    job = build_pricing_job(
        make_folder_stream(spark, tmp_path / "topic", make_requests_at(0)),
        log,
        checkpoint,
    )
    stop_event = threading.Event()
    signal_stop = (
        partial(request_stop, spark, checkpoint) if from_elsewhere else stop_event.set
    )

    def signal_stop_then_write(batch_df, batch_id):
        signal_stop()
        job.sink(batch_df, batch_id)

    request_stop(spark, checkpoint)
    replace(job, sink=signal_stop_then_write).run_until(
        stop_event, every=timedelta(seconds=1)
    )
    assert not spark.streams.active
    assert records(log.read(), "demand_count") == [(1,)]


def test_stream_resumes_when_files_are_appended_to_archive(spark, tmp_path):
    data_dir = tmp_path / "input tables"
    output_dir = str(tmp_path / "stream output")
    for offset in (1, 2):
        message_df = make_df(spark, [message(offset, event(at(offset)))], RIDE_MESSAGE)
        message_df.write.mode("append").parquet(str(data_dir / "ride_messages.parquet"))
        prices_df = price_streams.surge_stream_to_log(spark, str(data_dir), output_dir)
        assert records(prices_df, "demand_count") == [(offset,)]


def test_side_output_contains_exactly_the_dropped_late_events(
    spark, awkward_dir, log, checkpoint, tmp_path
):
    late_log = BatchLog(spark, str(tmp_path / "late"), LATE_MESSAGE_SCHEMA)
    messages_df = tables.ride_messages(spark, awkward_dir)
    replay = Replay(
        messages_df, window_index("arrived_at", 2 * HOUR) % 4, str(tmp_path / "replay")
    )
    job = build_lossless_pricing_job(replay.stream, log, late_log, checkpoint)
    replay.play_one(0, job)
    replay.play(job)

    total_demand = (
        run_sql(awkward_dir, price_streams.SURGE_STREAM_TO_LOG_SQL)["demand_count"]
        .to_numpy()
        .sum()
    )
    priced_demand = (
        get_final_prices(log.read()).toArrow()["demand_count"].to_numpy().sum()
    )
    late_df = late_log.read()
    assert (
        0
        < total_demand - priced_demand
        == late_df.filter("event_type = 'ride_request'").count()
    )
    assert set(records(late_df, *RIDE_MESSAGE.names)) <= set(records(messages_df))


def test_closed_window_is_written_once_with_final_counts(spark, checkpoint, tmp_path):
    table = BatchLog(spark, str(tmp_path / "prices"), PRICE)
    replay = make_replay(
        spark,
        make_requests_at(1),
        make_requests_at(2, 10),
        make_requests_at(11),
        make_requests_at(3, 12),
    )
    replay.play(closed_windows_job(replay.stream, table, checkpoint))
    assert records(table.read(), "window_start", "demand_count") == [(at(0), 2)]


def test_deduplicates_across_batches_while_window_is_open(spark, log, checkpoint):
    other_rider_event = event(at(1), rider_id="another")
    replay = make_replay(
        spark,
        make_requests_at(1, 1, 9),
        make_requests_at(9),
        [*make_requests_at(1), other_rider_event],
    )
    replay.play(deduplicated_job(replay.stream, log, checkpoint))
    assert records(get_final_prices(log.read()), "window_start", "demand_count") == [
        (at(0), 2),
        (at(5), 1),
    ]


def test_board_applies_retried_batch_once_and_ignores_older_windows(
    spark, checkpoint, tmp_path
):
    board = VersionedTable(spark, str(tmp_path / "board"), PRICE)
    replay = make_replay(spark, make_requests_at(60), make_requests_at(0, 0, 0, 61))
    job = board_job(replay.stream, board, checkpoint)
    crash_after_sink(replay, job)
    replay.play(job)
    assert records(board.read(), "window_start", "demand_count") == [(at(60), 2)]


def test_alerts_recover_from_crash_and_ignore_old_windows_and_redeliveries(
    spark, checkpoint, tmp_path
):
    start_row = make_log_row(1, at(5), 9, 1)
    end_row = make_log_row(3, at(5), 9, 9)
    restart_row = make_log_row(5, at(10), 3, 0)
    deliveries = [
        [start_row, make_log_row(2, at(0), 1, 1)],
        [start_row, end_row],
        [start_row, end_row, make_log_row(4, at(0), 9, 1), restart_row],
    ]
    rows = [
        {**row, "supply_count": index}
        for index, delivery in enumerate(deliveries)
        for row in delivery
    ]
    replay = Replay(
        make_df(spark, rows, LOG_ROW), F.col("supply_count"), str(tmp_path / "replay")
    )
    alert_log = BatchLog(spark, str(tmp_path / "alerts"), ALERT_SCHEMA)
    job = build_alerts_job(replay.stream, alert_log, checkpoint)
    crash_after_sink(replay, job)
    job.drain()
    replay.play(job)
    assert records(alert_log.read(), "price_batch_id", "alert") == [
        (1, "start"),
        (3, "end"),
        (5, "start"),
    ]


def test_alerts_track_progress_independently_per_zone(spark):
    state_df = make_df(spark, [make_log_row(9, at(40), 1, 1, "ZONE-A1")], LOG_ROW)
    batch_df = make_df(
        spark,
        [
            make_log_row(2, at(5), 9, 1, "ZONE-B2"),
            make_log_row(2, at(5), 9, 1, "ZONE-A1"),
        ],
        LOG_ROW,
    )
    assert records(detect_hotspot_changes(state_df, batch_df), "zone_id", "alert") == [
        ("ZONE-B2", "start")
    ]


@pytest.mark.parametrize("stretch", [1, 40])
def test_alerts_are_independent_of_log_chunk_size(spark, awkward_dir, stretch):
    log_df = tables.surge_log(spark, awkward_dir)
    alerts_df = detect_hotspot_changes(
        log_df.limit(0), log_df, stretch
    ).withColumnRenamed("price_batch_id", "batch_id")
    assert_same_rows(
        alerts_df.toArrow(), run_sql(awkward_dir, live_views.STREAM_HOTSPOT_ALERTS_SQL)
    )


def test_alerts_are_independent_of_micro_batch_boundaries(spark, awkward_dir):
    alerts_df = live_views.stream_hotspot_alerts(spark, awkward_dir, batches=5)
    assert_same_rows(
        alerts_df.toArrow(), run_sql(awkward_dir, live_views.STREAM_HOTSPOT_ALERTS_SQL)
    )


def test_very_late_ping_merges_two_sessions_across_midnight(
    spark, checkpoint, tmp_path
):
    def make_pings(*minutes):
        return [
            event(at(minute), "driver_available", driver_id="d") for minute in minutes
        ]

    sessions = session_table(spark, str(tmp_path / "sessions"))
    replay = make_replay(spark, make_pings(-8, 2, 2), make_pings(5000), make_pings(-3))
    replay.play(sessions_job(replay.stream, sessions, checkpoint))
    assert records(read_merged_sessions(sessions)) == [
        ("d", at(-8), at(2), 4),
        ("d", at(5000), at(5000), 1),
    ]


def test_acceptances_match_across_batches_in_either_order_until_state_eviction(
    spark, checkpoint, tmp_path
):
    def make_request(rider_id, minute):
        return event(at(minute), rider_id=rider_id)

    def make_acceptance(rider_id, minute):
        return event(at(minute), "ride_accepted", rider_id=rider_id)

    match_log = BatchLog(spark, str(tmp_path / "matches"), MATCH_SCHEMA)
    replay = make_replay(
        spark,
        [
            make_request("early", 0),
            make_request("revised", 1),
            make_acceptance("revised", 9),
            make_request("forgotten", 2),
        ],
        [
            make_acceptance("early", 10),
            make_request("revised", 8),
            make_request("other", 60),
        ],
        [make_acceptance("forgotten", 3)],
    )
    replay.play(acceptances_job(replay.stream, match_log, checkpoint))
    wait_times = records(compute_wait_times(match_log), "rider_id", "wait_seconds")
    assert wait_times == [("early", 600.0), ("forgotten", None), ("revised", 60.0)]


def test_clock_skew_does_not_evict_pending_requests(spark, checkpoint, tmp_path):
    match_log = BatchLog(spark, str(tmp_path / "matches"), MATCH_SCHEMA)
    future_event = event(at(60), rider_id="wrong clock", arrived_at=at(0))
    replay = make_replay(
        spark,
        [event(at(0), rider_id="r"), future_event],
        [event(at(1), "ride_accepted", rider_id="r")],
    )
    replay.play(acceptances_job(replay.stream, match_log, checkpoint))
    assert records(compute_wait_times(match_log), "wait_seconds") == [(60.0,)]
