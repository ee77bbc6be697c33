"""Test live log maintenance, feed export and single-file log import."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from ridetide.cli import main
from ridetide.plans.logs import maintain_live_log
from ridetide.plans.price_streams import stream_to_dashboard_feed
from ridetide.schemas import LOG_ROW
from ridetide.session import session_settings
from ridetide.sources import result_log
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.feed import write_feed
from ridetide.sources.log_files import import_log_file
from ridetide.sources.result_log import ResultLog
from tests.helpers import (
    at,
    event,
    executed_plans,
    make_df,
    make_log_row,
    message,
    get_physical_plan,
    records,
    write_tables,
    written_plans,
)

HOUR = timedelta(hours=1)


@pytest.fixture
def log(spark, tmp_path):
    return ResultLog(spark, str(tmp_path / "log"))


def batches(spark, minutes: dict[int, int]):
    """Build one log row per batch, written at the given minute, with demand equal to the batch ID."""
    rows = [
        make_log_row(batch_id, at(), batch_id, 1, written_at=at(minute))
        for batch_id, minute in minutes.items()
    ]
    return make_df(spark, rows, LOG_ROW)


def read_log_lines(folder: Path) -> list[str]:
    return sorted(
        line
        for path in (folder / "log").rglob("part-*.txt")
        for line in path.read_text().splitlines()
    )


def read_demand_counts(folder: Path) -> list[int]:
    return sorted(json.loads(line)["demand_count"] for line in read_log_lines(folder))


def read_feed_text(folder: Path) -> str:
    return "".join(
        path.read_text() for path in sorted(folder.glob("feed/piece=*/part-*"))
    )


def test_maintenance_deletes_expired_batches_and_is_idempotent(spark, log, tmp_path):
    for minutes in [{1: 1}, {2: 10, 3: 11}, {4: 2}, {5: 30, 6: 3}]:
        log.append_batches(batches(spark, minutes))
    log.upkeep(at(70), HOUR)
    assert records(log.read()) == records(batches(spark, {3: 11, 5: 30}))
    assert (
        read_demand_counts(tmp_path) == [3, 5]
        and len(list(tmp_path.glob("log/delivery=*"))) == 1
    )

    files_before = set(tmp_path.rglob("*"))
    log.append_batches(batches(spark, {3: 11}))
    log.append_batch(batches(spark, {5: 30}), 5)
    log.upkeep(at(70), HOUR)
    assert set(tmp_path.rglob("*")) == files_before


def test_expiry_uses_latest_write_time_in_batch(spark, log):
    rows = [
        make_log_row(1, at(), 1, 1, "A"),
        make_log_row(1, at(), 1, 1, "B", written_at=at(20)),
        make_log_row(2, at(), 1, 1),
    ]
    log.append_batches(make_df(spark, rows, LOG_ROW))
    log.expire(at(10))
    assert records(log.read(), "batch_id", "zone_id") == [(1, "A"), (1, "B")]


def test_expiry_scans_once_without_parsing_or_sorting(spark, log):
    log.append_batches(batches(spark, {1: 1, 2: 20}))
    with executed_plans(spark) as plans:
        log.expire(at(10))
    (rewrite_plan,) = [plan for plan in plans if "Scan text" in plan]
    assert "from_json" not in rewrite_plan and "rangepartitioning" not in rewrite_plan


@pytest.mark.parametrize("as_text", [True, False])
def test_repeated_expiry_preserves_batch_ids_across_pages(
    spark, log, tmp_path, monkeypatch, as_text
):
    monkeypatch.setattr(result_log, "_PAGE_BITS", 2)
    log = log if as_text else BatchLog(spark, str(tmp_path / "log"), LOG_ROW[1:])
    minutes = {1: 30, 2: 1, 3: 2, 4: 20, 5: 3, 6: 40}
    zones = [None, "", "é", "two\nlines", "A"]
    rows = [
        make_log_row(
            batch_id, at(), batch_id, 1, zone, written_at=at(minute if zone else 0)
        )
        for batch_id, minute in minutes.items()
        for zone in zones
    ]
    log.append_batches(make_df(spark, rows * 2, LOG_ROW))
    for cutoff in (10, 20, 40):
        log.upkeep(at(cutoff) + HOUR, HOUR)
        retained_rows = [row for row in rows if minutes[row["batch_id"]] > cutoff]
        assert records(log.read()) == records(make_df(spark, retained_rows, LOG_ROW))
        assert not as_text or read_demand_counts(tmp_path) == [
            row["demand_count"] for row in retained_rows
        ]


def test_expiry_does_not_restore_batches_cleared_during_compaction(spark, log):
    log.append_batch(batches(spark, {1: 30}), 1)
    deliveries_to_clear = log._current()
    for batch_id, minute in [(2, 1), (3, 30)]:
        log.append_batch(batches(spark, {batch_id: minute}), batch_id)
    log.roll_up()
    log._cover(deliveries_to_clear)
    log.expire(at(10))
    assert records(log.read(), "batch_id") == [(3,)]


@pytest.mark.parametrize("markers_written", range(3))
def test_interrupted_maintenance_keeps_retained_rows_exactly_once(
    spark, log, tmp_path, monkeypatch, markers_written
):
    for minutes in [{1: 1}, {2: 2, 3: 20}, {4: 30}]:
        log.append_batches(batches(spark, minutes))
    original_mark = log._mark
    allowed_calls = iter(range(markers_written))

    def mark_or_fail(delivery, markers):
        if next(allowed_calls, None) is None:
            raise OSError("connection lost")
        original_mark(delivery, markers)

    monkeypatch.setattr(log, "_mark", mark_or_fail)
    with pytest.raises(OSError, match="connection lost"):
        log.upkeep(at(70), HOUR)
    reopened_log = ResultLog(spark, str(tmp_path / "log"))
    assert records(reopened_log.read(after_batch=2), "batch_id") == [(3,), (4,)]
    reopened_log.upkeep(at(70), HOUR)
    assert records(reopened_log.read(), "batch_id") == [(3,), (4,)]


def test_log_instance_deletes_only_directories_it_wrote(spark, log, tmp_path):
    ResultLog(spark, str(tmp_path / "log")).append_batches(batches(spark, {1: 1}))
    log.append_batches(batches(spark, {2: 2}))
    log.clear()
    log.free_own()
    assert read_demand_counts(tmp_path) == [1] and len(log.retired_folders()) == 1


def test_batch_retention_depends_on_write_time_not_batch_id(spark, tmp_path):
    day_by_batch = {9: -1, 2: 0, 7: 1, 3: 2, 4: 31}
    rows = [
        make_log_row(batch_id, at(), batch_id, 1, written_at=at(days=day))
        for batch_id, day in day_by_batch.items()
    ]
    report = maintain_live_log(
        spark, write_tables(tmp_path, surge_log=rows * 2), str(tmp_path), clear_at=at()
    )
    assert records(report, "batch_id", "outcome", "delivered_rows", "stored_rows") == [
        (2, "expired", 1, 0),
        (3, "kept", 1, 1),
        (4, "kept", 1, 1),
        (7, "expired", 1, 0),
        (9, "cleared", 1, 0),
    ]
    assert read_demand_counts(tmp_path) == [3, 4]


def test_source_log_is_scanned_once_for_batch_summary_and_once_per_delivery(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        surge_log=[make_log_row(batch_id, at(), batch_id, 1) for batch_id in range(6)],
    )
    with executed_plans(spark) as plans:
        maintain_live_log(spark, data_dir, str(tmp_path), clear_at=at(2)).collect()
    # Exclude delivery index queries: they read cached lines, although their plans still show the source scan.
    scans = [
        plan
        for plan in plans
        if "surge_log.parquet" in plan and "collect_list" not in plan
    ]
    assert len(scans) == 3
    assert (
        "LessThanOrEqual(batch_id,1)" in scans[1]
        and "GreaterThanOrEqual(batch_id,2)" in scans[2]
    )


def test_maintenance_report_handles_duplicates_nulls_and_batch_spanning_clear_time(
    spark, tmp_path
):
    writes = [
        (1, "A", -1),
        (1, "B", None),
        (2, "A", -1),
        (2, None, 31),
        (3, "A", None),
        (4, "", 0),
        (None, "A", 31),
    ]
    rows = [
        make_log_row(
            0,
            at(),
            1,
            1,
            zone,
            batch_id=batch_id,
            written_at=None if day is None else at(days=day),
        )
        for batch_id, zone, day in writes
    ]
    report = maintain_live_log(
        spark, write_tables(tmp_path, surge_log=rows * 2), str(tmp_path), clear_at=at()
    )
    assert records(report, "batch_id", "outcome", "delivered_rows", "stored_rows") == [
        (0, "kept", 1, 0),
        (1, "cleared", 2, 0),
        (2, "kept", 2, 2),
        (3, "kept", 1, 1),
        (4, "expired", 1, 0),
    ]
    assert sum(size for (size,) in records(report, "line_bytes")) == sum(
        map(len, read_log_lines(tmp_path))
    )


def test_maintenance_report_counts_rows_and_bytes_without_parsing_json(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        surge_log=[make_log_row(1, at(), 1, 1, zone) for zone in ("é", "é", "", None)],
    )
    report = maintain_live_log(spark, data_dir, str(tmp_path))
    assert "Scan text" in get_physical_plan(
        report
    ) and "from_json" not in get_physical_plan(report)
    assert records(report, "stored_rows", "line_bytes") == [
        (3, len("".join(read_log_lines(tmp_path)).encode()))
    ]


def test_precomputed_summary_does_not_change_rows_or_deliveries(spark, tmp_path):
    baseline_log, summary_log = (
        ResultLog(spark, str(tmp_path / name)) for name in ("plain", "summed")
    )
    for minutes in [{1: 9, 3: 2}, {2: 5, 3: 2, 4: 7}, {4: 7}]:
        df = batches(spark, minutes)
        baseline_log.append_batches(df)
        summary_log.append_batches(
            df, df.selectExpr("batch_id", "written_at", "1 AS delivered_rows")
        )
    assert (
        records(summary_log.read())
        == records(baseline_log.read())
        == records(batches(spark, {1: 9, 2: 5, 3: 2, 4: 7}))
    )
    assert [delivery[:-1] for delivery in summary_log._current()] == [
        delivery[:-1] for delivery in baseline_log._current()
    ]


@pytest.mark.parametrize("count", [0, 1, 8])
def test_feed_partitions_concatenate_to_json_array_of_log_lines(
    spark, log, tmp_path, count
):
    log.append_batches(
        batches(spark, {batch_id: batch_id for batch_id in range(count)})
    )
    lines = [
        line
        for _, _, line in records(
            write_feed(log, str(tmp_path / "feed"), piece_records=3)
        )
    ]
    assert read_feed_text(tmp_path) == f"[{','.join(lines)}]" and sorted(
        lines
    ) == read_log_lines(tmp_path)
    assert [
        record["demand_count"] for record in json.loads(read_feed_text(tmp_path))
    ] == [*range(count)]


def test_streaming_feed_orders_all_versions_by_batch_window_and_zone(spark, tmp_path):
    first_hour = [
        message(offset, event(at(1), zone=zone))
        for offset, zone in enumerate([None, "é", "a", "B"])
    ]
    data_dir = write_tables(
        tmp_path,
        ride_messages=[*first_hour, message(9, event(at(2), zone="B"), at(61))],
    )
    feed_rows = records(stream_to_dashboard_feed(spark, data_dir, str(tmp_path)))
    versions = [
        (record.get("zone_id"), record["demand_count"])
        for record in json.loads(read_feed_text(tmp_path))
    ]
    assert versions == [("B", 1), ("a", 1), ("é", 1), (None, 1), ("B", 2)]
    assert sorted(line for _, _, line in feed_rows) == read_log_lines(tmp_path)


@pytest.mark.parametrize("split_bytes", [19, 200, 1 << 20])
def test_import_line_and_record_numbers_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    # The truncated and malformed lines are synthetic test data.
    lines = [
        '{"zone_id":"é"}',
        "",
        '{"zone_id":',
        ' {"demand_count":\r2}\r',
        '[]{"zone_id":"B"}',
        "{} {}",
        "{}",
    ] * 5
    (tmp_path / "log.json").write_bytes(("[]" + "\n".join(lines)).encode())
    split_conf = {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    with session_settings(spark, split_conf), written_plans(spark) as plans:
        imported_df = import_log_file(
            spark, str(tmp_path / "log.json"), str(tmp_path / "table")
        )
    valid_records = [(1, "é", None), (4, None, 2), (7, None, None)]
    expected = [
        (7 * repeat + line_no, zone, demand)
        for repeat in range(5)
        for line_no, zone, demand in valid_records
    ]
    actual = records(imported_df, "record_no", "line_no", "zone_id", "demand_count")
    assert actual == [(record_no, *row) for record_no, row in enumerate(expected, 1)]
    (scan,) = [plan for plan in plans if "Scan text" in plan]
    assert "Exchange" not in scan


@pytest.mark.parametrize("content", [None, "", "[]"])
def test_missing_or_empty_file_imports_as_empty_table(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "log.json").write_text(content)
    main(
        [
            "import-log",
            "--file",
            str(tmp_path / "log.json"),
            "--output",
            str(tmp_path / "table"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "table")).isEmpty()


def test_cli_applies_retention_as_of_timestamp_and_writes_feed(spark, log, tmp_path):
    log.append_batches(batches(spark, {1: 0, 2: 1}))
    main(["tidy", "--log", str(tmp_path / "log"), "--as-of", "2025-04-14T00:00"])
    main(["feed", "--log", str(tmp_path / "log"), "--output", str(tmp_path / "feed")])
    assert [
        record["demand_count"] for record in json.loads(read_feed_text(tmp_path))
    ] == [2]
