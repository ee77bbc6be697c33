"""Tests that logs and tables tolerate retries and failed writes, and never delete pre-existing files."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ridetide.operators import board, legacy_logs
from ridetide.operators.joins import broadcast_if_small
from ridetide.operators.pricing import price_events
from ridetide.plans.dashboard import dashboard_refresh_merge
from ridetide.plans.logs import (
    expire_log_objects,
    log_retention,
    migrate_log_objects,
    serve_log_arrays,
)
from ridetide.plans.prices import merge_topic_into_prices, surge_backfill
from ridetide.schemas import LOG_ROW, PRICE_FIELDS, PRICE_VALUES, RIDE_MESSAGE
from ridetide.session import session_settings
from ridetide.sources import batch_log, result_log, tables
from ridetide.sources.files import Folder, repartition_if_small
from ridetide.sources.log_files import read_log_files
from ridetide.sources.price_table import PriceTable
from ridetide.sources.result_log import ResultLog
from ridetide.sources.scratch import materialize, release_scratch, new_scratch_path
from ridetide.sources.versioned_table import VersionedTable
from tests.helpers import (
    at,
    event,
    make_df,
    make_log_row,
    message,
    get_physical_plan,
    records,
    write_tables,
    written_plans,
)


def batches(spark, *batch_ids):
    return make_df(
        spark,
        [
            make_log_row(batch_id, at(), batch_id, 3, zone)
            for batch_id in batch_ids
            for zone in ("A", None)
        ],
        LOG_ROW,
    )


def inject_write_failure(df):
    return df.withColumn(
        "demand_count",
        F.when(F.col("zone_id") == "A", F.raise_error("disk full")).otherwise(1),
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def log(spark, tmp_path):
    return ResultLog(spark, str(tmp_path / "log"))


def test_missing_log_reads_as_empty_and_empty_append_does_not_create_it(
    spark, log, tmp_path
):
    log.append_batches(batches(spark))
    log.clear()
    assert log.read().dtypes == batches(spark).dtypes
    assert log.read().isEmpty() and not (tmp_path / "log").exists()
    assert read_log_files(spark, str(tmp_path / "log")).isEmpty()


def test_batch_append_is_idempotent(spark, log, tmp_path):
    log.append_batches(batches(spark, 1, 1, 5))
    mtimes_before = get_file_mtimes(tmp_path)
    log.append_batches(batches(spark, 5))
    assert get_file_mtimes(tmp_path) == mtimes_before

    log.append_batches(batches(spark, 3, 5, 8))
    for _ in range(2):
        log.append_batch(batches(spark, 9), 9)
    assert records(log.read()) == records(batches(spark, 1, 3, 5, 8, 9))


def test_incremental_read_scans_only_newer_deliveries(spark, log):
    for batch_ids in [(1,), (2, 3), (4,)]:
        log.append_batches(batches(spark, *batch_ids))
    incremental_df = log.read(after_batch=2)
    assert records(incremental_df) == records(batches(spark, 3, 4))
    assert not any("batches=1_1" in path for path in incremental_df.inputFiles())


def test_log_is_stored_as_json_lines(spark, log, tmp_path):
    log.append_batch(make_df(spark, [make_log_row(7, at(), 4, 2, None)], LOG_ROW), 7)
    (stored_line,) = [
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    expected_line = (
        '{"window_start":"2025-03-15T00:00:00.000Z","window_end":"2025-03-15T00:05:00.000Z",'
        '"demand_count":4,"supply_count":2,"surge_multiplier":2.0,"is_hotspot":false}'
    )
    assert stored_line == expected_line
    assert records(log.read_lines(), "batch_id", "line") == [(7, expected_line)]


def test_bulk_append_writes_few_files_of_flat_records_in_log_order(
    spark, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(result_log, "_PAGE_BITS", 5)
    log.append_batches(batches(spark, *range(200)))
    log.append_batch(batches(spark, 200), 200)
    assert records(log.read()) == records(batches(spark, *range(201)))
    assert len(list(tmp_path.rglob("part-*.txt"))) < 30

    file_records_df = read_log_files(spark, str(tmp_path / "log"))
    assert records(file_records_df, *PRICE_FIELDS) == records(log.read(), *PRICE_FIELDS)
    rows_in_file_order = records(
        file_records_df, "object_path", "record_no", "demand_count"
    )
    assert [row[-1] for row in rows_in_file_order] == sorted(2 * [*range(201)])


def test_streaming_compaction_merges_batches_and_retires_their_folders(
    spark, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "ROLL_UP_EVERY", 2)
    for batch_id in range(9):
        snapshot_df = log.read()
        log.append_batch(batches(spark, batch_id), batch_id)
        log.roll_up_when_due()
        assert snapshot_df.count() == 2 * batch_id
    log.append_batch(batches(spark, 7), 7)
    assert records(log.read()) == records(batches(spark, *range(9)))
    assert (
        len(list(tmp_path.glob("log/delivery=*"))) == 3 + len(log.retired_folders()) < 9
    )


def test_file_listing_calls_stay_bounded_as_log_grows(spark, log, monkeypatch):
    monkeypatch.setattr(ResultLog, "_write", lambda *_: None)
    monkeypatch.setattr(
        ResultLog, "_load", lambda _, deliveries: spark.range(len(deliveries))
    )
    find_calls = []
    original_find = Folder.find
    dummy_df = spark.range(1)
    monkeypatch.setattr(batch_log, "ROLL_UP_EVERY", 8)
    monkeypatch.setattr(batch_log, "_MARKERS_PER_FOLDER", 16)
    for batch_id in range(150):
        log.append_batch(dummy_df, batch_id)
        log.roll_up_when_due()
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: find_calls.append(pattern)
        or original_find(folder, pattern),
    )
    assert log.read().count() == 2 + 2 + 6 and len(find_calls) <= 4


def test_uncommitted_compaction_and_concurrent_clear_do_not_duplicate_rows(
    spark, log, tmp_path, monkeypatch
):
    other_log = ResultLog(spark, str(tmp_path / "log"))
    original_write = ResultLog._write
    for batch_id in range(2):
        log.append_batch(batches(spark, batch_id), batch_id)
    stale_snapshot = other_log._current()
    log.append_batch(batches(spark, 2), 2)

    def write_and_check_before_commit(self, df, delivery):
        original_write(self, df, delivery)
        assert (
            records(other_log.read()) == records(batches(spark, 0, 1, 2))
            and not other_log.retired_folders()
        )

    monkeypatch.setattr(ResultLog, "_write", write_and_check_before_commit)
    assert log.roll_up() and records(other_log.read()) == records(
        batches(spark, 0, 1, 2)
    )
    other_log._cover(stale_snapshot)
    assert records(log.read()) == records(batches(spark, 2))


def test_expiry_retires_oldest_deliveries(spark, log):
    for batch_id in range(3):
        log.append_batch(batches(spark, batch_id), batch_id)
    log.expire(at(1))
    assert (
        records(log.read()) == records(batches(spark, 2))
        and len(log.retired_folders()) == 2
    )


def test_failed_append_is_not_visible_and_can_be_retried(spark, log):
    with pytest.raises(Exception, match="disk full"):
        log.append_batch(inject_write_failure(batches(spark, 1)), 1)
    assert log.read().isEmpty()
    log.append_batch(batches(spark, 1), 1)
    assert records(log.read()) == records(batches(spark, 1))


def test_clear_soft_deletes_batches_and_ignores_their_redelivery(spark, log, tmp_path):
    log.append_batch(batches(spark, 1), 1)
    mtimes_before = get_file_mtimes(tmp_path)
    log.clear()
    assert (
        log.read().isEmpty()
        and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    )

    for batch_id in (1, 2):
        log.append_batch(batches(spark, batch_id), batch_id)
    assert records(log.read()) == records(batches(spark, 2))


def test_failed_table_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), LOG_ROW)
    table.write(batches(spark, 1), "first")
    with pytest.raises(Exception, match="disk full"):
        table.write(inject_write_failure(batches(spark, 2)), "second")
    assert table.labels() == ["first"]

    table.write(table.read().union(batches(spark, 2)), "second")
    assert records(table.read()) == records(batches(spark, 1, 2))


def test_table_drops_only_superseded_versions_written_by_same_instance(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), LOG_ROW, "batch_id").write(
        batches(spark, 1), "earlier-run"
    )
    table = VersionedTable(spark, str(tmp_path), LOG_ROW, "batch_id")
    for label, batch_id in [("still-current", 2), ("superseded", 1), ("newest", 1)]:
        table.write(batches(spark, batch_id), label)
    table.drop_own_history(keep=1)
    assert table.labels() == ["earlier-run", "still-current", "newest"]
    assert records(table.read()) == records(batches(spark, 1, 2))


def test_backfill_is_idempotent_and_reads_prune_date_partitions(
    spark, sample_dir, tmp_path
):
    first_run_rows = records(surge_backfill(spark, sample_dir, str(tmp_path)))
    assert records(surge_backfill(spark, sample_dir, str(tmp_path))) == first_run_rows

    partition_df = PriceTable(spark, str(tmp_path)).read([date(2025, 3, 9)])
    assert records(partition_df) == [
        row for row in first_run_rows if row[0].date() == date(2025, 3, 9)
    ]
    assert all("2025-03-09" in path for path in partition_df.inputFiles())


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    table.backfill(
        price_events(make_df(spark, [event(at(days=-1)), event(at(0)), event(at(5))]))
    )
    unaffected_files = table.read([date(2025, 3, 14)]).inputFiles()

    incremental_df = make_df(
        spark, [message(1, event(at(1))), message(2, event(at(10)))], RIDE_MESSAGE
    )
    for _ in range(2):
        table.merge_messages(incremental_df)
        assert records(
            table.read_with_actions(), "window_start", "demand_count", "action"
        ) == [
            (at(days=-1), 1, "keep"),
            (at(0), 2, "update"),
            (at(5), 1, "keep"),
            (at(10), 1, "insert"),
        ]
    assert table.read([date(2025, 3, 14)]).inputFiles() == unaffected_files

    table.merge_messages(make_df(spark, [message(3, event(at(1)))], RIDE_MESSAGE))
    assert (at(0), 3, True) in records(
        table.read(), "window_start", "demand_count", "is_hotspot"
    )


def topic(spark, *offsets):
    return make_df(
        spark,
        [message(offset, event(at()), partition=offset % 2) for offset in offsets],
        RIDE_MESSAGE,
    )


def test_merge_deduplicates_overlapping_offset_ranges(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    for offsets, expected_demand in (
        (range(4), 4),
        (range(8), 8),
        (range(14, 18), 12),
        (range(20), 20),
    ):
        table.merge_messages(topic(spark, *offsets))
        assert records(table.read(), "demand_count") == [(expected_demand,)]


def test_repeated_backfill_preserves_merged_messages(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    backfill_df = price_events(make_df(spark, [event(at())]))
    for _ in range(2):
        table.backfill(backfill_df)
        table.merge_messages(topic(spark, 1, 2, 3, 4))
        assert records(table.read_with_actions(), "demand_count", "action") == [
            (5, "update")
        ]
    assert len(table.retired_folders()) == 2

    table.replace_dates(
        price_events(make_df(spark, [event(at())] * 5 + [event(at(-1))])),
        [date(2025, 3, 15)],
    )
    table.merge_messages(topic(spark, 1, 2, 3, 4, 5))
    assert records(table.read(), "demand_count") == [(6,)]


def test_backfilling_late_event_preserves_other_rows_in_partition(spark, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    table.backfill(
        price_events(
            make_df(spark, [event(at(-60)), event(at(-60), zone=None), event(at(0))])
        )
    )
    table.backfill(
        price_events(make_df(spark, [event(at(-1)), event(at(0)), event(at(0))]))
    )
    assert records(table.read(), "window_start", "demand_count") == [
        (at(-60), 1)
    ] * 2 + [(at(-5), 1), (at(0), 2)]


@pytest.mark.parametrize("job", [merge_topic_into_prices, migrate_log_objects])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    assert records(job(spark, awkward_dir, str(tmp_path))) == records(
        job(spark, awkward_dir, str(tmp_path))
    )


def test_repeated_refresh_leaves_stored_card_values_unchanged(
    spark, awkward_dir, tmp_path
):
    card_columns = ["board_id", "zone_id", *PRICE_VALUES]
    first_df = dashboard_refresh_merge(spark, awkward_dir, str(tmp_path))
    second_df = dashboard_refresh_merge(spark, awkward_dir, str(tmp_path))
    assert set(records(second_df, "action")) == {("update",)}
    assert records(second_df, *card_columns) == records(
        first_df.filter("action != 'remove'"), *card_columns
    )


def test_sharded_and_broadcast_joins_produce_same_card_changes(
    spark, awkward_dir, monkeypatch
):
    inputs = tables.board_cards(spark, awkward_dir), tables.surge_log(
        spark, awkward_dir
    )
    broadcast_result = records(board.compute_card_changes(*inputs))
    monkeypatch.setattr(board, "CARDS_PER_SHARD", 3)
    assert records(board.compute_card_changes(*inputs)) == broadcast_result


def test_empty_log_marks_all_cards_stale(spark, awkward_dir):
    cards_df = tables.board_cards(spark, awkward_dir)
    assert (
        records(board.compute_card_changes(cards_df, batches(spark)), "action")
        == [("remove",)] * cards_df.count()
    )
    stale_df = board.find_stale_zones(cards_df, batches(spark), F.lit(at()))
    assert records(stale_df, "zone_id") == records(
        cards_df.select("zone_id").distinct()
    )


def test_retention_expires_rows_exactly_thirty_days_old(spark, tmp_path):
    rows = [
        make_log_row(0, at(), 1, 1),
        make_log_row(1, at(), 2, 1, written_at=at(microseconds=1)),
    ]
    retained_df = log_retention(
        spark, write_tables(tmp_path, surge_log=rows), as_of=at(days=30)
    )
    assert records(retained_df, "batch_id") == [(1,)]


def test_retention_cutoff_is_pushed_down_to_scan(spark, sample_dir):
    with written_plans(spark) as plans:
        log_retention(spark, sample_dir)
    assert "GreaterThan(written_at," in plans[0]


def test_unexpired_objects_are_copied_unchanged(spark, awkward_dir, tmp_path):
    expire_log_objects(spark, awkward_dir, str(tmp_path / "kept"))
    unexpired_rows = [
        row
        for row in records(tables.log_objects(spark, awkward_dir))
        if row[1] > at(days=-30)
    ]
    assert records(spark.read.parquet(str(tmp_path / "kept"))) == unexpired_rows


def test_served_arrays_are_valid_json_and_round_trip(spark, awkward_dir, tmp_path):
    served_rows = records(serve_log_arrays(spark, awkward_dir))
    assert all(len(json.loads(array)) == count for _, count, array in served_rows)
    round_trip_objects = [
        {"object_path": path, "updated_at": at(), "body": array}
        for path, _, array in served_rows
    ]
    assert (
        records(
            serve_log_arrays(
                spark, write_tables(tmp_path, log_objects=round_trip_objects)
            )
        )
        == served_rows
    )


def test_bodies_are_scanned_once_and_block_size_does_not_affect_records(
    spark, awkward_dir
):
    objects_df = tables.log_objects(spark, awkward_dir)
    with written_plans(spark) as plans:
        small_blocks_df = legacy_logs.read_records(objects_df, block_lines=2)
    assert "".join(plans).count("body:string") == 1 and "collect_list" not in "".join(
        plans
    )
    assert records(small_blocks_df) == records(legacy_logs.read_records(objects_df))


def test_file_and_object_readers_return_same_records(spark, awkward_dir, tmp_path):
    objects_df = tables.log_objects(spark, awkward_dir).withColumn(
        "object_path", F.md5("object_path")
    )
    for name, body in records(objects_df, "object_path", "body"):
        (tmp_path / name).write_bytes((body or "").encode())
    file_records_df = read_log_files(spark, str(tmp_path)).withColumn(
        "object_path", F.right("object_path", F.lit(32))
    )
    assert records(file_records_df.drop("updated_at")) == records(
        legacy_logs.read_records(objects_df).drop("updated_at")
    )


def test_large_file_split_across_tasks_preserves_record_order(spark, tmp_path):
    (tmp_path / "log.json").write_text(
        "[]" + "".join(f'{{"demand_count":{n}}}\n\n' for n in range(1, 20_001))
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "50k"}
    ), written_plans(spark) as plans:
        result_df = read_log_files(spark, str(tmp_path / "log.json"))
    assert "Scan text" in plans[0]
    assert records(result_df, "record_no", "demand_count") == [
        (n, n) for n in range(1, 20_001)
    ]


def test_write_to_existing_path_fails_without_overwriting(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        tables.write_table(batches(spark, 1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_only_small_inputs_are_repartitioned(spark, tmp_path):
    df = spark.range(10)
    for name, size in [
        ("small", 1 << 20),
        ("large", spark.sparkContext.defaultParallelism << 22),
    ]:
        with (tmp_path / name).open("wb") as file:
            file.truncate(size)
    assert "Exchange" in get_physical_plan(
        repartition_if_small(df, str(tmp_path / "small"))
    )
    assert (
        repartition_if_small(df, str(tmp_path / "small"), str(tmp_path / "large")) is df
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    df = batches(spark, 1, 2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            get_physical_plan(df.join(broadcast_if_small(df, limit), "batch_id"))
            for limit in (1000, 100)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    scratch_file = Path(
        materialize(batches(spark, 1)).inputFiles()[0].removeprefix("file://")
    )
    assert scratch_file.exists() and (
        checkpoint_dir is None or scratch_file.is_relative_to(checkpoint_dir)
    )
    release_scratch()
    assert not scratch_file.parent.exists() and scratch_file.parent.parent.exists()
