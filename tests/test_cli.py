"""End-to-end CLI tests, from publishing events to viewing and clearing the log."""

from datetime import UTC, datetime, timedelta

import pytest

from ridetide.cli import STREAMING_JOBS, main
from ridetide.plans.price_streams import PUBLISH_TO_DASHBOARD_SQL
from ridetide.plans.prices import MERGE_TOPIC_INTO_PRICES_SQL
from ridetide.schemas import LOG_ROW
from ridetide.sources.price_table import PriceTable
from ridetide.sources.result_log import ResultLog
from tests.helpers import assert_same_rows, at, make_df, make_log_row, records, run_sql


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


def ridetide(*args) -> None:
    main([str(arg) for arg in args])


def test_publish_stream_view_and_clear(spark, data_dir, tmp_path):
    topic = ("--folder", tmp_path / "topic")
    log = ("--log", tmp_path / "log")
    ridetide("publish", "--events", data_dir / "ride_events.parquet", *topic)
    ridetide(
        "stream",
        *topic,
        *log,
        "--checkpoint",
        tmp_path / "state",
        "--late-log",
        tmp_path / "late",
        "--once",
    )
    ridetide("view", "cards", *log, "--save", tmp_path / "cards")
    cards_df = spark.read.parquet(str(tmp_path / "cards")).drop("batch_id")
    assert_same_rows(cards_df.toArrow(), run_sql(data_dir, PUBLISH_TO_DASHBOARD_SQL))

    ridetide("clear-log", *log)
    assert ResultLog(spark, str(tmp_path / "log")).read().isEmpty()


@pytest.mark.parametrize("kind", STREAMING_JOBS)
def test_follow_writes_output(spark, data_dir, tmp_path, kind):
    source = ("--archive", data_dir / "ride_messages.parquet")
    output = tmp_path / "output"
    ridetide(
        "follow",
        kind,
        *source,
        "--output",
        output,
        "--checkpoint",
        tmp_path / "state",
        "--once",
    )
    open_sink, _ = STREAMING_JOBS[kind]
    assert not open_sink(spark, str(output)).read().isEmpty()


def test_follow_applies_custom_pricing_rule(spark, data_dir, tmp_path):
    source = ("--archive", data_dir / "ride_messages.parquet")
    output = tmp_path / "output"
    rule = "--window", 360, "--cap", 1.5
    ridetide(
        "follow",
        "board",
        *source,
        *rule,
        "--output",
        output,
        "--checkpoint",
        tmp_path / "state",
        "--once",
    )
    board_df = STREAMING_JOBS["board"][0](spark, str(output)).read()
    assert max(records(board_df, "surge_multiplier")) == (1.5,)


def test_tidy_expires_and_compacts_batches_and_prints_obsolete_paths(
    spark, tmp_path, capsys
):
    log = ResultLog(spark, str(tmp_path))
    for batch_id, age_days in enumerate((31, 29, 0)):
        written_at = datetime.now(UTC) - timedelta(days=age_days)
        log.append_batch(
            make_df(
                spark,
                [make_log_row(batch_id, at(), 1, 1, written_at=written_at)],
                LOG_ROW,
            ),
            batch_id,
        )
    ridetide("tidy", "--log", tmp_path)
    assert records(log.read(), "batch_id") == [(1,), (2,)]
    assert capsys.readouterr().out.count("/delivery=") == 3


def test_follow_acceptances_rejects_folder_source(spark, tmp_path):
    with pytest.raises(SystemExit, match="offset"):
        ridetide(
            "follow",
            "acceptances",
            "--folder",
            tmp_path,
            "--output",
            tmp_path,
            "--checkpoint",
            tmp_path,
        )


def test_backfill_and_merge(spark, data_dir, tmp_path):
    ridetide(
        "backfill", "--events", data_dir / "ride_events.parquet", "--prices", tmp_path
    )
    ridetide(
        "merge", "--messages", data_dir / "ride_messages.parquet", "--prices", tmp_path
    )
    expected = run_sql(data_dir, MERGE_TOPIC_INTO_PRICES_SQL).drop_columns("action")
    assert_same_rows(PriceTable(spark, str(tmp_path)).read().toArrow(), expected)


def test_view_legacy_log_shows_latest_record_per_zone(spark, tmp_path):
    lines = [
        f'{{"zone_id": "{zone}", "surge_multiplier": {price}}}'
        for zone, price in ("B3", "A1", "B2")
    ]
    (tmp_path / "old.json").write_text("[]" + "\n".join(lines))
    ridetide(
        "view",
        "cards",
        "--legacy-log",
        tmp_path / "old.json",
        "--save",
        tmp_path / "cards",
    )
    cards_df = spark.read.parquet(str(tmp_path / "cards"))
    assert records(cards_df, "card_no", "zone_id", "surge_label") == [
        (1, "A", "x1.00"),
        (2, "B", "x2.00"),
    ]


def test_run_prints_job_output(spark, data_dir, capsys):
    ridetide("run", "active_zones", "--data-dir", data_dir)
    assert "first_written_at" in capsys.readouterr().out


def test_stream_requires_exactly_one_source():
    with pytest.raises(SystemExit):
        ridetide(
            "stream",
            "--brokers",
            "broker.invalid:9092",
            "--folder",
            "in",
            "--log",
            "log",
            "--checkpoint",
            "c",
        )
