"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ridetide.plans.messages import approx_delay_quantiles
from ridetide.plans.quality import APPROX_HEAVY_PINGERS_SQL, approx_heavy_pingers
from ridetide.plans.reports import (
    approx_multiplier_quantiles,
    approx_people_per_zone,
    approx_rolling_riders,
)
from ridetide.plans.shared_sql import DECODED
from tests.helpers import assert_same_rows, at, event, records, run_sql, write_tables

DISTINCT_USERS_SQL = """
SELECT event_time::DATE, zone_id, count(*),
       count(DISTINCT rider_id) FILTER (event_type = 'ride_request'),
       count(DISTINCT driver_id) FILTER (event_type = 'driver_available')
FROM ride_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

WEEKLY_RIDERS_SQL = """
WITH requests AS (
    SELECT zone_id, event_time::DATE AS day, rider_id FROM ride_events
    WHERE event_type = 'ride_request' AND rider_id IS NOT NULL
)
SELECT d.zone_id, d.day, count(*), count(DISTINCT rider_id)
FROM (SELECT DISTINCT zone_id, day FROM requests) d
JOIN requests r ON r.zone_id IS NOT DISTINCT FROM d.zone_id AND r.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
"""

ARRIVAL_DELAYS_SQL = f"""
WITH {DECODED}
SELECT date_trunc('hour', arrived_at), list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
FROM timed GROUP BY 1
"""

FINAL_MULTIPLIERS_SQL = """
SELECT zone_id, list_sort(list(multiplier))
FROM (SELECT zone_id, arg_max(surge_multiplier, batch_id) AS multiplier FROM surge_log GROUP BY zone_id, window_start)
GROUP BY 1
"""


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def query_exact_values(
    data_dir: str, sql: str, num_key_cols: int
) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:num_key_cols]: row[num_key_cols:] for row in rows}


def assert_approx_distinct_counts(
    rows: list[tuple], expected: dict[tuple, tuple]
) -> None:
    assert len(rows) == len(expected)
    for row in rows:
        count, *distinct_counts = expected[row[:2]]
        assert row[2] == count
        for estimate, exact in zip(row[3:], distinct_counts, strict=True):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_quantiles(estimates: list[float], values: list[float]) -> None:
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_people_per_zone(spark, data_dir):
    assert_approx_distinct_counts(
        records(approx_people_per_zone(spark, data_dir)),
        query_exact_values(data_dir, DISTINCT_USERS_SQL, 2),
    )


def test_rolling_riders(spark, data_dir):
    assert_approx_distinct_counts(
        records(approx_rolling_riders(spark, data_dir)),
        query_exact_values(data_dir, WEEKLY_RIDERS_SQL, 2),
    )


def test_rolling_riders_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    events = [
        event(at(days=day), rider_id=f"r{20_000 * day + rider}")
        for day in (0, 1)
        for rider in range(60_000)
    ]
    data_dir = write_tables(tmp_path, ride_events=events)
    rolling_df = approx_rolling_riders(spark, data_dir, str(tmp_path / "summaries"))
    assert_approx_distinct_counts(
        records(rolling_df), query_exact_values(data_dir, WEEKLY_RIDERS_SQL, 2)
    )
    assert all(
        len(sketch) < 17_000
        for (sketch,) in records(
            spark.read.parquet(str(tmp_path / "summaries")), "riders"
        )
    )


def test_delay_quantiles(spark, data_dir):
    rows = records(approx_delay_quantiles(spark, data_dir))
    expected = query_exact_values(data_dir, ARRIVAL_DELAYS_SQL, 1)
    assert len(rows) == len(expected)
    for hour, count, over_five_minutes, *estimates in rows:
        (delays,) = expected[(hour,)]
        assert (count, over_five_minutes) == (
            len(delays),
            sum(delay > 300 for delay in delays),
        )
        assert_quantiles(estimates, delays)


def test_multiplier_quantiles(spark, data_dir):
    rows = records(approx_multiplier_quantiles(spark, data_dir))
    expected = query_exact_values(data_dir, FINAL_MULTIPLIERS_SQL, 1)
    assert len(rows) == len(expected)
    for zone, count, *estimates in rows:
        (multipliers,) = expected[(zone,)]
        assert count == len(multipliers)
        assert_quantiles(estimates, multipliers)


def test_heavy_pingers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    drivers = (
        ["just-enough"] * 100
        + ["just-short"] * 99
        + [f"d{n}" for n in range(13_801)]
        + ["stuck"] * 6_000
    )
    data_dir = write_tables(
        tmp_path,
        ride_events=[
            event(None, "driver_available", driver_id=driver) for driver in drivers
        ],
    )
    result_df = approx_heavy_pingers(spark, data_dir)
    assert records(result_df) == [
        ("just-enough", 100, 20_000),
        ("stuck", 6_000, 20_000),
    ]
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, APPROX_HEAVY_PINGERS_SQL))
