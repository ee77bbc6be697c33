"""Validate the nearest-driver search against a brute-force comparison of all requests and pings."""

import random

import pyarrow as pa
import pytest

from ridetide.operators import nearest
from ridetide.operators.nearest import find_nearest_drivers
from ridetide.plans.rides import NEAREST_CANDIDATES_SQL
from ridetide.session import session_settings
from ridetide.sources import tables
from tests.helpers import (
    assert_same_rows,
    at,
    event,
    make_df,
    records,
    run_sql,
    write_tables,
)

REQUEST_COLUMNS = ["request_id", "zone_id", "event_time"]


def assert_nearest(actual: pa.Table, data_dir: str) -> None:
    expected = run_sql(data_dir, NEAREST_CANDIDATES_SQL)
    assert_same_rows(
        actual.drop_columns("driver_id"), expected.drop_columns("driver_ids")
    )
    candidates = {
        (*map(row.get, REQUEST_COLUMNS), driver)
        for row in expected.to_pylist()
        for driver in row["driver_ids"]
    }
    assert {
        (*map(row.get, REQUEST_COLUMNS), row["driver_id"]) for row in actual.to_pylist()
    } <= candidates


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write 15 minutes of spatially skewed events.

    Covers driver-only and request-only clusters, identical coordinates, the antimeridian and the North Pole.
    """
    rng = random.Random(0)
    clusters = [
        ((40.77, -73.96), 0.02, 0.5),
        ((40.771, -73.961), 0.0001, 1.0),
        ((40.773, -73.962), 0.0001, 0.0),
        ((40.76, -73.95), 0.0, 0.9),
        ((0.0, 180.0), 0.01, 0.3),
        ((89.995, 0.0), 0.005, 0.3),
    ]
    events = [
        event(
            at(seconds=15 * rng.randrange(60)),
            "driver_available" if rng.random() < ping_share else "ride_request",
            request_id=f"{lat}/{i}",
            driver_id=f"{lat}/{i}",
            pickup_lat=lat + rng.uniform(-spread, spread),
            pickup_lon=(lon + rng.uniform(-1, 1) * (180 if lat > 89 else spread) + 180)
            % 360
            - 180,
        )
        for (lat, lon), spread, ping_share in clusters
        for i in range(700)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), ride_events=events)


@pytest.mark.parametrize("tables_dir", ["sample_dir", "awkward_dir", "crowded_dir"])
def test_matches_brute_force(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        assert_nearest(
            find_nearest_drivers(tables.ride_events(spark, data_dir)).toArrow(),
            data_dir,
        )


@pytest.mark.parametrize(
    "tables_dir, search_rows", [("crowded_dir", 60), ("awkward_dir", 3)]
)
def test_splitting_skewed_searches_preserves_results(
    spark, request, tables_dir, search_rows
):
    data_dir = request.getfixturevalue(tables_dir)
    assert_nearest(
        find_nearest_drivers(
            tables.ride_events(spark, data_dir), search_rows=search_rows
        ).toArrow(),
        data_dir,
    )


def test_search_input_scales_linearly_for_disjoint_dense_clusters(spark, monkeypatch):
    rng = random.Random(1)
    original_answer = nearest._answer
    row_counts = []
    monkeypatch.setattr(
        nearest,
        "_answer",
        lambda df, *args: row_counts.append(df.count()) or original_answer(df, *args),
    )

    def count_search_rows(cluster_size: int) -> int:
        row_counts.clear()
        events = [
            event(at(rng.uniform(0, 5)), event_type, driver_id="d")
            | {
                "pickup_lat": rng.gauss(lat, 1e-4),
                "pickup_lon": rng.gauss(-73.96, 1e-4),
            }
            for event_type, lat in (
                ("ride_request", 40.770),
                ("driver_available", 40.773),
            )
            for _ in range(cluster_size)
        ]
        find_nearest_drivers(make_df(spark, events), search_rows=250)
        return sum(row_counts)

    assert count_search_rows(16_000) < 5 * count_search_rows(4_000)


def test_lookback_bounds_are_inclusive(spark):
    location = {"pickup_lat": 40.75, "pickup_lon": -73.98}
    times = [at(1, microseconds=-1), at(1), at(6), at(6, microseconds=1)]
    events = [
        event(at(1), "driver_available", driver_id="d", **location),
        *[event(time, **location) for time in times],
    ]
    actual = records(
        find_nearest_drivers(make_df(spark, events)), "event_time", "distance_m"
    )
    assert actual == list(zip(times, [None, 0.0, 0.0, None]))
