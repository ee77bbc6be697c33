"""Evaluate forecasts on held-out days and detectors on synthetic markets with known effects."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridetide.models.demand import forecast_demand
from ridetide.models.elasticity import estimate_price_elasticities
from ridetide.models.hotspots import forecast_hotspots
from ridetide.models.withholding import find_rings
from ridetide.operators.pricing import price_counts, price_events
from ridetide.plans import planning
from ridetide.plans.planning import TRAINING_CUTOFF
from ridetide.plans.shared_sql import ON_GRID, PRICES
from ridetide.schemas import PRICE, PRICE_KEY
from ridetide.sources import tables
from tests.helpers import (
    assert_same_rows,
    at,
    event,
    make_df,
    make_log_row,
    records,
    run_sql,
)

EDGE_CASE_EVENTS = [
    {},
    event(None),
    event(at(days=-9000)),
    event(at(-5), zone=None),
    event(at(-5), zone="zone-a1"),
]

HELD_OUT_HOURS_SQL = f"""
WITH requests AS (SELECT * FROM ride_events WHERE event_type = 'ride_request' AND {ON_GRID}), hours AS (
    SELECT zone_id, TIMESTAMPTZ '2025-03-12' + to_hours(unnest(range(72))) AS hour_start,
           count(*) FILTER (event_time >= '2025-03-05') / 168 AS weekly_mean
    FROM requests WHERE event_time < '2025-03-12' GROUP BY zone_id
)
SELECT h.zone_id, hour_start, count(event_time) AS actual_demand, weekly_mean
FROM hours h LEFT JOIN requests r ON r.zone_id = h.zone_id AND date_trunc('hour', event_time) = hour_start GROUP BY ALL
"""

HELD_OUT_WINDOWS_SQL = f"""
WITH {PRICES}
SELECT a.window_start, a.zone_id, coalesce(b.is_hotspot, false) AS next_is_hotspot
FROM (SELECT * FROM prices WHERE {ON_GRID} AND window_start >= '2025-03-12') a
LEFT JOIN prices b ON b.zone_id = a.zone_id AND b.window_start = a.window_end
"""


@pytest.mark.parametrize("scale, error_limit", [("sf0.01", 1.05), ("sf0.1", 0.95)])
def test_demand_forecast_error_against_weekly_mean_baseline(
    spark, data_root, scale, error_limit
):
    forecast = planning.demand_forecast(spark, str(data_root / scale)).toArrow()
    holdout = run_sql(data_root / scale, HELD_OUT_HOURS_SQL)
    assert_same_rows(
        forecast.drop_columns("predicted_demand"), holdout.drop_columns("weekly_mean")
    )

    def sum_squared_errors(table, prediction_col):
        return (
            (table[prediction_col].to_numpy() - table["actual_demand"].to_numpy()) ** 2
        ).sum()

    assert (forecast["predicted_demand"].to_numpy() >= 0).all()
    assert sum_squared_errors(
        forecast, "predicted_demand"
    ) <= error_limit * sum_squared_errors(holdout, "weekly_mean")


def test_demand_forecast_learns_peak_hour_per_zone(spark):
    peaks = {"ZONE-A1": 8, "ZONE-B2": 18}
    events = [
        event(at(days=day, hours=hour), zone=zone)
        for day in range(-14, 0)
        for zone, hour in peaks.items()
    ] * 40
    forecast = forecast_demand(
        make_df(spark, events + EDGE_CASE_EVENTS), at(), horizon_hours=24
    )
    predictions = records(forecast, "zone_id", "hour_start", "predicted_demand")
    assert len(predictions) == 48
    for zone, hour_start, predicted in predictions:
        assert predicted == pytest.approx(40 * (hour_start.hour == peaks[zone]), abs=6)


def test_demand_forecast_preserves_total_and_is_robust_to_old_outlier(spark):
    def forecast_weekly_total(events: list[dict]) -> float:
        return (
            forecast_demand(make_df(spark, events), at(), horizon_hours=168)
            .agg(F.sum("predicted_demand"))
            .first()[0]
        )

    recent_events = [event(at(days=-day, hours=5 * day)) for day in (1, 2, 3)] * 70
    assert forecast_weekly_total(recent_events) == pytest.approx(210)
    assert forecast_weekly_total(
        [*recent_events, event(at(days=-9000))]
    ) == pytest.approx(210)


def test_demand_forecast_has_no_data_leakage(spark, sample_dir):
    events = tables.ride_events(spark, sample_dir)
    with_future, without_future = (
        forecast_demand(df, TRAINING_CUTOFF).drop("actual_demand").toArrow()
        for df in (events, events.where(F.col("event_time") < TRAINING_CUTOFF))
    )
    assert_same_rows(with_future, without_future)


def test_hotspot_forecast_meets_auc_threshold_on_held_out_windows(spark, data_root):
    forecast = planning.hotspot_forecast(spark, str(data_root / "sf0.1")).toArrow()
    assert_same_rows(
        forecast.drop_columns("hotspot_probability"),
        run_sql(data_root / "sf0.1", HELD_OUT_WINDOWS_SQL),
    )

    predictions = forecast.to_pandas()
    ranks = predictions.hotspot_probability.rank()
    is_hotspot = predictions.next_is_hotspot
    roc_auc = (ranks[is_hotspot].mean() - (is_hotspot.sum() + 1) / 2) / (
        ~is_hotspot
    ).sum()
    assert predictions.hotspot_probability.between(0, 1).all() and roc_auc >= 0.72


def test_hotspot_forecast_learns_demand_spike_duration(spark):
    demands = {window: 6 if window % 50 < 12 else 1 for window in range(-600, 200)}
    events = [
        event(at(5 * window))
        for window, demand in demands.items()
        for _ in range(demand)
    ]
    forecast = forecast_hotspots(
        price_events(make_df(spark, events + EDGE_CASE_EVENTS)), at()
    )
    predicted_labels = [
        probability > 0.5
        for _, probability in records(forecast, "window_start", "hotspot_probability")
    ]
    assert predicted_labels == [
        demands[window] == demands.get(window + 1) == 6 for window in range(200)
    ]


def test_hotspot_forecast_handles_no_positive_training_examples(spark):
    events = [event(at(5 * window)) for window in range(-9, 1)]
    forecast = forecast_hotspots(price_events(make_df(spark, events)), at())
    assert records(forecast) == [(at(), "ZONE-A1", False, pytest.approx(0.1))]


def test_hotspot_forecast_has_no_data_leakage(spark, sample_dir):
    events = tables.ride_events(spark, sample_dir)
    as_of = TRAINING_CUTOFF + timedelta(hours=13)
    with_future, without_future = (
        forecast_hotspots(price_events(df), TRAINING_CUTOFF)
        .where(F.col("window_start") < as_of)
        .drop("next_is_hotspot")
        for df in (events, events.where(F.col("event_time") < as_of))
    )
    assert_same_rows(with_future.toArrow(), without_future.toArrow())


def test_recovers_true_elasticities_with_autocorrelated_demand(spark):
    rng, prices = np.random.default_rng(1), []
    true_elasticities = {"ZONE-A1": (-0.4, 0.3), "ZONE-B2": (0.0, 0.0)}
    for zone, effects in true_elasticities.items():
        levels = np.zeros(2)
        for window in range(80_000):
            prices.append(
                make_log_row(
                    0,
                    at(5 * window),
                    *np.rint(500 * np.exp(levels)).astype(int).tolist(),
                    zone,
                )
            )
            levels = (
                0.7 * levels
                + np.array(effects) * np.log(prices[-1]["surge_multiplier"])
                + rng.normal(0, 0.2, 2)
            )
    prices += [
        make_log_row(0, at(5 * window), window % 3, 9, "ZONE-C3")
        for window in range(500)
    ]

    estimates = (
        estimate_price_elasticities(make_df(spark, prices, PRICE), timedelta(minutes=5))
        .toPandas()
        .set_index("zone_id")
    )
    for zone, effects in true_elasticities.items():
        for side, effect in zip(("demand", "supply"), effects):
            std_error = estimates.loc[zone, f"{side}_std_error"]
            assert (
                std_error < 0.05
                and abs(estimates.loc[zone, f"{side}_elasticity"] - effect)
                < 3 * std_error
            )
    assert (
        estimates.loc["ZONE-C3", ["demand_elasticity", "supply_elasticity"]]
        .isna()
        .all()
    )
    assert (
        estimates.city_demand_elasticity.between(-0.4, 0).all()
        and estimates.city_supply_elasticity.between(0, 0.3).all()
    )


@pytest.mark.parametrize("requests", [3, 30, 300])
def test_price_insensitive_market_has_no_significant_elasticity(spark, requests):
    rng = np.random.default_rng(requests)
    num_windows = 4032
    zones = [f"ZONE-{row}{col}" for row in "ABCDE" for col in "12345"]
    level = np.zeros(len(zones))
    in_spike = np.zeros(len(zones), bool)
    counts = []
    for _ in range(num_windows):
        level = 0.9 * level + rng.normal(0, 0.2, len(zones))
        in_spike = rng.random(len(zones)) < np.where(in_spike, 0.9, 0.02)
        counts.append(rng.poisson(requests * np.exp([level + in_spike, level])))
    demand, supply = np.hstack(counts)
    window_starts = [at(5 * window) for window in range(num_windows) for _ in zones]
    market = pa.table(
        [window_starts, zones * num_windows, demand, supply],
        [*PRICE_KEY, "demand_count", "supply_count"],
    )

    estimates = estimate_price_elasticities(
        price_counts(spark.createDataFrame(market))
    ).first()
    for side in "demand", "supply":
        assert (
            abs(estimates[f"city_{side}_elasticity"])
            < 3 * estimates[f"city_{side}_std_error"]
            < 0.6
        )


@pytest.mark.parametrize("drivers", [2_000, 20_000])
def test_flags_only_injected_ring_in_large_fleet(spark, drivers):
    rng = np.random.default_rng(drivers)
    minutes = np.cumsum(rng.uniform(1, 110, (drivers, 16)), axis=1)
    ids = [f"driver-{i}" for i in range(drivers) for _ in range(16)]
    ring_minutes = [150 * cycle + offset for cycle in range(6) for offset in (0, 20)]
    ids += [f"ring-{member}" for member in range(5) for _ in ring_minutes]
    pings = pa.table(
        {
            "driver_id": ids,
            "minute": np.append(
                minutes, ring_minutes + rng.uniform(1, 4, (5, len(ring_minutes)))
            ),
        }
    )
    events = spark.createDataFrame(pings).withColumns(
        {
            "event_time": F.timestamp_seconds(at().timestamp() + 60 * F.col("minute")),
            "event_type": F.lit("driver_available"),
            "zone_id": F.lit("ZONE-A1"),
        }
    )
    prices = [
        make_log_row(0, at(5 * window), 9, 3)
        for window in range(400)
        if window % 6 in (1, 2, 3)
    ]
    flagged_df = find_rings(events, make_df(spark, prices, PRICE)).where(
        "ring_id IS NOT NULL"
    )
    assert records(flagged_df, "driver_id", "ring_id") == [
        (f"ring-{member}", "ring-0") for member in range(5)
    ]


def test_detects_long_running_rings_with_large_share_of_zone_fleet(spark):
    fleets = {"ZONE-A1": (5, 15), "ZONE-B2": (100, 500), "ZONE-C3": (12, 20)}
    events = []
    prices = []
    for zone, (ring_size, fleet_size) in fleets.items():
        for day in range(30):
            prices += [
                make_log_row(0, at(minute, days=day), 9, 3, zone)
                for minute in (10, 15, 20)
            ]
            events += [
                event(
                    at(minute, days=day),
                    "driver_available",
                    zone,
                    driver_id=f"{zone}-{i}",
                )
                for i in range(fleet_size)
                for minute in ((1, 26) if i < ring_size else (1,))
            ]
    rings_df = find_rings(make_df(spark, events), make_df(spark, prices, PRICE))
    assert dict(rings_df.select("driver_id", "ring_id").collect()) == {
        f"{zone}-{i}": f"{zone}-0"
        for zone, (ring_size, _) in fleets.items()
        for i in range(ring_size)
    }


def test_detects_injected_ring_without_false_positives(spark):
    rng, events = random.Random(2), []

    def add_ping_gap(
        driver: str, day: int, hour: int, zone: str = "ZONE-C3", with_ride: bool = False
    ) -> None:
        gap_start = at(days=day, hours=hour, seconds=rng.uniform(-120, 120))
        for ping_time in (gap_start, gap_start + timedelta(minutes=25)):
            events.append(event(ping_time, "driver_available", zone, driver_id=driver))
        if with_ride:
            events.append(
                event(
                    gap_start + timedelta(minutes=3),
                    "ride_accepted",
                    zone,
                    driver_id=driver,
                )
            )

    for day in range(6):
        for driver in ["ring-a", "ring-b", "ring-c" if day < 3 else "ring-d"]:
            add_ping_gap(driver, day, 18)
        for i in range(4):
            add_ping_gap(f"lunch-{i}", day, 12)
            add_ping_gap(f"busy-{i}", day, 18, with_ride=True)
            add_ping_gap(f"passer-{day // 2}-{i}", day, 18)
        add_ping_gap("loner", day, 18, "ZONE-D4")
        baseline_ping = event(at(days=day, hours=18), "driver_available", "ZONE-C3")
        events += [{**baseline_ping, "driver_id": f"steady-{i}"} for i in range(400)]
    prices = [
        make_log_row(0, at(minute, days=day, hours=18), 9, 3, zone)
        for day in range(6)
        for minute in (10, 15, 20)
        for zone in ("ZONE-C3", "ZONE-D4")
    ]

    result = find_rings(
        make_df(spark, events * 2 + EDGE_CASE_EVENTS), make_df(spark, prices, PRICE)
    ).toPandas()
    result = result.set_index("driver_id")
    assert result.ring_id.dropna().to_dict() == {
        f"ring-{letter}": "ring-a" for letter in "abcd"
    }
    evidence = result[["silence_count", "rewarded_count", "joint_count", "ring_size"]]
    assert evidence.loc[
        ["ring-a", "lunch-0", "loner", "passer-0-0"]
    ].to_numpy().tolist() == [
        [6, 6, 6, 4],
        [6, 0, 0, 0],
        [6, 6, 0, 0],
        [2, 2, 2, 0],
    ]
    assert "busy-0" not in result.index
