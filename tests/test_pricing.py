"""Tests for pricing rule boundary cases and the physical plan of the core pricing query."""

import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from ridetide.functions import grid
from ridetide.functions.clock import utc_date, utc_hour, utc_weekday
from ridetide.functions.display import hotspot_label, surge_label
from ridetide.functions.pricing import hotspot_flag, surge_multiplier, surge_tier
from ridetide.operators.price_variants import compute_smoothed_prices
from ridetide.operators.pricing import price_events
from ridetide.operators.zones import build_zone_grid
from ridetide.rules import PricingRule
from ridetide.sources import tables
from tests.helpers import at, event, make_df, get_physical_plan, records

BOUNDARY_CASES = [
    (0, 0, 1.0, False, "surge-normal", "x1.00"),
    (1, 0, 1.0, False, "surge-normal", "x1.00"),
    (2, 0, 2.0, False, "surge-active", "x2.00"),
    (2, 7, 1.0, False, "surge-normal", "x1.00"),
    (5, 2, 2.5, True, "surge-active", "x2.50"),
    (5, 4, 1.25, False, "surge-elevated", "x1.25"),
    (6, 5, 1.2, False, "surge-normal", "x1.20"),
    (9, 0, 5.0, True, "surge-active", "x5.00"),
    (9, 8, 1.125, False, "surge-normal", "x1.13"),
    (41, 40, 1.025, False, "surge-normal", "x1.02"),
]


@pytest.fixture(scope="module")
def all_counts(spark):
    return spark.range(200 * 200).selectExpr(
        "id div 200 AS demand_count", "id % 200 AS supply_count"
    )


def test_multiplier_flag_tier_and_label_at_boundaries(spark):
    counts_df = spark.createDataFrame(
        [row[:2] for row in BOUNDARY_CASES], "demand_count long, supply_count long"
    )
    priced_df = counts_df.withColumn("surge_multiplier", surge_multiplier())
    result_df = priced_df.withColumns(
        {"flag": hotspot_flag(), "tier": surge_tier(), "label": surge_label()}
    )
    assert records(result_df) == BOUNDARY_CASES


def test_multiplier_is_bounded_and_monotonic(all_counts):
    prices = np.array(records(all_counts.withColumn("price", surge_multiplier())))[
        :, 2
    ].reshape(200, 200)
    assert (prices.min(), prices.max()) == (1.0, 5.0)
    assert (np.diff(prices, axis=0) >= 0).all() and (np.diff(prices, axis=1) <= 0).all()


def test_surge_label_rounds_exact_binary_value_with_custom_cap(all_counts):
    priced_df = all_counts.select(
        surge_multiplier(rule=PricingRule(cap=150.0)).alias("surge_multiplier")
    ).distinct()
    for multiplier, label in records(priced_df.withColumn("label", surge_label())):
        assert (
            label == f"x{Decimal(multiplier).quantize(Decimal('0.01'), ROUND_HALF_UP)}"
        )


def test_hotspot_label(spark):
    flags = spark.createDataFrame([(True,), (False,), (None,)], "is_hotspot boolean")
    assert records(flags.withColumn("label", hotspot_label())) == [
        (False, "No"),
        (True, "🔥 Yes"),
        (None, "No"),
    ]


def test_unknown_event_types_create_windows_but_are_not_counted(spark):
    events = [
        event(at(5, microseconds=-1)),
        event(at(5, microseconds=-1)),
        event(at(5), "driver_available"),
        event(at(10), "RIDE_REQUEST"),
        event(at(10), None, None),
        event(None),
    ]
    assert records(price_events(make_df(spark, events))) == [
        (at(0), at(5), "ZONE-A1", 2, 0, 2.0, False),
        (at(5), at(10), "ZONE-A1", 0, 1, 1.0, False),
        (at(10), at(15), "ZONE-A1", 0, 0, 1.0, False),
        (at(10), at(15), None, 0, 0, 1.0, False),
    ]


def test_custom_pricing_rule(spark):
    rule = PricingRule(window=timedelta(hours=1), cap=3.0, hotspot_above=3.0)
    events_df = make_df(spark, [event(at(minute)) for minute in range(0, 60, 10)])
    assert records(price_events(events_df, rule)) == [
        (at(0), at(60), "ZONE-A1", 6, 0, 3.0, False)
    ]


@pytest.mark.parametrize(
    "settings", [{"window": timedelta(0)}, {"lateness": -timedelta(1)}, {"cap": 0.5}]
)
def test_pricing_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        PricingRule(**settings)


def test_pricing_reads_three_columns_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(price_events(tables.ride_events(spark, sample_dir)))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert (
        "ReadSchema: struct<event_type:string,zone_id:string,event_time:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan


@pytest.mark.parametrize("weight", [0.01, 0.3, 0.99])
def test_smoothing_matches_ewma_recurrence_over_long_history(spark, weight):
    demands = np.random.default_rng(0).integers(1, 7, 2500).tolist()
    events = [
        event(at(15 * index))
        for index, demand in enumerate(demands)
        for _ in range(demand)
    ]
    expected = [min(demands[0], 5)]
    for demand in demands[1:]:
        expected.append(weight * min(demand, 5) + (1 - weight) * expected[-1])
    smoothed = records(
        compute_smoothed_prices(make_df(spark, events), weight),
        "window_start",
        "smoothed",
    )
    np.testing.assert_allclose([value for _, value in smoothed], expected, rtol=1e-12)


def test_calendar_fields_are_utc(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(2025, 3, 9, 0, 0, tzinfo=UTC),
    ]
    fields = {
        "day": utc_date("event_time"),
        "hour": utc_hour("event_time"),
        "weekday": utc_weekday("event_time"),
    }
    events_df = make_df(spark, map(event, times)).withColumns(fields)
    assert records(events_df, *fields) == [
        (date(1969, 12, 31), 23, 3),
        (date(2025, 3, 9), 0, 7),
    ]


def test_cell_centre_maps_back_to_its_zone(spark):
    grid_df = build_zone_grid(spark).withColumn(
        "located",
        grid.cell_index_to_zone(grid.point_to_cell_index("centre_lat", "centre_lon")),
    )
    pairs = records(grid_df, "zone_id", "located")
    assert len(pairs) == 234 and all(zone == mapped_zone for zone, mapped_zone in pairs)


def test_grid_size_is_configurable(spark):
    cells = records(build_zone_grid(spark, 5, 5))
    assert len(cells) == 25 and cells[-1] == ("ZONE-E5", 4, 4, 40.79, -73.94)
    with pytest.raises(ValueError):
        build_zone_grid(spark, 5, 10)
