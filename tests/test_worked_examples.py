"""Test views and reports on small datasets against hand-calculated results."""

import re

import pytest

from ridetide.operators import board, event_quality, price_reports, rides
from ridetide.plans.live_views import stream_driver_status
from ridetide.plans.quality import event_field_profile
from ridetide.schemas import EVENT_FIELDS, LOG_ROW, PRICE
from tests.helpers import (
    at,
    event,
    make_df,
    make_log_row,
    message,
    get_physical_plan,
    records,
    write_tables,
)

NORMAL = "surge-normal"
ELEVATED = "surge-elevated"
ACTIVE = "surge-active"


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        make_log_row(1, at(0), 3, 1, None),
        make_log_row(1, at(0), 3, 1, "Zulu"),
        make_log_row(1, at(5), 1, 1, "Zulu"),
        make_log_row(2, at(0), 3, 2, "échelle"),
        make_log_row(2, at(0), 3, 2, "échelle"),
        make_log_row(3, at(0), 2, 2, "Zulu"),
        make_log_row(3, at(0), 9, 1, "alpha"),
        make_log_row(4, at(0), 2, 1, "Alpha"),
    ]
    return make_df(spark, reversed(rows), LOG_ROW)


@pytest.fixture(scope="module")
def prices(spark):
    counts_by_minute = {0: (1, 1), 5: (6, 2), 10: (8, 2), 15: (3, 2), 25: (10, 1)}
    rows = [
        make_log_row(0, at(minute), *counts)
        for minute, counts in counts_by_minute.items()
    ]
    return make_df(spark, [*rows, make_log_row(0, at(0), 2, 1, None)], PRICE)


def test_zone_table_sorts_alphabetically_with_nulls_last(log):
    assert records(
        board.table_by_zone(log),
        "row_no",
        "zone_id",
        "batch_id",
        "surge_label",
        "hotspot_label",
    ) == [
        (1, "alpha", 3, "x5.00", "🔥 Yes"),
        (2, "Alpha", 4, "x2.00", "No"),
        (3, "échelle", 2, "x1.50", "No"),
        (4, "échelle", 2, "x1.50", "No"),
        (5, "Zulu", 1, "x3.00", "🔥 Yes"),
        (6, "Zulu", 1, "x1.00", "No"),
        (7, "Zulu", 3, "x1.00", "No"),
        (8, None, 1, "x3.00", "🔥 Yes"),
    ]


def test_surge_table_breaks_ties_by_log_order(log):
    assert records(
        board.table_by_surge(log), "row_no", "zone_id", "batch_id", "tier"
    ) == [
        (1, "alpha", 3, ACTIVE),
        (2, "Zulu", 1, ACTIVE),
        (3, None, 1, ACTIVE),
        (4, "Alpha", 4, ACTIVE),
        (5, "échelle", 2, ELEVATED),
        (6, "échelle", 2, ELEVATED),
        (7, "Zulu", 1, NORMAL),
        (8, "Zulu", 3, NORMAL),
    ]


def test_lowest_multiplier_card_uses_latest_record_on_ties(log):
    cards_df = board.build_cards(
        board.get_lowest_multiplier_per_zone(log), board.surge_order()
    )
    expected = [
        (1, "alpha", 3),
        (2, None, 1),
        (3, "Alpha", 4),
        (4, "échelle", 2),
        (5, "Zulu", 3),
    ]
    assert records(cards_df, "card_no", "zone_id", "batch_id") == expected


def test_active_zones_preserve_raw_ids_and_include_null(log):
    assert records(board.active_zones(log)) == [
        ("Alpha", 1, 1, at(4), at(4)),
        ("Zulu", 3, 2, at(1), at(3)),
        ("alpha", 1, 1, at(3), at(3)),
        ("échelle", 2, 1, at(2), at(2)),
        (None, 1, 1, at(1), at(1)),
    ]


def test_daily_report_weights_prices_by_request_count(prices):
    assert [row[1:] for row in records(price_reports.build_daily_report(prices))] == [
        (
            "ZONE-A1",
            28,
            8,
            1,
            1,
            3,
            3,
            5.0,
            at(25),
            pytest.approx((1 + 18 + 32 + 4.5 + 50) / 28),
        ),
        (None, 2, 1, 0, 0, 1, 0, 2.0, at(0), 2.0),
    ]


def test_zones_are_ranked_by_supply_shortage(prices):
    ranked_df = price_reports.rank_zones_by_shortage(prices)
    assert records(ranked_df) == [
        (at(), 1, "ZONE-A1", 20, 5.0),
        (at(), 2, None, 1, 2.0),
    ]


def test_hotspot_episode_ends_at_non_hotspot_or_missing_window(prices):
    assert records(price_reports.find_hotspot_episodes(prices)) == [
        ("ZONE-A1", at(5), at(15), 2, 14, 4, 4.0),
        ("ZONE-A1", at(25), at(30), 1, 10, 1, 5.0),
    ]


def test_transition_shares_are_normalised_by_source_tier(prices):
    from_active_df = price_reports.count_tier_transitions(prices).filter(
        f"zone_id = 'ZONE-A1' AND from_tier = '{ACTIVE}'"
    )
    assert (
        records(from_active_df, "transition_count", "share")
        == [(1, pytest.approx(1 / 3))] * 3
    )


def test_demand_spike_requires_five_requests_and_three_times_hourly_mean(prices):
    assert records(price_reports.detect_demand_spikes(prices), "window_start") == [
        (at(5),),
        (at(10),),
        (at(25),),
    ]


def test_deduplicate_counts_duplicates_and_flags_only_non_null_id_collisions(spark):
    events = [event(at(0), request_id="a")] * 2 + [
        event(at(1), request_id="a"),
        *[event(at(2), request_id="b")] * 3,
    ]
    deduplicated_df = event_quality.deduplicate(
        make_df(spark, [*events, event(at(3)), event(at(4)), {}, {}])
    )
    assert records(deduplicated_df, "request_id", "copy_count", "id_clash") == [
        ("a", 1, True),
        ("a", 2, True),
        ("b", 3, False),
        (None, 1, False),
        (None, 1, False),
        (None, 2, False),
    ]


def test_duplicates_can_cause_false_hotspot(spark):
    events = [event(at(0))] * 3 + [event(at(5))]
    impact_df = event_quality.compute_duplicate_impact(make_df(spark, events))
    assert records(impact_df) == [(at(0), "ZONE-A1", 3, 0, 3.0, 1, 0, 1.0, True)]


def test_feed_gap_must_exceed_five_minutes(spark):
    events = [event(at(minute)) for minute in (-6, -1, 5, 10)]
    assert records(event_quality.silences(make_df(spark, events))) == [
        (at(-1), at(5), 360.0)
    ]


def test_position_jump_must_exceed_distance_and_speed_thresholds(spark):
    lat_by_second = {0: 40.75, 1: 40.751, 10: 40.851, 3610: 40.951}
    pings = [
        event(
            at(seconds=second),
            "driver_available",
            driver_id="d",
            pickup_lat=lat,
            pickup_lon=-74.0,
        )
        for second, lat in lat_by_second.items()
    ]
    jumps = records(
        event_quality.find_position_jumps(make_df(spark, pings)),
        "event_time",
        "distance_m",
    )
    assert jumps == [(at(seconds=10), pytest.approx(11119.5, abs=0.1))]


def test_request_quote_uses_price_from_previous_window(spark, prices):
    quotes_df = rides.quote_requests(
        make_df(spark, [event(at(minute)) for minute in (9.9, 10, 26)]), prices
    )
    expected = [(at(9.9), 1.0, True), (at(10), 3.0, True), (at(26), 1.0, False)]
    assert (
        records(quotes_df, "event_time", "quoted_multiplier", "has_price") == expected
    )


def test_trip_ends_at_next_acceptance_for_same_rider_and_driver(spark):
    stages = {
        0: "ride_accepted",
        2: "ride_started",
        5: "ride_accepted",
        6: "ride_started",
        9: "ride_completed",
    }
    events = [
        event(at(minute), event_type, rider_id="r", driver_id="d")
        for minute, event_type in stages.items()
    ]
    trips = records(
        rides.assemble_trips(make_df(spark, events)),
        "accepted_at",
        "started_at",
        "completed_at",
    )
    assert trips == [(at(0), at(2), None), (at(5), at(6), at(9))]


def test_retry_burst_requires_three_distinct_timestamps_at_most_two_minutes_apart(
    spark,
):
    requests = [(0, "A"), (2, "B"), (2, "C"), (4, None), (6.1, "A"), (7, "A"), (7, "A")]
    events = [event(at(minute), zone=zone, rider_id="r") for minute, zone in requests]
    kiosk_events = [
        event(at(minute), zone=str(minute % 700), rider_id="kiosk")
        for minute in range(5000)
    ]
    bursts = records(rides.detect_retry_bursts(make_df(spark, events + kiosk_events)))
    assert bursts == [("kiosk", at(0), at(4999), 5000, 700), ("r", at(0), at(4), 3, 3)]


def test_late_event_is_counted_but_does_not_overwrite_driver_status(spark, tmp_path):
    arrivals = [
        (0, "driver_available", "A"),
        (9, "ride_started", "B"),
        (4, "driver_available", "C"),
    ]
    messages = [
        message(
            offset, event(at(minute), event_type, zone, driver_id="d"), at(10 * offset)
        )
        for offset, (minute, event_type, zone) in enumerate(arrivals)
    ]
    status_df = stream_driver_status(
        spark, write_tables(tmp_path, ride_messages=messages)
    )
    assert records(status_df, "driver_id", "zone_id", "last_seen", "event_count") == [
        ("d", "B", at(9), 3)
    ]


def test_heatmap_aggregates_by_zone_and_hour(prices):
    columns = (
        "zone_id",
        "hour_of_day",
        "window_count",
        "demand_count",
        "hotspot_share",
        "mean_multiplier",
    )
    assert records(price_reports.build_weekly_heatmap(prices), *columns) == [
        ("ZONE-A1", 0, 5, 28, 0.6, 2.9),
        (None, 0, 1, 2, 0.0, 2.0),
    ]


def test_response_by_tier_zero_fills_missing_windows(prices):
    assert records(
        price_reports.compute_response_by_tier(prices, max_lag=1).filter(
            "lag_windows = 1"
        )
    ) == [
        (ACTIVE, 1, 4, 2.75, 1.0),
        (ELEVATED, 1, 1, 0.0, 0.0),
        (NORMAL, 1, 1, 6.0, 2.0),
    ]


def test_field_profile_excludes_nulls_from_distinct_count(spark):
    events_df = make_df(
        spark,
        [
            *(event(at(), zone=zone) for zone in ("A", "A", "a", None)),
            event(at(), None, None),
        ],
    )
    assert records(
        event_quality.profile_fields(events_df).filter("field_name = 'zone_id'")
    ) == [
        ("ride_request", "zone_id", 4, 1, 2),
        (None, "zone_id", 1, 1, 0),
    ]


def test_field_profile_compares_numbers_by_value_and_counts_fields_independently(spark):
    values = [
        ("", 0.0),
        ("a", -0.0),
        ("a ", float("nan")),
        ("A", -float("nan")),
        (None, None),
    ]
    rows = [
        event(
            at(microseconds=index),
            None,
            text,
            request_id="a",
            rider_id=text,
            pickup_lat=number,
            dropoff_lon=0.0,
        )
        for index, (text, number) in enumerate(values)
    ]
    assert records(
        event_quality.profile_fields(make_df(spark, [*rows, *rows, {}]))
    ) == [
        (None, "driver_id", 11, 11, 0),
        (None, "dropoff_lat", 11, 11, 0),
        (None, "dropoff_lon", 11, 1, 1),
        (None, "event_time", 11, 1, 5),
        (None, "pickup_lat", 11, 3, 2),
        (None, "pickup_lon", 11, 11, 0),
        (None, "request_id", 11, 1, 1),
        (None, "rider_id", 11, 3, 4),
        (None, "zone_id", 11, 3, 4),
    ]
    assert event_quality.profile_fields(make_df(spark, [])).isEmpty()


def test_field_profile_uses_single_type_scans_and_narrow_grouping_keys(
    spark, empty_dir
):
    plan = get_physical_plan(event_field_profile(spark, empty_dir))
    scans = [
        re.findall(r"\b(?!event_type)(\w+):(\w+)", columns)
        for columns in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert all(len({data_type for _, data_type in scan}) == 1 for scan in scans)
    assert sorted(name for scan in scans for name, _ in scan) == sorted(
        set(EVENT_FIELDS) - {"event_type"}
    )
    assert max(map(int, re.findall(r"Keys \[(\d+)\]", plan))) == 3


def test_request_matches_only_later_acceptance_for_same_rider(spark, prices):
    requests = [
        event(at(minute), rider_id=rider)
        for minute, rider in [(1, "a"), (2, "b"), (6, "c")]
    ]
    acceptances = [
        event(at(minute), "ride_accepted", rider_id=rider)
        for minute, rider in [(3, "a"), (1, "b")]
    ]
    assert records(
        rides.compute_acceptance_by_tier(make_df(spark, requests + acceptances), prices)
    ) == [
        ("ZONE-A1", ACTIVE, 1, 0, 0.0, None),
        ("ZONE-A1", NORMAL, 2, 1, 0.5, 120.0),
    ]


def test_driver_utilisation_excludes_long_event_gaps(spark):
    stages = {
        0: "driver_available",
        2: "ride_accepted",
        3: "ride_started",
        8: "ride_completed",
        30: "driver_available",
    }
    events_df = make_df(
        spark,
        [
            event(at(minute), event_type, driver_id="d")
            for minute, event_type in stages.items()
        ],
    )
    columns = "waiting_seconds", "fetching_seconds", "carrying_seconds", "busy_share"
    assert records(rides.compute_driver_utilisation(events_df), *columns) == [
        (120.0, 60.0, 300.0, 0.75)
    ]
