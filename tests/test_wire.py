"""Tests for message encoding, decoding and validation. The malformed payloads are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from ridetide.operators.pricing import price_events
from ridetide.operators.wire import decode_messages, encode_events
from ridetide.plans.messages import (
    publish_ride_events,
    quarantine_messages,
    strict_time_gate,
)
from ridetide.schemas import EVENT_FIELDS, MESSAGE_KEY, PRICING_INPUTS, RIDE_MESSAGE
from ridetide.sources import tables
from tests.helpers import (
    at,
    event,
    make_df,
    message,
    get_physical_plan,
    records,
    write_tables,
)


def decode(spark, *payloads, **options):
    return decode_messages(
        make_df(spark, [message(*args) for args in enumerate(payloads)], RIDE_MESSAGE),
        **options
    )


def test_payload_has_all_keys_in_order_and_omits_zero_fractional_seconds(spark):
    events_df = make_df(
        spark, [event(at(seconds=5)), event(at(seconds=6, milliseconds=120)), {}]
    )
    payloads = [json.loads(text) for (text,) in records(encode_events(events_df))]
    assert all(tuple(payload) == EVENT_FIELDS for payload in payloads)
    assert [payload["event_time"] for payload in payloads] == [
        "2025-03-15T00:00:05",
        "2025-03-15T00:00:06.120000",
        None,
    ]


@pytest.mark.parametrize("tables_dir", ["sample_dir", "awkward_dir"])
def test_published_messages_round_trip_to_source_events(spark, request, tables_dir):
    def to_wire_value(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None).isoformat()
        return value if value == value else None

    data_dir = request.getfixturevalue(tables_dir)
    expected = Counter(
        tuple(map(to_wire_value, row))
        for row in records(tables.ride_events(spark, data_dir))
    )
    published = records(publish_ride_events(spark, data_dir))
    assert Counter(row[1:] for row in published) == expected
    assert all(
        tuple(json.loads(row[0]).values()) == row[1:]
        for row in published
        if "NaN" not in row[0]
    )


def test_timestamp_formats(spark):
    cases = {
        "2025-03-15T00:00:00": at(),
        "2025-03-15 00:00:00.000001": at(microseconds=1),
        "2025-03-15T00:00:00.250Z": at(milliseconds=250),
        "2025-03-15T02:00:00+02:00": at(),
        "2025-03-14T20:30:00-0330": at(),
        "2025-02-30T00:00:00": None,
        "15/03/2025 00:00": None,
        "now": None,
        2025: None,
    }
    decoded_df = decode(spark, *[{"event_time": raw_time} for raw_time in cases])
    assert records(decoded_df, "msg_offset", "event_time") == list(
        enumerate(cases.values())
    )


def test_type_mismatch_nulls_one_field_and_malformed_json_nulls_all(spark):
    decoded_df = decode(
        spark,
        '{"rider_id": 7, "pickup_lat": "1.5", "pickup_lon": 2, "ZONE_ID": "ZONE-A1"}',
        '{"rider_id": "a", "pickup_lat": {"zone_id": "x"}, "pickup_lon": "Infinity", "zone_id": " \\u00e9 "}',
        '{"rider_id": "a", "zone_id": "bad \\q}',
        '[{"rider_id": "a"}]',
    )
    assert records(
        decoded_df,
        "msg_offset",
        "is_object",
        "rider_id",
        "pickup_lat",
        "pickup_lon",
        "zone_id",
    ) == [
        (0, True, "7", None, 2.0, None),
        (1, True, "a", None, None, " é "),
        (2, False, None, None, None, None),
        (3, False, None, None, None, None),
    ]


def test_strict_time_raises_only_on_unparseable_timestamp(spark):
    assert records(decode(spark, "{}", "broken", strict_time=True), "event_time") == [
        (None,),
        (None,),
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable event_time: soon"):
        decode(spark, {"event_time": "soon"}, strict_time=True).collect()


def test_payloads_and_timestamps_are_parsed_once(spark, sample_dir):
    plan = get_physical_plan(
        price_events(
            decode_messages(tables.ride_messages(spark, sample_dir), PRICING_INPUTS)
        )
    )
    assert (
        plan.count("from_json(StructField(event_type") == plan.count("try_cast(") == 1
    )


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    rejected_df = quarantine_messages(spark, awkward_dir, str(tmp_path / "out"))
    accepted_df = spark.read.parquet(str(tmp_path / "out" / "verdict=accepted"))
    output_keys = records(rejected_df, *MESSAGE_KEY) + records(
        accepted_df, *MESSAGE_KEY
    )
    assert sorted(output_keys) == records(
        tables.ride_messages(spark, awkward_dir), *MESSAGE_KEY
    )
    assert (
        0
        < accepted_df.count()
        == accepted_df.dropna(subset=list(PRICING_INPUTS)).count()
    )


def test_rejected_load_writes_no_rows(spark, tmp_path):
    bodies = [
        (0, event(at(0))),
        (1, {"event_time": "soon"}),
        (60, event(at(60))),
        (61, "broken"),
    ]
    messages = [message(offset, body, at(offset)) for offset, body in bodies]
    validation_df = strict_time_gate(
        spark, write_tables(tmp_path, ride_messages=messages), str(tmp_path / "out")
    )
    assert records(validation_df) == [
        (at(0), 2, 1, "soon", False),
        (at(60), 2, 0, None, True),
    ]
    assert records(
        spark.read.parquet(str(tmp_path / "out")), "msg_offset", "event_time"
    ) == [(60, at(60)), (61, None)]
