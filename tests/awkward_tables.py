"""Small input tables with a high proportion of edge cases and boundary values.

All data is synthetic, including the deliberately corrupted messages and log objects.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.helpers import at, event, make_log_row, message, payload

GRID_ZONES = ["ZONE-A1", "ZONE-A1", "ZONE-A2", "ZONE-B1", "ZONE-A9", "ZONE-Z9"]
EDGE_CASE_ZONES = [
    None,
    "",
    "zone-a1",
    " ZONE-A1",
    "ZONE-A1\n",
    "ZONE-A0",
    "ZONE-É2",
    "zone-ı1",
    'Z"\\\t🔥',
    "～",
]
ZONES = GRID_ZONES * 4 + EDGE_CASE_ZONES
EVENT_TYPES = (
    ["ride_request"] * 9
    + ["driver_available"] * 4
    + ["ride_accepted"] * 2
    + ["ride_started", "ride_completed"]
)
EDGE_CASE_EVENT_TYPES = [None, "RIDE_REQUEST"]
POINTS = [
    (40.75, -73.98),
    (40.7503, -73.9801),
    (40.745, -73.985),
    (40.744999, -73.985),
    (40.755, -73.975),
    (40.754999, -73.975001),
    (41.005, -73.895),
    (41.004999, -73.895001),
    (0.0, 0.0),
    (-0.0, 0.0),
    (90.0, 180.0),
    (999.0, 999.0),
    (1e300, -1e300),
    (None, -73.98),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 57, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    at(days=-9000),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "plain words",
    "42",
    "null",
    "{}",
    "[]",
    '[{"event_time": "2025-03-15T00:00:00"}]',
    '{"event_time": "2025-03-15T00:00:00", "zone_id": "ZONE-',
    '{"event_time": "2025-03-15T00:00:00", "zone_id": "bad \\q}',
    '{"event_time": "2025-02-30T00:00:00"}',
    '{"event_time": 1742000000}',
    '{"event_time": 2025}',
    '{"event_time": ""}',
    '{"EVENT_TIME": "2025-03-15T00:00:00"}',
    '{"event_time": "2025-03-15 05:30:00+05:30", "rider_id": 7, "pickup_lat": "40.7", "pickup_lon": -73}',
    '{"event_time": "2025-03-15T00:00:00.5Z", "pickup_lat": "NaN", "inner": {"zone_id": "ZONE-B1"}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the five input tables by sampling from the values above."""
    rng = random.Random(seed)
    events = [_event(rng) for _ in range(1500)]
    log_rows = _generate_log_rows(rng)
    return {
        "ride_events": [
            *events,
            *rng.sample(events, 150),
            {},
            {},
            event(at(), pickup_lat=float("nan")),
        ],
        "ride_messages": _generate_messages(rng),
        "surge_log": log_rows,
        "log_objects": _generate_log_objects(rng, log_rows),
        "board_cards": [
            {
                **make_log_row(0, at(), 1, 1, zone),
                "board_id": board_id,
                "drawn_at": at(),
            }
            for board_id in range(4)
            for zone in rng.sample([*dict.fromkeys(ZONES), "GONE", "LONG-GONE"], 9)
        ],
    }


def _generate_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    minutes = rng.choice([-1440, -10, 170, 265]) + rng.randrange(21)
    return at(minutes, microseconds=rng.choice([0, 0, 0, 1, -1]))


def _event(rng: random.Random) -> dict:
    (pickup_lat, pickup_lon), (dropoff_lat, dropoff_lon) = rng.choices(POINTS, k=2)
    return event(
        _generate_timestamp(rng),
        rng.choice(EVENT_TYPES + EDGE_CASE_EVENT_TYPES),
        rng.choice(ZONES),
        request_id=rng.choice([None, "", "SHARED", f"REQ-{rng.random()}"]),
        rider_id=rng.choice([None, "", "kiosk", "kiosk", f"RDR-{rng.randrange(12)}"]),
        driver_id=rng.choice([None, "", "stuck", "stuck", f"DRV-{rng.randrange(6)}"]),
        pickup_lat=pickup_lat,
        pickup_lon=pickup_lon,
        dropoff_lat=dropoff_lat,
        dropoff_lon=dropoff_lon,
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    events = [_event(rng) for _ in range(700)]
    deliveries = [
        (
            max(ride_event["event_time"] or at(), at())
            + timedelta(minutes=rng.choice([0, 0, 0, -1, 5, 10, 170])),
            ride_event,
        )
        for ride_event in events + rng.sample(events, 100)
    ]
    deliveries += [
        (at(minutes), text) for text in MALFORMED_PAYLOADS for minutes in (1, 75)
    ]
    deliveries += [
        (at(2), payload(event(at(2), pickup_lat=zero))) for zero in (0.0, -0.0)
    ]
    offsets = rng.sample(range(-5, 400), 400)
    return [
        message(offsets[index // 3], body, arrived_at, partition=index % 3)
        for index, (arrived_at, body) in enumerate(deliveries)
    ]


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = [make_log_row(-1, at(), 1, 1, "LONG-GONE", written_at=at(days=-30))]
    for batch_id in rng.sample(range(500), 70):
        written_at = at(
            days=rng.choice([-31, -30, -2, 0]), milliseconds=-rng.randrange(2)
        )
        keys = dict.fromkeys(
            (at(5 * (batch_id // 60 - rng.randrange(4))), rng.choice(ZONES))
            for _ in range(9)
        )
        counts = [
            (0, 0),
            (2, 0),
            (6, 5),
            (41, 40),
            (9, 8),
            (5, 4),
            (5, 2),
            (10, 3),
            (99, 1),
        ]
        batch_rows = [
            make_log_row(
                batch_id, window, *rng.choice(counts), zone, written_at=written_at
            )
            for window, zone in keys
        ]
        rows += batch_rows * rng.choice([1, 1, 1, 2])
    return rows


def _generate_log_objects(rng: random.Random, log_rows: list[dict]) -> list[dict]:
    def generate_json_record() -> str:
        row = {
            **rng.choice(log_rows),
            "window_start": at(5 * rng.randrange(-6, 2)),
            "unknown": {"zone_id": "{x}"},
        }
        sampled_fields = {
            name: value
            for name, value in row.items()
            if value is not None and rng.random() < 0.95
        }
        return json.dumps(
            sampled_fields, default=lambda time: time.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        )

    bodies = [None, "", " \r\n", "[]", "[][]", "[] [] []", "[", "words", "{}"]
    for _ in range(6):
        first = generate_json_record()
        second = generate_json_record()
        bodies += [
            f"{first}\n{first}\n{second}\n",
            f"[]{first}\r\n\r\n \t{second} \r\n",
            f"words\n{first[:-9]}\n{first}{second}\n{first},{second}\n{first}] and more\n[{first}]\n7\n{second}",
            f" []\n[\n {first},\n {second}\n]\n",
            f"[{first}, 7, null, [{second}], {json.dumps(second)}, {second}]",
            f"[{first},{second}",
            f"[{first}] and more",
            f"[{first}],[{second}]",
        ]
    return [
        {
            "object_path": f"logs/{index}.json",
            "updated_at": at(days=rng.choice([-31, -30, -29, 0])),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
