"""DuckDB SQL fragments shared by several jobs. They assume the connection's time zone is UTC."""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, event_time)"

COUNTS = """count(*) FILTER (event_type = 'ride_request') AS demand_count,
    count(*) FILTER (event_type = 'driver_available') AS supply_count"""

RATIO = "demand_count / greatest(supply_count, 1)"
MULTIPLIER = f"least(greatest({RATIO}, 1), 5)"

PRICE_COLUMNS = f"""window_start, window_start + INTERVAL 5 MINUTE AS window_end, zone_id,
    demand_count::BIGINT AS demand_count, supply_count::BIGINT AS supply_count,
    {MULTIPLIER} AS surge_multiplier, {MULTIPLIER} > 2 AS is_hotspot"""

TIER = """CASE WHEN surge_multiplier >= 2 THEN 'surge-active'
    WHEN surge_multiplier > 1.2::DOUBLE THEN 'surge-elevated' ELSE 'surge-normal' END"""

_HUNDREDTHS = "((surge_multiplier * 2 ** 60)::HUGEINT * 200 + (1::HUGEINT << 60)) // (1::HUGEINT << 61)"
MULTIPLIER_LABEL = (
    f"printf('x%d.%02d', ({_HUNDREDTHS} // 100)::INT, ({_HUNDREDTHS} % 100)::INT)"
)

ON_GRID = "regexp_full_match(zone_id, 'ZONE-[A-Z][1-9]')"
GRID_ROW = "(ascii(zone_id[6]) - 65)"
GRID_COL = "(ascii(zone_id[7]) - 49)"

GRID = """grid AS (
    SELECT 'ZONE-' || chr(65 + (n // 9)::INT) || (n % 9 + 1) AS zone_id,
           (n // 9)::INT AS grid_row, (n % 9)::INT AS grid_col
    FROM range(234) AS cells(n)
)"""

# Templates: format with ``point`` set to pickup or dropoff.
VALID_POINT = "{point}_lat BETWEEN -90 AND 90 AND {point}_lon BETWEEN -180 AND 180"
_ROW_AT = "floor((round({point}_lat * 1e6) - 40745000) / 10000)"
_COL_AT = "floor((round({point}_lon * 1e6) + 73985000) / 10000)"
ZONE_AT = f"""CASE WHEN {_ROW_AT} BETWEEN 0 AND 25 AND {_COL_AT} BETWEEN 0 AND 8
    THEN 'ZONE-' || chr(65 + {_ROW_AT}::INT) || chr(49 + {_COL_AT}::INT) END"""

# Template: haversine distance in metres between the pickup points of rows or structs ``a`` and ``b``.
HAVERSINE_METRES = """2 * 6371000 * asin(least(1, sqrt(
    sin(radians({a}.pickup_lat - {b}.pickup_lat) / 2) ** 2
    + cos(radians({a}.pickup_lat)) * cos(radians({b}.pickup_lat))
    * (sin(radians({a}.pickup_lon - {b}.pickup_lon) / 2) ** 2))))"""

PRICES = f"""prices AS (
    SELECT {PRICE_COLUMNS}
    FROM (SELECT {WINDOW_START} AS window_start, zone_id, {COUNTS}
          FROM ride_events WHERE event_time IS NOT NULL GROUP BY ALL)
)"""

_STRING_COLUMNS = ", ".join(
    f"doc ->> '{name}' AS {name}"
    for name in ("request_id", "rider_id", "driver_id", "event_type")
)
_NUMERIC_COLUMNS = ", ".join(
    f"CASE WHEN json_type(doc, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc ->> '{name}')::DOUBLE END"
    f" AS {name}"
    for name in ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
)

DECODED = rf"""decoded AS (
    SELECT partition_id, msg_offset, arrived_at, payload, doc IS NOT NULL AS is_object,
           {_STRING_COLUMNS}, {_NUMERIC_COLUMNS}, doc ->> 'zone_id' AS zone_id, doc ->> 'event_time' AS time_text,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)?')
                THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS event_time,
           {WINDOW_START} AS window_start,
           dense_rank() OVER (ORDER BY date_trunc('hour', arrived_at)) - 1 AS batch_no
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
          FROM ride_messages)
), timed AS (SELECT * FROM decoded WHERE event_time IS NOT NULL)"""

# Must follow DECODED. Flags late events by simulating the watermark of a stream with one batch per arrival hour.
HOURLY_LATENESS = """batches AS (
    SELECT batch_no, max(max(event_time)) OVER (
               ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS newest
    FROM decoded GROUP BY batch_no
), judged AS (
    SELECT timed.*, coalesce(window_start + INTERVAL 10 MINUTE <= newest, false) AS is_late
    FROM timed JOIN batches USING (batch_no)
)"""

PRICE_JSON = """concat(
    '{"window_start":"', strftime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ'),
    '","window_end":"', strftime(window_end, '%Y-%m-%dT%H:%M:%S.%gZ'), '"',
    ',"zone_id":' || to_json(zone_id)::VARCHAR,
    ',"demand_count":', demand_count, ',"supply_count":', supply_count,
    ',"surge_multiplier":', surge_multiplier, ',"is_hotspot":', is_hotspot, '}')"""
