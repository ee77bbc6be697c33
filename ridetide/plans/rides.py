"""Jobs that analyse individual requests and rides."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.operators import nearest, rides
from ridetide.operators.pricing import price_events
from ridetide.plans.shared_sql import (
    HAVERSINE_METRES,
    PRICES,
    TIER,
    VALID_POINT,
    WINDOW_START,
)
from ridetide.sources import tables

_REQUESTS_CTE = f"""requests AS (
    SELECT *, {WINDOW_START} AS window_start FROM ride_events
    WHERE event_type = 'ride_request' AND event_time IS NOT NULL
)"""


def request_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its zone's price from the previous window, so quotes are point-in-time correct."""
    events = tables.ride_events(spark, data_dir)
    return rides.quote_requests(events, price_events(events))


REQUEST_PRICE_QUOTES_SQL = f"""
WITH {PRICES}, {_REQUESTS_CTE}
SELECT request_id, rider_id, r.zone_id, event_time, coalesce(surge_multiplier, 1) AS quoted_multiplier,
       surge_multiplier IS NOT NULL AS has_price
FROM requests r LEFT JOIN prices p ON p.window_end = r.window_start AND p.zone_id IS NOT DISTINCT FROM r.zone_id
"""


def acceptance_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request acceptance rate and mean time to acceptance by zone and price tier."""
    events = tables.ride_events(spark, data_dir)
    return rides.compute_acceptance_by_tier(events, price_events(events))


ACCEPTANCE_BY_TIER_SQL = f"""
WITH {PRICES}, {_REQUESTS_CTE}, waits AS (
    SELECT r.zone_id, {TIER} AS tier,
           (SELECT epoch_us(min(a.event_time)) FROM ride_events a
            WHERE a.event_type = 'ride_accepted' AND a.rider_id = r.rider_id
              AND a.event_time BETWEEN r.event_time AND r.event_time + INTERVAL 10 MINUTE
           ) - epoch_us(r.event_time) AS waited
    FROM requests r JOIN prices p ON p.window_start = r.window_start AND p.zone_id IS NOT DISTINCT FROM r.zone_id
    WHERE rider_id IS NOT NULL
)
SELECT zone_id, tier, count(*) AS request_count, count(waited) AS accepted_count,
       count(waited) / count(*) AS acceptance_rate, avg(waited) / 1e6 AS mean_wait_seconds
FROM waits GROUP BY ALL
"""


def assemble_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct trips from accepted, started and completed events, which have no ride ID to join on."""
    return rides.assemble_trips(tables.ride_events(spark, data_dir))


ASSEMBLE_TRIPS_SQL = """
WITH spans AS (
    SELECT *, least(lead(accepted_at) OVER (PARTITION BY rider_id, driver_id ORDER BY accepted_at),
                    accepted_at + INTERVAL 3 HOUR) AS span_end
    FROM (SELECT DISTINCT rider_id, driver_id, event_time AS accepted_at FROM ride_events
          WHERE event_type = 'ride_accepted' AND event_time IS NOT NULL)
)
SELECT rider_id, driver_id, accepted_at,
       min(event_time) FILTER (event_type = 'ride_started') AS started_at,
       min(event_time) FILTER (event_type = 'ride_completed') AS completed_at,
       CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN started_at IS NOT NULL THEN 'started'
            ELSE 'accepted' END AS trip_status
FROM spans JOIN ride_events USING (rider_id, driver_id)
WHERE event_time >= accepted_at AND event_time < span_end
GROUP BY 1, 2, 3
"""


def driver_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supply per day and zone as driver time (idle, en route and on trip) rather than ping counts."""
    return rides.compute_driver_utilisation(tables.ride_events(spark, data_dir))


DRIVER_UTILISATION_SQL = """
WITH spells AS (
    SELECT *, (epoch_us(lead(event_time) OVER (PARTITION BY driver_id ORDER BY event_time, kind, zone_id NULLS FIRST))
               - epoch_us(event_time)) / 1e6 AS lasted
    FROM (SELECT DISTINCT driver_id, event_time, event_type AS kind, zone_id FROM ride_events)
    WHERE driver_id IS NOT NULL AND kind IN ('driver_available', 'ride_accepted', 'ride_started', 'ride_completed')
)
SELECT event_time::DATE AS event_date, zone_id,
       sum(if(kind IN ('driver_available', 'ride_completed') AND lasted <= 300, lasted, 0)) AS waiting_seconds,
       sum(if(kind = 'ride_accepted' AND lasted <= 10800, lasted, 0)) AS fetching_seconds,
       sum(if(kind = 'ride_started' AND lasted <= 10800, lasted, 0)) AS carrying_seconds,
       (fetching_seconds + carrying_seconds) / nullif(fetching_seconds + carrying_seconds + waiting_seconds, 0)
           AS busy_share
FROM spells WHERE lasted IS NOT NULL GROUP BY 1, 2
"""


def nearest_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest driver available within 500 m in the five minutes before each request."""
    return nearest.find_nearest_drivers(tables.ride_events(spark, data_dir))


# Any driver tied for the minimum distance is valid, so this lists all candidates rather than the exact job output.
NEAREST_CANDIDATES_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, {WINDOW_START} AS window_start FROM ride_events
    WHERE event_time IS NOT NULL AND {VALID_POINT.format(point="pickup")}
), pings AS (
    SELECT *, window_start + to_minutes(unnest([0, 5])) AS serves FROM points
    WHERE event_type = 'driver_available' AND driver_id IS NOT NULL
), candidates AS (
    SELECT r.id, p.driver_id, {HAVERSINE_METRES.format(a="r", b="p")} AS metres
    FROM points r JOIN pings p
      ON p.serves = r.window_start AND p.event_time BETWEEN r.event_time - INTERVAL 5 MINUTE AND r.event_time
    WHERE r.event_type = 'ride_request' AND metres <= 500
    QUALIFY metres <= min(metres) OVER (PARTITION BY r.id) + 1e-6
)
SELECT request_id, zone_id, event_time, list(c.driver_id) AS driver_ids, min(metres) AS distance_m
FROM points LEFT JOIN candidates c USING (id) WHERE event_type = 'ride_request'
GROUP BY id, request_id, zone_id, event_time
"""


def rider_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more requests from the same rider, which inflate demand."""
    return rides.detect_retry_bursts(tables.ride_events(spark, data_dir))


RIDER_RETRY_BURSTS_SQL = f"""
WITH {_REQUESTS_CTE}, marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY rider_id ORDER BY event_time) + INTERVAL 2 MINUTE
                  AS breaks
    FROM requests WHERE rider_id IS NOT NULL
)
SELECT rider_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(DISTINCT event_time) AS request_count, count(DISTINCT zone_id) AS zone_count
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY rider_id ORDER BY event_time) AS burst FROM marked)
GROUP BY rider_id, burst HAVING request_count >= 3
"""
