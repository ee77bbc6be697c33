"""Geospatial jobs: grid coverage, zone code validation, flows between zones and hotspot spread."""

from pyspark.sql import DataFrame, SparkSession

from ridetide.functions import grid
from ridetide.operators import outbreaks, zones
from ridetide.operators.pricing import price_events
from ridetide.plans.shared_sql import (
    COUNTS,
    GRID,
    GRID_COL,
    GRID_ROW,
    MULTIPLIER,
    ON_GRID,
    PRICES,
    VALID_POINT,
    WINDOW_START,
    ZONE_AT,
)
from ridetide.sources import tables

_CENTRE_COLUMNS = "(40.75 + 0.01 * grid_row)::DOUBLE AS centre_lat, (-73.98 + 0.01 * grid_col)::DOUBLE AS centre_lon"


def zone_grid_coverage(
    spark: SparkSession, data_dir: str, rows: int = grid.ROWS, cols: int = grid.COLS
) -> DataFrame:
    """Return the full zone grid with each cell's centre and event counts, including cells without events."""
    return zones.compute_grid_coverage(tables.ride_events(spark, data_dir), rows, cols)


ZONE_GRID_COVERAGE_SQL = f"""
WITH {GRID}
SELECT grid.*, {_CENTRE_COLUMNS}, count(e.zone_id) AS event_count, {COUNTS}
FROM grid LEFT JOIN ride_events e ON e.zone_id = grid.zone_id GROUP BY ALL
"""


def zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct zone code with its position, centre and bounds, which are null for malformed codes."""
    return zones.get_zone_centres(tables.ride_events(spark, data_dir))


ZONE_CENTRES_SQL = f"""
WITH {GRID}
SELECT *, {_CENTRE_COLUMNS}, round(centre_lat - 0.005, 3) AS min_lat, round(centre_lat + 0.005, 3) AS max_lat,
       round(centre_lon - 0.005, 3) AS min_lon, round(centre_lon + 0.005, 3) AS max_lon
FROM (SELECT DISTINCT zone_id FROM ride_events) LEFT JOIN grid USING (zone_id)
"""


def zone_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the zones that producers report and the pickup coordinates."""
    return zones.find_zone_mismatches(tables.ride_events(spark, data_dir))


ZONE_MISMATCHES_SQL = f"""
SELECT zone_id, coalesce({ZONE_AT.format(point="pickup")}, 'off_grid') AS located_zone, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM ride_events WHERE {ON_GRID} AND {VALID_POINT.format(point="pickup")} GROUP BY 1, 2
QUALIFY located_zone <> zone_id
"""


def surge_repaired_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices after repairing missing or malformed zone codes by normalization or from the pickup point."""
    return zones.price_by_repaired_zone(tables.ride_events(spark, data_dir))


SURGE_REPAIRED_ZONES_SQL = f"""
WITH tidied AS (
    SELECT * REPLACE (
               translate(trim(zone_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS zone_id),
           zone_id AS claimed
    FROM ride_events WHERE event_time IS NOT NULL
), repaired AS (
    SELECT * REPLACE (if({ON_GRID}, zone_id, {ZONE_AT.format(point="pickup")}) AS zone_id) FROM tidied
)
SELECT * EXCLUDE (repaired_count), {MULTIPLIER} AS surge_multiplier, {MULTIPLIER} > 2 AS is_hotspot, repaired_count
FROM (SELECT {WINDOW_START} AS window_start, zone_id, {COUNTS},
             count(*) FILTER (zone_id IS DISTINCT FROM claimed) AS repaired_count
      FROM repaired GROUP BY ALL)
"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin-destination demand between zones, which shows where drivers will end up."""
    return zones.compute_zone_flows(tables.ride_events(spark, data_dir))


ZONE_FLOWS_SQL = f"""
SELECT zone_id AS from_zone, coalesce({ZONE_AT.format(point="dropoff")}, 'off_grid') AS to_zone,
       count(*) AS request_count, count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share
FROM ride_events WHERE event_type = 'ride_request' AND {ON_GRID} AND {VALID_POINT.format(point="dropoff")}
GROUP BY 1, 2
"""


def border_price_cliffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone borders where the multiplier drops by 1 or more, so riders could save by walking across."""
    return zones.find_price_cliffs(price_events(tables.ride_events(spark, data_dir)))


BORDER_PRICE_CLIFFS_SQL = f"""
WITH {PRICES}, cells AS (SELECT *, {GRID_ROW} AS y, {GRID_COL} AS x FROM prices WHERE {ON_GRID})
SELECT a.zone_id, b.zone_id AS cheaper_zone, count(*) AS cliff_windows, sum(a.demand_count)::BIGINT AS cliff_requests,
       avg(a.surge_multiplier - b.surge_multiplier) AS mean_step
FROM cells a JOIN cells b ON b.window_start = a.window_start AND abs(a.y - b.y) + abs(a.x - b.x) = 1
WHERE a.surge_multiplier - b.surge_multiplier >= 1 GROUP BY ALL
"""


def hotspot_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hotspots adjacent in space or time into outbreaks, showing each surge's extent and duration."""
    return outbreaks.find_hotspot_outbreaks(
        price_events(tables.ride_events(spark, data_dir))
    )


HOTSPOT_OUTBREAKS_SQL = f"""
WITH RECURSIVE {PRICES}, hotspots AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY window_start, zone_id) AS id, window_start, zone_id,
           {GRID_ROW} AS y, {GRID_COL} AS x
    FROM prices WHERE is_hotspot AND {ON_GRID}
), touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM (SELECT *, window_start + to_minutes(unnest([-5, 0, 5])) AS nearby FROM hotspots) a
    JOIN hotspots b ON b.window_start = a.nearby AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1
), reached AS (
    SELECT id, id AS origin FROM touching GROUP BY id HAVING min(other) = id
    UNION SELECT other, origin FROM reached JOIN touching USING (id)
)
SELECT h.window_start, h.zone_id, o.window_start AS origin_window_start, o.zone_id AS origin_zone,
       count(*) OVER (PARTITION BY origin) AS outbreak_size,
       count(DISTINCT h.zone_id) OVER (PARTITION BY origin) AS outbreak_zones
FROM (SELECT id, min(origin) AS origin FROM reached GROUP BY id) m
JOIN hotspots h ON h.id = m.id JOIN hotspots o ON o.id = m.origin
"""
