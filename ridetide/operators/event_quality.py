"""Data quality checks for the event archive: missing fields, duplicates, outages and implausible position jumps."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridetide.functions.clock import (
    DAY,
    floor_time,
    seconds_between,
    add_interval,
    window_index,
)
from ridetide.functions.geo import haversine_distance_m, is_valid_point
from ridetide.functions.pricing import (
    hotspot_flag,
    is_ping,
    is_request,
    surge_multiplier,
)
from ridetide.operators.joins import broadcast_if_small
from ridetide.operators.ordering import with_previous
from ridetide.operators.pricing import filter_timed_events
from ridetide.rules import PING, REQUEST, STANDARD_RULE, PricingRule
from ridetide.schemas import EVENT_FIELDS, RIDE_EVENT


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per event type for each of the other fields.

    A task holds every distinct value it sees, so strings, numbers and timestamps are counted in separate tasks.
    Each of the three scans reads only its own columns of ``events``; materialize it first if it is expensive.
    """
    fields = [field for field in RIDE_EVENT if field.name != "event_type"]
    data_types = list(dict.fromkeys(field.dataType for field in fields))
    field_groups = [
        [field.name for field in fields if field.dataType == data_type]
        for data_type in data_types
    ]
    return reduce(
        DataFrame.union,
        [_profile_same_type_fields(events, names) for names in field_groups],
    )


def count_event_copies(events: DataFrame) -> DataFrame:
    """Return each distinct event with its ``copy_count``. Rows are duplicates only if all ten fields match."""
    return events.groupBy(*EVENT_FIELDS).agg(F.count("*").alias("copy_count"))


def deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate with ``count_event_copies`` and set ``id_clash`` on distinct events that share a request ID."""
    row_hash = F.xxhash64(*EVENT_FIELDS, *[F.isnull(name) for name in EVENT_FIELDS])
    # Null request IDs never match in the join. Salt them so they do not all land in one partition.
    salt = F.when(F.isnull("request_id"), row_hash).otherwise(0).alias("salt")
    with_id = events.filter(F.isnotnull("request_id"))
    per_id = with_id.groupBy("request_id", salt).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("id_clash")
    )
    conflicts = broadcast_if_small(per_id.filter("id_clash"))
    flagged = (
        count_event_copies(events)
        .select("*", salt)
        .join(conflicts, ["request_id", "salt"], "left")
    )
    return flagged.select(
        *EVENT_FIELDS, "copy_count", F.col("id_clash").isNotNull().alias("id_clash")
    )


def compute_duplicate_impact(
    events: DataFrame, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Return the windows whose multiplier would change if events were deduplicated."""
    event_counts = count_event_copies(
        filter_timed_events(events).filter(F.col("event_type").isin(REQUEST, PING))
    )
    windows = event_counts.groupBy(
        floor_time("event_time", rule.window).alias("window_start"), "zone_id"
    ).agg(
        _sum_where(is_request(), "copy_count").alias("demand_count"),
        _sum_where(is_ping(), "copy_count").alias("supply_count"),
        F.count_if(is_request()).alias("clean_demand_count"),
        F.count_if(is_ping()).alias("clean_supply_count"),
    )
    published_multiplier = surge_multiplier(rule=rule)
    clean_multiplier = surge_multiplier(
        "clean_demand_count", "clean_supply_count", rule
    )
    return windows.filter(published_multiplier != clean_multiplier).select(
        "window_start",
        "zone_id",
        "demand_count",
        "supply_count",
        published_multiplier.alias("surge_multiplier"),
        "clean_demand_count",
        "clean_supply_count",
        clean_multiplier.alias("clean_multiplier"),
        (
            hotspot_flag(published_multiplier, rule)
            != hotspot_flag(clean_multiplier, rule)
        ).alias("hotspot_changed"),
    )


def silences(
    events: DataFrame, gap_threshold: timedelta = STANDARD_RULE.window
) -> DataFrame:
    """Find gaps between consecutive event times that exceed ``gap_threshold``.

    No such gap fits inside a time slot of that length, so each slot is reduced to its first and last timestamp.
    Slots are compared within each day, then days with each other, so the only global step sees one row per day.
    """
    slots = (
        filter_timed_events(events)
        .groupBy(
            window_index("event_time", DAY).alias("day_no"),
            window_index("event_time", gap_threshold),
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    days = slots.groupBy("day_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    candidate_gaps = _gaps_between_spans(
        slots, Window.partitionBy("day_no").orderBy("first")
    ).union(_gaps_between_spans(days, Window.orderBy("first")))
    gaps = candidate_gaps.filter(
        add_interval("gap_start", gap_threshold) < F.col("gap_end")
    )
    return gaps.withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))


def find_position_jumps(
    events: DataFrame, min_distance_m: float = 1000.0, max_speed_kmh: float = 200.0
) -> DataFrame:
    """Find pings over ``min_distance_m`` from the driver's previous ping that imply a speed above ``max_speed_kmh``."""
    track_cols = ["event_time", "pickup_lat", "pickup_lon"]
    valid_pings = filter_timed_events(events).filter(
        is_ping() & F.col("driver_id").isNotNull() & is_valid_point()
    )
    pings = valid_pings.select("driver_id", *track_cols).distinct()
    segments = with_previous(pings, ["driver_id"], track_cols, track_cols).select(
        *pings.columns,
        F.col("previous.event_time").alias("previous_time"),
        haversine_distance_m(
            "previous.pickup_lat", "previous.pickup_lon", "pickup_lat", "pickup_lon"
        ).alias("distance_m"),
    )
    drivable_m = seconds_between("previous_time", "event_time") * max_speed_kmh / 3.6
    return segments.filter(
        F.col("distance_m") > F.greatest(F.lit(min_distance_m), drivable_m)
    )


def _profile_same_type_fields(events: DataFrame, names: list[str]) -> DataFrame:
    """Profile fields that share a data type. Fields are keyed by index until the final select to keep keys short."""
    values = events.select(
        "event_type", F.posexplode(F.array(*names)).alias("field_no", "value")
    )
    field_name = F.lit(names)[F.col("field_no")].alias("field_name")
    return (
        values.groupBy(*values.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy("event_type", "field_no")
        .agg(
            F.sum("rows").alias("row_count"),
            _sum_where(F.isnull("value"), "rows").alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        .select("event_type", field_name, "row_count", "null_count", "distinct_count")
    )


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _gaps_between_spans(spans: DataFrame, window_spec: WindowSpec) -> DataFrame:
    return spans.select(
        F.lag("last").over(window_spec).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
