"""Data quality checks on raw messages: validation for pricing, offset gaps and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import floor_div
from ridetide.functions.clock import HOUR, MINUTE, floor_time, window_index
from ridetide.functions.grid import is_grid_code
from ridetide.functions.json_text import trim_json_whitespace
from ridetide.operators.ordering import with_previous
from ridetide.operators.pricing import filter_timed_events
from ridetide.operators.wire import decode_messages
from ridetide.rules import EVENT_TYPES, STANDARD_RULE, PricingRule
from ridetide.schemas import MESSAGE_KEY
from ridetide.sources.scratch import materialize


def arrival_hour() -> Column:
    """Return the start of the UTC hour in which a message arrived."""
    return floor_time("arrived_at", HOUR).alias("arrival_hour")


def has_invalid_time() -> Column:
    """Return whether a decoded message has an unparseable event time. A missing time does not count as invalid."""
    return F.col("event_time_text").isNotNull() & F.col("event_time").isNull()


def rejection_reason() -> Column:
    """Return the first reason pricing would drop or misattribute a decoded message, or null if it is valid."""
    return (
        F.when(
            F.col("payload").isNull() | (trim_json_whitespace("payload") == ""), "empty"
        )
        .when(~F.col("is_object"), "not_object")
        .when(F.col("event_time_text").isNull(), "no_time")
        .when(has_invalid_time(), "bad_time")
        .when(~is_grid_code(), "bad_zone")
        .when(
            F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES),
            "bad_type",
        )
    )


def validate_loads(messages: DataFrame) -> DataFrame:
    """Return one row per hourly load, with an ``accepted`` flag and its first invalid event time, if any."""
    invalid_message = F.when(
        has_invalid_time(), F.struct("arrived_at", *MESSAGE_KEY, "event_time_text")
    )
    loads = (
        decode_messages(messages, ["event_time"])
        .groupBy(arrival_hour())
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(has_invalid_time()).alias("bad_time_count"),
            F.min(invalid_message)["event_time_text"].alias("first_bad_text"),
        )
    )
    return loads.withColumn("accepted", F.col("bad_time_count") == 0)


def filter_accepted_loads(
    messages: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the messages from the loads that ``validate_loads`` accepted."""
    accepted_hours = validation_results.filter("accepted").select("arrival_hour")
    return messages.select("*", arrival_hour()).join(
        accepted_hours, "arrival_hour", "left_semi"
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Compute message volume and skipped offsets per topic partition and hour.

    An offset gap is attributed to the arrival hour of the message that follows it.
    """
    size = F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size")
    message_sizes = messages.select(*MESSAGE_KEY, arrival_hour(), size)
    with_previous_offset = with_previous(
        message_sizes, ["partition_id"], ["msg_offset"], ["msg_offset"]
    )
    offset_gap = F.coalesce(
        F.col("msg_offset") - F.col("previous.msg_offset") - 1, F.lit(0)
    )
    return with_previous_offset.groupBy("partition_id", "arrival_hour").agg(
        F.count("*").alias("message_count"),
        F.sum("size").alias("payload_bytes"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.sum(offset_gap).alias("skipped_offsets"),
        F.count_if(offset_gap > 0).alias("gap_count"),
    )


def compute_lateness_losses(
    decoded: DataFrame,
    allowed_lateness_minutes: Sequence[int],
    rule: PricingRule = STANDARD_RULE,
) -> DataFrame:
    """For each allowed lateness, count the events that arrived after their window closed and the prices affected.

    A window closes on the arrival of the first event whose time is at or past the window end plus the allowed
    lateness. Close times are computed from one row per minute of event time, which avoids sorting the messages.
    """
    if rule.window % MINUTE:
        raise ValueError("The window must be a whole number of minutes.")
    window_minutes = rule.window // MINUTE
    delays = sorted(set(allowed_lateness_minutes))
    events = materialize(
        filter_timed_events(decoded).select(
            "arrived_at",
            "zone_id",
            window_index("event_time", MINUTE).alias("minute_no"),
        )
    )
    close_times = materialize(
        _compute_window_close_times(events, delays, window_minutes)
    )

    joined = events.withColumn(
        "window_no", floor_div("minute_no", window_minutes)
    ).join(close_times, "window_no")
    group_counts = joined.groupBy("window_no", "zone_id").agg(
        F.count("*").alias("events"),
        *[
            F.count_if(F.col("arrived_at") > F.col(f"closes_{delay}")).alias(
                f"lost_{delay}"
            )
            for delay in delays
        ],
    )
    loss_metrics = [
        F.struct(
            F.lit(delay).alias("allowance_minutes"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("event_count"),
            F.coalesce(F.sum(f"lost_{delay}"), F.lit(0)).alias("lost_count"),
            F.count_if(F.col(f"lost_{delay}") > 0).alias("affected_groups"),
        )
        for delay in delays
    ]
    return group_counts.agg(F.array(*loss_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def _compute_window_close_times(
    events: DataFrame, delays: list[int], window_minutes: int
) -> DataFrame:
    """Return one row per window, with the arrival time that closed it per watermark delay in ``closes_<delay>``."""
    minutes = events.groupBy("minute_no").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    minutes = minutes.withColumn("allowance", F.explode(F.lit(delays)))
    # An event closes every window before the one containing its watermark (event time minus the delay).
    watermark_window = floor_div(
        F.col("minute_no") - F.col("allowance"), window_minutes
    )
    watermarks = minutes.select(
        "allowance", watermark_window.alias("window_no"), "first_arrival"
    )
    windows = minutes.select(
        "allowance", floor_div("minute_no", window_minutes).alias("window_no")
    )

    later_windows = (
        Window.partitionBy("allowance")
        .orderBy(F.desc("window_no"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    close_times = watermarks.unionByName(windows, allowMissingColumns=True).withColumn(
        "closes_at", F.min("first_arrival").over(later_windows)
    )
    return close_times.groupBy("window_no").agg(
        *[
            F.min(F.when(F.col("allowance") == delay, F.col("closes_at"))).alias(
                f"closes_{delay}"
            )
            for delay in delays
        ]
    )
