"""The streaming pricing job and its variants."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ridetide.functions.clock import MINUTE, format_interval
from ridetide.functions.pricing import demand_count, demand_supply_sums, supply_count
from ridetide.operators.ordering import get_last_per_key
from ridetide.operators.pricing import count_by_window, price_counts
from ridetide.operators.wire import decode_messages
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import EVENT_FIELDS, PRICE_KEY, PRICING_INPUTS, RIDE_EVENT
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.result_log import ResultLog
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.job import (
    StreamJob,
    get_large_state_settings,
    get_small_state_settings,
)
from ridetide.streaming.sinks import build_log_sink, build_table_sink


def compute_price_updates(
    events: DataFrame, rule: PricingRule = STANDARD_RULE, slide: timedelta | None = None
) -> DataFrame:
    """Compute the running price for each zone and window in an event stream.

    Late events update a window until the latest event time is ``rule.lateness`` past the window end. Its state
    is then evicted and further events for it are dropped. If ``slide`` is set, windows start at that interval.
    """
    return _compute_window_prices(
        _assign_windows(events, ["event_type", "zone_id"], rule, slide or rule.window),
        rule,
    )


def build_pricing_job(
    messages: DataFrame,
    log: ResultLog,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
    preview_rows: int = 0,
    strict_time: bool = False,
) -> StreamJob:
    """Build the main job, where each micro-batch appends the new totals and price of every window it updated.

    Messages are parsed with the declared ten-field schema, pruned to the three fields needed for pricing.
    """
    updates = compute_price_updates(
        decode_messages(messages, PRICING_INPUTS, strict_time), rule
    )
    return StreamJob(
        updates,
        build_log_sink(log, preview_rows),
        checkpoint,
        [log],
        get_small_state_settings(messages.sparkSession),
    )


def closed_windows_job(
    messages: DataFrame,
    table: BatchLog,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that appends each window's price once, when the window closes."""
    prices = compute_price_updates(decode_messages(messages, PRICING_INPUTS), rule)
    return StreamJob(
        prices,
        build_log_sink(table),
        checkpoint,
        [table],
        get_small_state_settings(messages.sparkSession),
        "append",
    )


def sliding_job(
    messages: DataFrame,
    log: ResultLog,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
    slide: timedelta = MINUTE,
) -> StreamJob:
    """Build a job that prices sliding windows, so the price does not reset at each window boundary."""
    updates = compute_price_updates(
        decode_messages(messages, PRICING_INPUTS), rule, slide
    )
    return StreamJob(
        updates,
        build_log_sink(log),
        checkpoint,
        [log],
        get_small_state_settings(messages.sparkSession),
    )


def deduplicated_job(
    messages: DataFrame,
    log: ResultLog,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that deduplicates messages on all ten event fields before pricing.

    The window is part of the deduplication key, so an event stays in state exactly as long as a duplicate
    could still change a price.
    """
    # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_doubles = {
        field.name: F.col(field.name) + 0.0
        for field in RIDE_EVENT
        if field.dataType == DoubleType()
    }
    events = (
        decode_messages(messages).withColumns(normalized_doubles).select(*EVENT_FIELDS)
    )
    # Streaming deduplication has no map-side step, so every copy of a hot message would be shuffled to one task.
    batch_deduplicated = events.mapInArrow(_deduplicate_within_batches, events.schema)
    deduplicated = _assign_windows(
        batch_deduplicated, EVENT_FIELDS, rule, rule.window
    ).dropDuplicates()
    return StreamJob(
        _compute_window_prices(deduplicated, rule),
        build_log_sink(log),
        checkpoint,
        [log],
        get_large_state_settings(messages.sparkSession),
    )


def board_job(
    messages: DataFrame,
    board: VersionedTable,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that maintains a table of each zone's latest window, with no watermark to drop late events.

    A zone's latest window only moves forward, so the table itself is the only state needed.
    """

    def merge_batch(events: DataFrame, _batch_id: int) -> DataFrame:
        batch_counts = count_by_window(events, rule.window)
        totals = (
            batch_counts.union(board.read().select(batch_counts.columns))
            .groupBy(*PRICE_KEY)
            .agg(*demand_supply_sums())
        )
        return price_counts(
            get_last_per_key(totals, ["zone_id"], ["window_start"]), rule
        )

    events = decode_messages(messages, PRICING_INPUTS).select(*PRICING_INPUTS)
    return StreamJob(
        events, build_table_sink(board, merge_batch, cache=False), checkpoint, [board]
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _assign_windows(
    events: DataFrame, columns: Sequence[str], rule: PricingRule, slide: timedelta
) -> DataFrame:
    """Return the given columns of each event, with one row per watermarked ``window`` that contains it."""
    watermarked = events.withColumn("clock", F.col("event_time")).withWatermark(
        "clock", format_interval(rule.lateness)
    )
    windowed = watermarked.select(
        *columns,
        F.window("clock", format_interval(rule.window), format_interval(slide))
    )
    # The watermark starts at the epoch, so even the first batch would drop windows from an unset clock that
    # reports 1969. For watermarking, clamp the end of those windows to just after the epoch.
    bounds = F.struct(
        "window.start",
        F.greatest("window.end", F.timestamp_seconds(F.lit(1))).alias("end"),
    )
    return windowed.select(
        *columns, bounds.alias("window", metadata=windowed.schema["window"].metadata)
    )


def _compute_window_prices(windowed: DataFrame, rule: PricingRule) -> DataFrame:
    counts = windowed.groupBy("window", "zone_id").agg(demand_count(), supply_count())
    return price_counts(
        counts.withColumn("window_start", F.col("window.start")).drop("window"), rule
    )
