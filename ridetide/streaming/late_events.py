"""A side output for the late messages that the pricing stream drops. Spark itself only counts them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide.functions.clock import floor_time, micros
from ridetide.functions.pricing import demand_count, demand_supply_sums, supply_count
from ridetide.operators.log_history import get_final_prices
from ridetide.operators.pricing import (
    count_by_window,
    price_counts,
    filter_timed_events,
)
from ridetide.operators.wire import decode_messages
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE, PRICE_KEY, PRICING_INPUTS, RIDE_EVENT, RIDE_MESSAGE
from ridetide.sources.batch_log import BatchLog
from ridetide.sources.files import Folder
from ridetide.sources.result_log import ResultLog
from ridetide.sources.versioned_table import VersionedTable
from ridetide.streaming.job import Sink, StreamJob
from ridetide.streaming.sinks import cached, build_log_sink, build_table_sink

LATE_MESSAGE_SCHEMA = StructType(
    [
        *RIDE_MESSAGE,
        *[RIDE_EVENT[name] for name in PRICING_INPUTS],
        PRICE["window_start"],
    ]
)
_WINDOW_COUNTS_SCHEMA = StructType(
    [PRICE[name] for name in (*PRICE_KEY, "demand_count", "supply_count")]
)


def build_late_events_job(
    messages: DataFrame,
    late_log: BatchLog,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
) -> StreamJob:
    """Build a job that logs the messages a pricing stream with the same batches would drop, without computing prices."""
    sink = _build_late_routing_sink(late_log, checkpoint, rule, lambda *_: None)
    return StreamJob(
        _decode_windowed_messages(messages, rule), sink, checkpoint, [late_log]
    )


def build_lossless_pricing_job(
    messages: DataFrame,
    log: ResultLog,
    late_log: BatchLog,
    checkpoint: str,
    rule: PricingRule = STANDARD_RULE,
    preview_rows: int = 0,
    strict_time: bool = False,
) -> StreamJob:
    """Build one query for pricing and its late side output, so each message with an event time goes to exactly one.

    Spark's streaming aggregation cannot emit dropped rows, so open windows are stored in a table under the checkpoint.
    """
    open_windows = VersionedTable(
        messages.sparkSession, f"{checkpoint}/open_windows", _WINDOW_COUNTS_SCHEMA
    )
    log_sink = build_log_sink(log, preview_rows)

    def update_prices(
        batch_counts: DataFrame, batch_id: int, is_closed: Column
    ) -> None:
        def merge_and_publish(counts: DataFrame, _batch_id: int) -> DataFrame:
            state_df = (
                open_windows.read()
                .filter(~is_closed)
                .withColumn("touched", F.lit(False))
            )
            combined_df = state_df.union(counts.withColumn("touched", F.lit(True)))
            totals = combined_df.groupBy(*PRICE_KEY).agg(
                *demand_supply_sums(), F.max("touched").alias("touched")
            )
            log_sink(
                price_counts(totals.filter("touched").drop("touched"), rule), batch_id
            )
            return totals

        build_table_sink(open_windows, merge_and_publish, cache=False)(
            batch_counts, batch_id
        )

    sink = _build_late_routing_sink(late_log, checkpoint, rule, update_prices)
    return StreamJob(
        _decode_windowed_messages(messages, rule, strict_time),
        sink,
        checkpoint,
        [log, late_log],
    )


def corrections(
    log: ResultLog, late_log: BatchLog, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Return the corrected price of each window with late messages, along with its published multiplier, if any."""
    late_counts = count_by_window(
        late_log.read(), rule.window, F.count("*").alias("late_count")
    )
    totals = (
        get_final_prices(log.read())
        .unionByName(late_counts, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(
            *demand_supply_sums(),
            F.sum("late_count").alias("late_count"),
            F.max("surge_multiplier").alias("published_multiplier"),
        )
    )
    return price_counts(totals.filter(F.col("late_count") > 0), rule)


def _decode_windowed_messages(
    messages: DataFrame, rule: PricingRule, strict_time: bool = False
) -> DataFrame:
    events = filter_timed_events(decode_messages(messages, PRICING_INPUTS, strict_time))
    return events.withColumn(
        "window_start", floor_time("event_time", rule.window)
    ).select(LATE_MESSAGE_SCHEMA.names)


def _build_late_routing_sink(
    late_log: BatchLog,
    checkpoint: str,
    rule: PricingRule,
    handle_counts: Callable[[DataFrame, int, Column], None],
) -> Sink:
    """Build a sink that splits each batch, in one pass, into late messages and window counts of on-time messages.

    As in Spark, the late-event watermark for batch N comes from the maximum event time through batch N - 2. That
    time is stored in the name of an empty marker file under the checkpoint until no retry can need it.
    """
    marked_batch_ids: list[int] = []

    def route_batch(messages: DataFrame, batch_id: int) -> None:
        markers = Folder(messages.sparkSession, f"{checkpoint}/newest_event")
        closes_at = F.unix_micros("window_start") + micros(rule.window + rule.lateness)
        is_closed = (
            closes_at <= F.lit(_read_max_event_time(markers, batch_id - 2))
        ).eqNullSafe(True)
        late_message = F.when(is_closed, F.struct(*LATE_MESSAGE_SCHEMA.names)).alias(
            "late"
        )
        agg_exprs = (
            demand_count(),
            supply_count(),
            F.count("*").alias("copies"),
            F.max("event_time").alias("newest"),
        )

        with cached(
            messages.groupBy(*PRICE_KEY, late_message).agg(*agg_exprs)
        ) as aggregated_df:
            max_event_time = F.greatest(
                F.unix_micros(F.max("newest")),
                F.lit(_read_max_event_time(markers, batch_id - 1)),
            )
            max_event_time, late_count = aggregated_df.agg(
                max_event_time, F.count("late")
            ).first()
            if late_count:
                exploded_messages = F.inline(
                    F.array_repeat("late", F.col("copies").cast("int"))
                )
                late_log.append_batch(
                    aggregated_df.filter(is_closed).select(exploded_messages), batch_id
                )
                late_log.roll_up_when_due()
            handle_counts(
                aggregated_df.filter(~is_closed).select(_WINDOW_COUNTS_SCHEMA.names),
                batch_id,
                is_closed,
            )

        if (
            max_event_time is not None
            and _read_max_event_time(markers, batch_id) is None
        ):
            markers.mark(f"{batch_id}/{max_event_time}")
            marked_batch_ids.append(batch_id)
        while marked_batch_ids and marked_batch_ids[0] < batch_id - 2:
            markers.remove_own(str(marked_batch_ids.pop(0)))

    return route_batch


def _read_max_event_time(markers: Folder, batch_id: int) -> int | None:
    return max(
        (int(name.split("/")[1]) for name in markers.find(f"{batch_id}/*")),
        default=None,
    )
