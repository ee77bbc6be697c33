"""The price history table: one row per window and zone, partitioned by the UTC date of the window start.

Archive counts and merged message counts are stored in separate columns, so a backfill cannot overwrite a merge.
Each version also has a ledger of processed topic offset ranges, so no message is counted twice.
"""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridetide.functions.clock import utc_date
from ridetide.operators.joins import broadcast_if_small
from ridetide.operators.pricing import count_by_window, price_counts
from ridetide.operators.wire import decode_messages
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE, PRICE_FIELDS, PRICE_KEY, PRICING_INPUTS
from ridetide.sources.files import Folder
from ridetide.sources.scratch import materialize
from ridetide.sources.versioned_table import VersionedTable

_ARCHIVED = ("archived_demand", "archived_supply")
_MERGED = ("merged_demand", "merged_supply")
_COUNT_FIELDS = [StructField(name, LongType()) for name in (*_ARCHIVED, *_MERGED)]
_STORED_SCHEMA = StructType([*PRICE, *_COUNT_FIELDS]).add("price_date", "date")
_OFFSET_RANGE_SCHEMA = (
    StructType()
    .add("topic_partition", "long")
    .add("first_offset", "long")
    .add("last_offset", "long")
)

_NOTHING_MERGED = "none"


class PriceTable:
    """A price table that supports idempotent backfills and incremental message merges, in any order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, _STORED_SCHEMA, partition_by="price_date"
        )
        self._ledgers = Folder(spark, f"{path}/_merged")

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return self._table.is_new()

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all prices, or scan only the partitions for the given dates."""
        return self._table.read(dates).select(*PRICE_FIELDS)

    def read_with_actions(self) -> DataFrame:
        """Read all prices with their merge action relative to the archive: ``insert``, ``update`` or ``keep``."""
        upsert_action = F.when(F.isnull("archived_demand"), "insert").otherwise(
            "update"
        )
        action = F.when(F.isnull("merged_demand"), "keep").otherwise(upsert_action)
        return self._table.read().select(*PRICE_FIELDS, action.alias("action"))

    def backfill(self, prices: DataFrame, rule: PricingRule = STANDARD_RULE) -> None:
        """Upsert the archive counts for the given windows and zones, leaving all other rows unchanged."""
        if self.is_new():
            self._write(_to_origin_counts(prices, _ARCHIVED), rule, _NOTHING_MERGED)
            return
        archived_aggs = [F.max_by(name, "is_new").alias(name) for name in _ARCHIVED]
        merged_aggs = [F.sum(name).alias(name) for name in _MERGED]
        combined_counts = self._with_stored_dates(_to_origin_counts(prices, _ARCHIVED))
        self._write(
            combined_counts.groupBy(*PRICE_KEY).agg(*archived_aggs, *merged_aggs),
            rule,
            self._ledger(),
        )

    def replace_dates(
        self,
        prices: DataFrame,
        dates: Collection[date],
        rule: PricingRule = STANDARD_RULE,
    ) -> None:
        """Overwrite the given date partitions. Use this once the archive includes their merged messages.

        Prices for other dates are ignored, and dates with no input prices are left unchanged.
        """
        replacement_prices = prices.filter(utc_date("window_start").isin(*dates))
        self._write(
            _to_origin_counts(replacement_prices, _ARCHIVED), rule, self._ledger()
        )

    def merge_messages(
        self, messages: DataFrame, rule: PricingRule = STANDARD_RULE
    ) -> None:
        """Add the counts from unprocessed messages and recompute prices for the affected windows.

        For each topic partition, the input must include every message between its minimum and maximum offset.
        It may overlap earlier increments in any way. Only date partitions with new messages are read and rewritten.
        """
        processed_ranges = self._ledgers.read(
            self._ledgers.finished(self._ledger()), _OFFSET_RANGE_SCHEMA
        )
        input_ranges = messages.groupBy("partition_id").agg(
            F.min("msg_offset"), F.max("msg_offset")
        )
        is_processed = (F.col("partition_id") == F.col("topic_partition")) & F.col(
            "msg_offset"
        ).between(F.col("first_offset"), F.col("last_offset"))
        new_messages = messages.join(
            broadcast_if_small(processed_ranges), is_processed, "left_anti"
        )
        if new_messages.isEmpty():
            return

        deltas = _to_origin_counts(
            count_by_window(decode_messages(new_messages, PRICING_INPUTS), rule.window),
            _MERGED,
        )
        sum_aggs = [F.sum(name).alias(name) for name in (*_ARCHIVED, *_MERGED)]
        # The ledger only takes effect when the table version labelled with its ID is committed.
        ledger_id = uuid.uuid4().hex
        self._ledgers.write(
            ledger_id,
            _merge_offset_ranges(processed_ranges.union(input_ranges)).write.format(
                "parquet"
            ),
        )
        self._write(
            self._with_stored_dates(deltas).groupBy(*PRICE_KEY).agg(*sum_aggs),
            rule,
            ledger_id,
        )

    def retired_folders(self) -> list[str]:
        """List the folders of superseded versions, which are left for their owner to delete."""
        return self._table.retired_folders()

    def _ledger(self) -> str:
        return (self._table.last_label() or _NOTHING_MERGED).removeprefix("merged-")

    def _with_stored_dates(self, counts: DataFrame) -> DataFrame:
        counts = materialize(counts)
        dates = {
            row[0]
            for row in counts.select(utc_date("window_start")).distinct().collect()
        }
        stored_counts = self._table.read(dates).select(counts.columns)
        return stored_counts.withColumn("is_new", F.lit(False)).union(
            counts.withColumn("is_new", F.lit(True))
        )

    def _write(self, counts: DataFrame, rule: PricingRule, ledger_id: str) -> None:
        totals = {
            name: F.coalesce(archived_col, F.lit(0)) + F.coalesce(merged_col, F.lit(0))
            for name, archived_col, merged_col in zip(
                ("demand_count", "supply_count"), _ARCHIVED, _MERGED
            )
        }
        prices = price_counts(counts.withColumns(totals), rule)
        self._table.write(
            prices.withColumn("price_date", utc_date("window_start")),
            f"merged-{ledger_id}",
        )


def _to_origin_counts(
    window_counts: DataFrame, origin_cols: tuple[str, str]
) -> DataFrame:
    """Map demand and supply counts to ``origin_cols`` (archived or merged), setting the other pair to null."""
    col_mapping = dict(zip(origin_cols, (F.col("demand_count"), F.col("supply_count"))))
    count_cols = [
        col_mapping.get(name, F.lit(None).cast("long")).alias(name)
        for name in (*_ARCHIVED, *_MERGED)
    ]
    return window_counts.select(*PRICE_KEY, *count_cols)


def _merge_offset_ranges(offset_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent offset ranges, so consuming a topic sequentially leaves one per partition."""
    window = Window.partitionBy("topic_partition").orderBy(
        "first_offset", "last_offset"
    )
    prev_max_offset = F.max("last_offset").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = offset_ranges.withColumn(
        "is_apart", F.col("first_offset") - 1 > prev_max_offset
    )
    islands = flagged_df.withColumn(
        "island", F.count_if("is_apart").over(window)
    ).groupBy("topic_partition", "island")
    return (
        islands.agg(F.min("first_offset"), F.max("last_offset"))
        .drop("island")
        .toDF(*_OFFSET_RANGE_SCHEMA.names)
    )
