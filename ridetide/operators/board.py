"""Dashboard views of the price log: the two tables, the zone cards, and card history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName
from ridetide.functions.clock import micros_between, utc_date
from ridetide.functions.display import hotspot_label, surge_label
from ridetide.functions.pricing import surge_tier
from ridetide.operators.joins import join_null_safe
from ridetide.operators.log_history import is_expired
from ridetide.operators.ordering import get_last_per_key, number_rows, with_previous
from ridetide.rules import STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE_VALUES
from ridetide.sources.scratch import materialize

_CARD = ("zone_id", "batch_id", "window_start", *PRICE_VALUES)

# Target shard size, and the upper bound on the number of cards to broadcast.
CARDS_PER_SHARD = 10_000


def log_order() -> list[Column]:
    """Return sort keys for the order in which rows were appended to the log."""
    return [F.col("batch_id"), F.col("window_start"), F.asc_nulls_last("zone_id")]


def surge_order() -> list[Column]:
    """Return sort keys for descending multiplier, breaking ties by log order."""
    return [F.desc("surge_multiplier"), *log_order()]


def zone_order() -> list[Column]:
    """Return sort keys for zones: Unicode root collation, then code point, with nulls last."""
    return [_collated_zone().asc_nulls_last(), F.col("zone_id")]


def table_by_zone(log: DataFrame, rule: PricingRule = STANDARD_RULE) -> DataFrame:
    """Format all log rows for display, numbered by zone and then log order.

    Collated string comparison is slow, so only the distinct zones are sorted by collation and the log is sorted
    by their rank. Zones that are equal under the collation share a rank.
    """
    zones = number_rows(log.select("zone_id").distinct(), zone_order(), "zone_rank")
    ranks = zones.withColumn(
        "zone_rank", F.min("zone_rank").over(Window.partitionBy(_collated_zone()))
    )
    return _table(
        join_null_safe(log.select(*_CARD), ranks, ["zone_id"]),
        ["zone_rank", *log_order()],
        rule,
    )


def table_by_surge(log: DataFrame, rule: PricingRule = STANDARD_RULE) -> DataFrame:
    """Format all log rows for display, numbered by descending multiplier."""
    return _table(log.select(*_CARD), surge_order(), rule)


def get_last_appended_per_zone(log: DataFrame) -> DataFrame:
    """Return the last appended row for each zone. After a late revision, it may belong to an older window."""
    return get_last_per_key(
        log.select(*_CARD), ["zone_id"], ["batch_id", "window_start"]
    )


def newest_window(log: DataFrame) -> DataFrame:
    """Return each zone's current price: the latest version of its most recent window."""
    return get_last_per_key(
        log.select(*_CARD), ["zone_id"], ["window_start", "batch_id"]
    )


def get_lowest_multiplier_per_zone(log: DataFrame) -> DataFrame:
    """Return the row with the lowest multiplier for each zone, taking the last appended on ties.

    This is the card left on display when rows are rendered in descending surge order, each overwriting the last.
    """
    return get_last_per_key(
        log.select(*_CARD),
        ["zone_id"],
        [-F.col("surge_multiplier"), "batch_id", "window_start"],
    )


def build_cards(
    rows: DataFrame, order: Sequence[Column], rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Build cards from one row per zone, numbering them in the given order and adding the tier and label."""
    return number_rows(rows, order, "card_no").select(
        "card_no", *_CARD, *_tier_and_label(rule)
    )


def active_zones(log: DataFrame) -> DataFrame:
    """Return the row count, window count, and first and last write time for each zone in the log."""
    return log.groupBy("zone_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("window_start").alias("window_count"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
    )


def find_stale_zones(cards: DataFrame, log: DataFrame, as_of: Column) -> DataFrame:
    """Return zones that are displayed on a board but have no unexpired log row at ``as_of``."""
    displayed_zones = cards.groupBy("zone_id").agg(F.count("*").alias("board_count"))
    logged_zones = log.groupBy("zone_id").agg(
        F.max("written_at").alias("last_logged_at")
    )
    is_stale = F.col("last_logged_at").isNull() | is_expired("last_logged_at", as_of)
    return join_null_safe(displayed_zones, logged_zones, ["zone_id"], "left").filter(
        is_stale
    )


def compute_card_changes(cards: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the ``insert``, ``update`` and ``remove`` actions that sync every board with the log."""
    current = get_last_appended_per_zone(log).select("zone_id", *PRICE_VALUES)
    desired = _cross_join_boards(
        current, cards.select("board_id").distinct()
    ).withColumn("_wanted", F.lit(True))
    existing = cards.select("board_id", "zone_id", F.lit(True).alias("_shown"))
    action = (
        F.when(F.col("_shown").isNull(), "insert")
        .when(F.col("_wanted").isNull(), "remove")
        .otherwise("update")
    )
    merged = join_null_safe(desired, existing, ["board_id", "zone_id"], "full")
    return merged.select("board_id", "zone_id", action.alias("action"), *PRICE_VALUES)


def apply_card_changes(changes: DataFrame) -> DataFrame:
    """Apply the output of ``compute_card_changes``. Every existing card has an action, so none need to be reread."""
    return changes.filter(F.col("action") != "remove").drop("action")


def build_daily_snapshots(log: DataFrame) -> DataFrame:
    """Build an end-of-day snapshot of the cards for each UTC date on which the log was written to."""
    dated = log.select(utc_date("written_at").alias("board_date"), *_CARD)
    daily = materialize(
        get_last_per_key(dated, ["zone_id", "board_date"], ["batch_id", "window_start"])
    )

    date_window = Window.partitionBy("zone_id").orderBy("board_date")
    intervals = daily.select(
        "zone_id",
        "board_date",
        F.max(F.struct(*_CARD[1:])).over(date_window).alias("card"),
        F.date_sub(F.lead("board_date").over(date_window), 1).alias("until"),
    )
    intervals = intervals.withColumn(
        "until", F.coalesce("until", daily.agg(F.max("board_date")).scalar())
    )
    filled = intervals.select(
        F.explode(F.sequence("board_date", "until")).alias("board_date"),
        "zone_id",
        "card.*",
    )
    return filled.join(daily.select("board_date").distinct(), "board_date", "left_semi")


def find_card_rollbacks(log: DataFrame) -> DataFrame:
    """Find the batches that rolled a zone's card back to an earlier window."""
    cards = _get_latest_card_per_batch(
        log.select("zone_id", "batch_id", "window_start", "surge_multiplier")
    )
    lagged = with_previous(
        cards, ["zone_id"], ["batch_id"], ["window_start", "surge_multiplier"]
    )
    return lagged.filter(F.col("window_start") < F.col("previous.window_start")).select(
        *cards.columns,
        F.col("previous.window_start").alias("previous_window_start"),
        F.col("previous.surge_multiplier").alias("previous_multiplier"),
    )


def compute_tier_display_time(
    log: DataFrame, until: Column, rule: PricingRule = STANDARD_RULE
) -> DataFrame:
    """Compute the card count and total display time per zone and tier. A zone's last card ends at ``until``."""
    rows = log.select(
        "zone_id", "batch_id", "window_start", "written_at", "surge_multiplier"
    )
    newest_first = [-F.unix_micros("written_at"), F.bitwise_not("batch_id")]
    lagged = with_previous(
        _get_latest_card_per_batch(rows), ["zone_id"], newest_first, ["written_at"]
    )
    durations = lagged.select(
        "zone_id",
        surge_tier(rule=rule).alias("tier"),
        micros_between("written_at", F.coalesce("previous.written_at", until)).alias(
            "micros"
        ),
    )
    return durations.groupBy("zone_id", "tier").agg(
        F.count("*").alias("card_count"), (F.sum("micros") / 1e6).alias("shown_seconds")
    )


def _collated_zone() -> Column:
    return F.collate("zone_id", "UNICODE")


def _tier_and_label(rule: PricingRule) -> list[Column]:
    return [surge_tier(rule=rule).alias("tier"), surge_label().alias("surge_label")]


def _table(
    rows: DataFrame, order: Sequence[ColumnOrName], rule: PricingRule
) -> DataFrame:
    return number_rows(rows, order, "row_no").select(
        "row_no",
        "batch_id",
        "window_start",
        "zone_id",
        "demand_count",
        "supply_count",
        *_tier_and_label(rule),
        hotspot_label().alias("hotspot_label"),
    )


def _get_latest_card_per_batch(rows: DataFrame) -> DataFrame:
    return get_last_per_key(rows, ["zone_id", "batch_id"], ["window_start"])


def _cross_join_boards(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Cross join boards with cards, at a cost proportional to the output size.

    The cards are counted first and broadcast if they fit in one shard. Otherwise each board is replicated once
    per shard, and a shuffle join on the shard key distributes the work.
    """
    cards = materialize(cards)
    shard_count = cards.count() // CARDS_PER_SHARD + 1
    shards = cards.withColumn("_shard", F.pmod(F.hash("zone_id"), F.lit(shard_count)))
    # A few board rows fan out into many card rows, so partition them evenly rather than by size in bytes.
    boards = boards.repartition(
        boards.sparkSession.sparkContext.defaultParallelism, "board_id"
    )
    replicated_boards = boards.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))
    )
    return replicated_boards.join(
        F.broadcast(shards) if shard_count == 1 else shards, "_shard"
    ).drop("_shard")
