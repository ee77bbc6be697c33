"""Maintenance and audits of the typed price log, which stores one version of a window per batch that updated it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.functions import ColumnOrName, as_column, floor_div
from ridetide.functions.clock import add_interval, utc_date
from ridetide.functions.json_text import encode_price
from ridetide.functions.pricing import hotspot_flag, surge_multiplier
from ridetide.operators.ordering import get_last_per_key, number_rows, with_previous
from ridetide.rules import LOG_RETENTION, STANDARD_RULE, PricingRule
from ridetide.schemas import PRICE_FIELDS, PRICE_KEY, PRICE_VALUES

PAGE_SIZE = 500

_PRICE_TOLERANCE = 1e-9


def newest(df: DataFrame, timestamp_col: str) -> Column:
    """Return the latest timestamp in a column as a scalar subquery."""
    return df.agg(F.max(timestamp_col)).scalar()


def collect_max_as_literal(df: DataFrame, timestamp_col: str) -> Column:
    """Eagerly collect the latest timestamp as a literal, so that filters on it can be pushed down to the scan."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(F.max(timestamp_col))).first()[0]).cast("long")
    )


def is_expired(
    written_at: ColumnOrName, as_of: Column, lifetime: timedelta = LOG_RETENTION
) -> Column:
    """Check whether ``written_at`` is at least ``lifetime`` before ``as_of``. The boundary counts as expired."""
    return as_column(written_at) <= add_interval(as_of, -lifetime)


def retained(
    log: DataFrame, as_of: Column, lifetime: timedelta = LOG_RETENTION
) -> DataFrame:
    """Return the unexpired log rows. Age is based on write time, not window time."""
    return log.filter(~is_expired("written_at", as_of, lifetime))


def get_final_prices(log: DataFrame) -> DataFrame:
    """Return the latest version per window and zone. Versions are running totals, so they must not be summed."""
    return get_last_per_key(
        log.select("batch_id", *PRICE_FIELDS), PRICE_KEY, ["batch_id"]
    ).select(*PRICE_FIELDS)


def compacted(log: DataFrame) -> DataFrame:
    """Compact the log to the latest version per window and zone, with its batch ID and version count."""
    latest_values = [
        F.max_by(name, "batch_id").alias(name)
        for name in log.columns
        if name not in PRICE_KEY
    ]
    latest = (
        log.distinct()
        .groupBy(*PRICE_KEY)
        .agg(*latest_values, F.count("*").alias("version_count"))
    )
    return latest.select(*PRICE_FIELDS, "batch_id", "written_at", "version_count")


def build_daily_audit(log: DataFrame, rule: PricingRule = STANDARD_RULE) -> DataFrame:
    """Count duplicate rows, pricing rule violations and decreasing running totals per UTC write date."""
    versions = log.groupBy(
        *PRICE_KEY, "batch_id", utc_date("written_at").alias("log_date"), *PRICE_VALUES
    ).agg(F.count("*").alias("copies"))
    lagged = with_previous(
        versions, PRICE_KEY, ["batch_id"], ["demand_count", "supply_count"]
    )
    price_mismatch = (
        F.abs(F.col("surge_multiplier") - surge_multiplier(rule=rule))
        > _PRICE_TOLERANCE
    )
    flag_mismatch = F.col("is_hotspot") != hotspot_flag(rule=rule)
    total_decreased = (F.col("demand_count") < F.col("previous.demand_count")) | (
        F.col("supply_count") < F.col("previous.supply_count")
    )
    return lagged.groupBy("log_date").agg(
        F.sum("copies").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(price_mismatch | flag_mismatch).alias("mispriced_rows"),
        F.count_if(total_decreased).alias("falling_rows"),
    )


def summarize_revisions(log: DataFrame) -> DataFrame:
    """Summarize price revisions for each window and zone that was published more than once."""
    is_late = (F.col("written_at") >= F.col("window_end")).alias("is_late")
    versions = log.select(
        *PRICE_KEY, "batch_id", "surge_multiplier", "is_hotspot", is_late
    ).distinct()
    lagged = with_previous(versions, PRICE_KEY, ["batch_id"], ["is_hotspot"])
    summary = lagged.groupBy(*PRICE_KEY).agg(
        F.count("*").alias("version_count"),
        F.min_by("surge_multiplier", "batch_id").alias("first_multiplier"),
        F.max_by("surge_multiplier", "batch_id").alias("final_multiplier"),
        F.min("surge_multiplier").alias("min_multiplier"),
        F.max("surge_multiplier").alias("max_multiplier"),
        F.count_if(F.col("is_hotspot") != F.col("previous.is_hotspot")).alias(
            "hotspot_flips"
        ),
        F.count_if("is_late").alias("late_versions"),
    )
    return summary.filter(F.col("version_count") > 1)


def serialize_batches(log: DataFrame) -> DataFrame:
    """Serialize each batch as a JSON array, in log order.

    A batch holds at most one row per zone and open window, regardless of event volume. For a batch that
    caught up on a long backlog, use ``log_pages`` to bound the size of each array.
    """
    order = [F.col("window_start"), F.col("zone_id").isNull(), F.col("zone_id")]
    return log.groupBy("batch_id").agg(*_json_array_aggs(order))


def log_pages(log: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the whole log into JSON arrays of up to ``page_size`` records, in log order."""
    order = ["batch_id", "window_start", F.asc_nulls_last("zone_id")]
    numbered = number_rows(log.select("batch_id", *PRICE_FIELDS), order, "row_no")
    page_no = (floor_div(F.col("row_no") - 1, page_size) + 1).alias("page_no")
    return numbered.groupBy(page_no).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        *_json_array_aggs([F.col("row_no")]),
    )


def _json_array_aggs(order: list[Column]) -> list[Column]:
    records = F.sort_array(
        F.collect_list(F.struct(*order, encode_price().alias("text")))
    )["text"]
    array = F.concat(F.lit("["), F.array_join(records, ","), F.lit("]"))
    return [F.count("*").alias("record_count"), array.alias("json_array")]
