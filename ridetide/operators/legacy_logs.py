"""Legacy price logs, stored as whole text objects.

A body is either JSON Lines or a single JSON array, and may start with a leftover ``[]`` from when the log was empty.
Bodies are split into fragments (the ``pieces`` column): one per line, or one for the whole array.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.functions import floor_div
from ridetide.functions.json_text import (
    JSON_WHITESPACE,
    is_single_json_value,
    extract_array_objects,
    trim_json_whitespace,
)
from ridetide.operators.log_history import is_expired
from ridetide.operators.ordering import get_last_per_key, number_rows
from ridetide.operators.wire import with_columns_no_pushdown
from ridetide.rules import LOG_RETENTION
from ridetide.schemas import PRICE, PRICE_FIELDS, PRICE_KEY
from ridetide.session import get_shuffle_partitions
from ridetide.sources.scratch import materialize

TYPED_LOG_ORIGIN = "surge_log"

# Lines per block. A body's blocks are distributed across tasks for validation and parsing.
BLOCK_LINES = 2048


def as_json_arrays(objects: DataFrame) -> DataFrame:
    """Convert each object to a valid JSON array for the dashboard. Well-formed JSON is passed through unchanged.

    The result is one value per object, so this is a row-level transformation that needs no shuffle.
    """
    is_array = F.col("is_array")
    valid_fragments = F.filter(
        F.transform("pieces", lambda piece: trim_json_whitespace(piece)),
        _is_valid_record,
    )
    array = F.coalesce(F.get("pieces", 0), F.lit("[]"))
    joined_lines = F.concat(F.lit("["), F.array_join("pieces", ","), F.lit("]"))
    count = F.when(is_array, F.json_array_length(array)).otherwise(
        F.array_size("pieces")
    )
    validated = _split_into_fragments(objects).withColumn("pieces", valid_fragments)
    return validated.select(
        "object_path",
        count.cast("long").alias("record_count"),
        F.when(is_array, array).otherwise(joined_lines).alias("json_array"),
    )


def read_records(objects: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Parse valid records into typed prices, each with its object's path, update time and a 1-based ``record_no``."""
    fragments = _split_into_fragments(objects).select(
        "*", F.posexplode_outer("pieces").alias("place", "piece")
    )
    return parse_record_fragments(
        fragments.withColumn("block", floor_div("place", block_lines))
    )


def parse_record_fragments(fragments: DataFrame) -> DataFrame:
    """Parse ``(object_path, updated_at, is_array, block, place, piece)`` rows into ``read_records`` output.

    Records are numbered within each block, and only the per-block counts are combined to compute block offsets.
    """
    block_key = ["object_path", "block"]
    piece = F.col("piece")
    trimmed = fragments.select(
        *block_key,
        "updated_at",
        "is_array",
        "place",
        trim_json_whitespace(piece).alias("piece")
    )
    partitioned = trimmed.repartition(
        get_shuffle_partitions(fragments.sparkSession), *block_key
    )
    texts = F.when(
        _is_valid_record(piece),
        F.when(F.col("is_array"), extract_array_objects(piece)).otherwise(
            F.array(piece)
        ),
    )
    exploded = partitioned.select(
        *block_key, "updated_at", "place", F.posexplode(texts).alias("element", "text")
    )
    parsed = with_columns_no_pushdown(
        exploded, {"price": F.from_json("text", PRICE, {"timeZone": "UTC"})}
    )
    rank = F.row_number().over(
        Window.partitionBy(*block_key).orderBy("place", "element")
    )
    records = materialize(
        parsed.select(*block_key, "updated_at", rank.alias("rank"), "price.*")
    )

    offset = F.sum("count").over(
        Window.partitionBy("object_path").orderBy("block")
    ) - F.col("count")
    offsets = (
        records.groupBy(*block_key)
        .count()
        .select(*block_key, offset.alias("before"))
        .filter(F.col("before") > 0)
    )
    record_no = (F.coalesce("before", F.lit(0)) + F.col("rank")).alias("record_no")
    numbered = records.join(materialize(offsets), block_key, "left")
    return numbered.select("object_path", "updated_at", record_no, *PRICE_FIELDS)


def to_typed_log(records: DataFrame) -> DataFrame:
    """Convert records to log rows for the dashboard views. Each is its own batch, numbered in storage order."""
    numbered = number_rows(
        records, ["updated_at", "object_path", "record_no"], "batch_id"
    )
    return numbered.select(
        "batch_id", F.col("updated_at").alias("written_at"), *PRICE_FIELDS
    )


def with_expiry(
    objects: DataFrame, as_of: Column, lifetime: timedelta = LOG_RETENTION
) -> DataFrame:
    """Add ``body_bytes`` and ``expired`` columns. Expiry is based only on the object's last write time."""
    body_bytes = F.coalesce(F.octet_length("body"), F.lit(0)).cast("long")
    return objects.withColumns(
        {"body_bytes": body_bytes, "expired": is_expired("updated_at", as_of, lifetime)}
    )


def merge_log_history(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Merge the legacy and typed logs into one price per window and zone, tagged with its ``origin``.

    The latest batch in the typed log takes precedence. Among legacy records, the latest write is preferred,
    then the greatest object path, then the highest record number.
    """
    legacy = read_records(objects).filter(F.col("window_start").isNotNull())
    typed = log.select(
        "batch_id", *PRICE_FIELDS, F.lit(TYPED_LOG_ORIGIN).alias("origin")
    )
    combined = typed.unionByName(
        legacy.withColumnRenamed("object_path", "origin"), allowMissingColumns=True
    )
    # Legacy records have a null batch_id, so they sort before all typed rows.
    latest = get_last_per_key(
        combined, PRICE_KEY, ["batch_id", "updated_at", "origin", "record_no"]
    )
    return latest.select(*PRICE_FIELDS, "origin")


def strip_empty_array_prefix(content: Column) -> Column:
    """Strip one leading ``[]`` and any whitespace after it. The input must already be left-trimmed."""
    return F.when(
        content.startswith("[]"),
        F.ltrim(F.substr(content, F.lit(3)), F.lit(JSON_WHITESPACE)),
    ).otherwise(content)


def _split_into_fragments(objects: DataFrame) -> DataFrame:
    content = F.col("content")
    is_array = F.col("is_array")
    # Right-trimming the body too would take eight times its size in memory, so the fragments are trimmed instead.
    return (
        objects.withColumn(
            "content", F.ltrim(F.coalesce("body", F.lit("")), F.lit(JSON_WHITESPACE))
        )
        .withColumn("content", strip_empty_array_prefix(content))
        .withColumn("is_array", content.startswith("["))
        .withColumn(
            "pieces",
            F.when(is_array, F.array(content)).otherwise(F.split(content, "\n")),
        )
    )


def _is_valid_record(piece: Column) -> Column:
    return (F.col("is_array") | piece.startswith("{")) & is_single_json_value(piece)
