"""Read JSON price log files in place. JSON Lines files of any size are split across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridetide.functions import floor_div
from ridetide.functions.json_text import is_single_json_value, trim_json_whitespace
from ridetide.operators.joins import broadcast_if_small
from ridetide.operators.legacy_logs import (
    BLOCK_LINES,
    read_records,
    parse_record_fragments,
    strip_empty_array_prefix,
)
from ridetide.operators.wire import with_columns_no_pushdown
from ridetide.schemas import LOG_OBJECT, PRICE, PRICE_FIELDS
from ridetide.sources.files import Folder, create_empty_df
from ridetide.sources.scratch import materialize, temporary_path
from ridetide.sources.tables import write_table

IMPORTED_RECORD = StructType(
    [StructField("record_no", LongType()), StructField("line_no", LongType()), *PRICE]
)


def import_log_file(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Import a JSON Lines file of any size into a new table of typed prices, and return that table.

    ``line_no`` numbers all lines from 1. ``record_no`` numbers only lines that hold a single valid JSON object;
    the rest are skipped. LF is the only line separator, and a ``[]`` at the start of the file is ignored.
    A missing file produces an empty table.

    The file is scanned once, in splits. Only the per-split counts are combined to compute each split's offset.
    """
    file = Folder(spark, path)
    if not file.size(up_to=1):
        return write_table(create_empty_df(spark, IMPORTED_RECORD), output_path)
    if not file.is_file():
        raise ValueError(f"{path} is not a single file.")

    with temporary_path(spark, "lines") as staging_path:
        lines = write_table(_read_parsed_lines(spark, path), staging_path)
        split_offsets = lines.groupBy("split").agg(
            _split_offset("rank", F.count_if("is_record")).alias("record_shift"),
            _split_offset("place", F.count("*")).alias("line_shift"),
        )
        records = lines.filter("is_record").join(
            broadcast_if_small(split_offsets), "split"
        )
        row_numbers = F.col("rank") + F.col("record_shift"), F.col("place") + F.col(
            "line_shift"
        )
        return write_table(
            records.select(*row_numbers, *PRICE_FIELDS).toDF(*IMPORTED_RECORD.names),
            output_path,
        )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse a log file, or all files in a folder, as ``read_records`` does. A missing log is treated as empty.

    Only files that contain a single JSON array need to be reassembled in one task.
    """
    if not Folder(spark, path).size(up_to=1):
        return read_records(create_empty_df(spark, LOG_OBJECT))

    # Each task reads its file split sequentially, and splits are ordered by their starting byte offset.
    numbered_lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("object_path"),
            F.col("_metadata.file_modification_time").alias("updated_at"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            trim_json_whitespace("value").alias("piece"),
        )
    )
    text = F.col("piece")
    position = F.struct("split", "place")
    lines = materialize(numbered_lines.filter(text != ""))

    first_positions = lines.groupBy("object_path").agg(F.min(position).alias("first"))
    lines = lines.join(broadcast_if_small(first_positions), "object_path")
    lines = lines.withColumn(
        "piece",
        F.when(position == F.col("first"), strip_empty_array_prefix(text)).otherwise(
            text
        ),
    )
    is_array = F.min_by(text.startswith("["), position).alias("is_array")
    file_formats = lines.filter(text != "").groupBy("object_path").agg(is_array)
    lines = lines.join(broadcast_if_small(file_formats), "object_path")

    body = F.array_join(
        F.sort_array(F.collect_list(F.struct(position, text)))["piece"], "\n"
    )
    arrays = (
        lines.filter("is_array")
        .groupBy("object_path", "updated_at", "is_array")
        .agg(body.alias("piece"))
    )
    fragments = lines.filter(~F.col("is_array")).unionByName(
        arrays, allowMissingColumns=True
    )
    return parse_record_fragments(
        fragments.withColumn(
            "block", F.struct("split", floor_div("place", BLOCK_LINES))
        )
    )


def _read_parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line as a price.

    Within a ``split``, ``place`` numbers the lines consecutively and ``rank`` does the same for valid records.
    """
    value = F.col("value")
    text = F.col("text")
    row_id = F.monotonically_increasing_id()
    split = F.col("_metadata.file_block_start").alias("split")
    lines = spark.read.text(path, lineSep="\n").select(
        split, row_id.alias("place"), value
    )
    # Spark reads a file's largest splits first and otherwise preserves their order, so the first line gets ID 0.
    is_first_line = (F.col("split") == 0) & (F.col("place") == 0)
    lines = lines.withColumn(
        "text",
        trim_json_whitespace(
            F.when(is_first_line, strip_empty_array_prefix(value)).otherwise(value)
        ),
    )
    validated_df = with_columns_no_pushdown(
        lines, {"is_record": text.startswith("{") & is_single_json_value(text)}
    )
    price = F.from_json(F.when(F.col("is_record"), text), PRICE, {"timeZone": "UTC"})
    parsed_df = with_columns_no_pushdown(validated_df, {"price": price}).select(
        "split", "place", "is_record", "price.*"
    )
    return parsed_df.sortWithinPartitions(
        "split", F.desc("is_record"), "place"
    ).withColumn("rank", row_id)


def _split_offset(index_col: str, row_count: Column) -> Column:
    """Build a per-split aggregate for the offset that converts ``index_col`` to a global 1-based row number."""
    return (
        F.sum(row_count).over(Window.orderBy("split"))
        - row_count
        - F.min(index_col)
        + 1
    )
