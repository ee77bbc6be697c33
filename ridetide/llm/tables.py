"""Corpus input tables and helpers for materializing intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetide.operators.joins import broadcast_if_small
from ridetide.session import session_settings
from ridetide.sources.scratch import new_scratch_path, temporary_path
from ridetide.sources.tables import write_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"

SaveFn = Callable[[DataFrame], DataFrame]

# A step's shuffle files are unused once its table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents with their declared language and source."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into a struct so they pass through an operator without name collisions."""
    return F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in names])


def unpack_columns(df: DataFrame, struct_column: str, *extra_columns: str) -> DataFrame:
    """Select the fields of a ``pack_columns`` struct, then ``extra_columns``, which replace same-named fields."""
    names = [
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[F.col(struct_column).getField(name).alias(name) for name in names],
        *extra_columns,
    )


def with_stored_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and each row's zero-based ``position`` in its Parquet table, with files in name order.

    This recovers the sort order after a write and read. The position is null for rows not read from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(
            *columns,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("index"),
        )
    except AnalysisException:
        return df.select(*columns, F.lit(None).cast("long").alias("position"))
    # Part numbers can exceed five digits, so sort by name length first.
    row_offset = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    file_offsets = broadcast_if_small(
        indexed.groupBy("file").count().select("file", row_offset.alias("before"))
    )
    return indexed.join(file_offsets, "file").select(
        *columns, (F.col("before") + F.col("index")).alias("position")
    )


def save_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory, where it remains until ``release_scratch``."""
    return _save(df, new_scratch_path(df.sparkSession, "corpus"))


@contextmanager
def working_tables() -> Iterator[SaveFn]:
    """Yield a function that materializes a DataFrame in the shared scratch directory until the context exits.

    A materialized table survives executor loss, and adaptive query execution can split skewed keys in a join
    against it, which it cannot do against an aggregate. Results used after the context exits need ``save_result``.
    """
    with ExitStack() as stack:
        yield lambda df: _save(
            df, stack.enter_context(temporary_path(df.sparkSession, "corpus-step"))
        )


def _save(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, path)
