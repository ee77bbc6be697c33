"""The result log: every price update that the stream emits, as JSON lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ridetide.functions.json_text import encode_price
from ridetide.operators.wire import with_columns_no_pushdown
from ridetide.schemas import LOG_ROW, PRICE, PRICE_VALUES
from ridetide.session import get_shuffle_partitions
from ridetide.sources.batch_log import BatchLog, Delivery
from ridetide.sources.scratch import materialize

# A page (one file of a multi-batch delivery) has at most 2**_PAGE_BITS lines, so a task can read it as one value.
_PAGE_BITS = 14

_BATCH = ("batch_id", "written_at")
_TEXT = StructType().add("value", "string").add("delivery", "string")
_PAGE = StructType([*_TEXT]).add("page", "string")
_RUN = StructType([LOG_ROW[name] for name in _BATCH]).add("count", "long")
_INDEX = (
    StructType()
    .add("runs", ArrayType(_RUN))
    .add("page", "string")
    .add("delivery", "string")
)


class ResultLog(BatchLog):
    """A batch log of prices and their ``written_at``. Each line holds only the flat record sent to dashboards::

        {"window_start":"2025-03-15T00:00:00.000Z","window_end":...,"surge_multiplier":2.5,"is_hotspot":true}

    A single-batch delivery encodes its batch ID and write time in the folder name. A multi-batch delivery is split
    into pages in log order, with a small sidecar index that records each page's line count per batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, LOG_ROW[1:])

    def read_lines(
        self, after_batch: int | None = None, parse: bool = True
    ) -> DataFrame:
        """Return the rows of ``read`` with their raw JSON in ``line``. ``parse=False`` omits the price columns."""
        return self._visible(
            partial(self._load_lines, parse=parse), self._current(), after_batch
        )

    def _write(
        self, rows: DataFrame, delivery: Delivery, row_count: int | None = None
    ) -> None:
        path = self._folder / delivery.name
        sort_cols = [
            F.col("window_start"),
            F.asc_nulls_last("zone_id"),
            "window_end",
            *PRICE_VALUES,
        ]
        if delivery.kind == "batch":
            rows.sortWithinPartitions(*sort_cols).select(encode_price()).write.text(
                path
            )
            return

        row_count = rows.count() if row_count is None else row_count
        num_partitions = min(
            (row_count >> _PAGE_BITS) + 1, get_shuffle_partitions(rows.sparkSession)
        )
        # Sort on all columns so that a recomputed partition assigns each line to the same page.
        sorted_df = rows.repartitionByRange(
            num_partitions, *_BATCH, *sort_cols
        ).sortWithinPartitions(*_BATCH, *sort_cols)
        page = F.lpad(
            F.shiftright(F.monotonically_increasing_id(), _PAGE_BITS).cast("string"),
            15,
            "0",
        ).alias("page")
        row_id = F.monotonically_increasing_id().alias("place")
        lines = sorted_df.select(page, row_id, *_BATCH, encode_price().alias("line"))
        lines.persist()
        try:
            lines.sortWithinPartitions("page", "place").select(
                "page", "line"
            ).write.partitionBy("page").text(path)
            _group_runs_by_page(lines.groupBy("page", *_BATCH).count()).write.parquet(
                f"{path}/_index/runs"
            )
        finally:
            lines.unpersist()

    def _copy(self, source: Delivery, batches: DataFrame, target: Delivery) -> None:
        """Copy the given batches. Pages are already in log order, so lines keep their page and skip parsing and sorting."""
        path = self._folder / target.name
        runs = self._index([source.name]).select("page", F.inline("runs"))
        runs = runs.join(
            batches.select("batch_id", F.lit(True).alias("is_kept")), "batch_id", "left"
        )
        page_index = materialize(
            _group_runs_by_page(runs, "is_kept").filter(
                F.array_contains("runs.is_kept", True)
            )
        )
        pages = self._pages([source.name]).join(page_index, "page")
        retained_lines = F.filter(_page_lines(), lambda entry: entry["run"]["is_kept"])
        text_df = pages.select("page", F.array_join(retained_lines["line"], "\n"))
        # Repartition because each task buffers the pages it writes. A shuffle join has already distributed them.
        text_df.repartition(
            get_shuffle_partitions(text_df.sparkSession), "page"
        ).write.partitionBy("page").text(path)
        _group_runs_by_page(
            page_index.select("page", F.inline("runs")).filter("is_kept")
        ).write.parquet(f"{path}/_index/runs")

    def _load(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return self._load_lines(deliveries).drop("line")

    def _load_lines(
        self, deliveries: Sequence[Delivery], parse: bool = True
    ) -> DataFrame:
        lines = self._single_batches(deliveries)
        if multi_batch_names := [d.name for d in deliveries if d.kind == "batches"]:
            pages = self._pages(multi_batch_names).join(
                self._index(multi_batch_names), ["delivery", "page"]
            )
            exploded_lines = pages.select(F.inline(_page_lines()))
            lines = lines.union(
                exploded_lines.select("run.batch_id", "run.written_at", "line")
            )
        if not parse:
            return lines
        return with_columns_no_pushdown(
            lines, {"price": F.from_json("line", PRICE)}
        ).select(*_BATCH, "price.*", "line")

    def _batches(self, deliveries: Sequence[Delivery]) -> DataFrame:
        index = self._index([d.name for d in deliveries if d.kind == "batches"])
        return (
            self._single_batches(deliveries)
            .select(*_BATCH)
            .union(index.select(F.inline("runs")).select(*_BATCH))
        )

    def _single_batches(self, deliveries: Sequence[Delivery]) -> DataFrame:
        def parse_delivery_field(field: str) -> Column:
            return F.split("delivery", "_")[Delivery._fields.index(field)].cast("long")

        text_df = self._folder.read(
            [d.name for d in deliveries if d.kind == "batch"], _TEXT, "text"
        )
        written_at = F.timestamp_micros(parse_delivery_field("written_us"))
        return text_df.select(
            parse_delivery_field("first_batch"), written_at, "value"
        ).toDF(*_BATCH, "line")

    def _pages(self, names: list[str]) -> DataFrame:
        return self._folder.read(names, _PAGE, "text", wholetext=True)

    def _index(self, names: list[str]) -> DataFrame:
        return self._folder.read([f"{name}/_index/runs" for name in names], _INDEX)


def _group_runs_by_page(runs: DataFrame, *extra_cols: str) -> DataFrame:
    return runs.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct(*_RUN.names, *extra_cols))).alias("runs")
    )


def _page_lines() -> Column:
    """Split the page text in ``value`` and pair each ``line`` with its ``run`` from ``runs``."""
    run_per_line = F.flatten(
        F.transform("runs", lambda run: F.array_repeat(run, run["count"].cast("int")))
    )
    return F.arrays_zip(
        run_per_line.alias("run"),
        F.array_remove(F.split("value", "\n"), "").alias("line"),
    )
