"""Append-only batch logs with idempotent writes keyed by batch ID.

Executors write each delivery to its own folder, which is committed by creating an empty marker with the same name.
Readers therefore never see a partial batch, and can find all deliveries by listing a few marker folders regardless
of log size. Compaction (roll-up), clearing and expiry add a marker that supersedes the earlier deliveries.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridetide.functions.clock import EPOCH, micros
from ridetide.operators.joins import broadcast_if_small
from ridetide.rules import LOG_RETENTION
from ridetide.sources.files import Folder

# Streams compact in two levels: this many appends into one delivery, then this many of those into a final one.
ROLL_UP_EVERY = 64

_APPENDED, _COVERING = "_appended", "_covering"
_MARKERS_PER_FOLDER = 256
_NO_BATCH = -(1 << 63)
_NEVER = (1 << 63) - 1


class Delivery(NamedTuple):
    """Metadata encoded in a commit marker's name: the ranges of append numbers, batch IDs and write times.

    ``kind`` is ``batch`` for a single batch, ``batches`` for any number, and ``gone`` for a tombstone covering
    cleared or expired batches. A delivery that fully expires before an earlier one remains as a placeholder,
    with no batches or data folder.
    """

    first_append: int
    last_append: int
    first_batch: int
    last_batch: int
    oldest_us: int
    written_us: int
    kind: str
    attempt: str

    @classmethod
    def parse(cls, path: str) -> "Delivery":
        """Parse a marker or folder name."""
        *numbers, kind, attempt = path.rpartition("=")[2].split("_")
        return cls(*map(int, numbers), kind, attempt)

    @property
    def name(self) -> str:
        """The marker and folder name, which sorts in append order."""
        return f"delivery={self.first_append:012d}_{'_'.join(map(str, self[1:]))}"

    @property
    def appends(self) -> int:
        """The number of appends this delivery covers."""
        return self.last_append - self.first_append + 1

    def covers(self, other: "Delivery") -> bool:
        """Return whether this delivery's append range contains that of ``other``."""
        return (
            self.first_append <= other.first_append
            and other.last_append <= self.last_append
        )


class BatchLog:
    """A Parquet log of rows with the given schema. Reads also include a ``batch_id`` column.

    Batch IDs are scoped to one streaming checkpoint, so the log supports a single appender and must be emptied
    before use with another checkpoint. Reads, clearing, expiry and compaction may run concurrently with appends.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._folder = Folder(spark, path)
        self._schema = StructType([StructField("batch_id", LongType()), *schema])
        self._own: dict[Delivery, str] = {}
        self._replaced: set[Delivery] = set()

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch, unless an earlier attempt already committed it."""
        current = self._current()
        candidates = [
            entry
            for entry in current
            if entry.first_batch <= batch_id <= entry.last_batch
        ]
        if any(entry.kind != "batches" for entry in candidates):
            return
        if (
            not candidates
            or self._batches(candidates).filter(F.col("batch_id") == batch_id).isEmpty()
        ):
            written_us = (
                rows.agg(_latest_write_us(rows)).first()[0]
                if "written_at" in rows.columns
                else _now_us()
            )
            self._append(
                rows, current[-1], (batch_id, batch_id, written_us, written_us), "batch"
            )

    def append_batches(self, rows: DataFrame, summary: DataFrame | None = None) -> None:
        """Append any number of complete batches, identified by ``batch_id``, in a single write.

        Duplicate rows and batches already in the log are skipped. The check for existing batches reads only the
        batch IDs of deliveries whose range overlaps the input.

        Args:
            summary: One row per batch in ``rows``, with its ``batch_id``, latest ``written_at`` and
                ``delivered_rows`` count. Pass this if already available to avoid an extra scan of ``rows``.
        """
        current = self._current()
        if summary is None:
            times_df = _aggregate_batch_times(
                rows, F.count("*").alias("delivered_rows")
            )
        else:
            times_df = summary.withColumn(
                "written_us", F.coalesce(F.unix_micros("written_at"), F.lit(_now_us()))
            )
        times_df = times_df.filter(F.col("batch_id") > current[0].last_batch)
        total_rows = F.sum("delivered_rows")
        if not (stats := _collect_batch_stats(times_df, total_rows)):
            return
        min_id, max_id, *_ = stats
        # Unlike a join on batch ID, a range filter is pushed down to the scan and enables file skipping.
        rows = rows.filter(F.col("batch_id").between(min_id, max_id))
        if overlaps := [
            entry
            for entry in current[1:]
            if entry.first_batch <= max_id and min_id <= entry.last_batch
        ]:
            existing_ids = self._batches(overlaps).select("batch_id").distinct()
            rows = rows.join(existing_ids, "batch_id", "left_anti")
            stats = _collect_batch_stats(
                times_df.join(existing_ids, "batch_id", "left_anti"), total_rows
            )
        if stats:
            *bounds, row_count = stats
            self._append(rows.distinct(), current[-1], bounds, "batches", row_count)

    def read(self, after_batch: int | None = None) -> DataFrame:
        """Return the rows that have not been cleared or expired. A missing log is treated as empty.

        For incremental reads, pass the last batch ID seen as ``after_batch`` to avoid listing or opening older files.
        """
        return self._visible(self._load, self._current(), after_batch)

    def roll_up(self, below: int = ROLL_UP_EVERY**2, at_least: int = 2) -> bool:
        """Compact the trailing deliveries that each cover fewer than ``below`` appends into one.

        Return False without compacting if there are fewer than ``at_least`` of them.
        """
        current = self._current()
        inputs = list(
            takewhile(lambda entry: entry.appends < below, reversed(current[1:]))
        )[::-1]
        if len(inputs) < at_least:
            return False
        prev = current[-len(inputs) - 1]
        batches = min(entry.first_batch for entry in inputs), max(
            entry.last_batch for entry in inputs
        )
        times = min(entry.oldest_us for entry in inputs), max(
            entry.written_us for entry in inputs
        )
        merged = Delivery(
            prev.last_append + 1,
            inputs[-1].last_append,
            *batches,
            *times,
            "batches",
            _new_attempt_id(),
        )
        rows = self._visible(self._load, [prev, *inputs])
        self._store(lambda: self._write(rows, merged), merged, _COVERING)
        return True

    def roll_up_when_due(self) -> None:
        """Compact once enough deliveries accumulate, and delete this writer's superseded folders.

        This keeps the delivery count low at the cost of rewriting each row twice. Deletion is deferred by one
        compaction cycle so that in-flight readers can finish.
        """
        if self.roll_up(below=ROLL_UP_EVERY, at_least=ROLL_UP_EVERY):
            self.roll_up(below=ROLL_UP_EVERY**2, at_least=ROLL_UP_EVERY)
            self._free(self._replaced & self._own.keys())
            self._replaced = self._own.keys() - set(self._current())

    def clear(self) -> None:
        """Atomically empty the log. A running stream continues, and its retries do not restore cleared batches."""
        self._cover(self._current())

    def expire(self, cutoff: datetime) -> None:
        """Expire the batches whose latest row was written at or before ``cutoff``.

        Only deliveries that span the cutoff are read and rewritten. If the schema has no ``written_at``,
        such a delivery is retained in full until its newest batch expires.
        """
        cutoff_us = micros(cutoff - EPOCH)
        tombstone, *live = self._current()
        self._cover(
            [tombstone, *takewhile(lambda entry: entry.written_us <= cutoff_us, live)]
        )
        for prev, entry in pairwise(self._current()):
            if entry.oldest_us <= cutoff_us and "written_at" in self._schema.names:
                self._trim(prev, entry, cutoff_us)

    def upkeep(self, as_of: datetime, lifetime: timedelta = LOG_RETENTION) -> None:
        """Expire batches that have reached the retention limit, compact the rest, then call ``free_own``.

        Each step commits with a single marker, so maintenance is safe to interrupt and rerun.
        """
        self.expire(as_of - lifetime)
        self.roll_up()
        self.free_own()

    def free_own(self) -> None:
        """Immediately delete the cleared, expired and superseded deliveries written by this instance.

        Any in-flight read of those deliveries fails and must be retried.
        """
        self._free(self._own.keys() - set(self._current()))

    def retired_folders(self) -> list[str]:
        """List the folders of compacted, cleared, expired and failed deliveries, which new readers never open.

        A writer cleans up folders from its own run. The rest are left for their owner to delete.
        """
        current = self._current()
        unused = sorted(
            set(map(Delivery.parse, self._folder.find("delivery=*"))) - set(current)
        )
        # In-progress writes are excluded because no marker covers them yet.
        return [
            self._folder / folder.name
            for folder in unused
            if any(entry.covers(folder) for entry in current)
        ]

    def is_new(self) -> bool:
        """Return whether the log is empty and can be reset with ``start_over``."""
        return len(self._current()) == 1

    def start_over(self) -> None:
        """Reset an emptied log so that batch IDs can restart from the beginning."""
        (tombstone,) = self._current()
        if tombstone.last_batch != _NO_BATCH:
            self._mark(
                tombstone._replace(
                    last_append=tombstone.last_append + 1, last_batch=_NO_BATCH
                ),
                _COVERING,
            )

    def _current(self) -> list[Delivery]:
        """Return a tombstone for all removed deliveries, followed by the live deliveries, oldest first."""
        entries = [
            Delivery.parse(name)
            for name in self._folder.find(f"{_COVERING}/delivery=*")
        ]
        last_covered_append = max((entry.last_append for entry in entries), default=0)
        for folder in self._folder.find(f"{_APPENDED}/*"):
            if int(folder.split("/")[1]) >= last_covered_append // _MARKERS_PER_FOLDER:
                entries += map(
                    Delivery.parse, self._folder.find(f"{folder}/delivery=*")
                )

        default_tombstone = Delivery(0, 0, _NO_BATCH, _NO_BATCH, 0, 0, "gone", "0")
        current = [
            max(
                [
                    default_tombstone,
                    *(entry for entry in entries if entry.kind == "gone"),
                ]
            )
        ]
        # Among deliveries with the same append range, prefer the one with the most expired data removed.
        for entry in sorted(
            entries,
            key=lambda d: (d.first_append, -d.last_append, -d.oldest_us, d.attempt),
        ):
            if entry.last_append > current[-1].last_append:
                current.append(entry)
        return current

    def _visible(
        self,
        load: Callable[[Sequence[Delivery]], DataFrame],
        current: list[Delivery],
        after_batch: int | None = None,
    ) -> DataFrame:
        """Load all entries but the first, skipping batches already covered by the preceding entry.

        A compaction that raced with other maintenance can overlap its predecessor.
        """
        after_batch = _NO_BATCH if after_batch is None else after_batch
        entry_pairs = [
            (prev, entry)
            for prev, entry in pairwise(current)
            if entry.last_batch > after_batch
        ]
        rows = load(
            [
                entry
                for prev, entry in entry_pairs
                if entry.first_append > prev.last_append
            ]
        )
        for prev, entry in entry_pairs:
            if entry.first_append <= prev.last_append:
                rows = rows.union(
                    load([entry]).filter(F.col("batch_id") > prev.last_batch)
                )
        return (
            rows
            if after_batch == _NO_BATCH
            else rows.filter(F.col("batch_id") > after_batch)
        )

    def _append(
        self,
        rows: DataFrame,
        prev: Delivery,
        bounds: Sequence[int],
        kind: str,
        row_count: int | None = None,
    ) -> None:
        append_no = prev.last_append + 1
        delivery = Delivery(append_no, append_no, *bounds, kind, _new_attempt_id())
        marker_dir = f"{_APPENDED}/{append_no // _MARKERS_PER_FOLDER}"
        self._store(
            lambda: self._write(rows, delivery, row_count), delivery, marker_dir
        )

    def _trim(self, prev: Delivery, delivery: Delivery, cutoff_us: int) -> None:
        times_df = _aggregate_batch_times(
            self._visible(self._batches, [prev, delivery])
        )
        retained_batches = broadcast_if_small(
            times_df.filter(F.col("written_us") > cutoff_us)
        )
        bounds = _collect_batch_stats(retained_batches) or (
            _NO_BATCH,
            _NO_BATCH,
            _NEVER,
            cutoff_us,
        )
        trimmed = Delivery(
            delivery.first_append,
            delivery.last_append,
            *bounds,
            "batches",
            _new_attempt_id(),
        )
        self._store(
            lambda: self._copy(delivery, retained_batches, trimmed), trimmed, _COVERING
        )

    def _free(self, deliveries: Iterable[Delivery]) -> None:
        for delivery in deliveries:
            self._folder.remove_own(f"{self._own.pop(delivery)}/{delivery.name}")
            self._folder.remove_own(delivery.name)

    def _cover(self, entries: list[Delivery]) -> None:
        if len(entries) > 1:
            last_batch = max(entry.last_batch for entry in entries)
            self._mark(
                entries[0]._replace(
                    last_append=entries[-1].last_append, last_batch=last_batch
                ),
                _COVERING,
            )

    def _store(
        self, write: Callable[[], None], delivery: Delivery, marker_dir: str
    ) -> None:
        if delivery.last_batch != _NO_BATCH:
            write()
        self._mark(delivery, marker_dir)
        self._own[delivery] = marker_dir

    def _mark(self, delivery: Delivery, marker_dir: str) -> None:
        self._folder.mark(f"{marker_dir}/{delivery.name}")

    def _write(
        self, rows: DataFrame, delivery: Delivery, row_count: int | None = None
    ) -> None:
        """Write rows to the delivery's folder. ``row_count``, if given, is an upper bound on the number of rows."""
        if delivery.kind == "batch":
            rows = rows.withColumn("batch_id", F.lit(delivery.first_batch).cast("long"))
        rows.select(self._schema.names).write.parquet(self._folder / delivery.name)

    def _copy(self, source: Delivery, batches: DataFrame, target: Delivery) -> None:
        """Copy the given batches from ``source`` to ``target``. ``batches`` has one row per ``batch_id``."""
        self._write(self._load([source]).join(batches, "batch_id", "left_semi"), target)

    def _load(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return self._folder.read([entry.name for entry in deliveries], self._schema)

    def _batches(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return rows containing every ``batch_id`` in the deliveries, with all its ``written_at`` values, if any."""
        return self._load(deliveries)


def _new_attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def _now_us() -> int:
    return micros(datetime.now(UTC) - EPOCH)


def _latest_write_us(rows: DataFrame) -> Column:
    """Build an aggregate for the latest ``written_at`` in epoch microseconds, defaulting to the current time."""
    timestamp_exprs = (
        [F.max(F.unix_micros("written_at"))] if "written_at" in rows.columns else []
    )
    return F.coalesce(*timestamp_exprs, F.lit(_now_us())).alias("written_us")


def _aggregate_batch_times(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy("batch_id").agg(_latest_write_us(rows), *extra_aggs)


def _collect_batch_stats(times_df: DataFrame, *extra_aggs: Column) -> tuple[int, ...]:
    """Return the min/max batch ID, min/max write time and any extra aggregates, or ``()`` if there are no batches."""
    bound_aggs = [
        agg_fn(name) for name in ("batch_id", "written_us") for agg_fn in (F.min, F.max)
    ]
    stats = times_df.agg(*bound_aggs, *extra_aggs).first()
    return () if stats[0] is None else tuple(stats)
