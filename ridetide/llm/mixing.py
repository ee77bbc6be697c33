"""Mix sources to target weights using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into equal-sized blocks, and the mix is a sequence of slots holding one block each.
Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot takes the released block with the earliest deadline. Wherever training stops, every source is therefore
less than one block away from its target share.
"""

import heapq
from collections.abc import Mapping, Sequence
from math import ceil, gcd

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.llm.tables import pack_columns, save_result, unpack_columns
from ridetide.operators.joins import join_null_safe
from ridetide.session import get_shuffle_partitions

# Weights are rounded to integer shares of about this many slots, after which the schedule repeats.
WEIGHT_RESOLUTION = 1 << 16

# Together with WEIGHT_RESOLUTION, this bounds the size of the schedule, which is built on the driver and broadcast.
MAX_SOURCES = 1 << 17

Source = str | None

_ADDED_COLUMNS = (
    "target_weight",
    "selected",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)


def text_length() -> Column:
    """Return the character count, the default measure of document size."""
    return F.length("text")


def compute_temperature_targets(
    docs: DataFrame,
    exponent: float = 0.5,
    max_epochs: int = 1,
    size: Column | None = None,
) -> dict[Source, float]:
    """Compute how much to sample from each source so that shares are proportional to ``size ** exponent``.

    Overrepresented sources are downsampled. Underrepresented sources are used up to ``max_epochs`` times.
    Pass the result to ``mix_sources`` as the weights, and its sum as the total.
    """
    totals = (
        docs.groupBy("source")
        .agg(F.sum(_document_size(size)))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; group them into fewer before mixing."
        )
    scale = sum(amount for _, amount in totals) / (
        sum(sorted(amount**exponent for _, amount in totals)) or 1
    )
    return {
        source: min(scale * amount**exponent, max_epochs * amount)
        for source, amount in totals
    }


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period of ``sum(shares)`` slots. Ties go to the lower index."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    waiting = [(0, source) for source in range(len(shares))]
    ready = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            heapq.heappush(
                ready, (-(-(len(slots[source]) + 1) * period // shares[source]), source)
            )
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        heapq.heappush(waiting, (len(slots[source]) * period // shares[source], source))
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total: float,
    block_size: int = 4096,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Schedule documents into a mix of about ``total`` units of ``size``, with the given source weights.

    Returns every row with its source's ``target_weight`` and a ``selected`` flag. Selected rows also have their
    starting ``block``, its ``release``, ``deadline`` and ``slot``, and a unique ``position`` in units that defines
    the training order. The mix includes all blocks released before its end. An exhausted source starts a new
    ``epoch``, adding another row per document; after ``max_epochs`` its slots stay empty.

    Null is treated as a regular source, and sources without a positive weight are not selected. Every row counts
    as at least one unit, so null and empty texts also get a position. Duplicate rows are separate documents.
    Added columns replace input columns with the same name.
    """
    shares = _to_integer_weights(weights)
    period = sum(shares.values())
    n_slots = ceil(total / block_size)
    schedule_data = {
        "source": pa.array(shares, pa.string()),
        "share": pa.array(shares.values(), pa.int64()),
        "quota": pa.array(
            [-(-n_slots * share // period) * block_size for share in shares.values()],
            pa.int64(),
        ),
        "slots": pa.array(
            earliest_deadline_first(list(shares.values())), pa.list_(pa.int64())
        ),
    }
    schedule = docs.sparkSession.createDataFrame(pa.table(schedule_data))

    rows = docs.select(
        pack_columns(docs.columns).alias("row"),
        F.col("source").cast("string"),
        _document_size(size).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    joined = join_null_safe(
        _with_offsets(rows), F.broadcast(schedule), ["source"], "left"
    )

    last_epoch = F.least(
        _int_div(F.col("quota") - F.col("offset") - 1, F.col("source_size")),
        F.lit(max_epochs - 1),
    )
    epochs = F.when(F.col("offset") < F.col("quota"), F.sequence(F.lit(0), last_epoch))
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    share = F.col("share")
    block = _int_div(start, F.lit(block_size))
    slot = _int_div(block, share) * period + F.get("slots", (block % share).cast("int"))
    scheduled = joined.withColumn("epoch", F.explode_outer(epochs)).withColumns(
        {
            "target_weight": F.coalesce(F.try_divide(share, F.lit(period)), F.lit(0.0)),
            "selected": F.col("epoch").isNotNull(),
            "block": block,
            "release": _int_div(block * period, share),
            "deadline": _int_div((block + 1) * period + share - 1, share),
            "slot": slot,
            "position": slot * block_size + start % block_size,
        }
    )
    return unpack_columns(scheduled, "row", *_ADDED_COLUMNS)


def _document_size(size: Column | None) -> Column:
    return F.greatest((text_length() if size is None else size).cast("long"), F.lit(1))


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _to_integer_weights(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert positive weights to integer shares. Small integers keep exact ratios; others round to at least 1."""
    if len(weights) > MAX_SOURCES or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            f"Weights must not be negative, and at most {MAX_SOURCES} sources can have one."
        )
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda source: (source is None, source),
    )
    total = sum(weights[source] for source in sources)
    is_exact = total <= WEIGHT_RESOLUTION and all(
        weights[source] == int(weights[source]) for source in sources
    )
    shares = [
        max(round(weights[source] * (1 if is_exact else WEIGHT_RESOLUTION / total)), 1)
        for source in sources
    ]
    divisor = gcd(*shares)
    return {source: share // divisor for source, share in zip(sources, shares)}


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Add ``source_size`` and ``offset``, the cumulative size of preceding rows in the source, ordered by ``draw``.

    Each source is split into ranges by the high bits of ``draw``, so only the range totals go through a single task.
    """
    range_bits = (4 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    with_range = rows.withColumn("range", F.shiftright("draw", 64 - range_bits))
    sizes = with_range.groupBy("source", "range").agg(F.sum("size").alias("size"))
    by_source = Window.partitionBy("source")
    start = F.sum("size").over(by_source.orderBy("range")) - F.col("size")
    # A struct join key also matches null sources, and lets the window below reuse the join's shuffle.
    key = F.struct("source", "range").alias("cell")
    starts = save_result(
        sizes.select(
            key,
            start.alias("start"),
            F.sum("size").over(by_source).alias("source_size"),
        )
    )

    by_range = (
        Window.partitionBy("cell")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = F.col("start") + F.sum("size").over(by_range) - F.col("size")
    return with_range.select("*", key).join(starts, "cell").withColumn("offset", offset)
