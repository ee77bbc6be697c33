"""Fingerprint index that maps each word window in a corpus to a block of an earlier document containing it.

A corpus has about as many windows as words, so one Spark row per window would be several times larger than the
text. Instead, entries (about 11 bytes each) are packed into binary packets by hash bucket for the shuffle, and
each task merges one bucket at a time.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm.words import (
    Words,
    to_binary_array,
    mix,
    expand_ranges,
    read_integers,
    slice_batches,
    to_utf8_buffers,
)
from ridetide.session import get_shuffle_partitions

# Bytes of input text per bucket. This bounds task memory regardless of corpus size.
_BUCKET_BYTES = 4 << 20
_SLICE_BYTES = 2 << 20

# Maximum number of packets to split entries into at once. Without it, a large corpus would have one packet per entry.
# With more buckets, entries are partitioned by bucket range first, as in a radix sort. Two passes cover over 200 TB.
FAN_OUT = 8192

PackFn = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]

_PACKET = "bucket long, sender long, least_doc long, prints binary, docs binary, blocks binary"


def find_reference_blocks(
    docs: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Return ``(doc_id, block, ref_doc, ref_block)``, one reference block per window seen in an earlier document.

    Block ``b`` contains the windows starting from word ``b * block_windows``. Windows are matched by 64-bit
    fingerprint, so the results are candidates that must be verified against the actual words.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // _BUCKET_BYTES, 4 * get_shuffle_partitions(docs.sparkSession)
    )
    # Task output depends on which rows are batched together, so sort to make retries deterministic.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    stride = -(-buckets // FAN_OUT)
    pack = partial(_pack_entries, buckets=buckets, stride=stride)
    packets = sorted_docs.mapInArrow(
        partial(_index, window=window, block_windows=block_windows, pack=pack), _PACKET
    )
    while stride > 1:
        shard = F.pmod("sender", F.lit(stride))
        stride = -(-stride // FAN_OUT)
        packets = _repartition_packets(
            packets.withColumn("share", shard),
            partial(_pack_entries, buckets=buckets, stride=stride),
        )
    candidates = packets.groupBy("bucket").applyInArrow(
        _match_reference_blocks, "doc_id long, block long, ref_doc long, ref_block long"
    )
    return candidates.distinct()


def _repartition_packets(packets: DataFrame, pack: PackFn) -> DataFrame:
    """Repartition each bucket range into narrower ranges, processing it in shards of about one bucket's size."""
    return packets.groupBy("bucket", "share").applyInArrow(
        lambda group: pa.table(pack(*_unpack_entries(group))), _PACKET
    )


def _index(
    batches: Iterator[pa.RecordBatch], window: int, block_windows: int, pack: PackFn
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"])
        starts, fingerprints = words.windows(words.hashes(), window)
        if not len(fingerprints):
            continue
        row = words.owner[starts]
        block = (starts - words.firsts[row]) // block_windows
        is_first = ~pd.Index(fingerprints + mix(row << 32 | block)).duplicated()
        yield pack(
            *_salt_hot_keys(
                fingerprints[is_first],
                batch["doc_id"].to_numpy()[row[is_first]],
                block[is_first],
            )
        )


def _pack_entries(
    prints: np.ndarray, doc: np.ndarray, block: np.ndarray, buckets: int, stride: int
) -> pa.RecordBatch:
    """Build one packet per range of ``stride`` buckets. ``sender`` is an order-independent hash of the entries."""
    bucket = (prints % np.uint64(buckets)).astype(np.min_scalar_type(buckets)) // stride
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int64)
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    return pa.record_batch(
        {
            "bucket": bucket[bounds[:-1]],
            "sender": np.full(len(bounds) - 1, prints.view(np.int64).sum()),
            "least_doc": np.full(len(bounds) - 1, doc.min()),
            "prints": to_binary_array(prints[order], bounds).cast(pa.binary()),
            "docs": _encode_integers((doc - doc.min()).view(np.uint64)[order], bounds),
            "blocks": _encode_integers(block[order], bounds),
        }
    )


def _unpack_entries(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packets into the fingerprint, document id and block index of every entry."""
    data, bounds = to_utf8_buffers(packets["prints"].combine_chunks())
    counts = np.diff(bounds) // 8
    doc = _decode_integers(packets["docs"], counts) + np.repeat(
        packets["least_doc"].to_numpy(), counts
    )
    return data.view(np.uint64), doc, _decode_integers(packets["blocks"], counts)


def _salt_hot_keys(
    prints: np.ndarray, doc: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Salt fingerprints so that a window shared by many documents does not skew one bucket.

    Only the earliest document in the batch keeps the original fingerprint to match across batches. Later documents
    use a salted fingerprint, which colocates them with a salted copy of the earliest document's entry.
    """
    group, first_doc, first_block = _find_first_occurrences(prints, doc, block)
    is_duplicate = doc > first_doc
    has_duplicates = np.bincount(group[is_duplicate], minlength=len(group))[group] > 0
    reference_indices = np.flatnonzero(
        has_duplicates & ~is_duplicate & (block == first_block)
    )
    entries = np.concatenate([np.arange(len(doc)), reference_indices])
    salted_indices = np.concatenate(
        [np.flatnonzero(is_duplicate), np.arange(len(doc), len(entries))]
    )
    prints = prints[entries]
    prints[salted_indices] = mix(
        prints[salted_indices] + mix(first_doc[entries[salted_indices]])
    )
    return prints, doc[entries], block[entries]


def _match_reference_blocks(packets: pa.Table) -> pa.Table:
    fingerprints, doc, block = _unpack_entries(packets)
    _, first_doc, first_block = _find_first_occurrences(fingerprints, doc, block)
    candidates = pa.table(
        {"doc_id": doc, "block": block, "ref_doc": first_doc, "ref_block": first_block}
    )
    return candidates.filter(doc > first_doc)


def _find_first_occurrences(
    prints: np.ndarray, doc: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each entry's fingerprint group id and the first document and block containing that fingerprint."""
    group, distinct = pd.factorize(prints)
    first_doc, first_block = np.full((2, len(distinct)), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, group, doc)
    is_first = doc == first_doc[group]
    np.minimum.at(first_block, group[is_first], block[is_first])
    return group, first_doc[group], first_block[group]


def _encode_integers(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each packet's values as bytes, using the narrowest unsigned type that fits all values."""
    return to_binary_array(
        values.astype(np.min_scalar_type(values.max())), bounds
    ).cast(pa.binary())


def _decode_integers(column: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    data, bounds = to_utf8_buffers(column.combine_chunks())
    packet, position = expand_ranges(counts)
    widths = (np.diff(bounds) // counts)[packet]
    return read_integers(data, bounds[packet] + position * widths, widths).view(
        np.int64
    )
