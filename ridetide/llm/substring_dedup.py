"""Cross-document substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Documents are split into overlapping blocks so that each word window is fully contained in one block. Every block
is also a reference for all later documents. Parsing a block against a reference that shares no window with it
would produce no long factor, so a fingerprint index of all windows pairs each block only with the references in
which its windows first occurred. The block is then greedily factorized against them using the actual words.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm.sieve import apply_bloom_filter
from ridetide.llm.tables import select_id_and_text, save_result, working_tables
from ridetide.llm.window_index import find_reference_blocks
from ridetide.llm.words import Words, to_binary_array, expand_ranges, slice_batches

_BLOCK_KEYS = ["doc_id", "block"]
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class ReferenceBlock:
    """A sorted suffix index over a block of words, with each word encoded as one character."""

    def __init__(self, words: list[bytes]) -> None:
        self._symbols = dict(zip(words, map(chr, count(1))))
        text = self._spell(words)
        self._suffixes = sorted([text[start:] for start in range(len(text))])

    def duplicate_spans(
        self, words: list[bytes], window: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans of ``words`` that together cover exactly the windows also found in this block.

        A factor is the longest match in the reference starting at the current word. A greedy choice can split
        another match into two short factors, so windows that cross a factor boundary are checked as well.
        """
        text = self._spell(words)
        # A word missing from the reference is a literal, and no window can match across it.
        for segment in re.finditer(f"[^\0]{{{window},}}", text):
            start, end = segment.span()
            while start + window <= end:
                boundary = start + self._longest_match(text[start:end])
                if boundary - start >= window:
                    yield start, boundary
                for window_start in range(
                    max(start, boundary - window) + 1, min(boundary, end - window + 1)
                ):
                    if self._has(text[window_start : window_start + window]):
                        yield window_start, window_start + window
                start = boundary

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._symbols.get, words, repeat("\0")))

    def _has(self, text: str) -> bool:
        index = bisect_left(self._suffixes, text)
        return index < len(self._suffixes) and self._suffixes[index].startswith(text)

    def _longest_match(self, text: str) -> int:
        return bisect_left(
            range(len(text)), True, key=lambda last: not self._has(text[: last + 1])
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, block_windows: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Each
    output row has ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` as word
    indices ``(start, end)``, end exclusive. ``block_windows`` does not affect the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a
    null id are neither deduplicated nor used as references.
    """
    hashed_docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    docs_with_id = hashed_docs.filter(F.col("doc_id").isNotNull())
    sizes = {"window": window, "block_windows": block_windows}
    with working_tables() as save:
        candidates = save(find_reference_blocks(docs_with_id, **sizes))
        candidate_keys = candidates.select(*_BLOCK_KEYS).union(
            candidates.select("ref_doc", "ref_block")
        )
        doc_blocks = apply_bloom_filter(
            docs_with_id, candidate_keys, ["doc_id"]
        ).mapInArrow(
            partial(_split_into_blocks, **sizes),
            "doc_id long, block long, text_hash long, text binary",
        )
        blocks = save(
            apply_bloom_filter(doc_blocks, candidate_keys, _BLOCK_KEYS).distinct()
        )

        references = blocks.select(*_BLOCK_KEYS, "text").toDF(
            "ref_doc", "ref_block", "reference"
        )
        pairs = candidates.join(blocks, _BLOCK_KEYS).join(
            references, ["ref_doc", "ref_block"]
        )
        spans = pairs.mapInArrow(
            partial(_find_duplicate_spans, **sizes),
            "doc_id long, text_hash long, start long, end long",
        )
        spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
        spans_by_doc = save_result(spans.groupBy("doc_id", "text_hash").agg(spans_agg))

    schema = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
    docs_without_id = hashed_docs.filter(F.col("doc_id").isNull())
    annotated = docs_with_id.join(
        spans_by_doc, ["doc_id", "text_hash"], "left"
    ).unionByName(docs_without_id, allowMissingColumns=True)
    return annotated.mapInArrow(_remove_spans, schema)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], window: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        row, block = expand_ranges(
            -(-np.maximum(words.counts - window + 1, 0) // block_windows)
        )
        first = words.firsts[row] + block * block_windows
        last = (
            np.minimum(
                first + block_windows + window - 1, (words.firsts + words.counts)[row]
            )
            - 1
        )
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(words.starts[first], words.ends[last])
        ]
        columns = (
            batch["doc_id"].take(row),
            block,
            batch["text_hash"].take(row),
            pa.array(texts, pa.binary()),
        )
        yield pa.record_batch(list(columns), ["doc_id", "block", "text_hash", "text"])


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    indexed_text = reference = None
    for batch in slice_batches(batches):
        spans = []
        for pair in batch.select(
            ["doc_id", "text_hash", "block", "text", "reference"]
        ).to_pylist():
            if pair["reference"] != indexed_text:
                indexed_text = pair["reference"]
                reference = ReferenceBlock(pair["reference"].split())
            offset = pair["block"] * block_windows
            for start, end in reference.duplicate_spans(pair["text"].split(), window):
                spans.append(pair | {"start": offset + start, "end": offset + end})
        yield pa.RecordBatch.from_pylist(spans, _SPAN_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and remove their bytes, preserving the surrounding whitespace."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        spans = batch["spans"].flatten()
        offsets = np.repeat(words.firsts, batch["spans"].value_lengths().fill_null(0))
        removed = _coverage_mask(
            offsets + spans.field("start"),
            offsets + spans.field("end"),
            len(words.owner),
        )

        continues_span = np.zeros(len(removed) + 1, bool)
        continues_span[1:-1] = (
            removed[:-1] & removed[1:] & (words.owner[:-1] == words.owner[1:])
        )
        first = np.flatnonzero(removed & ~continues_span[:-1])
        last = np.flatnonzero(removed & ~continues_span[1:])
        row = words.owner[first]
        merged = pa.StructArray.from_arrays(
            [first - words.firsts[row], last + 1 - words.firsts[row]], ["start", "end"]
        )
        span_bounds = np.searchsorted(row, np.arange(len(batch) + 1))

        remaining = words.data[
            ~_coverage_mask(words.starts[first], words.ends[last], len(words.data))
        ]
        bytes_removed_before = np.append(
            0, np.cumsum(words.ends[last] - words.starts[first])
        )[span_bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": to_binary_array(remaining, words.bounds - bytes_removed_before)
                .cast(pa.binary())
                .view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(words.owner[removed], minlength=len(batch)),
                "spans": pa.ListArray.from_arrays(span_bounds, merged),
            }
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    span, offset = expand_ranges(ends - starts)
    covered = np.zeros(size, bool)
    covered[starts[span] + offset] = True
    return covered
