"""Per-document text metrics used by the quality rules, computed in a single scan without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridetide.llm.tables import select_id_and_text
from ridetide.llm.words import Words, mix, slice_batches

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

TEXT_METRICS = {
    "n_words": "runs of anything but ASCII blanks",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "A to Z in either case, and all characters beyond ASCII",
    "n_capitals": "A to Z",
    "n_doubled_marks": "ASCII punctuation marks that repeat the character before them",
    "n_lettered_words": "words with a letter",
    "n_plain_words": "lettered words with at most one capital and at most one character that is no letter",
    "n_short_words": "plain words of up to three characters, which function words mostly are",
    "n_top_word": "occurrences of the most frequent word",
    "n_distinct_words": "different words",
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``TEXT_METRICS`` for each row. All metrics are zero for null text."""
    return select_id_and_text(docs).mapInArrow(
        _count, ", ".join(f"{name} long" for name in ["doc_id", *TEXT_METRICS])
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        counts = (
            {"n_words": words.counts}
            | _count_characters(words)
            | _count_repeats(words)
            | _count_lines(batch["text"])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{name: counts[name].astype(np.int64) for name in TEXT_METRICS},
            }
        )


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    def sum_by_word(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, words.starts, dtype=np.int32)

    def sum_by_text(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, per_word, len(words.counts))

    data = words.data
    is_capital = (data >= ord("A")) & (data <= ord("Z"))
    is_letter = is_capital | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0xC0)
    is_non_letter = words.in_word & ~is_letter & (data < 0x80)
    is_repeated_punct = (
        is_non_letter
        & ((data < ord("0")) | (data > ord("9")))
        & (data == np.roll(data, 1))
    )
    is_repeated_punct[words.starts] = False

    letters = sum_by_word(is_letter)
    non_letters = sum_by_word(is_non_letter)
    capitals = sum_by_word(is_capital)
    is_plain = (letters > 0) & (capitals <= 1) & (non_letters <= 1)
    return {
        "word_chars": sum_by_text(letters + non_letters),
        "n_symbols": sum_by_text(
            sum_by_word(np.logical_or.reduce([data == symbol for symbol in SYMBOLS]))
        ),
        "n_letters": sum_by_text(letters),
        "n_capitals": sum_by_text(capitals),
        "n_doubled_marks": sum_by_text(sum_by_word(is_repeated_punct)),
        "n_lettered_words": sum_by_text(letters > 0),
        "n_plain_words": sum_by_text(is_plain),
        "n_short_words": sum_by_text(is_plain & (letters + non_letters <= 3)),
    }


def _count_repeats(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    hashes = words.hashes()
    text_salt = mix(np.arange(n_texts))[words.owner]
    _, unique_indices, counts = np.unique(
        hashes + text_salt, return_index=True, return_counts=True
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, words.owner[unique_indices], counts)

    starts, window_hashes = words.windows(hashes, REPEAT_WINDOW)
    _, window_ids, counts = np.unique(
        window_hashes + text_salt[starts], return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(hashes), bool)
    covered[starts[counts[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_top_word": top_word_counts,
        "n_distinct_words": np.bincount(words.owner[unique_indices], minlength=n_texts),
        "n_repeat_words": np.bincount(words.owner[covered], minlength=n_texts),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = [
        [line for line in raw.split(b"\n") if line.strip()]
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    total, distinct = np.array(
        [(len(lines), len(set(lines))) for lines in lines_by_text]
    ).T
    return {"n_lines": total, "n_dup_lines": total - distinct}
