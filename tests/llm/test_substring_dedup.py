"""Tests for substring deduplication, checked against a brute-force scan of all word windows."""

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridetide.llm import window_index
from ridetide.llm.substring_dedup import ReferenceBlock, remove_duplicate_substrings
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_conflicting_columns,
)

SMALL_VOCAB_WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_dedup(rows: list[tuple], window: int) -> Counter:
    first_doc_ids, result = {}, Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split(text), set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_ids.setdefault(words[i : i + window], doc_id) < doc_id:
                removed.update(range(i, i + window))
        result[
            doc_id,
            len(words),
            len(removed),
            tuple(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return result


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_VOCAB_WORD_LISTS, SMALL_VOCAB_WORD_LISTS, st.integers(1, 6))
def test_duplicate_spans_cover_exactly_the_shared_windows(reference, words, window):
    ref_windows = [
        reference[i : i + window] for i in range(len(reference) - window + 1)
    ]
    expected = {
        i + j
        for i in range(len(words))
        if words[i : i + window] in ref_windows
        for j in range(window)
    }
    spans = ReferenceBlock(reference).duplicate_spans(words, window)
    assert {i for start, end in spans for i in range(start, end)} == expected


def test_finds_match_spanning_greedy_parse_boundary():
    assert list(
        ReferenceBlock(b"a b c x b c d e".split()).duplicate_spans(
            b"a b c d e".split(), 4
        )
    ) == [(1, 5)]


@pytest.mark.parametrize(
    "window, block_windows, fan_out", [(13, 256, 8192), (13, 7, 3), (3, 300, 8192)]
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, window, block_windows, fan_out
):
    monkeypatch.setattr(window_index, "FAN_OUT", fan_out)
    rng = Random(1)
    passage = generate_random_text(rng, 15)
    rows = [
        (rng.randrange(20, 10**6), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(200)
    ]
    rows += [
        (
            10**7 + n,
            f"{generate_random_text(rng, n % 9)} {passage}\t{generate_random_text(rng, 5)}",
        )
        for n in range(150)
    ] + make_edge_case_documents()
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(corpus(spark, rows)).repartition(5),
        window,
        block_windows,
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in deduped_df.collect()
    )
    assert actual == compute_expected_dedup(rows, window)


def test_merges_spans_and_preserves_surrounding_whitespace(spark):
    docs_df = corpus(
        spark, [(1, "a b c d"), (2, "c d e"), (3, "x\ty\na  b\nc d e\nz a b")]
    )
    row = remove_duplicate_substrings(docs_df, window=3).filter("doc_id = 3").first()
    assert (row.text, [tuple(span) for span in row.spans]) == (
        "x\ty\n\nz a b",
        [(2, 7)],
    )
