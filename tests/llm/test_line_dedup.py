"""Tests for near-duplicate line removal, checked against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations, count, product
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridetide.llm import line_dedup
from ridetide.llm.line_dedup import LineMatchConfig, dedup_lines, normalise_line
from tests.llm.corpora import (
    corpus,
    generate_random_text,
    with_conflicting_columns,
    words,
)


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for i, y in enumerate(b):
            row.append(min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (x != y)))
    return row[-1]


def compute_expected_lines(lines: list[str], config: LineMatchConfig) -> list[str]:
    distinct = list(dict.fromkeys(lines))
    group_ids = {line: i for i, line in enumerate(distinct)}
    for a, b in combinations(distinct, 2):
        max_len = max(len(a.split()), len(b.split()))
        if (
            group_ids[a] != group_ids[b]
            and 1 - edit_distance(a.split(), b.split()) / max_len
            >= config.similarity - 1e-9
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                line: low if group_id == high else group_id
                for line, group_id in group_ids.items()
            }
    return [line for i, line in enumerate(distinct) if group_ids[line] == i]


def run_line_dedup(
    spark, lines: list[str], config: LineMatchConfig = LineMatchConfig()
) -> list[str]:
    docs_df = corpus(
        spark, [(i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)]
    )
    return [
        line
        for row in dedup_lines(docs_df, config).orderBy("doc_id").collect()
        for line in row.text.splitlines()
    ]


def run_line_dedup_with_row_count(
    spark, lines: list[str], step: str
) -> tuple[list[str], int]:
    """Return the deduplicated lines and the total input row count of the function named by `step`."""
    counts, original = [], getattr(line_dedup, step)
    with patch.object(
        line_dedup,
        step,
        lambda df, *args: counts.append(df.count()) or original(df, *args),
    ):
        return run_line_dedup(spark, lines), sum(counts)


def test_merges_pairs_at_similarity_threshold_but_not_below(spark):
    rng, lines, expected = Random(4), [], []
    for size, kind, extra_edits in product(
        (5, 6, 9, 10, 14, 15, 20, 57, 100, 200), ("change", "drop", "mix"), (0, 1)
    ):
        original = words(rng, size)
        edited = list(original)
        num_edits = size // 5 + extra_edits
        # Evenly spaced edits change the most n-grams.
        for i in reversed(range(num_edits)):
            pos = 1 + i * size // num_edits
            edited[pos : pos + 1] = words(
                rng, {"change": 1, "drop": 0, "mix": i % 2}[kind]
            )
        pair = rng.sample([" ".join(original), " ".join(edited)], 2)
        lines += pair
        expected += pair[: 1 + extra_edits]
    assert run_line_dedup(spark, lines) == expected


@pytest.mark.parametrize("similarity, vocabulary", [(0.8, 3), (0.6, 6), (0.4, 25)])
def test_short_lines_with_small_vocabulary_match_brute_force(
    spark, similarity, vocabulary
):
    rng = Random(5)
    config = LineMatchConfig(similarity)
    vocab_words = words(rng, vocabulary)
    lines = [
        " ".join(rng.choices(vocab_words, k=rng.randint(1, 12))) for _ in range(200)
    ]
    assert run_line_dedup(spark, lines, config) == compute_expected_lines(lines, config)


@pytest.mark.parametrize("matching", [LineMatchConfig(), LineMatchConfig(0.9)])
def test_duplicate_groups_match_brute_force(spark, matching):
    rng, lines = Random(1), []
    for _ in range(12):
        line = words(rng, rng.randint(8, 50))
        for _ in range(25):
            # Successive edits create chains of similar lines. Reordering the same words starts a new group.
            pos = rng.randrange(len(line))
            line[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
            if rng.random() < 0.15:
                rng.shuffle(line)
            lines.append(" ".join(line))
    rng.shuffle(lines)
    expected = compute_expected_lines(lines, matching)
    assert run_line_dedup(spark, lines, matching) == expected and len(
        expected
    ) < 0.7 * len(set(lines))


def test_deduplicates_large_near_duplicate_group_to_one_line(spark):
    rng = Random(2)
    template = generate_random_text(rng, 201)
    others = [generate_random_text(rng, 12) for _ in range(100)]
    assert run_line_dedup(spark, others + [f"{template} {n}" for n in range(3000)]) == [
        *others,
        f"{template} 0",
    ]


def test_avoids_all_pairs_comparison_for_lines_sharing_a_passage(spark):
    rng = Random(6)
    passage = generate_random_text(rng, 60)
    # Lines with up to 15 unique words meet the similarity threshold; those with 16 or more do not.
    sizes = [*range(1, 41)] * 10
    lines = [
        " ".join([*(f"w{i}x{pos}" for pos in range(size)), passage])
        for i, size in enumerate(sizes)
    ]
    deduped_lines, num_comparisons = run_line_dedup_with_row_count(
        spark, lines, "_verified"
    )
    assert deduped_lines == [
        lines[0],
        *(line for line, size in zip(lines, sizes) if size > 15),
    ]
    assert num_comparisons < 25 * len(lines)


def test_long_lines_that_share_only_a_phrase_are_not_indexed(spark):
    rng = Random(7)
    phrase = " ".join(word * 4 for word in words(rng, 8))
    lines = [
        f"{generate_random_text(rng, 60)} {phrase} {generate_random_text(rng, 60)}"
        for _ in range(100)
    ]
    assert run_line_dedup_with_row_count(
        spark, [*lines, f"{lines[0]} more"], "_bucket_members"
    ) == (lines, 2)


def test_lines_that_share_only_scattered_trigrams_are_not_indexed(spark):
    rng = Random(8)
    trigrams = [" ".join(word * 4 for word in words(rng, 3)) for _ in range(20)]
    lines = [
        " ".join(f"{trigram} w{i}x{pos}" for pos, trigram in enumerate(trigrams))
        for i in range(100)
    ]
    assert run_line_dedup_with_row_count(
        spark, [*lines, f"{lines[0]} more"], "_bucket_members"
    ) == (lines, 2)


def test_merges_small_near_duplicate_groups_without_bucketing(spark):
    rng = Random(10)
    originals = [generate_random_text(rng, 60) for _ in range(30)]
    near_duplicates = [
        f"{line} {suffix}"
        for i, line in enumerate(originals)
        for suffix in range(1 + i % 3)
    ]
    assert run_line_dedup_with_row_count(
        spark, originals + near_duplicates, "_pairs_with_leaders"
    ) == (originals, 0)


def test_merges_pairs_at_threshold_regardless_of_ngram_frequency(spark):
    expected, edited = [], []
    for case, (size, eighths, num_overlaps) in enumerate(
        product((10, 20, 40, 65, 130), range(9), (1, 2, 3, 5, 6, 9))
    ):
        line = [f"w{case}x{pos}" for pos in range(size)]
        expected.append(" ".join(line))
        edited.append(
            " ".join(
                f"{word}e" if pos % 5 == 2 else word for pos, word in enumerate(line)
            )
        )
        for i in range(num_overlaps):
            unique_words = [f"q{case}x{i}x{pos}" for pos in range(size // 2)]
            expected.append(" ".join(line[: size * eighths // 8] + unique_words))
    assert run_line_dedup(spark, expected + edited) == expected


def test_merges_similar_lines_with_colliding_hash_prefixes(spark):
    line = generate_random_text(Random(11), 40)
    variants = (f"{line} {i}" for i in count())
    collision = next(
        other
        for other in variants
        if xxh64_intdigest(other, 42) >> 52 == xxh64_intdigest(line, 42) >> 52
    )
    assert run_line_dedup(spark, [line, collision]) == [line]


def test_skips_verification_for_long_lines_with_one_third_overlap(spark):
    lines = [
        " ".join(f"{side if pos >= 400 else 'w'}{pos}" for pos in range(1200))
        for side in "ab"
    ]
    assert run_line_dedup_with_row_count(spark, lines, "_verified") == (lines, 0)


def test_deduplicates_frequent_passage_without_skewing_packet_sizes(spark):
    passage = generate_random_text(Random(9), 9)
    max_sizes = []
    original = line_dedup._recurring_tags

    def record_max_packet_size(packets_df, *args):
        max_sizes.append(packets_df.agg(F.max(F.size("packet"))).first()[0])
        return original(packets_df, *args)

    lines = [f"{passage} {i}" for i in range(40_000)]
    with patch.object(line_dedup, "_recurring_tags", record_max_packet_size):
        assert run_line_dedup(spark, lines) == lines[:1]
    assert max_sizes[0] < len(lines) / 5


def test_merges_unequal_length_lines_when_edited_ngrams_fill_prefix(spark):
    lines = []
    for size, repeated in product(range(10, 125, 5), (False, True)):
        # The edited words are the longest, so the n-grams containing them sort first.
        base_words = [f"w{size}x{pos % 5 if repeated else pos}" for pos in range(size)]
        for side in "ab":
            line = [
                f"{side * 40}{size}x{pos}" if pos % 5 == 2 else word
                for pos, word in enumerate(base_words)
            ]
            lines.append(" ".join(line if side == "a" else line[:2] + line[3:]))
    assert run_line_dedup(spark, lines) == lines[::2]


def test_very_long_lines_that_differ_in_the_middle_are_compared_quickly(spark):
    rng = Random(3)
    prefix = generate_random_text(rng, 150_000)
    suffix = generate_random_text(rng, 150_000)
    assert run_line_dedup(
        spark, [f"{prefix} one {suffix}", f"{prefix} two more {suffix}"]
    ) == [f"{prefix} one {suffix}"]


def test_normalise_line_returns_lowercase_words_separated_by_single_spaces(spark):
    lines = ["  Hello,  WORLD ! ", "a\tb\u00a0c—d", "ÉTÉ×2÷ß", "Ωμέγα हिन्दी x²", "..."]
    rows = (
        corpus(spark, enumerate(lines))
        .orderBy("doc_id")
        .select(normalise_line(F.col("text")))
        .collect()
    )
    assert [row[0] for row in rows] == [
        "hello world",
        "a b c d",
        "été 2 ß",
        "ωμέγα हिन्दी x²",
        "",
    ]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "Share this page\nonly without an id"),
        (2, "SHARE  this, page!\r\n\n---\nÉté\n---\nété\n"),
        (2, "SHARE  this, page!\r\n\n---\nÉté\n---\nété\n"),
        (3, "share this page"),
        (4, None),
        (5, ""),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(corpus(spark, rows)).withColumn(
            "n_lines", F.lit("mine")
        )
    )
    assert Counter(
        map(
            tuple,
            deduped_df.select(
                "doc_id", "text", "n_lines", "n_removed", "line"
            ).collect(),
        )
    ) == {
        (None, "only without an id", 2, 1, "mine"): 1,
        (2, "SHARE  this, page!\r\n\n---\nÉté\n---\n", 7, 1, "mine"): 2,
        (3, "", 1, 1, "mine"): 1,
        (4, None, 0, 0, "mine"): 1,
        (5, "", 1, 0, "mine"): 1,
    }
