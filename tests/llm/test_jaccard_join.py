"""Test near-duplicate clusters and link counts against a brute-force comparison of all document pairs."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from ridetide.llm import jaccard_join
from ridetide.llm.jaccard_join import (
    LshConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_conflicting_columns,
    words,
)


def compute_expected_clusters(rows: list[tuple]) -> Counter:
    texts = [row[1] or "" for row in rows]
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    labels, link_counts = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            texts[a] == texts[b]
            or overlap
            and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            link_counts.update((a, b))
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    }
    min_ids = {
        label: min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for label, doc_ids in ids_by_label.items()
    }
    return Counter(
        (row[0], min_ids[label], len(ids_by_label[label]), link_counts[i])
        for i, (row, label) in enumerate(zip(rows, labels))
    )


def generate_near_duplicate_documents(rng: Random) -> list[tuple]:
    texts = []
    for cluster_size in 2, 3, 10, 90:
        base_words = words(rng, 150)
        for _ in range(cluster_size):
            variant = base_words if rng.random() < 0.15 else list(base_words)
            for _ in range(rng.randrange(4)):
                variant[rng.randrange(len(variant))] = generate_random_text(rng, 1)
            texts.append(" ".join(variant))
    return list(
        zip(
            rng.sample(range(100, 1000), len(texts) + 3),
            [*texts, "two words", "Two\nwords", "words two"],
        )
    )


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.9), (0.95, 0.9999), (1.0, 0.99)]
)
def test_lsh_bands_meet_target_recall(threshold, recall):
    num_bands, rows_per_band = LshConfig(threshold=threshold, recall=recall).shape()
    assert (
        1 - (1 - threshold**rows_per_band) ** num_bands >= recall
        and num_bands * rows_per_band <= 160
    )


@pytest.mark.parametrize("tile_texts", [512, 8])
def test_clusters_and_link_counts_match_brute_force(spark, tile_texts):
    rows = generate_near_duplicate_documents(Random(1)) + make_edge_case_documents()
    lsh_config = LshConfig(recall=1 - 1e-7, tile_texts=tile_texts)
    clusters = cluster_near_duplicates(
        with_conflicting_columns(corpus(spark, rows)), lsh_config
    )
    assert Counter(map(tuple, clusters.collect())) == compute_expected_clusters(rows)


def test_large_near_duplicate_cluster_is_counted_without_pairing_tiles(
    spark, monkeypatch
):
    rng = Random(4)
    original_tile_pairs = jaccard_join._tile_pairs
    tile_row_counts = []

    def tile_pairs_spy(*args):
        tiles = original_tile_pairs(*args)
        tile_row_counts.extend(row["count"] for row in tiles.count().collect())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tile_pairs", tile_pairs_spy)
    base_words = words(rng, 150)
    rows = [
        (n, " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    clusters = (
        cluster_near_duplicates(corpus(spark, rows), LshConfig(tile_texts=50))
        .drop("doc_id")
        .distinct()
    )
    assert [tuple(row) for row in clusters.collect()] == [(0, 3000, 2999)] and sum(
        tile_row_counts
    ) < 8 * len(rows)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, rows = Random(2), []
    for n in range(1000):
        base_words = words(rng, 54)
        rows += [
            (2 * n, " ".join(base_words)),
            (2 * n + 1, " ".join(base_words[: 44 if n < 800 else 43])),
        ]
    linked_pairs = {
        row.class_id // 2
        for row in cluster_near_duplicates(corpus(spark, rows))
        .filter("n_links > 0")
        .collect()
    }
    assert len(linked_pairs) >= 796 and max(linked_pairs) < 800


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = (
        generate_near_duplicate_documents(Random(3))
        + 2 * make_edge_case_documents()
        + [(None, "no id at all")] * 2
    )
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(corpus(spark, rows))
    ).collect()
    cluster_counts = Counter()
    for (_, cluster_id, size, _), count in compute_expected_clusters(rows).items():
        cluster_counts[cluster_id] += count / size
    assert Counter(row.doc_id for row in deduplicated) == {
        cluster_id: round(count) for cluster_id, count in cluster_counts.items()
    }
    assert {row.digest for row in deduplicated} == {"mine"}
