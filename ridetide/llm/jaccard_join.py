"""Jaccard similarity self-join on word n-grams, using MinHash LSH for candidates and exact sets for verification.

Identical texts are deduplicated before the join. Candidate pairs are never shuffled: each bucket, split into tiles
if it is large, is sent to a task that compares its members with a matrix product and emits one row per member.
Large cliques of near-duplicates are fully linked by the triangle inequality, so they skip pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ridetide.llm.sieve import apply_bloom_filter
from ridetide.llm.tables import (
    SaveFn,
    select_id_and_text,
    pack_columns,
    save_result,
    unpack_columns,
    working_tables,
)
from ridetide.llm.words import Words, mix, slice_batches
from ridetide.operators.components import connected_components, relabel

_GRAMS_AT_A_TIME = 4096

# Number of texts sampled from an oversized bucket to choose its centre's n-grams by majority vote.
_VOTERS = 7


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings. A pair at the threshold becomes a candidate with probability at least ``recall``."""

    gram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 160
    # Approximate limits on the texts and bytes per tile. A task compares two tiles at a time.
    tile_texts: int = 512
    tile_bytes: int = 2 << 20

    def shape(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the longest bands that meet the recall target, to minimize false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            n_bands = (
                ceil(log(1 - self.recall) / log(miss_prob)) if 0 < miss_prob < 1 else 1
            )
            if (
                miss_prob < 1
                and n_bands * rows_per_band <= self.max_hashes
                and n_bands < 64
            ):
                return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}."
        )


def cluster_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row.

    Two rows are linked if their texts are identical or the Jaccard similarity of their n-gram sets meets the
    threshold. Texts are split on ASCII whitespace, and only A to Z are lowercased. A cluster is a connected
    component identified by its smallest id, and ``n_links`` counts the other rows directly linked to a row.

    A text with fewer than ``gram`` words forms a single n-gram. Null text is treated as empty, and texts without
    words are linked only if identical. Duplicate rows are linked to each other. A cluster with only null ids has
    a null ``class_id``.
    """
    return _build_clusters(docs, banding).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Keep exactly one input row per ``cluster_near_duplicates`` cluster, choosing the smallest id (nulls last)."""
    representatives = (
        _build_clusters(docs, banding)
        .where(_dedup_sort_key() == F.col("first"))
        .select("first")
        .distinct()
    )
    packed = docs.select(
        pack_columns(docs.columns).alias("row"),
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
    )
    deduplicated = packed.select(
        "row", _dedup_sort_key().alias("first")
    ).dropDuplicates(["first"])
    return unpack_columns(
        deduplicated.join(representatives, "first", "left_semi"), "row"
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")


def _build_clusters(docs: DataFrame, banding: LshConfig) -> DataFrame:
    hashed_docs = select_id_and_text(docs, _text_digest().alias("digest"))
    with working_tables() as save:
        schema = "doc_id long, digest binary, bytes long, buckets array<long>"
        sketches = save(
            hashed_docs.mapInArrow(
                partial(_compute_minhash_buckets, banding=banding), schema
            )
        )
        sketch_aggs = [F.first(name).alias(name) for name in ("bytes", "buckets")]
        unique_sketches = save(
            sketches.groupBy("digest").agg(
                F.count("*").alias("copies"),
                F.min(_dedup_sort_key()).alias("first"),
                *sketch_aggs,
            )
        )

        members = _get_bucket_members(unique_sketches, save)
        candidate_texts = save(
            apply_bloom_filter(
                hashed_docs.select("digest", "text"), members, ["digest"]
            ).dropDuplicates(["digest"])
        )
        cliques = _find_cliques(members, candidate_texts, banding, save)
        tile_pairs = _tile_pairs(
            members.join(cliques.drop("copies"), "digest", "left"),
            candidate_texts,
            banding,
            save,
        )
        schema = "digest binary, root binary, n_links long"
        edges = save(
            tile_pairs.applyInArrow(
                lambda tile_pair: _compare_tiles(tile_pair, banding), schema
            ).union(_link_clique_members(cliques, save))
        )
        components = connected_components(
            edges.select(F.col("digest").alias("a"), F.col("root").alias("b")), save
        )

        nodes = unique_sketches.join(
            edges.groupBy("digest").agg(F.sum("n_links").alias("n_links")),
            "digest",
            "left",
        )
        n_links = F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))
        nodes = nodes.select(
            "digest",
            "copies",
            "first",
            n_links.alias("n_links"),
            F.col("digest").alias("class"),
        )
        nodes = save(relabel(nodes, "class", components))
        clusters = save(
            nodes.groupBy("class").agg(
                F.min("first").alias("first"), F.sum("copies").alias("class_size")
            )
        )
        clustered = nodes.drop("first").join(clusters, "class")
        return save_result(
            sketches.select("doc_id", "digest").join(
                clustered.drop("class", "copies"), "digest"
            )
        )


def _get_bucket_members(unique_sketches: DataFrame, save: SaveFn) -> DataFrame:
    """Return one row per text and bucket ``leader``, for buckets with more than one member.

    Similar texts share many buckets, usually with the same leader (smallest member hash). Buckets with the same
    leader go to the same tasks, so a text is shuffled once per leader instead of once per band. ``led`` is a
    bitmask of the bands in which the text has that leader.
    """
    bucket_entries = unique_sketches.select(
        "digest", F.posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = bucket_entries.groupBy("bucket").agg(
        F.min(F.xxhash64("digest")).alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = save(shared_buckets.where(F.col("size") > 1))
    band_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("band"))
    grouped_entries = (
        apply_bloom_filter(bucket_entries, shared_buckets, ["bucket"])
        .join(shared_buckets, "bucket")
        .groupBy("leader", "digest")
    )
    return save(
        grouped_entries.agg(F.bit_or(band_bit).alias("led")).join(
            unique_sketches.drop("first"), "digest"
        )
    )


def _tile_count(banding: LshConfig, condition: Column) -> Column:
    """Return an aggregate expression for the number of tiles needed by the members matching ``condition``."""
    n_texts = F.count_if(condition)
    total_bytes = F.sum(F.when(condition, F.col("bytes")))
    return F.ceil(
        F.least(
            F.greatest(n_texts / banding.tile_texts, total_bytes / banding.tile_bytes),
            n_texts / 2,
        )
    )


def _find_cliques(
    members: DataFrame, needed: DataFrame, banding: LshConfig, save: SaveFn
) -> DataFrame:
    """Return ``(digest, copies, clique)`` for texts near the centre of their largest oversized leader group."""
    oversized_groups = (
        members.groupBy("leader")
        .agg(_tile_count(banding, F.lit(True)).alias("tiles"))
        .where(F.col("tiles") > 1)
    )
    largest_group = F.max(F.struct("tiles", "leader", "copies")).alias("home")
    assignments = (
        members.join(save(oversized_groups), "leader")
        .groupBy("digest")
        .agg(largest_group)
        .select("digest", "home.*")
    )
    assignments = save(assignments.join(needed, "digest"))

    rank = F.row_number().over(Window.partitionBy("leader").orderBy("digest"))
    samples = assignments.withColumn("voter", rank).where(F.col("voter") <= _VOTERS)
    replicated_samples = samples.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tiled = assignments.withColumn(
        "tile", F.pmod(F.xxhash64("digest"), "tiles")
    ).unionByName(replicated_samples, True)
    schema = "digest binary, copies long, clique long"
    return save(
        tiled.groupBy("leader", "tile").applyInArrow(
            lambda tile: _find_texts_near_centre(tile, banding), schema
        )
    )


def _link_clique_members(cliques: DataFrame, save: SaveFn) -> DataFrame:
    """Return each clique member's root and link count without running pairwise comparisons."""
    clique_stats = save(
        cliques.groupBy("clique").agg(
            F.min("digest").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return cliques.join(clique_stats, "clique").select(
        "digest", "root", F.col("rows") - F.col("copies")
    )


def _tile_pairs(
    members: DataFrame, needed: DataFrame, banding: LshConfig, save: SaveFn
) -> GroupedData:
    """Group texts by the tile pairs to compare, skipping pairs within each leader's largest clique."""
    clique_sizes = members.dropna(subset="clique").groupBy("leader", "clique").count()
    core_cliques = save(
        clique_sizes.groupBy("leader").agg(F.max_by("clique", "count").alias("core"))
    )
    members = members.join(core_cliques, "leader", "left")
    in_core = (F.col("clique") == F.col("core")).eqNullSafe(True)
    tile_counts = _tile_count(banding, ~in_core).alias("outer"), _tile_count(
        banding, in_core
    ).alias("inner")
    tiled = members.join(
        save(members.groupBy("leader").agg(*tile_counts).where(F.col("outer") > 0)),
        "leader",
    )

    member_hash = F.xxhash64("leader", "digest")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    tile_id = F.when(in_core, n_outer + F.pmod(member_hash, n_inner)).otherwise(
        F.pmod(member_hash, n_outer)
    )
    other_tile_ids = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
    )
    member_cols = (
        "leader",
        "digest",
        "copies",
        "clique",
        "led",
        "buckets",
        "text",
        tile_id.alias("tile"),
    )
    replicated = tiled.join(needed, "digest").select(
        *member_cols, F.explode(other_tile_ids).alias("other")
    )
    paired = replicated.withColumns(
        {"tile_a": F.least("tile", "other"), "tile_b": F.greatest("tile", "other")}
    )
    return paired.groupBy("leader", "tile_a", "tile_b")


def _hash_ngrams(texts: pa.Array, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every n-gram, in order."""
    words = Words(pc.ascii_lower(texts))
    starts, hashes = words.windows(words.hashes(), gram, pad_short=True)
    return words.owner[starts], hashes


def _build_ngram_sets(texts: pa.Array, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(n-gram id, text index)`` pairs as two parallel arrays."""
    text_idx, hashes = _hash_ngrams(texts, gram)
    return np.divmod(
        np.sort(pd.unique(pd.factorize(hashes)[0] * len(texts) + text_idx)), len(texts)
    )


def _compute_minhash_buckets(
    batches: Iterator[pa.RecordBatch], banding: LshConfig
) -> Iterator[pa.RecordBatch]:
    n_bands, rows_per_band = banding.shape()
    # The hashes are well mixed, so multiplying by an odd number acts as a random permutation.
    permutations = (
        (mix(np.arange(n_bands * rows_per_band)) | 1)
        .astype(np.uint32)
        .reshape(n_bands, rows_per_band)
    )
    for batch in slice_batches(batches):
        text_idx, hashes = _hash_ngrams(batch["text"], banding.gram)
        starts, hashes32 = np.flatnonzero(np.diff(text_idx, prepend=-1)), hashes.astype(
            np.uint32
        )
        buckets = np.repeat(mix(np.arange(n_bands))[:, None], len(starts), axis=1)
        for factors in permutations.T:
            buckets = mix(
                buckets
                ^ np.array(
                    [
                        np.minimum.reduceat(hashes32 * factor, starts)
                        for factor in factors
                    ]
                )
            )
        offsets = np.searchsorted(text_idx[starts], np.arange(len(batch) + 1)) * n_bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "buckets": pa.ListArray.from_arrays(
                    offsets, buckets.T.ravel().view(np.int64)
                ),
            }
        )


def _find_texts_near_centre(tile: pa.Table, banding: LshConfig) -> pa.Table:
    """Return the texts within half the maximum Jaccard distance of the majority-vote centre.

    Jaccard distance is a metric, so the triangle inequality guarantees that these texts are all linked.
    """
    is_sample = tile["voter"].is_valid().to_numpy()
    ngram_ids, text_idx = _build_ngram_sets(tile["text"].combine_chunks(), banding.gram)
    centre = 2 * np.bincount(ngram_ids, is_sample[text_idx]) > is_sample.sum()
    overlaps = np.bincount(text_idx, centre[ngram_ids])
    set_sizes = np.bincount(text_idx)
    is_near = 2 * overlaps >= (1 + banding.threshold) * (
        set_sizes + centre.sum() - overlaps
    )
    return (
        tile.select(["digest", "copies", "leader"])
        .rename_columns({"leader": "clique"})
        .filter(is_near & ~is_sample)
    )


def _compare_tiles(tile_pair: pa.Table, banding: LshConfig) -> pa.Table:
    """Compare two tiles and return each linked text's component root and number of linked rows."""
    tile_ids, band_masks, copies = (
        tile_pair[name].to_numpy() for name in ("tile", "led", "copies")
    )
    tile_a = tile_pair["tile_a"][0].as_py()
    tile_b = tile_pair["tile_b"][0].as_py()
    left = np.flatnonzero(tile_ids == tile_a)
    right = np.flatnonzero(tile_ids == tile_b)

    # Assign each pair to the leader of its first shared bucket so that it is counted exactly once.
    buckets = (
        tile_pair["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile_pair), -1)
    )
    band_matches = buckets[left, None, :] == buckets[None, right, :]
    links = band_matches.any(axis=2) & (
        band_masks[left, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    clique_ids = (
        tile_pair["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    links &= (clique_ids[left, None] != clique_ids[right]) | (clique_ids[right] < 0)
    if tile_a == tile_b:
        links &= left[:, None] < right
    if links.any():
        set_sizes, overlaps = _count_ngram_overlaps(
            tile_pair["text"].combine_chunks(), left, right, banding.gram
        )
        links &= (
            overlaps
            >= banding.threshold * (set_sizes[left, None] + set_sizes[right] - overlaps)
            - 1e-6
        )

    src, dst = np.nonzero(links)
    src, dst = left[src], right[dst]
    n_links = (
        np.bincount(src, copies[dst], len(tile_pair))
        + np.bincount(dst, copies[src], len(tile_pair))
    ).astype(np.int64)
    roots = np.arange(len(tile_pair))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        roots = roots[roots]
    result = pa.table(
        {
            "digest": tile_pair["digest"],
            "root": tile_pair["digest"].take(roots),
            "n_links": n_links,
        }
    )
    return result.filter(n_links > 0)


def _count_ngram_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the intersection size of every left-right pair."""
    ngram_ids, text_idx = _build_ngram_sets(texts, gram)
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = np.bincount(ngram_ids) > 1
    text_idx = text_idx[is_shared[ngram_ids]]
    ngram_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    n_shared = int(is_shared.sum())
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, n_shared, _GRAMS_AT_A_TIME):
        batch_slice = slice(
            *np.searchsorted(ngram_ids, [start, start + _GRAMS_AT_A_TIME])
        )
        incidence = np.zeros(
            (len(texts), min(_GRAMS_AT_A_TIME, n_shared - start)), np.float32
        )
        incidence[text_idx[batch_slice], ngram_ids[batch_slice] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return set_sizes, overlaps
