"""Fuzzy line deduplication using word n-gram prefix filtering, edit similarity and connected components.

Only DataFrame operations are used, and the filters have no false negatives. An edit changes only the n-grams that
overlap it, which bounds the number of n-grams a line can have that a similar line lacks. With n-grams sorted in a
global order, the prefixes of similar lines therefore overlap (Chaudhuri, Ganti and Kaushik, 2006; Xiao, Wang and
Lin, 2008).

Sorting is expensive and only needed for lines with frequent n-grams. Rare n-grams yield candidate pairs directly.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetide.llm.sieve import apply_bloom_filter, with_bloom_match
from ridetide.llm.tables import (
    SaveFn,
    pack_columns,
    save_result,
    unpack_columns,
    working_tables,
)
from ridetide.operators.components import connected_components, relabel
from ridetide.operators.wire import with_columns_no_pushdown
from ridetide.session import session_settings, get_shuffle_partitions

# Buckets with more lines than this are split across tasks for comparison.
TILE_LINES = 512

# Matches words and the spaces between them. The middle character class is only an optimisation: Latin-1 characters
# are matched by table lookup when listed individually, but not when given as ranges.
_LATIN = "abcdefghijklmnopqrstuvwxyz0123456789ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PHRASE = r"[\p{L}\p{M}\p{N}][" + _LATIN + r" ]*[\p{L}\p{M}\p{N} ]*"

# Approximate number of n-grams per packet, which the prefilter sorts as a single array.
PACKET_GRAMS = 1 << 15

# Sample one in PROBE_EVERY lines to detect common n-grams that would skew packet sizes. Does not affect results.
PROBE_EVERY = 1024
COMMON_IN_PROBE = 16

# N-grams with at most RARE_UP_TO occurrences yield candidate pairs directly, unless the lines are so long that
# verifying a false positive would cost more than indexing them. Neither threshold affects results.
RARE_UP_TO = 4
LONG_LINE_WORDS = 512

# Each n-gram carries its line's length, rounded down on a log scale with this many bits and levels per doubling.
_LEVEL_BITS, _LEVEL_STEPS = 6, 4

# Field names of the 64-bit masks that summarise the words in a line.
_MASKS = [f"mask_{i}" for i in range(8)]

_SETTINGS = {
    # The working tables hold a full copy of the text, which would be much larger with Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Use a shuffled hash join to avoid sorting when every partition on one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # collect_list buffers cannot spill, so limit how many a task holds at once.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2",
    # Nearly all values are hashes or text, so each row group would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
    # A row group is the smallest unit of input for a task.
    "parquet.block.size": str(2 << 20),
}

# Keep input splits small, because n-grams take about 20x the size of their stored text while being sorted.
# Splits grow with the corpus, up to the session's limit, so that each packet still has many entries.
_SMALL_SPLITS = {
    "spark.sql.files.minPartitionNum": "1024",
    "spark.sql.files.openCostInBytes": "2m",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Criteria for matching two normalised lines.

    Lines match if their word-level edit similarity, ``1 - distance / max_length``, is at least ``similarity``.
    """

    similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    def allowed_edits(self, n_words_a: Column, n_words_b: Column) -> Column:
        """Return the maximum edit distance at which lines of these lengths still match."""
        return F.floor(
            F.greatest(n_words_a, n_words_b) * (1 - self.similarity) + 1e-9
        ).cast("int")

    def gram_size(self, max_size: int) -> int:
        """Return the largest n-gram size, up to ``max_size``, that guarantees similar lines share an n-gram."""
        return max(
            size for size in range(1, max_size + 1) if size * (1 - self.similarity) <= 1
        )

    def spoilable(self, n_words: Column, size: int) -> Column:
        """Return the maximum number of a line's n-grams that can be missing from a similar line of any length."""
        return F.floor(size * (n_words * (1 - self.similarity) + 1e-9)).cast("int")

    def may_match(self, a: Column, b: Column) -> Column:
        """Check the length and position filters, where ``rank`` is the index of the first shared n-gram."""
        max_edits = self.allowed_edits(a["n_words"], b["n_words"])
        max_len = F.greatest(a["n_words"], b["n_words"])
        min_mismatches = max_len - F.least(
            a["n_words"] - a["rank"], b["n_words"] - b["rank"]
        )
        return (F.abs(a["n_words"] - b["n_words"]) <= max_edits) & (
            min_mismatches <= max_edits * self.gram_size(2)
        )

    def share_enough_words(self, a: Column, b: Column) -> Column:
        """Check the word overlap filter, where a bit set for only one line implies a word missing from the other."""

        def max_overlap(line: Column, other: Column) -> Column:
            missing_counts = (
                F.bit_count(line[mask].bitwiseAND(F.bitwise_not(other[mask])))
                for mask in _MASKS
            )
            return reduce(operator.sub, missing_counts, line["n_words"])

        max_edits = self.allowed_edits(a["n_words"], b["n_words"])
        max_len = F.greatest(a["n_words"], b["n_words"])
        return max_len - F.least(max_overlap(a, b), max_overlap(b, a)) <= max_edits


def normalise_line(line: Column) -> Column:
    """Lowercase a line and join its runs of letters, marks and digits with single spaces."""
    phrases = F.rtrim(
        F.array_join(F.regexp_extract_all(F.lower(line), F.lit(_PHRASE), 0), " ")
    )
    return F.when(
        phrases.contains("  "), F.regexp_replace(phrases, " +", " ")
    ).otherwise(phrases)


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep the first occurrence, by id and line number, in each connected component of equal or similar lines.

    Returns every row with its ``text`` rewritten, plus ``n_lines`` and ``n_removed``, which replace input columns
    with those names. Text is split on line feeds, and lines without a letter or digit are always kept.

    Null text stays null and has zero lines. Null ids sort last. Different texts with the same id are ordered by
    hash. Duplicate rows count as one document, so each copy keeps the same lines.
    """
    doc_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    rows = docs.select(pack_columns(docs.columns).alias("row"), doc_key.alias("doc"))
    # As a plain column, the text hash could be recomputed for every line.
    texts = with_columns_no_pushdown(docs.select("doc_id", "text"), {"doc": doc_key})
    exploded = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "words")
    )
    cleaned = exploded.filter(F.col("words").rlike(r"[\p{L}\p{N}]")).withColumn(
        "words", normalise_line(F.col("words"))
    )

    with session_settings(docs.sparkSession, _SETTINGS), working_tables() as save:
        lines = save(
            cleaned.withColumns(
                {"line": F.xxhash64("words"), "n_bytes": F.octet_length("words")}
            )
        )
        duplicates = save(
            lines.groupBy("line").count().filter(F.col("count") > 1).select("line")
        )
        groups = _cluster_similar_lines(
            *_prefilter_lines(lines, duplicates, config, save), config, save
        )
        candidates = apply_bloom_filter(
            lines, duplicates.union(groups.select("node")), ["line"]
        )
        positions = save(
            relabel(
                candidates.select("line", F.struct("doc", "number").alias("place")),
                "line",
                groups,
            )
        )
        firsts = positions.groupBy("line").agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
        to_drop = positions.join(
            save(firsts.filter(F.col("copies") > 1)), "line"
        ).filter(F.col("place") != F.col("first"))
        removals = save_result(
            to_drop.groupBy("place.doc").agg(
                F.collect_set("place.number").alias("removed")
            )
        )

    text, parts = F.col("row.text"), F.col("parts")
    # Block pushdown, or a downstream filter on the new text would re-split the original text for every line.
    joined = with_columns_no_pushdown(
        rows.join(removals, "doc", "left"), {"parts": F.split(text, "\n")}
    )
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed"),
        lambda i: parts[i],
    )
    deduped = joined.select(
        F.col("row")
        .withField("text", F.coalesce(F.array_join(kept_lines, "\n"), text))
        .alias("row"),
        F.coalesce(F.array_size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
    return unpack_columns(deduped, "row", "n_lines", "n_removed")


def _padding_size(size: int) -> int:
    """Return the number of padding tokens per side. Two suffice for the shortest similar lines to share an n-gram."""
    return min(size - 1, 2)


def _pad_lines(lines: DataFrame, size: int) -> DataFrame:
    """Return ``(line, padded, n_words, n_grams)``, with each line's words padded by empty tokens on both sides."""
    pad_size = _padding_size(size)
    padding = F.lit(" " * pad_size)
    length = F.size("padded")
    padded = lines.select(
        "line", F.split(F.concat(padding, "words", padding), " ").alias("padded")
    )
    return padded.withColumns(
        {"n_words": length - 2 * pad_size, "n_grams": length - (size - 1)}
    )


def _explode_ngrams(padded: DataFrame, size: int) -> DataFrame:
    """Return one row per n-gram of ``size`` words, hashed as ``gram``. Unlike ``transform``, this supports codegen."""
    starts = padded.withColumn(
        "start", F.explode_outer(F.sequence(F.lit(0), F.col("n_grams") - 1))
    )
    gram = F.xxhash64(
        *(F.get("padded", F.col("start") + offset) for offset in range(size))
    )
    return starts.withColumn("gram", gram).drop("padded", "start")


def _distinct_lines(
    lines: DataFrame, duplicates: DataFrame, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines and a sample of them. Only sampled lines and possible duplicates are shuffled."""
    in_sample = F.col("line") % PROBE_EVERY == 0
    flagged = with_bloom_match(lines, duplicates, ["line"], "repeated")
    needs_shuffle = F.col("repeated") | in_sample
    deduped = save(
        flagged.filter(needs_shuffle).drop("repeated").dropDuplicates(["line"])
    )
    return flagged.filter(~needs_shuffle).drop("repeated").union(
        deduped
    ), deduped.filter(in_sample)


def _log_quantise(count: Column, steps: int, bits: int) -> Column:
    """Quantise a positive count to ``bits`` bits on a monotonic log scale with ``steps`` levels per doubling."""
    return F.least(F.floor(F.log2(count) * steps), F.lit((1 << bits) - 1))


def _prefilter_lines(
    lines: DataFrame, duplicates: DataFrame, config: LineMatchConfig, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return distinct candidate lines and candidate pairs. Any two similar lines are paired or both ``indexed``.

    An n-gram's ``tag`` packs its line's hash prefix and quantised length.
    Hash collisions between lines or n-grams can only add false positives.
    """
    n_lines, n_bytes = lines.agg(F.count("*"), F.sum("n_bytes")).first()
    size = config.gram_size(4)
    line_bits = n_lines.bit_length() + 5
    hash_prefix = F.shiftrightunsigned("line", 64 - line_bits)
    lines, sample = _distinct_lines(lines.select("line", "words"), duplicates, save)

    common_grams = (
        _explode_ngrams(_pad_lines(sample, size), size)
        .groupBy("gram")
        .count()
        .filter(F.col("count") >= COMMON_IN_PROBE)
    )
    tag = F.shiftleft(hash_prefix, _LEVEL_BITS) + _log_quantise(
        F.col("n_words"), _LEVEL_STEPS, _LEVEL_BITS
    )
    # As a plain column, the tag could be recomputed for every n-gram.
    tagged = with_columns_no_pushdown(_pad_lines(lines, size), {"tag": tag})
    entries = with_bloom_match(
        _explode_ngrams(tagged, size), common_grams, ["gram"], "common"
    )
    # Assume about six bytes per word, including the space.
    n_packets = max(
        (n_bytes or 0) // (6 * PACKET_GRAMS),
        16 * get_shuffle_partitions(lines.sparkSession),
    )
    tag_bits = line_bits + _LEVEL_BITS
    recurring = _recurring_tags(
        _pack_ngram_entries(entries, n_packets, tag_bits), tag_bits
    )
    candidates, pairs = _find_candidates(recurring, size, config, save)

    lines = save(
        apply_bloom_filter(
            lines.withColumn("short", hash_prefix), candidates, ["short"]
        ).join(candidates, "short")
    )
    for side in "ab":
        pairs = pairs.join(
            lines.select("short", "line").toDF(f"short_{side}", side), f"short_{side}"
        )
    return lines.drop("short"), pairs.filter(F.col("a") != F.col("b")).select("a", "b")


def _pack_ngram_entries(entries: DataFrame, n_packets: int, tag_bits: int) -> DataFrame:
    """Pack entries into sorted arrays of longs (n-gram hash, then tag), so that equal n-grams are adjacent.

    There is one entry per word in the corpus, and shuffling and sorting them as rows costs several times more.
    ``common`` entries need not be co-located, so they get hash zero and are spread across all packets.
    """
    entry = (
        F.when(F.col("common"), 0)
        .otherwise(F.shiftleft("gram", tag_bits))
        .bitwiseOR(F.col("tag"))
    )
    packet_hash = F.when(F.col("common"), F.hash("gram", "tag")).otherwise(
        F.hash("gram")
    )
    keyed = entries.select(
        F.pmod(packet_hash, F.lit(n_packets)).alias("address"), entry.alias("entry")
    )
    return keyed.groupBy("address").agg(
        F.sort_array(F.collect_list("entry")).alias("packet")
    )


def _recurring_tags(packets: DataFrame, tag_bits: int) -> DataFrame:
    """Return ``(tag, partner)`` for entries sharing a rare n-gram, and ``(tag, null)`` for each frequent entry.

    An entry is frequent (``widespread``) if an entry ``RARE_UP_TO`` positions away has the same n-gram. Any two
    entries of an n-gram are therefore either both frequent or emitted as a pair.
    """
    pos = F.col("at")
    step = F.col("step")
    gram = F.shiftright("entry", tag_bits)

    def is_same_gram(index: Column) -> Column:
        return gram.eqNullSafe(F.shiftright(F.get("packet", index), tag_bits))

    def is_frequent(index: Column) -> Column:
        return (
            (gram == 0)
            | is_same_gram(index - RARE_UP_TO)
            | is_same_gram(index + RARE_UP_TO)
        )

    entries = packets.select(
        "packet", F.posexplode_outer("packet").alias("at", "entry")
    )
    recurring = entries.withColumn("widespread", is_frequent(pos)).filter(
        is_same_gram(pos + 1) | F.col("widespread")
    )
    steps = recurring.withColumn(
        "step", F.explode_outer(F.lit(list(range(RARE_UP_TO))))
    )
    is_pair = is_same_gram(pos + step) & ~(
        F.col("widespread") & is_frequent(pos + step)
    )
    matches = steps.filter(F.when(step == 0, F.col("widespread")).otherwise(is_pair))
    tag_mask = (1 << tag_bits) - 1
    partner = F.when(step > 0, F.get("packet", pos + step).bitwiseAND(tag_mask))
    return matches.select(
        F.col("entry").bitwiseAND(tag_mask).alias("tag"), partner.alias("partner")
    )


def _find_candidates(
    recurring: DataFrame, size: int, config: LineMatchConfig, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return lines ``(short, indexed)`` and pairs ``(short_a, short_b)`` with enough n-gram overlap to be similar.

    Two similar lines either share a minimum number of rare n-grams and are paired, or both have enough frequent
    n-grams to need indexing. The minimum filters out the many pairs that share an n-gram by chance.
    """

    def length_level(tag: str) -> Column:
        return F.col(tag).bitwiseAND((1 << _LEVEL_BITS) - 1)

    def min_words(tag: str) -> Column:
        return F.ceil(F.pow(2.0, length_level(tag) / _LEVEL_STEPS) - 1e-6)

    def min_overlap(n_words: Column) -> Column:
        n_grams = n_words + (2 * _padding_size(size) - size + 1)
        return F.greatest(n_grams - config.spoilable(n_words, size), F.lit(1))

    def min_rare_overlap(n_words: Column) -> Column:
        return F.least(min_overlap(n_words), F.shiftright(min_overlap(n_words), 3) + 2)

    def needs_index(tag: str) -> Column:
        return F.col(f"{tag}_hits") > min_overlap(min_words(tag)) - min_rare_overlap(
            min_words(tag)
        )

    is_unpaired = F.isnull("partner")
    longer_len = F.col("longer")
    max_level_gap = math.floor(1e-6 - _LEVEL_STEPS * math.log2(config.similarity)) + 1
    filtered = recurring.filter(
        is_unpaired
        | (F.abs(length_level("tag") - length_level("partner")) <= max_level_gap)
    )
    counts = filtered.groupBy("tag", "partner").count()
    counts = with_columns_no_pushdown(
        counts, {"longer": F.greatest(min_words("tag"), min_words("partner"))}
    )
    with session_settings(recurring.sparkSession, _SMALL_SPLITS):
        counts = save(
            counts.filter(
                is_unpaired | (F.col("count") >= min_rare_overlap(longer_len))
            )
        )

    hits = counts.filter(is_unpaired).select("tag", F.col("count").alias("tag_hits"))
    pairs = counts.filter(~is_unpaired)
    pairs = (
        pairs.join(hits, "tag", "left")
        .join(hits.toDF("partner", "partner_hits"), "partner", "left")
        .fillna(0)
    )
    has_min_overlap = F.col("count") + F.least(
        "tag_hits", "partner_hits"
    ) >= min_overlap(longer_len)
    pairs = pairs.filter(
        has_min_overlap & ~(needs_index("tag") & needs_index("partner"))
    )
    short_a, short_b = (F.shiftright(tag, _LEVEL_BITS) for tag in ("tag", "partner"))
    pairs = save(
        pairs.select(short_a, short_b, longer_len >= LONG_LINE_WORDS).toDF(
            "short_a", "short_b", "indexed"
        )
    )

    paired_lines = pairs.select(
        F.explode(F.array("short_a", "short_b")).alias("short"), "indexed"
    )
    candidates = paired_lines.union(
        hits.filter(needs_index("tag")).select(short_a, F.lit(True))
    )
    return save(
        candidates.groupBy("short").agg(F.max("indexed").alias("indexed"))
    ), pairs.filter(~F.col("indexed"))


def _min_rank_sketch() -> Column:
    """Return the lowest-rank sketch in a group, aggregating field by field to avoid a sort-based aggregate."""
    sort_key = F.shiftleft(
        F.col("sketch.rank").cast("long"), 32
    ) + F.shiftrightunsigned("sketch.line", 32)
    return F.struct(
        *(
            F.min_by(f"sketch.{field}", sort_key).alias(field)
            for field in ("rank", "line", "n_words")
        )
    )


def _bucket_members(
    lines: DataFrame, config: LineMatchConfig, save: SaveFn
) -> DataFrame:
    """Return ``(bucket, sketch, leader)`` for each ``indexed`` line's prefix: its ``spoilable + 1`` rarest n-grams.

    Similar lines always share a bucket, and only the first shared bucket is needed. A bucket is therefore skipped
    if its n-gram occurs in a single line, or if all its lines have the same previous bucket.

    The leader is the line with the fewest rarer n-grams. It has the least unique content, so resembles most others.
    """
    size, hash_bits = config.gram_size(2), 51
    entries = _explode_ngrams(_pad_lines(lines.filter("indexed"), size), size)
    entries = entries.withColumn("gram", F.shiftrightunsigned("gram", 64 - hash_bits))
    # Store the n-gram frequency in the high bits of the bucket id, so that ids sort rarest first.
    frequency = _log_quantise(F.count("*"), 64, 63 - hash_bits).alias("frequency")
    grams = entries.groupBy("gram").agg(
        frequency, (F.min("line") != F.max("line")).alias("is_shared")
    )
    shared_entries = entries.join(
        save(grams.filter("is_shared").drop("is_shared")), "gram"
    )
    bucket = F.shiftleft("frequency", hash_bits) + F.col("gram")
    by_line = (
        shared_entries.select("line", "n_words", bucket.alias("bucket"))
        .repartition("line")
        .groupBy("line")
    )
    collected = by_line.agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list("bucket")).alias("buckets"),
    )

    n_words, pos = F.col("n_words"), F.col("at")
    exploded = collected.select(
        "*", F.posexplode_outer("buckets").alias("at", "bucket")
    )
    rank = n_words + (size - 1) - F.size("buckets") + pos
    ranked = exploded.withColumns(
        {"rank": rank, "previous": F.coalesce(F.get("buckets", pos - 1), "line")}
    )
    in_prefix = (F.col("rank") <= config.spoilable(n_words, size)) & (
        F.col("previous") != F.col("bucket")
    )
    sketch = F.struct("rank", "line", "n_words", "previous").alias("sketch")
    members = save(ranked.filter(in_prefix).select("bucket", sketch))

    is_needed = F.min("sketch.previous") != F.max("sketch.previous")
    buckets = members.groupBy("bucket").agg(
        _min_rank_sketch().alias("leader"), is_needed.alias("is_needed")
    )
    return save(
        members.join(save(buckets.filter("is_needed").drop("is_needed")), "bucket")
    )


def _cluster_similar_lines(
    lines: DataFrame, direct_pairs: DataFrame, config: LineMatchConfig, save: SaveFn
) -> DataFrame:
    """Return connected components of similar lines as ``(node, component)``, without an all-pairs comparison.

    ``direct_pairs`` are verified as given. Indexed lines are compared within their buckets, in three passes.
    First, each line is compared only with its bucket leaders, which connects a cluster of any size in linear time.
    A leader may not belong to that cluster, so the second pass uses one from the bucket's largest group.
    Finally, lines still outside that group are compared with the rest of the bucket, so no cross-group edge is missed.
    """

    def merge_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = _verified(pairs, lines, config, save)
        merges = connected_components(
            relabel(relabel(edges, "a", groups), "b", groups), save
        )
        return save(relabel(groups, "component", merges).union(merges).distinct())

    members = _bucket_members(lines, config, save)
    candidates = direct_pairs.union(_pairs_with_leaders(members, config))
    groups = connected_components(_verified(candidates, lines, config, save), save)
    members = _get_unresolved_buckets(members, groups, save)
    if members.isEmpty():
        return groups
    groups = merge_groups(
        groups, _pairs_with_leaders(members.filter("outside"), config)
    )
    members = _get_unresolved_buckets(members, groups, save)
    return (
        groups
        if members.isEmpty()
        else merge_groups(groups, _get_cross_group_pairs(members, lines, config, save))
    )


def _pairs_with_leaders(members: DataFrame, config: LineMatchConfig) -> DataFrame:
    sketch, leader = F.col("sketch"), F.col("leader")
    pairs = members.filter(
        (sketch["line"] != leader["line"]) & config.may_match(sketch, leader)
    )
    return pairs.select(sketch["line"].alias("a"), leader["line"].alias("b")).distinct()


def _get_unresolved_buckets(
    members: DataFrame, groups: DataFrame, save: SaveFn
) -> DataFrame:
    """Drop the already compared leaders and return the members of buckets that can still connect two groups.

    Each row has its ``group``, whether it is ``outside`` the bucket's largest group, and that group's ``leader``.
    """
    remaining = members.filter(F.col("sketch.line") != F.col("leader.line"))
    grouped = save(
        relabel(
            remaining.select("bucket", "sketch", F.col("sketch.line").alias("group")),
            "group",
            groups,
        )
    )
    group_stats = grouped.groupBy("bucket", "group").agg(
        F.count("*").alias("size"),
        _min_rank_sketch().alias("leader"),
        F.min("sketch.previous").alias("low"),
        F.max("sketch.previous").alias("high"),
    )
    buckets = group_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "group", "leader")).alias("largest"),
        F.ceil(F.sum("size") / TILE_LINES).alias("tiles"),
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    unresolved = grouped.join(save(buckets.filter("is_open")), "bucket")
    is_outside = (F.col("group") != F.col("largest.group")).alias("outside")
    return save(
        unresolved.select(
            "bucket", "tiles", "sketch", "group", is_outside, "largest.leader"
        )
    )


def _get_cross_group_pairs(
    members: DataFrame, lines: DataFrame, config: LineMatchConfig, save: SaveFn
) -> DataFrame:
    members = members.drop("leader").withColumn("line", F.col("sketch.line"))
    enriched = members.join(
        save(_build_word_bitmasks(apply_bloom_filter(lines, members, ["line"]))), "line"
    )

    a = (
        enriched.filter("outside")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .alias("a")
    )
    b = enriched.withColumn("tile", F.pmod("line", "tiles")).alias("b")
    is_canonical_order = ~F.col("b.outside") | (F.col("a.group") < F.col("b.group"))
    is_new_pair = F.col("a.sketch.previous") != F.col("b.sketch.previous")
    may_match = config.may_match(F.col("a.sketch"), F.col("b.sketch"))
    has_min_overlap = config.share_enough_words(
        F.col("a.word_set"), F.col("b.word_set")
    )
    pairs = a.join(b, ["bucket", "tile"]).filter(
        is_canonical_order & is_new_pair & may_match & has_min_overlap
    )
    return pairs.select(
        F.col("a.line").alias("a"), F.col("b.line").alias("b")
    ).distinct()


def _build_word_bitmasks(lines: DataFrame) -> DataFrame:
    """Return ``(line, word_set)``: the word count, and bitmasks in which each word occurrence sets one bit."""
    words = lines.repartition("line").select(
        "line", F.explode(F.split("words", " ")).alias("word")
    )
    word_counts = words.groupBy("line", F.xxhash64("word").alias("word")).count()
    occurrences = word_counts.withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1), "count"))
    )
    positions = occurrences.select(
        "line",
        F.pmod(F.hash("word", "occurrence"), F.lit(64 * len(_MASKS))).alias("place"),
    )
    mask_idx = F.shiftright("place", 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64)
    masks = (
        F.bit_or(F.when(mask_idx == i, bit).otherwise(0)).alias(mask)
        for i, mask in enumerate(_MASKS)
    )
    return positions.groupBy("line").agg(
        F.struct(F.count("*").alias("n_words"), *masks).alias("word_set")
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, config: LineMatchConfig, save: SaveFn
) -> DataFrame:
    """Return the pairs that match. Each word is hashed to one character, so ``levenshtein`` counts word edits."""
    pairs = save(pairs)
    candidates = apply_bloom_filter(
        lines, pairs.select(F.explode(F.array("a", "b")).alias("line")), ["line"]
    )
    points = F.transform(F.split("words", " "), _as_code_point)
    encoded = save(
        candidates.select(
            "line",
            F.decode(F.unhex(F.array_join(points, "")), "UTF-32").alias("spelling"),
        )
    )

    a, b = F.col("spelling_a"), F.col("spelling_b")
    joined = pairs.join(encoded.toDF("a", "spelling_a"), "a").join(
        encoded.toDF("b", "spelling_b"), "b"
    )
    # Edit distance takes quadratic time, so strip the common prefix and suffix, which do not affect it.
    trimmed = with_columns_no_pushdown(
        joined, {"allowed": config.allowed_edits(F.length(a), F.length(b))}
    )
    for end, other_end in (F.left, F.right), (F.right, F.left):
        trimmed = with_columns_no_pushdown(
            trimmed.drop("shared"), {"shared": _common_affix_length(a, b, end)}
        )
        remainders = (
            other_end(line, F.length(line) - F.col("shared")) for line in (a, b)
        )
        trimmed = trimmed.withColumns(
            dict(zip(("spelling_a", "spelling_b"), remainders))
        )
    narrow, wide = (
        F.call_function("levenshtein", a, b, F.expr(band))
        for band in ("least(allowed, 32)", "allowed")
    )
    return trimmed.filter(
        (narrow >= 0) | ((F.col("allowed") > 32) & (wide >= 0))
    ).select("a", "b")


def _common_affix_length(
    a: Column, b: Column, end: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix or suffix, as selected by ``end``, using binary search."""
    min_len = F.least(F.length(a), F.length(b))

    def extend_match(matched_len: Column, bit: Column) -> Column:
        candidate_len = matched_len + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            end(a, candidate_len) == end(b, candidate_len), candidate_len
        ).otherwise(matched_len)

    return F.least(
        F.aggregate(
            F.sequence(F.log2(min_len + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend_match,
        ),
        min_len,
    )


def _as_code_point(word: Column) -> Column:
    """Hash a word to one of the 2**20 supplementary Unicode code points, as hexadecimal UTF-32."""
    return F.lpad(F.hex(F.xxhash64(word).bitwiseAND(0xFFFFF) + 0x10000), 8, "0")
