"""Predefined corpus jobs. Each applies one operator to a full table in ``data_dir`` and returns one row per input row.

Jobs that can be expressed in plain SQL are followed by the equivalent DuckDB query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm import language_id, mixing, pii, sentence_pieces, tables, warc
from ridetide.llm.exact_dedup import find_exact_duplicates, lowercase_ascii
from ridetide.llm.jaccard_join import cluster_near_duplicates
from ridetide.llm.line_dedup import dedup_lines
from ridetide.llm.piece_model import PieceModel
from ridetide.llm.pii_patterns import PATTERN_KINDS
from ridetide.llm.quality import score_quality
from ridetide.llm.substring_dedup import remove_duplicate_substrings
from ridetide.sources.scratch import new_scratch_path


def load_default_piece_model(folder: str | None = None) -> PieceModel:
    """Load the 32,000-piece SentencePiece model from ``folder``, falling back to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back the record metadata."""
    archive_dir = output or new_scratch_path(spark, "warc")
    warc.write_archives(tables.pages(spark, data_dir), archive_dir)
    records = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    resolved = warc.resolve_revisits(records.drop("payload"), shared=["payload_bytes"])
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
       if(page_id IS NOT DISTINCT FROM first_id, NULL, first_id) AS refers_to
FROM hashed
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality as a posterior from rules whose accuracies are learned from the corpus."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(tables.documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language prototypes on a 75% training split and predict the language of every document."""
    docs = tables.documents(spark, data_dir).withColumn(
        "held_out", language_id.is_held_out(F.col("doc_id"))
    )
    prototypes = language_id.fit_prototypes(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(
        docs.fillna({"held_out": False}), prototypes, carry=["doc_id", "held_out"]
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether decoding reproduces the original text."""
    model = load_default_piece_model(tokenizer_dir)
    token_ids = F.col("token_ids")
    docs = tables.documents(spark, data_dir).withColumn(
        "text_hash", F.xxhash64(F.coalesce("text", F.lit("")))
    )
    round_trip = F.xxhash64(sentence_pieces.decode(token_ids, model)) == F.col(
        "text_hash"
    )
    encoded = sentence_pieces.encode(docs, model, carry=["doc_id", "text_hash"])
    return encoded.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        token_ids,
        round_trip.alias("round_trip"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents so that each source's share is proportional to the square root of its size."""
    docs = tables.documents(spark, data_dir)
    targets = mixing.compute_temperature_targets(docs)
    return mixing.mix_sources(docs, targets, sum(targets.values())).drop("text", "lang")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with per-kind counts and a digest of the validated pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    docs = tables.documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    count_cols = [
        (F.size(pattern_spans) - F.size(F.array_remove(pattern_spans["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    detections = pii.detect_pii(docs, pii.train_crf(docs))
    digest = F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *count_cols, digest, serialize_spans(F.col("spans")).alias("spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document, and hash each document's remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_substrings(tables.documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM placed
), judged AS (
    SELECT *, coalesce(place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY run), false) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
), totals AS (
    SELECT row_no, count(*) FILTER (is_removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM covered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (row_no)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return dedup_lines(tables.documents(spark, data_dir).select("doc_id", "text"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the document to keep in each group."""
    digest = F.sha2(lowercase_ascii(F.coalesce("text", F.lit(""))), 256)
    docs = tables.documents(spark, data_dir).withColumn("text_sha256", digest)
    flagged_docs = find_exact_duplicates(docs, carry=["text_sha256"])
    return flagged_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(tables.documents(spark, data_dir))
