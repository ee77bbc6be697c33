"""Exact deduplication that narrows candidates in stages: by length, then prefix hash, then full-text hash.

Uses only DataFrame operations and never shuffles document text.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetide.llm.sieve import apply_bloom_filter, with_bloom_match
from ridetide.llm.tables import (
    select_id_and_text,
    pack_columns,
    save_result,
    unpack_columns,
    working_tables,
)

_PREFIX_KEYS = ["length", "prefix_hash"]
_DEDUP_KEYS = [*_PREFIX_KEYS, "full_hash"]


def lowercase_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster than ``translate``, but equivalent only for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = 256
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark each group's largest ``doc_id`` as kept.

    Returns ``doc_id``, the columns named in ``carry``, ``keep_id``, ``group_size`` and ``kept`` for every row.
    The full SHA-256 hash is computed only for duplicate candidates: texts that share both their length and
    their first ``prefix_chars`` characters with another text.

    Null text is treated as empty. Duplicate rows each count towards ``group_size``, and rows that tie for the
    largest id are all kept. A null id sorts below all other ids.
    """
    text = F.col("text")
    keyed_df = select_id_and_text(
        docs, pack_columns(["doc_id", *carry]).alias("row")
    ).withColumns(
        {
            "length": F.octet_length(text),
            "prefix_hash": F.xxhash64(
                lowercase_ascii(F.substring(text, 1, prefix_chars))
            ),
        }
    )
    with working_tables() as save:
        prefix_keys_df = save(keyed_df.select(*_PREFIX_KEYS))
        same_length_df = apply_bloom_filter(
            prefix_keys_df, _find_duplicate_keys(prefix_keys_df, ["length"]), ["length"]
        )
        flagged_df = with_bloom_match(
            keyed_df,
            _find_duplicate_keys(same_length_df, _PREFIX_KEYS),
            _PREFIX_KEYS,
            "survives",
        )

        # Non-candidate rows are already known to be unique, so they don't need a full hash.
        full_hash = F.when(
            F.col("survives"), F.unhex(F.sha2(lowercase_ascii(text), 256))
        ).otherwise(F.lit(b""))
        hashed_df = save(
            flagged_df.select(
                "row", "doc_id", *_PREFIX_KEYS, full_hash.alias("full_hash")
            )
        )
        candidates_df = hashed_df.filter(F.length("full_hash") > 0)
        groups_df = candidates_df.groupBy(*_DEDUP_KEYS).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )

        result_df = hashed_df.join(
            save(groups_df.filter(F.col("group_size") > 1)), _DEDUP_KEYS, "left"
        ).withColumns(
            {
                "keep_id": F.coalesce("keep_id", "doc_id"),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
        result_df = result_df.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
        )
        return save_result(
            unpack_columns(result_df, "row", "keep_id", "group_size", "kept")
        )


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1)
