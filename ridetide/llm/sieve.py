"""A fixed-size Bloom filter that finds rows whose key may be in another table, without shuffling those rows.

Jobs use it to avoid shuffling wide rows that a later join does not need. There are no false negatives. The false
positive rate is roughly the fraction of bits set, so a saturated filter stops pruning but never drops a matching row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the bitmap, which caps the broadcast at 16 MB of values.
BLOOM_FILTER_WORDS = 1 << 20


def with_bloom_match(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column that is true for all rows whose keys are in ``keys_df``, plus a few false positives."""
    word_idx, bit_mask = _bloom_position(keys)
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    return joined_df.withColumn(
        output_col, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``keys_df``, plus a few false positives."""
    return (
        with_bloom_match(df, keys_df, keys, "_passes").filter("_passes").drop("_passes")
    )


def _bloom_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 6) % BLOOM_FILTER_WORDS, bit_mask
