"""Test exact duplicate grouping and the Bloom filter shared by several operators."""

from collections import Counter

from pyspark.sql import functions as F

from ridetide.llm.exact_dedup import find_exact_duplicates
from ridetide.llm.sieve import apply_bloom_filter
from tests.llm.corpora import corpus, with_conflicting_columns


def test_groups_duplicates_by_length_prefix_and_full_text(spark):
    texts = [
        "Same Text é",
        "same text é",
        "same text É",
        "same texu é",
        "some text é",
        "same text é ",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*enumerate(texts), (1, "SAME TEXT é"), (None, "some text é")])
    )
    assert Counter(
        map(
            tuple,
            find_exact_duplicates(docs, carry=["length"], prefix_chars=4)
            .drop("length")
            .collect(),
        )
    ) == {
        (0, 1, 3, False): 1,
        (1, 1, 3, True): 2,
        (2, 2, 1, True): 1,
        (3, 3, 1, True): 1,
        (4, 4, 2, True): 1,
        (None, 4, 2, False): 1,
        (5, 5, 1, True): 1,
        (6, 7, 2, False): 1,
        (7, 7, 2, True): 1,
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    counts_df = (
        apply_bloom_filter(df, df.filter("id % 10 = 0"), ["id"])
        .groupBy(F.col("id") % 10 == 0)
        .count()
    )
    counts = dict(counts_df.collect())
    assert counts[True] == 20_000 and counts.get(False, 0) < 200
