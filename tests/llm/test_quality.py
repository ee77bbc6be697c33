"""Tests that quality metrics match brute force and the label model recovers rule accuracies and held-out labels."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridetide.llm import tables
from ridetide.llm.quality import (
    DEFAULT_RULES,
    LabellingRule,
    fit_label_model,
    score_quality,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)


def compute_expected_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def generate_valid_text(rng: Random) -> str:
    stop_words = "a of to in is it on by".split()
    return " ".join(f"{rng.choice(stop_words)} {word}" for word in words(rng, 60))


def test_quality_metrics_match_brute_force(spark):
    rng = Random(2)
    parts = ["a ", "b ", "a\n", "é#<\t", "\n", " \n", "abcdefgh", " "]
    rows = make_edge_case_documents() + [
        (
            100 + n,
            "".join(rng.choices(parts, [9, 9, 2, 1, 1, 1, 1, 1], k=rng.randrange(200))),
        )
        for n in range(300)
    ]
    scored_df = score_quality(with_conflicting_columns(corpus(spark, rows)))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    expected = Counter(
        (row[0], *compute_expected_quality_metrics(row[1])) for row in rows
    )
    assert Counter(map(tuple, scored_df.select(columns).collect())) == expected
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(3)
    sensitivity = np.array([0.97, 0.9, 0.8, 0.95, 0.6])
    specificity = np.array([0.9, 0.7, 0.85, 0.6, 0.5])
    is_high_quality = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_high_quality, sensitivity, specificity
    )
    votes = np.where(is_correct == is_high_quality, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.on_sound == pytest.approx(sensitivity, abs=0.02)
    assert model.on_junk == pytest.approx(specificity, abs=0.03)


def test_unreliable_rule_is_outvoted(spark):
    rng = Random(4)
    rows = [(n, generate_valid_text(rng)) for n in range(200)]
    rows += [
        (200 + n, " ".join(f"{word.upper()}###" for word in words(rng, 60)))
        for n in range(20)
    ]
    noisy_rule = LabellingRule(
        "arbitrary", "word_chars", "n_words", sound=(0, 3.95), tolerable=(0, 3.95)
    )
    scored_rows = score_quality(
        corpus(spark, rows), [*DEFAULT_RULES[:-1], noisy_rule]
    ).collect()
    assert sum(row.votes[-1] == -1 for row in scored_rows if row.doc_id < 200) > 40
    assert {row.doc_id for row in scored_rows if row.kept} == set(range(200))


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(5)
    assert (
        score_quality(corpus(spark, [(n, generate_valid_text(rng)) for n in range(50)]))
        .filter("NOT kept")
        .isEmpty()
    )


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet")).select(
        "doc_id", F.col("quality").alias("label")
    )
    scored_df = (
        score_quality(tables.documents(spark, str(data_dir)))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(
        scored_df.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
