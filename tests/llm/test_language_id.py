"""Test language profiles against a reference implementation, and prediction accuracy on held-out documents."""

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ridetide.llm import jobs, tables
from ridetide.llm.language_id import (
    HypervectorSpace,
    identify_languages,
    fit_prototypes,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)

LABELLED_DOCUMENTS = [
    (
        1,
        "the weather is fine and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das wetter ist schön und die kinder spielen mit ihren freunden im garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
]


def compute_expected_profile(text: str, space: HypervectorSpace) -> np.ndarray:
    normalized = re.sub(
        " +",
        " ",
        "".join(char if char.isalpha() else " " for char in f" {text.lower()} "),
    )
    profile = np.zeros(space.dimensions)
    for ngram, count in Counter(
        normalized[i : i + space.gram] for i in range(len(normalized) - space.gram + 1)
    ).items():
        vectors = space.letter_vectors(np.array([ord(char) for char in ngram]))
        profile += count.bit_length() * np.prod(
            [np.roll(v, shift) for shift, v in enumerate(vectors[::-1])], axis=0
        )
    return profile


def test_profiles_match_reference_implementation():
    texts = [(row[1] or "")[:3000] for row in make_edge_case_documents()] + [
        "a",
        "ab ba, AB!",
    ]
    for space in HypervectorSpace(), HypervectorSpace(dimensions=128, gram=2):
        expected = [compute_expected_profile(text, space) for text in texts]
        np.testing.assert_array_equal(
            space.bundle(texts, np.arange(len(texts)), len(texts)), expected
        )


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    predictions = jobs.language_predictions(spark, sample_dir).join(
        tables.documents(spark, sample_dir), "doc_id"
    )
    rows = predictions.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "some text", "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else "seen")
        for n in range(20)
    ]
    predictions = jobs.language_predictions(spark, write_corpus(tmp_path, rows))
    assert {row.lang_pred for row in predictions.collect()} == {"seen"}


def test_only_texts_without_letters_are_undetermined(spark):
    prototypes = fit_prototypes(
        corpus(
            spark, [*LABELLED_DOCUMENTS, (4, "123", "digits"), (5, "unlabelled", None)]
        )
    )
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "The friends are in the garden",
        "Die Kinder spielen",
        "дети в саду",
        "漢",
    ]
    docs = with_conflicting_columns(corpus(spark, enumerate(texts)))
    predictions = identify_languages(docs, prototypes).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "ru",
    ]
    assert (
        predictions[6].lang_pred in prototypes.languages
        and predictions[6].score < prototypes.chance_score
    )
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        0
    ].row == "mine"


def test_language_ties_are_broken_alphabetically(spark):
    docs = corpus(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions = identify_languages(docs, fit_prototypes(docs)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("a", 1)] * 2


def test_partitioning_does_not_change_the_prototypes(spark, sample_dir):
    docs = tables.documents(spark, sample_dir)
    repartitioned = docs.repartition(7, F.col("doc_id"))
    np.testing.assert_array_equal(
        fit_prototypes(docs).vectors, fit_prototypes(repartitioned).vectors
    )
