"""Tests that encoding and decoding match the SentencePiece library regardless of chunk boundaries."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as spec

from ridetide.llm import jobs, tables
from ridetide.llm.piece_lattice import Lattice
from ridetide.llm.piece_model import PieceModel
from ridetide.llm.sentence_pieces import viterbi_states, decode, encode
from tests.llm.corpora import corpus, make_edge_case_documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return jobs.load_default_piece_model()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


def generate_edge_case_texts(
    processor: SentencePieceProcessor, count: int
) -> list[str]:
    """Generate repetitive texts that cause tied or cascading merges, random piece concatenations and noise."""
    rng = Random(1)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(processor))
    ]
    concatenated = ["".join(rng.choices(pieces, k=60)) for _ in range(count)]
    runs = [
        " " * 203,
        "-" * 190,
        "a" * 301,
        "ab" * 99,
        "x" + " " * 77 + "y",
        "=*" * 70,
        "internationalization" * 12,
    ]
    noise = ["".join(rng.choices("  aeinst-=\n🙂é", k=200)) for _ in range(count)]
    return (
        runs + concatenated + [text.replace(" ", "") for text in concatenated] + noise
    )


def test_best_path_matches_sentencepiece_encoding(model, library):
    texts = ["", *generate_edge_case_texts(library, 1500)]
    assert Lattice(model).best_paths(
        [library.normalize(text) for text in texts]
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("chunk_chars", [32, 45])
def test_chunk_boundaries_inside_words_do_not_change_token_ids(
    spark, model, library, chunk_chars
):
    texts = generate_edge_case_texts(library, 15)
    rows = (
        encode(corpus(spark, enumerate(texts)), model, chunk_chars=chunk_chars)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == library.encode(texts)


def test_encodes_every_edge_case_row(spark, model, library):
    encoded_df = encode(
        with_conflicting_columns(corpus(spark, 2 * make_edge_case_documents())),
        model,
        carry=["doc_id", "row"],
    )
    expected = [
        (row[0], "mine", tuple(library.encode(row[1] or "")))
        for row in 2 * make_edge_case_documents()
    ]
    assert Counter(
        (doc_id, row, tuple(ids)) for doc_id, row, ids in encoded_df.collect()
    ) == Counter(expected)


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, library, sample_dir
):
    table = (
        jobs.piece_encodings(spark, sample_dir)
        .join(tables.documents(spark, sample_dir), "doc_id")
        .toArrow()
    )
    assert table["token_ids"].to_pylist() == library.encode(table["text"].to_pylist())
    assert all(table["round_trip"].to_pylist())


def test_unigram_encoding_uses_highest_scoring_path(spark, model, library):
    # Reuse the vocabulary as a unigram model with random scores.
    proto = spec.ModelProto.FromString(model.serialized)
    rng = Random(2)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(64, 1024) / 64
    unigram = PieceModel(proto.SerializeToString())
    texts = generate_edge_case_texts(library, 5)
    expected = SentencePieceProcessor(model_proto=unigram.serialized).encode(texts)
    encoded_df = encode(corpus(spark, enumerate(texts)), unigram, chunk_chars=40)
    actual = [row.token_ids for row in encoded_df.orderBy("doc_id").collect()]
    assert [unigram.scores[ids].sum() for ids in actual] == [
        unigram.scores[ids].sum() for ids in expected
    ]
    assert library.decode(actual) == texts


@pytest.mark.parametrize("chunks", [1, 2, 3, 6, 7])
def test_viterbi_states_match_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[path[i : i + 2]] for i, matrix in enumerate(matrices)
        ),
    )
    assert viterbi_states(matrices) == list(best_path)


def test_decode_handles_special_invalid_and_null_ids(spark, model, library):
    ids = library.encode("Hello\n wörld 🙂")
    cases = [
        None,
        [],
        [1, *ids, 2],
        [*ids, 0],
        [*ids, 3 + 0xC3],
        [*ids, -1],
        [*ids, None],
        [*ids, 10**6],
    ]
    df = spark.createDataFrame(enumerate(cases), "n int, ids array<int>").orderBy("n")
    actual = [row[0] for row in df.select(decode(F.col("ids"), model)).collect()]
    assert actual == [
        None,
        "",
        *library.decode(cases[2:5]),
        *[library.decode(cases[3])] * 3,
    ]
