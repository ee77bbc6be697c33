"""Test that every stage of the corpus pipeline is reflected in the final output."""

from collections import Counter
from random import Random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ridetide.llm import jobs, tables
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_conflicting_columns,
    words,
    write_corpus,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(1)
    original_words = words(rng, 60)
    banner = "accept all cookies"
    rows = [
        (
            n,
            f"{banner}\n{generate_random_text(rng, 200)}",
            "en",
            "small" if n < 10 else "hot",
        )
        for n in range(300)
    ]
    rows += [
        (300, "12345 !!!", "en", "small"),
        (301, " ".join(original_words), None, "small"),
        (302, " ".join(original_words), "en", "small"),
        (
            303,
            "\n".join(" ".join(original_words[i : i + 6]) for i in range(0, 60, 6)),
            "en",
            "small",
        ),
    ]
    tokenizer = SentencePieceProcessor(
        model_proto=jobs.load_default_piece_model().serialized
    )
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in result}

    assert {row.doc_id for row in result if row.source == "small"} == {*range(10), 301}
    assert 200 < Counter(row.source for row in result)["hot"] < 270
    assert [doc_id for doc_id, text in texts.items() if banner in text] == [0]
    assert texts[301] == " ".join(original_words) and {row.lang for row in result} == {
        "en"
    }
    assert all(
        row.n_chars == len(texts[row.doc_id]) and row.n_tokens == len(row.token_ids)
        for row in result
    )


def test_near_duplicate_with_multiple_edited_lines_is_fully_removed(spark):
    rng = Random(2)
    lines = [words(rng, size) for size in (40, 10, 15, 20, 30, 60)]
    edited_lines = [
        lines[0],
        *(
            [word if i % 8 != 3 else "edit" for i, word in enumerate(line)]
            for line in lines[1:]
        ),
    ]
    original, near_duplicate = (
        "\n".join(map(" ".join, text)) for text in (lines, edited_lines)
    )
    cleaned = corpus_pipeline.drop_repeated_lines(
        spark, corpus(spark, [(1, original), (2, near_duplicate)]), ""
    )
    deduplicated = corpus_pipeline.drop_near_copies(
        spark, tables.save_result(cleaned), ""
    )
    assert [(row.doc_id, row.text) for row in deduplicated.collect()] == [(1, original)]


def test_every_stage_handles_edge_case_rows_in_isolation(spark, odd_corpus_dir):
    docs = with_conflicting_columns(corpus(spark, make_edge_case_documents()))
    for name, stage in corpus_pipeline.STAGES:
        result = tables.save_result(stage(spark, docs, odd_corpus_dir))
        assert 0 < result.count() <= len(make_edge_case_documents())
        assert (
            name == "sentencepiece"
            or result.dtypes == tables.documents(spark, odd_corpus_dir).dtypes
        )


def test_encoding_preserves_source_mix_order(spark):
    rows = [(n, "word " * (9000 if n % 50 == 0 else n)) for n in range(200)]
    sorted_docs = tables.save_result(
        corpus(spark, rows)
        .repartitionByRange(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    encoded = corpus_pipeline.encode_pieces(spark, sorted_docs, "")
    assert dict(encoded.select("doc_id", "position").collect()) == {
        n: n for n in range(200)
    }


def test_line_deduplication_scales_to_documents_with_many_lines(spark):
    lines = [f"line{i}" for i in range(100_000)]
    docs = corpus(spark, [(1, "\n".join([*lines, lines[0]]))])
    assert (
        corpus_pipeline.drop_repeated_lines(spark, docs, "").first().text.splitlines()
        == lines
    )


def test_unlabelled_documents_are_not_all_rejected(spark):
    docs = corpus(spark, [(1, "some words"), (2, "42"), (3, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
