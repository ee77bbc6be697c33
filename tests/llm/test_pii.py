"""Tests for PII pattern matching against reference regexes, and CRF detection from context and repeated mentions.

All names, addresses, numbers and keys in this module are synthetic test data.
"""

import hashlib
import re
from collections import Counter
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from ridetide.llm import jobs, tables
from ridetide.llm.pii import detect_pii, train_crf
from ridetide.llm.pii_examples import inject_synthetic_pii
from ridetide.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from ridetide.llm.skip_chain import SkipChainCrf, Graph
from tests.llm.corpora import (
    corpus,
    make_edge_case_documents,
    generate_random_text,
    with_conflicting_columns,
    write_corpus,
)


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            int(d) if i % 2 == 0 else int("0246813579"[int(d)])
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_expected_pii_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda _, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_fuzz_text(rng: Random, extra_chars: str = "") -> str:
    parts = [
        "1",
        "25",
        "007",
        "4111",
        "300",
        ".",
        ".9",
        " ",
        "-",
        "+",
        "@",
        "a",
        "b.c",
        "(",
        ")",
        *extra_chars,
    ]
    return "".join(rng.choices(parts, [rng.random() ** 3 for _ in parts], k=120))


@pytest.fixture(scope="module")
def field(spark, sample_dir) -> SkipChainCrf:
    return train_crf(tables.documents(spark, sample_dir))


def find_non_pattern_matches(
    spark, field: SkipChainCrf, text: str
) -> list[tuple[str, str]]:
    spans = detect_pii(corpus(spark, [(1, text)]), field).first().spans
    return [
        (span.kind, text[span.start : span.end])
        for span in spans
        if not span.by_pattern
    ]


def test_pattern_spans_match_reference_regexes():
    rng, kind_counts = Random(1), Counter()
    for text in (generate_fuzz_text(rng) for _ in range(4000)):
        assert list(find_pattern_spans(text.encode())) == find_expected_pii_spans(text)
        kind_counts.update(kind for kind, _, _ in find_expected_pii_spans(text))
    assert min(kind_counts[kind] for kind in PATTERN_KINDS) > 50


def test_pattern_matching_runs_in_linear_time_on_very_long_words():
    assert not list(
        find_pattern_spans(b"@" + b"a" * 10**6 + b" " + b"7" * 10**6 + b".1.1.1")
    )


def test_job_reports_pattern_spans_as_code_point_offsets(spark, tmp_path):
    rng = Random(2)
    texts = [generate_fuzz_text(rng, "é🙂") for _ in range(300)]
    for row in jobs.personal_data_spans(
        spark, write_corpus(tmp_path, enumerate(texts))
    ).collect():
        spans = sorted(
            find_expected_pii_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in PATTERN_KINDS}) == Counter(
            span[0] for span in spans
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected


@pytest.mark.parametrize(
    "skips, error", [([(0, 3)], 0.005), ([(0, 3), (1, 4)], 0.05)], ids=["tree", "loop"]
)
def test_belief_propagation_matches_exact_marginals(skips, error):
    rng = np.random.default_rng(3)
    edges = [(0, 1), (1, 2), (3, 4)], skips
    crf = SkipChainCrf(
        pd.Index(range(5)), rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3))
    )
    exact = np.zeros((3, 5))
    for labels in product(range(3), repeat=5):
        pairwise_score = sum(
            crf.pairwise[kind, labels[a], labels[b]]
            for kind in (0, 1)
            for a, b in edges[kind]
        )
        exact[labels, range(5)] += np.exp(
            crf.unary[range(5), labels].sum() + pairwise_score
        )
    graph = Graph(
        np.arange(5)[:, None],
        tuple(tuple(np.array(edge_list).T) for edge_list in edges),
    )
    np.testing.assert_allclose(
        crf.marginals(graph), exact / exact.sum(axis=0), atol=error
    )


def test_detects_distant_mention_without_context_only_via_skip_edge(spark, field):
    filler = generate_random_text(Random(4), 3000)
    text = f"we saw Okafor leave {filler} and asked Dr. Okafor about it {filler} then OKAFOR came back"
    assert find_non_pattern_matches(spark, field, text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    assert find_non_pattern_matches(spark, field, text.replace("Dr.", "the")) == []
    linear_chain_crf = replace(
        field, pairwise=field.pairwise * np.float32([[[1]], [[0]]])
    )
    assert find_non_pattern_matches(spark, linear_chain_crf, text) == [
        ("name", "Okafor")
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "we asked Dr. Okafor about it and later okafor came back",
            [("name", "Okafor"), ("name", "okafor")],
        ),
        ("log in using password: correctHorse and wait", [("secret", "correctHorse")]),
        (
            "we asked Dr. 王小明 about it and later 王小明 came back",
            [("name", "王小明")] * 2,
        ),
        ("please contact us if the password is wrong or call home", []),
    ],
    ids=["lower case", "letters only", "script without case", "plain words"],
)
def test_detection_does_not_require_uppercase_or_digits(spark, field, text, expected):
    assert find_non_pattern_matches(spark, field, text) == expected


def test_disambiguates_values_by_context_and_matches_across_separator_formats(
    spark, field
):
    text = (
        'set token = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c" after commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 then '
        "call 202-555-0143 about order 303-555-0188 or later try 202.555.0143 again"
    )
    assert find_non_pattern_matches(spark, field, text) == [
        ("secret", "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c"),
        ("phone", "202-555-0143"),
        ("phone", "202.555.0143"),
    ]


def test_detects_injected_pii_in_held_out_documents_with_few_false_positives(
    spark, field, data_root
):
    held_out_df = tables.documents(spark, str(data_root / "sf0.1")).where(
        "doc_id >= 1000 AND NOT text RLIKE '[0-9@]'"
    )
    assert (
        detect_pii(held_out_df, field).where("size(spans) > 0").count()
        <= 0.002 * held_out_df.count()
    )

    rng = Random(99)
    examples = [
        inject_synthetic_pii(row.text, rng, values=2)
        for row in held_out_df.orderBy("doc_id").take(400)
    ]
    expected = {
        (n, kind, len(text[:start].decode()), len(text[:end].decode()))
        for n, (text, spans) in enumerate(examples)
        for kind, start, end in spans
    }
    detected_df = detect_pii(
        corpus(spark, [(n, text.decode()) for n, (text, _) in enumerate(examples)]),
        field,
    )
    actual = {
        (row.doc_id, span.kind, span.start, span.end)
        for row in detected_df.collect()
        for span in row.spans
    }
    assert len(actual & expected) > 0.9 * len(actual) and len(
        actual & expected
    ) > 0.85 * len(expected)


def test_detects_unlabelled_secrets_in_training_corpus(spark, field, sample_dir):
    secrets_df = tables.documents(spark, sample_dir).where(
        "text RLIKE 'token = \"[0-9a-f]{40}'"
    )
    detected_kinds = [
        {span.kind for span in row.spans}
        for row in detect_pii(secrets_df, field).collect()
    ]
    assert detected_kinds and all("secret" in kinds for kinds in detected_kinds)


def test_edge_case_rows_have_no_spans(spark, field):
    rows = detect_pii(
        with_conflicting_columns(corpus(spark, make_edge_case_documents())), field
    ).collect()
    assert [row.spans for row in rows] == [[]] * len(make_edge_case_documents())
