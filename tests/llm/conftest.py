"""Fixtures for the corpus table directories."""

import pytest

from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        make_edge_case_documents(),
        make_edge_case_pages(),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
