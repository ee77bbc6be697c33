"""Test that each corpus job returns one row per input row and matches any reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridetide.llm import jobs
from tests.helpers import assert_same_rows
from tests.llm.corpora import run_sql

JOBS = [
    "warc_round_trip",
    "quality_verdicts",
    "language_predictions",
    "piece_encodings",
    "source_mix",
    "personal_data_spans",
    "repeated_passages",
    "deduplicated_lines",
    "exact_duplicate_groups",
    "near_duplicate_classes",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently and yield their futures, as one job on small tables leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return getattr(jobs, name)(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_corpus_job"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def test_corpus_job(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    actual = results[tables, name].result()
    ids_sql = (
        "SELECT page_id FROM pages"
        if name == "warc_round_trip"
        else "SELECT doc_id FROM documents"
    )
    assert_same_rows(actual.select([0]), run_sql(data_dir, ids_sql))
    if reference_sql := getattr(jobs, f"{name.upper()}_SQL", None):
        assert_same_rows(actual, run_sql(data_dir, reference_sql))
