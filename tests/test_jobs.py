"""Check that every job matches its reference SQL on sample, edge-case and empty tables.

Jobs without reference SQL have dedicated tests; here they are only smoke-tested on the same inputs.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ridetide.plans import all_jobs
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, written_plans

JOBS = all_jobs()
SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def stored_steps(spark):
    with written_plans(spark) as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, stored_steps):
    """Yield a future per selected case. Jobs run concurrently because one job on small tables leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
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
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job(request, outcomes, tables, name):
    result_df, actual = outcomes[tables, name].result()
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert actual.num_rows > 0 or tables == "empty_dir"
    if SQL_BY_JOB[name]:
        assert_same_rows(
            actual, run_sql(request.getfixturevalue(tables), SQL_BY_JOB[name])
        )


def test_write_plans_have_no_unscalable_operators(outcomes, stored_steps):
    for future in outcomes.values():
        future.result()
    assert not [
        plan
        for plan in stored_steps
        for operator in UNSCALABLE_OPERATORS
        if operator in plan
    ]


def test_job_catalogue_matches_docstrings():
    catalogue = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", catalogue, re.MULTILINE)
    )
    assert documented_jobs == {
        name: job.__doc__.splitlines()[0] for name, job in JOBS.items()
    }
