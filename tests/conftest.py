"""Shared fixtures for the Spark session and the input table directories."""

import os
from pathlib import Path

import pytest

from ridetide.session import get_local_session
from ridetide.sources.scratch import release_scratch
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving and a half-hour offset exposes any dependency on the session time zone.
    session = get_local_session(
        settings={"spark.sql.session.timeZone": "America/St_Johns"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
