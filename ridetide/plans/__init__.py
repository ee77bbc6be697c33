"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data take an optional ``output`` directory, which defaults to a new scratch directory.

Where a job can be expressed in plain SQL, a DuckDB reference query follows it as ``<JOB_NAME>_SQL``. The query
is written for clarity rather than scale, and the tests check the job's result against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                jobs[name] = function
    return jobs
