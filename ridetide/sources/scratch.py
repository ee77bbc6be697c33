"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a lost machine never takes a finished step with it.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridetide.sources.files import Folder
from ridetide.sources.tables import write_table

_owned_folders: dict[str, Folder] = {}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. It is retained until ``release_scratch`` is called."""
    parent = Folder(spark, f"{_get_shared_folder(spark)}/ridetide")
    name = f"{purpose}-{uuid.uuid4().hex}"
    _owned_folders[name] = parent
    return parent / name


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch path that is deleted on exit. Use it only for data that is not read after the block."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _release(posixpath.basename(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back, so they are computed only once.

    Besides truncating lineage, this allows column pruning and gives the planner accurate size statistics, so
    the result is broadcast in a join only when it really is small.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "step"))


def release_scratch() -> None:
    """Delete the scratch folders created by this process. Call it once their results have been consumed."""
    for name in list(_owned_folders):
        _release(name)


def _release(name: str) -> None:
    if name in _owned_folders:
        _owned_folders.pop(name).remove_own(name)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridetide-"))
    return sc.getCheckpointDir()
