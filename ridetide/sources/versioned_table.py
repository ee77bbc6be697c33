"""Versioned Parquet tables that support read-modify-write updates.

Spark cannot overwrite a folder that it is reading, and an overwrite that fails halfway loses the table. Each
write therefore goes to a new folder, ``version=<number>_<label>/``, which is committed once Spark writes its
success marker. The label identifies the change, so a retried job can skip one that is already applied.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridetide.sources.files import Folder


class VersionedTable:
    """A single-writer table that is overwritten in full or by partition.

    Args:
        partition_by: The partition column, which must be in the schema. If set, a write replaces only the
            partitions present in its data and leaves the files of all other partitions untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = partition_by
        self._own_versions: list[str] = []

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current rows, optionally only for the given partition values. A missing table reads as empty."""
        folders = self._current()
        partition_values = (
            folders.keys()
            if partitions is None
            else folders.keys() & set(map(str, partitions))
        )
        return self._folder.read(
            [folders[value] for value in sorted(partition_values)], self._schema
        )

    def write(self, df: DataFrame, label: str) -> None:
        """Commit the rows as a new version tagged with ``label``."""
        if not re.fullmatch(r"[A-Za-z0-9-]+", label):
            raise ValueError(
                f"A label holds only letters, digits and hyphens: {label!r}"
            )
        version_numbers = [
            int(name.removeprefix("version=").split("_")[0])
            for name in self._folder.find("version=*")
        ]
        version = f"version={max(version_numbers, default=0) + 1:010d}_{label}"
        df = df.select(self._schema.names)
        if self._partition_by is None:
            writer = df.write
        else:
            writer = df.hint("rebalance", self._partition_by).write.partitionBy(
                self._partition_by
            )
        self._folder.write(version, writer.format("parquet"))
        self._own_versions.append(version)

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [version.split("_")[1] for version in self._folder.finished("version=*")]

    def last_label(self) -> str | None:
        """Return the label of the latest committed version, without inspecting older versions."""
        latest_version = self._newest()
        return latest_version and latest_version.split("_")[1]

    def is_new(self) -> bool:
        """Return True if no version has been committed yet."""
        return self._newest() is None

    def retired_folders(self) -> list[str]:
        """Return the paths of fully superseded versions. New readers never open them, so the owner can delete them."""
        committed_versions = self._folder.finished("version=*")
        active_versions = {name.split("/")[0] for name in self._current().values()}
        return [
            self._folder / version
            for version in committed_versions[:-1]
            if version not in active_versions
        ]

    def drop_own_history(self, keep: int) -> None:
        """Delete superseded versions written by this instance, retaining its latest ``keep`` for slow readers."""
        old_versions = self._own_versions[: max(len(self._own_versions) - keep, 0)]
        active_versions = (
            {name.split("/")[0] for name in self._current().values()}
            if old_versions
            else set()
        )
        for version in set(old_versions) - active_versions:
            self._folder.remove_own(version)
            self._own_versions.remove(version)

    def _current(self) -> dict[str, str]:
        """Map each partition value to its current folder. An unpartitioned table uses the empty string as its key."""
        if self._partition_by is None:
            return {"": latest_version} if (latest_version := self._newest()) else {}
        committed_versions = set(self._folder.finished("version=*"))
        folders_oldest_first = self._folder.find(f"version=*/{self._partition_by}=*")
        return {
            name.split("=")[-1]: name
            for name in folders_oldest_first
            if name.split("/")[0] in committed_versions
        }

    def _newest(self) -> str | None:
        return next(
            (
                name
                for name in reversed(self._folder.find("version=*"))
                if self._folder.finished(name)
            ),
            None,
        )
