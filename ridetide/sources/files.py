"""Folder listing and marker file utilities for any Spark-supported file system (HDFS, object store, local disk)."""

from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"

# Spark creates at most one scan task per this many bytes, although decompression and JSON parsing
# can make much smaller inputs worth a separate task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 32 << 10


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def size(self, up_to: int) -> int:
        """Return the total bytes under this path or glob pattern, stopping early once ``up_to`` is reached."""
        total_bytes = 0
        for match in self._fs.globStatus(self._hadoop_path(self.path)) or []:
            files = self._fs.listFiles(match.getPath(), True)
            while files.hasNext():
                total_bytes += files.next().getLen()
                if total_bytes >= up_to:
                    return total_bytes
        return total_bytes

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the folder is missing."""
        statuses = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def finished(self, pattern: str) -> list[str]:
        """Return the matching subfolders that have a success marker from a completed ``write``."""
        return [
            marker.removesuffix(f"/{SUCCESS_MARKER}")
            for marker in self.find(f"{pattern}/{SUCCESS_MARKER}")
        ]

    def write(self, name: str, writer: DataFrameWriter) -> None:
        """Write to a new subfolder, then add a success marker even if Spark's committer does not."""
        writer.mode("errorifexists").save(self / name)
        self.mark(f"{name}/{SUCCESS_MARKER}")

    def read(
        self,
        names: list[str],
        schema: StructType,
        fmt: str = "parquet",
        **options: str | bool,
    ) -> DataFrame:
        """Read the named subfolders, including any ``key=value`` partition columns listed in the schema."""
        if not names:
            return create_empty_df(self._spark, schema)
        reader = (
            self._spark.read.format(fmt)
            .schema(schema)
            .options(basePath=self.path, **options)
        )
        return reader.load([self / name for name in names]).select(schema.names)

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._fs.createNewFile(self._hadoop_path(self / name))

    def write_text(self, name: str, text: str) -> None:
        """Write a short string to a new UTF-8 file."""
        with closing(self._fs.create(self._hadoop_path(self / name), False)) as file:
            file.write(text.encode())

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder."""
        if not self._fs.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"Could not move {self / name} to {self / new_name}")

    def remove_own(self, name: str) -> None:
        """Recursively delete a subfolder. Callers must only pass names they generated and wrote in the current run."""
        self._fs.delete(self._hadoop_path(self / name), True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty. Unlike ``createDataFrame``, this starts no Python workers."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def repartition_if_small(df: DataFrame, *paths: str) -> DataFrame:
    """Repartition to increase parallelism if every input path is too small for its scan to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_bytes = max(
        (
            Folder(df.sparkSession, path).size(up_to=cores * _MIN_SPLIT_BYTES)
            for path in paths
        ),
        default=0,
    )
    num_partitions = min(max_bytes // _MIN_BYTES_PER_TASK, cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > max_bytes // _MIN_SPLIT_BYTES + 1
        else df
    )
