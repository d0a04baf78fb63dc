"""Hadoop file system helpers that work on any storage Spark can write to."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def filter_existing_paths(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not locations:
        return []
    file_system = _get_filesystem_and_path(spark, locations[0])[0]
    path_class = _get_hadoop_path_class(spark)
    return [
        location for location in locations if file_system.exists(path_class(location))
    ]


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's file count and total size in bytes."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path, True).close()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and return its fully qualified path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    return qualify_path(spark, location)


def create_isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that cannot commit leftover task output from an earlier, killed write.

    Hadoop's committer publishes all task output under its attempt ID, which defaults to 0.
    """
    return df.write.option("mapreduce.job.application.attempt.id", uuid4().int % 2**31)


class ManagedFolder:
    """A folder with a unique random name. The library never deletes data outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        file_system, path = _get_filesystem_and_path(
            self._spark, f"{self.path}/{child}" if child else self.path
        )
        file_system.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_hadoop_path_class(spark)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
