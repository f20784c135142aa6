"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession

# Spark writes this file to the output folder once every task's output has been committed.
COMMIT_MARKER = "_SUCCESS"
# Writer option that enables the marker even if the cluster's defaults disable it.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Writer options for compressed CSV or JSON. Gzip is not splittable, so files are kept small.
# Higher compression levels are much slower and save little space.
COMPRESSED_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "100000",
}


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the commit marker of a completed write."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a path's modification time in milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which cannot be partially written. Fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A new folder, deleted by ``remove`` or on application exit. Fails if the path exists."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
