"""File listing and marker file helpers, built on the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, such as one with and one without a scheme, refer to the same location."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under ``folder`` recursively, without fetching their names."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename ``path`` to ``target``, which must not already exist."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {target}")


def finish_move(spark: SparkSession, path: str, target: str) -> None:
    """Move any remaining files from ``path`` to ``target``, resuming an interrupted move if needed.

    Object stores rename a directory by copying and deleting each file, so an interrupted move can leave files at the
    source, the target or both. Duplicates are moved to hidden file names, which readers ignore.
    """
    if not exists(spark, path):
        return
    if not exists(spark, target):
        move(spark, path, target)
    elif is_directory(spark, path):
        for name in list_names(spark, path):
            finish_move(spark, f"{path}/{name}", f"{target}/{name}")
    else:
        move(spark, path, f"{target.rpartition('/')[0]}/.{uuid4().hex}.twin")


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total input size of a plain file scan in bytes, reusing Spark's existing file listing."""
    return int(str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_parquet_rows(spark: SparkSession, uri: str) -> int:
    """Read the row count of a Parquet file from its footer."""
    _, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedDirectory:
    """A directory that the current run creates and can therefore safely delete.

    An existing path raises ``FileExistsError``, so only the run's own files can ever be deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


class TemporaryDirectory(ManagedDirectory):
    """A ``ManagedDirectory`` that is deleted on application exit, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)
