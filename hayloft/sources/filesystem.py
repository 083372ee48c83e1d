"""File operations that the DataFrame API lacks, for any Hadoop file system."""

import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape `path` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a `_SUCCESS` marker."""
    pattern, filesystem = _resolve_path(spark, f"{literal_path(folder)}/*/_SUCCESS")
    markers = filesystem.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of all entries in a folder."""
    path, filesystem = _resolve_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in filesystem.listStatus(path))


class ManagedFolder:
    """A folder that did not exist before this run. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self._path, self._filesystem = _resolve_path(spark, f"{parent}/{name}")
        if self._filesystem.exists(self._path):
            raise FileExistsError(self._path.toString())
        self.path: str = self._path.toString()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


class TemporaryFolder(ManagedFolder):
    """A new folder that is deleted on JVM exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        super().__init__(spark, parent, name)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    path, filesystem = _resolve_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    path, filesystem = _resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    path, filesystem = _resolve_path(spark, location)
    return filesystem.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    path, filesystem = _resolve_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder, failing if `target` already exists."""
    (src_path, filesystem), (dst_path, _) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    filesystem.mkdirs(dst_path.getParent())
    if filesystem.exists(dst_path) or not filesystem.rename(src_path, dst_path):
        raise OSError(f"Could not move {source} to {target}.")


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
