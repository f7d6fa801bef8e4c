"""File operations on any Hadoop-compatible filesystem: local disk, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _resolve(spark: SparkSession, location: str):
    path = _path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, including the filesystem scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def list_matching(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if the folder is missing."""
    fs, path = _resolve(spark, f"{folder}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(path) or ())


def get_fingerprint(spark: SparkSession, pattern: str) -> tuple:
    """Return the path, size and modification time of every file at or under a glob match, for change detection."""
    fs, path = _resolve(spark, pattern)
    pending = list(fs.globStatus(path) or ())
    file_stats = []
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            file_stats.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return tuple(sorted(file_stats))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = _resolve(spark, location)
    fs.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


class OwnedPath:
    """A unique path generated by this run. Only these paths can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent}/{prefix}{uuid4().hex}"
        self._store, self._path = _resolve(spark, self.location)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._store.delete(self._path, True)

    def keep_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)
