"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the session can write to.
"""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def unique_name() -> str:
    """Generate a name that is unique across runs and safe to use in folder and database names."""
    return uuid.uuid4().hex[:16]


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique folder path under `parent` and register it as owned by this run."""
    path = f"{parent}/{prefix}-{unique_name()}"
    _made_in_this_run.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete `path` if `make_unique_path` generated it in this run; otherwise return False."""
    if path not in _made_in_this_run:
        return False
    folder = Folder(spark, path)
    return folder._system.delete(folder._path, True)


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, as the catalog resolves relative paths differently."""
        return self._system.makeQualified(self._path).toString()

    def mount_path(self) -> str | None:
        """Return the local OS path, or None if the storage is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it exists."""
        if self._system.exists(self._path):
            raise FileExistsError(self.absolute())
        self.create()
        self._system.deleteOnExit(self._path)

    def add_marker(self, name: str) -> None:
        """Create a marker file. It is empty, so readers never see a partial write."""
        self._system.create(self._hadoop_path(self._path, name), False).close()

    def add_joined(self, name: str, start: bytes, pattern: str) -> None:
        """Write `start` to a new file, then stream in the contents of files matching `pattern`."""
        with closing(
            self._system.create(self._hadoop_path(self._path, name), False)
        ) as output:
            output.write(start)
            for status in self._system.globStatus(self._hadoop_path(pattern)):
                with closing(self._system.open(status.getPath())) as part_file:
                    self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        part_file, output, 1 << 20
                    )

    def count(self) -> int:
        """Count the folder's entries. This is cheaper than fetching their names."""
        return len(self._listing())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(status.getPath().getName() for status in self._listing())

    def _listing(self):
        return (
            self._system.listStatus(self._path)
            if self._system.exists(self._path)
            else []
        )
