"""Small-file and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or local disk, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, location: object):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def absolute(self) -> SharedPath:
        return SharedPath(self._spark, self._fs.makeQualified(self._path))

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self._spark, self.absolute._path.getParent())

    @property
    def _fs(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return this folder's entry names in sorted order, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file. Fails if the path already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. Fails if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class TemporaryFolder(SharedPath):
    """A temporary folder created by this process, and the only kind of path it ever deletes.

    It is deleted by ``remove``, or on application exit unless ``keep`` was called.
    """

    def __init__(self, spark: SparkSession, location: object):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        """Prevent the folder from being deleted on application exit."""
        self._fs.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
