"""Hadoop FileSystem helpers that work on any storage Spark can write to. Not used to read or write table data."""

from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(location)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def names(self, folder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        path = self._hadoop_path(folder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def matches(self, pattern: str = "") -> bool:
        """Return whether any path matches the glob. Wildcards in the folder's own location are expanded too."""
        return bool(self._fs.globStatus(self._hadoop_path(pattern)))

    def create(self, folder: str) -> None:
        self._fs.mkdirs(self._hadoop_path(folder))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._hadoop_path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        destination = self._hadoop_path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._hadoop_path(source), destination
        ):
            error_cls = FileExistsError if self._fs.exists(destination) else OSError
            raise error_cls(f"cannot move {self.path(source)} to {self.path(target)}")

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent``. Deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillbook-{uuid4().hex}")
        self._own_path = self._new_path(self.location)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def remove(self) -> None:
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)


def files_within_size_limit(
    spark: SparkSession, uris: Iterable[str], limit_bytes: int
) -> bool:
    """Return whether the total file size is at most ``limit_bytes``, stopping early once it is exceeded."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, map(unquote, uris)):
        limit_bytes -= path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        if limit_bytes < 0:
            return False
    return True
