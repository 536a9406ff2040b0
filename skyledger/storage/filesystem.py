"""Directory and small-file operations on any file system accessible to the cluster."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of ``name``, or of the whole directory by default."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        return sorted(self.glob_backwards(pattern))

    def glob_backwards(self, pattern: str) -> Iterator[str]:
        """Lazily yield matching relative paths in reverse order, so the last of thousands is cheap to find."""
        depth = pattern.count("/") + 1
        for match in reversed(
            self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        ):
            yield "/".join(match.getPath().toString().split("/")[-depth:])

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory."""
        target = self._hadoop_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(self / name), target):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class ManagedFolder(Folder):
    """A directory created and owned by this instance. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._fs.exists(self._root):
            raise FileExistsError(f"{path} already exists")
        self.create()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the Spark application ends."""
        self._fs.deleteOnExit(self._root)
