"""Directory operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory wrapper for metadata operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists. An empty name refers to this directory."""
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or subdirectory ``name``, or [] if it does not exist."""
        if not self.holds(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(self / name))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths matching ``pattern`` in this directory."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._hadoop_path(self / pattern))
            or ()
        ]

    def size(self, name: str) -> int:
        """Return the total size of ``name`` in bytes."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def partition_sizes(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each ``column=value`` partition directory under ``name``."""
        return {
            entry: self.size(f"{name}/{entry}")
            for entry in self.names(name)
            if "=" in entry
        }

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def adopt(self, source_path: str, name: str) -> None:
        """Move the file or directory at ``source_path`` to ``name``, failing if the target exists."""
        target_path = self._hadoop_path(self / name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            raise FileExistsError(self / name)
        if not self._files.rename(self._hadoop_path(source_path), target_path):
            raise OSError(f"could not rename {source_path} to {self / name}")


class WorkFolder(Folder):
    """A uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{unique_name('tillhouse')}")
        self._files.mkdirs(self._hadoop_path(self.path))

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path(self.path))


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"
