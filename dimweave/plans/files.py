"""Basic file operations for any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``root``. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(root)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(path).toString()
        self._claimed: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self) -> bool:
        """Return whether ``root`` itself is a file."""
        return self._system.isFile(self._path(""))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        paths = (
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
            or []
        )
        return sorted(path.toString()[len(self.root) + 1 :] for path in paths)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{self.root}/{path}")

    def claim(self, directory: str) -> str:
        """Claim a new directory path and return its URL. Raise ``FileExistsError`` if it exists."""
        if self.exists(directory):
            raise FileExistsError(f"{self.root}/{directory}")
        self._claimed.add(directory)
        return f"{self.root}/{directory}"

    def owns(self, path: str) -> bool:
        """Return whether a path is, or is under, a directory claimed by this instance."""
        parts = path.split("/")
        prefixes = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
        return ".." not in parts and not self._claimed.isdisjoint(prefixes)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only paths this instance :meth:`owns` can be deleted."""
        self._system.delete(self._own_path(path), True)
        self._claimed.discard(path)

    def move(self, path: str, new_path: str) -> None:
        """Rename a directory this instance :meth:`owns`. The destination must not exist."""
        if not self._system.rename(
            self._own_path(path), self._path_class(self.claim(new_path))
        ):
            raise OSError(f"could not move {path} to {new_path} in {self.root}")
        self._claimed.discard(path)

    def _own_path(self, path: str):
        if not self.owns(path):
            raise PermissionError(f"{self.root}/{path} was not made by this run")
        return self._path(path)

    def _path(self, path: str):
        return self._path_class(f"{self.root}/{path}")


class TemporaryFolder(HadoopFileSystem):
    """A randomly named directory under ``root`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        super().__init__(spark, root)
        self._name = f"{label}-{uuid.uuid4().hex}"
        self.url = self.claim(self._name)
        self._system.mkdirs(self._path(self._name))
        self._system.deleteOnExit(self._path(self._name))

    def discard(self) -> None:
        self.remove(self._name)
        self._system.cancelDeleteOnExit(self._path(self._name))
