"""Utilities for small files and directories on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(path).toString().rstrip("/")
        if self.location.startswith("file:"):
            # Bypass Hadoop's checksum layer, which ignores flushes and cannot read files left incomplete by a crash.
            self._system = self._system.getRawFileSystem()

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def is_empty(self, name: str) -> bool:
        """Return whether a directory is empty or missing."""
        return (
            not self.exists(name) or len(self._system.listStatus(self._path(name))) == 0
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def modified_times(self, name: str) -> dict[str, float]:
        """Map each directory entry to its modification time in epoch seconds, by the file system's clock."""
        if not self.exists(name):
            return {}
        entries = self._system.listStatus(self._path(name))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read(self, name: str) -> str:
        """Return a file's text, or an empty string if the file does not exist."""
        if not self.exists(name):
            return ""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def create(self, name: str) -> "TextFile":
        """Open a file for writing, overwriting it if it exists."""
        return TextFile(self._system.create(self._path(name), True))

    def write(self, name: str, content: str) -> None:
        with self.create(name) as file:
            file.write(content)

    def discard(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on uniquely named paths the caller created."""
        self._system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._new_path(self.path(name))


class TextFile:
    """A text writer that wraps a Hadoop output stream and flushes after each write."""

    def __init__(self, stream):
        self._stream = stream

    def write(self, content: str) -> None:
        self._stream.write(content.encode())
        self._stream.hflush()

    def __enter__(self) -> "TextFile":
        return self

    def __exit__(self, *error) -> None:
        self._stream.close()
