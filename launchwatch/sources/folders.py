"""Directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for directories that are never read before they are complete.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class Folder:
    """A Hadoop FileSystem wrapper for directory operations that the DataFrame reader and writer do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._parse(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system that Spark resolves the path to."""
        return self._files.makeQualified(self._parse(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._parse(self.path))

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._inside(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern relative to this directory."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._inside(pattern)) or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._parse(self.path)).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents. Do nothing if it already exists."""
        if not self._files.mkdirs(self._inside(name)):
            raise OSError(f"cannot make {name} in {self.path}")

    def rename(self, src: str, dst: str) -> None:
        """Rename a subdirectory. The destination must not exist."""
        if self.holds(dst) or not self._files.rename(
            self._inside(src), self._inside(dst)
        ):
            raise OSError(f"cannot rename {src} to {dst} in {self.path}")

    def _inside(self, name: str):
        return self._parse(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted on application exit or earlier by ``discard``."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "launchwatch"
    ) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        Folder(spark, parent).make(self.name)
        super().__init__(spark, f"{parent}/{self.name}")
        self._made = self._parse(self.path)
        self._files.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the directory and its contents, unless it has been renamed."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
