"""Basic file operations for jobs, on any file system that Spark writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Write options for directories that are only read after the write completes, and so need no
# _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for paths under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entries, or none if it is missing. Other errors raise."""
        entries = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, directory: str) -> tuple[int, int]:
        """Return a directory's total size in bytes and its file count."""
        summary = self._fs.getContentSummary(self._path(directory))
        return summary.getLength(), summary.getFileCount()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temp file. Never overwrite an existing file."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
