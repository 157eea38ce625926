"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
import uuid
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


def arrow_uri(qualified_path: str) -> str:
    """Convert a qualified Hadoop path to a ``pyarrow.fs`` URI for use inside tasks."""
    return quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")


class FileSystem:
    """Wrapper for the Hadoop file system of ``path``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last match in sort order, if any. The others stay in the JVM."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return matches[-1].getPath().getName() if len(matches) else None

    def remove(self, path: str) -> None:
        """Recursively delete a path. Only use on paths the caller created during this run."""
        self._hadoop.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Like :meth:`remove`, but deferred until the application shuts down cleanly."""
        self._hadoop.deleteOnExit(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, path: str, text: str) -> None:
        """Create a small file atomically, or raise ``FileExistsError`` if it already exists.

        The existence check and creation are one atomic step on a local disk (a hard link) and on
        HDFS (a rename), but not on stores that implement rename as a copy, such as S3.
        """
        target = self._hadoop.makeQualified(self._path(path))
        temp_path = self._path(target.getParent(), f"draft-{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            with closing(stream):
                stream.write(text.encode())
            if target.toUri().getScheme() == "file":
                os.link(temp_path.toUri().getPath(), target.toUri().getPath())
            else:
                self.publish(temp_path.toString(), path)
        finally:
            self._hadoop.delete(temp_path, False)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or folder to its final path, which must not already exist."""
        target = self._path(path)
        self._hadoop.mkdirs(target.getParent())
        if not self._hadoop.exists(target) and self._hadoop.rename(
            self._path(temp_path), target
        ):
            return
        if self._hadoop.exists(target):
            raise FileExistsError(
                f"{path} exists already; is another job writing there?"
            )
        raise OSError(f"could not rename {temp_path} to {path}")
