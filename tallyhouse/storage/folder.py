"""Filesystem operations missing from the DataFrame API, for any storage that Spark can access."""

import posixpath
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession


def normalize_file_uri(uri: str) -> str:
    """Normalize a file URI, since Spark returns both `file:/...` and `file:///...` forms."""
    return unquote(uri).replace(":///", ":/", 1)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files, including empty files."""
    # `DataFrame.inputFiles` would make a separate JVM call for each path.
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return sorted(
        normalize_file_uri(uri) for uri in uris.mkString("\n").split("\n") if uri
    )


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to access the folder through Arrow filesystems."""
        return quote(self.path.replace("s3a://", "s3://"), "/:@")

    def exists(self, name: str = ".") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._hadoop_path(self / pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self / f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def fresh_path(self, prefix: str) -> str:
        """Return a unique subfolder path owned by this instance, without creating it."""
        path = self / f"{prefix}{uuid.uuid4().hex}"
        self._own.add(path)
        return path

    def make_temporary(self, label: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self.fresh_path(f"tallyhouse-{label}-")
        self._fs.mkdirs(self._hadoop_path(path))
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path

    def discard(self, path: str) -> None:
        """Delete a subfolder owned by this instance, or a file directly inside one.

        Raises `PermissionError` for any other path.
        """
        if path not in self._own and posixpath.dirname(path) not in self._own:
            raise PermissionError(f"{path} was not made by this run.")
        self._fs.cancelDeleteOnExit(self._hadoop_path(path))
        self._fs.delete(self._hadoop_path(path), True)
        self._own.discard(path)
