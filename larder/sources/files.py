"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for ``uri`` and its path prefix, such as the bucket name.

    Python tasks cannot access Hadoop file systems, so they use Arrow to work with individual files.
    """
    parsed_uri = urlsplit(uri)
    fs, path_prefix = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)}://{parsed_uri.netloc}/"
    )
    return fs, path_prefix.rstrip("/")


def get_uri_path(uri: str) -> str:
    """Return the percent-decoded path of a URI."""
    return unquote(urlsplit(uri).path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def input_files(rows: DataFrame) -> list[str]:
    """Fetch ``DataFrame.inputFiles`` from the JVM in bulk, avoiding two Py4J calls per file."""
    joined = getattr(rows.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", rows._jdf.inputFiles()
    )
    return joined.splitlines()


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._path.toString()

    def uri(self) -> str:
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_child(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        child_path = self._path.suffix(f"/{name}")
        if self._fs.exists(child_path):
            raise FileExistsError(child_path.toString())
        self._fs.mkdirs(child_path)
        self._fs.deleteOnExit(child_path)
        return child_path.toString()

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create this directory, which must not already exist, and delete it when the context exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        try:
            yield str(self)
        finally:
            self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
