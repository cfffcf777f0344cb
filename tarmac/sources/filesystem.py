"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so they see the same paths with the same credentials
as Spark. They handle paths and small metadata files, never table data.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs: JavaObject = unqualified.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path: JavaObject = self._fs.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this is a directory, or a glob pattern that matches one."""
        return any(
            match.isDirectory() for match in self._fs.globStatus(self._path) or []
        )

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this directory or a descendant of it."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def partition_names(self) -> list[str]:
        """Return the names of Hive-style partition directories (``<column>=<value>``)."""
        return [name for name in self.child_names() if "=" in name]

    def matches(self) -> list[str]:
        """Return the paths that match this glob pattern."""
        return [
            match.getPath().toString()
            for match in self._fs.globStatus(self._path) or []
        ]

    def total_bytes(self) -> int:
        """Return the total size of all files under this path, which may be a glob pattern."""
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file, raising if the target already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A directory created and owned by this object, and thus the only kind the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._path)


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise if the paths overlap, as overwriting the outer one would delete the inner one."""
    first_location = Location(spark, first)
    second_location = Location(spark, second)
    if first_location.contains(second_location) or second_location.contains(
        first_location
    ):
        raise ValueError(f"{first} and {second} must be separate folders")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any output path already exists, before any work is done."""
    for path in paths:
        if Location(spark, path).exists():
            raise FileExistsError(f"{path} already exists; ask to overwrite it")
