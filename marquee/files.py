"""Path operations on the session's Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Intended for listings and small metadata files; executors handle row data."""

    def __init__(self, spark: SparkSession, path: Any, file_system: Any) -> None:
        self._spark = spark
        self._path = path
        self._file_system = file_system

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve ``path`` the way Spark's readers and writers do."""
        hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(spark, file_system.makeQualified(hadoop_path), file_system)

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, self._path.suffix(f"/{name}"), self._file_system)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Fetch all paths from the JVM as one "{path,path}" string to avoid several Py4J calls per entry.
        paths = _get_java_class(
            self._spark, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        listing = _get_java_class(
            self._spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        prefix = f"{paths[0].getParent().toString()}/"
        return sorted(listing[1:-1].removeprefix(prefix).split(f",{prefix}"))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. Raise ``FileExistsError`` if it already exists."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        try:
            with closing(self._file_system.create(temp_file._path)) as stream:
                stream.write(bytearray(text.encode()))
            temp_file.move_to(self / name)
        except Exception:
            temp_file.delete()
            raise

    def move_to(self, target: Location) -> None:
        """Rename this path. Raise ``FileExistsError`` if ``target`` exists or the rename fails."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._file_system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Like :meth:`delete`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)


def _get_java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
