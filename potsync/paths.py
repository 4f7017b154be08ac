"""Marker files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:12]}"


class StoragePath:
    """A location on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List child names that Spark does not treat as hidden, or ``[]`` for a missing path."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def descendants(self, patterns: Sequence[str]) -> list[str]:
        """List relative paths matching one glob pattern per level, without recursing further."""
        if not self.exists():
            return []
        jvm, level_paths = self._spark._jvm, self._path
        for pattern in patterns:
            glob_filter = getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
            statuses = self._files.listStatus(level_paths, glob_filter)
            level_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
                statuses
            )
        # Concatenate in the JVM to avoid several Py4J calls per path.
        joined = (
            getattr(jvm, "scala.Predef").genericWrapArray(level_paths).mkString("\n")
        )
        return [
            "/".join(path.split("/")[-len(patterns) :])
            for path in joined.split("\n")
            if path
        ]

    def version(self) -> str:
        """Return a hash of the names, sizes and modification times of all files under the path."""
        listing = self._files.listFiles(self._path, True)
        file_metadata = []
        while listing.hasNext():
            status = listing.next()
            file_metadata.append(
                (
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._files.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by renaming a temporary file."""
        parent_dir, _, name = self._location.rpartition("/")
        temp_path = StoragePath(self._spark, f"{parent_dir}/_{name}")._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self._location}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_into(self, target_dir: StoragePath) -> None:
        """Move the path into ``target_dir``, creating the directory if needed."""
        self._files.mkdirs(target_dir._path)
        if not self._files.rename(
            self._path, (target_dir / self._path.getName())._path
        ):
            raise OSError(f"could not move {self._location} into {target_dir}")

    def make_temporary(self) -> None:
        """Create a directory that is deleted on application exit. The path must not exist yet."""
        if self.exists():
            raise FileExistsError(self._location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only on uniquely named paths created by this run."""
        self._files.delete(self._path, True)
