"""File and directory operations via the Hadoop FileSystem API, so any URI that Spark can read is supported."""

import os
import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """The file count and total size of a directory."""

    files: int
    bytes: int


class Storage:
    """Lists directories and manages small metadata files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at this exact path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_mounted(self, path: str) -> bool:
        """Return whether the path is on a local or mounted disk, as opposed to HDFS or an object store."""
        fs, _ = self._locate(path)
        return fs.getUri().getScheme() == "file"

    def depth(self, path: str) -> int:
        """Return the number of path components below the file system root."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def require(self, pattern: str, description: str) -> None:
        """Raise a FileNotFoundError that includes `description` if the path or glob has no matches."""
        fs, hadoop_path = self._locate(pattern)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"{description} not found at {pattern}")

    def make_folder(self, path: str) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def last_name(self, directory: str) -> str | None:
        """Return the greatest entry name starting with a digit, or None. Only that name is fetched from the JVM."""
        fs, pattern = self._locate(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory) + "/[0-9]*"
        )
        matches = fs.globStatus(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def usage(self, directory: str) -> DiskUsage:
        """Return the file count and total size in bytes of a directory."""
        fs, hadoop_path = self._locate(directory)
        summary = fs.getContentSummary(hadoop_path)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def rename(self, source: str, target: str) -> None:
        """Rename without overwriting. Raise FileExistsError if `target` exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._path(target)):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"cannot rename {source}")
            )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFile:
    """A small text file created atomically by this run. If writers race for the same path, only one succeeds."""

    def __init__(self, storage: Storage, path: str, text: str) -> None:
        self._system, self._location = storage._locate(path)
        tmp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        _, tmp_location = storage._locate(tmp_path)
        storage.write_text(tmp_path, text)
        try:
            if not (
                storage.is_mounted(path)
                and _try_hard_link(
                    tmp_location.toUri().getPath(), self._location.toUri().getPath()
                )
            ):
                storage.rename(tmp_path, path)
        finally:
            self._system.delete(tmp_location, False)

    def remove(self) -> None:
        """Delete the file."""
        self._system.delete(self._location, False)


class OwnFolder:
    """A directory created by this run. All deletes must go through this class or `ManagedFile`."""

    def __init__(self, storage: Storage, path: str) -> None:
        if storage.exists(path):
            raise FileExistsError(path)
        storage.make_folder(path)
        self.path, self._storage = path, storage

    def move_into(self, parent: str) -> None:
        """Move the directory and its contents into `parent` with a single rename."""
        target = f"{parent}/{self.path.rpartition('/')[2]}"
        self._storage.make_folder(parent)
        self._storage.rename(self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = self._storage._locate(self.path)
        fs.delete(hadoop_path, True)

    def remove_part(self, name: str) -> None:
        """Delete the named entry, or the whole directory if it is the only entry left."""
        entry_names = self._storage.names(self.path)
        if name in entry_names:
            fs, hadoop_path = self._storage._locate(
                self.path if entry_names == [name] else f"{self.path}/{name}"
            )
            fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        fs, hadoop_path = self._storage._locate(self.path)
        fs.deleteOnExit(hadoop_path)


def _try_hard_link(source: str, target: str) -> bool:
    """Hard-link a local file, returning False if links are unsupported. Unlike a rename, this never overwrites."""
    try:
        os.link(source, target)
    except FileExistsError:
        raise
    except OSError:
        return False
    return True
