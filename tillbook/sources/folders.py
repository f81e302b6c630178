"""Basic file operations on any file system supported by Spark."""

import re
import threading
import uuid

from pyspark.sql import SparkSession

# Local renames overwrite the target, so serialize the existence check and rename within a process.
_CREATE_LOCK = threading.Lock()


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def _path(self, name: str):
        return self._hadoop_path(self.path(name))

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, independent of each machine's default file system."""
        return self._system.makeQualified(self._path("")).toString()

    def literal_path(self, name: str) -> str:
        """Return the full path, escaped so that Spark readers do not treat it as a glob."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._path(name))

    def names(self, subdir: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(subdir):
            return []
        statuses = self._system.listStatus(self._path(subdir))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target = self._path(name)
        temp_path = self._hadoop_path(target.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _CREATE_LOCK:
            if self._system.exists(target) or not self._system.rename(
                temp_path, target
            ):
                self._system.delete(temp_path, False)
                raise FileExistsError(self.path(name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. An existing target is never overwritten."""
        target = self._path(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(name), target
        ):
            raise FileExistsError(self.path(new_name))

    def claim(self, subdir: str) -> str:
        """Reserve a unique directory name under ``subdir`` that this instance may later delete."""
        name = f"{subdir}/{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a directory only if this instance reserved it or its immediate parent."""
        if name in self._own or name.rpartition("/")[0] in self._own:
            self._system.delete(self._path(name), True)
