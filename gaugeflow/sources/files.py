"""Hadoop FileSystem helpers for listing and moving files and managing small metadata files."""

import json
import posixpath
import threading
import time
import uuid
from datetime import timedelta
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Name prefix that marks paths created by this process, which it may therefore delete.
_THIS_RUN = uuid.uuid4().hex[:16]

_CREATE_LOCK = threading.Lock()


def generate_unique_name() -> str:
    """Generate a unique name that satisfies ``is_from_current_run`` for this process's lifetime."""
    return f"{_THIS_RUN}-{uuid.uuid4().hex[:12]}"


def is_from_current_run(name: str) -> bool:
    return name.rpartition("/")[2].startswith(_THIS_RUN)


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _resolve(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._resolve(""))

    def matching(self, pattern: str, older_than: timedelta | None = None) -> list[str]:
        """List the relative paths that match a glob pattern such as ``year=*/month=*``."""
        depth = len(pattern.split("/"))
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        if older_than is not None:
            cutoff_ms = 1000 * (time.time() - older_than.total_seconds())
            statuses = [
                status
                for status in statuses
                if status.getModificationTime() <= cutoff_ms
            ]
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each file in a directory, excluding hidden files."""
        statuses = self._fs.listStatus(self._resolve(folder))
        file_sizes = (
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {
            posixpath.join(folder, name): size
            for name, size in file_sizes
            if name[0] not in "_."
        }

    def move(self, name: str, target_path: str) -> None:
        """Move a file idempotently: a missing source is ignored, so retries are safe."""
        source = self._resolve(name)
        target = self._hadoop_path(target_path)
        self._fs.mkdirs(target.getParent())
        try:
            moved, cause = self._fs.rename(source, target), None
        except Py4JJavaError as error:
            moved, cause = False, error
        if not moved and self._fs.exists(source):
            raise OSError(
                f"could not move {self.path}/{name} to {target_path}"
            ) from cause

    def delete_own(self, name: str) -> None:
        """Delete a path that this process named with ``generate_unique_name``; raise for any other."""
        if not is_from_current_run(name):
            raise ValueError(f"{self.path}/{name} was not made by this process")
        self._fs.delete(self._resolve(name), True)

    def read_json(self, name: str) -> Any:
        """Parse a JSON file, or return None if it doesn't exist."""
        try:
            stream = self._fs.open(self._resolve(name))
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Create a JSON file atomically by renaming a temp file. Return False if it already exists."""
        parent, separator, _ = name.rpartition("/")
        target = self._resolve(name)
        temp_name = f"{parent}{separator}{generate_unique_name()}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        with _CREATE_LOCK:
            if not self._fs.exists(target) and self._fs.rename(
                self._resolve(temp_name), target
            ):
                return True
        self.delete_own(temp_name)
        if not self._fs.exists(target):
            raise OSError(f"could not create {self.path}/{name}")
        return False
