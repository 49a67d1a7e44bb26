"""Hadoop FileSystem wrappers for directory operations that Spark has no API for."""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import SparkSession

_RENAMES_PER_THREAD = 16
_MAX_RENAMING_THREADS = 64


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A directory on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(uri)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, for readers and writers that do not know Hadoop's default file system."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        if not (statuses := self._fs.globStatus(self._child(pattern))):
            return []
        # Fetch all paths from the JVM in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in joined_paths.split("\0")
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._child(name)).isFile()

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def is_within(self, other: Folder) -> bool:
        """Return whether this directory is ``other`` or a subdirectory of it, comparing fully qualified URIs."""
        return f"{self.qualified_uri}/".startswith(f"{other.qualified_uri}/")

    def create(self, name: str = ".") -> None:
        """Create this directory or a subdirectory."""
        if not self._fs.mkdirs(self._child(name)):
            raise OSError(f"cannot create {name} in {self._root}")

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(f"cannot rename {source} to {target} in {self._root}")

    def rename_all(self, renames: Mapping[str, str]) -> None:
        """Apply source-to-target ``renames`` in parallel, since each has high latency on remote storage."""
        with ThreadPoolExecutor(
            min(len(renames) // _RENAMES_PER_THREAD + 1, _MAX_RENAMING_THREADS)
        ) as pool:
            list(pool.map(self.create, set(map(dirname, renames.values())) - {""}))
            list(pool.map(self.rename, renames.keys(), renames.values()))

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._child(name), epoch_millis, -1)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_name = f".draft-{uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        if self.exists(name):
            raise FileExistsError(f"{name} is already in {self._root}")
        self.rename(temp_name, name)

    def remove_own(self, name: str = ".") -> None:
        """Delete a file or directory recursively. Use only on paths the caller named and created in this run."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path(self._root, name)


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.uri = f"{parent}/paxlake-{uuid4().hex}"
        super().__init__(spark, self.uri)
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self.remove_own()
        self._fs.cancelDeleteOnExit(self._root)
