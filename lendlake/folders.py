"""Directory listings and small JSON metadata files on any storage that Spark can read."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

MAX_METADATA_THREADS = 8


class Folder:
    """A directory on a Hadoop-compatible file system. Does not read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._temporary = False
        self._gateway = spark.sparkContext._gateway
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._locate().getFileSystem(hadoop_conf)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List the direct children of this directory or subdirectory ``name``; empty if missing."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        ]

    def subfolders(self) -> list[str]:
        statuses = self._files.listStatus(self._locate()) if self.exists() else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def write_note(self, name: str, metadata: dict[str, Any]) -> None:
        stream = self._files.create(self._locate(name), True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def write_notes(self, metadata_by_name: Mapping[str, dict[str, Any]]) -> None:
        """Write JSON metadata files concurrently, since each write is I/O-bound."""
        with ThreadPoolExecutor(MAX_METADATA_THREADS) as pool:
            list(pool.map(self.write_note, metadata_by_name, metadata_by_name.values()))

    def read_notes(self, names: Iterable[str]) -> list[dict[str, Any] | None]:
        with ThreadPoolExecutor(MAX_METADATA_THREADS) as pool:
            return list(pool.map(self.read_note, names))

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, returning ``None`` if it is missing or partially written."""
        path = self._locate(name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path`` on this directory's file system."""
        return self._files.makeQualified(self._to_path(path)).toString()

    def move(self, name: str, target: str) -> None:
        """Move a file or subdirectory within this directory. ``target`` must not exist."""
        path = self._locate(target)
        self._files.mkdirs(path.getParent())
        if self._files.exists(path) or not self._files.rename(self._locate(name), path):
            raise OSError(f"Cannot move {name} to {target} in {self.path}.")

    def revise(self, name: str, staged_name: str) -> None:
        """Atomically replace ``name`` with the newly written file ``staged_name``."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._locate(staged_name), self._locate(name), options)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._locate())
        self._files.deleteOnExit(self._locate())
        self._temporary = True

    def remove_temporary(self) -> None:
        """Delete this directory immediately if it was created by :meth:`create_temporary`."""
        if self._temporary:
            self._files.delete(self._locate(), True)

    def _locate(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")
