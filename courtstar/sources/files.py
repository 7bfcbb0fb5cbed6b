"""Small metadata files stored on the same file system as the tables."""

from __future__ import annotations

import json
from contextlib import suppress
from itertools import takewhile
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def file_names(self) -> list[str]:
        """List the names of the files in this folder."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(SharedPath):
    """A new folder that is deleted on exit unless removed earlier. The path must not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class Journal:
    """A key-value store for metadata that persists across runs, such as which tables are complete.

    Each entry is a small JSON file, and updates alternate between two files. A file truncated
    by a crash is ignored, so the previous revision remains valid.
    """

    _SUFFIXES = (".json", ".json2")

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def record(self, name: str, **facts: Any) -> None:
        revision = self._latest(name)[0] + 1
        self._file(name, revision).write_text(
            json.dumps({**facts, "_revision": revision})
        )

    def get(self, name: str) -> dict[str, Any]:
        """Return the latest entry for ``name``, or an empty dict if there is none."""
        return self._latest(name)[1]

    def names(self) -> list[str]:
        """List all entry names, including those of partially written entries."""
        files = SharedPath(self._spark, self.folder).file_names()
        return sorted(
            name.removesuffix(".json") for name in files if name.endswith(".json")
        )

    def _file(self, name: str, revision: int) -> SharedPath:
        return SharedPath(
            self._spark, f"{self.folder}/{name}{self._SUFFIXES[revision % 2]}"
        )

    def _latest(self, name: str) -> tuple[int, dict[str, Any]]:
        revisions: dict[int, dict[str, Any]] = {-1: {}}
        for file in takewhile(
            SharedPath.exists, (self._file(name, slot) for slot in range(2))
        ):
            with suppress(json.JSONDecodeError):
                entry = json.loads(file.read_text())
                revisions[entry.pop("_revision", 0)] = entry
        return max(revisions.items())
