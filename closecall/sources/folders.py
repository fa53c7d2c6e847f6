"""Directory operations on any Hadoop-compatible file system. Existing data is never deleted or overwritten."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    def path_of(self, *parts: str) -> str:
        """Return the fully qualified path of an entry under this directory."""
        return "/".join([self.path, *parts])

    def _locate(self, *parts: str) -> Any:
        return self._hadoop_path(self.path_of(*parts))

    def holds(self, *parts: str) -> bool:
        """Return whether the given path exists under this directory."""
        return self._files.exists(self._locate(*parts))

    def names(self, *parts: str) -> list[str]:
        """List the sorted entry names in this directory or a subdirectory, excluding those Spark treats as hidden."""
        if not self.holds(*parts):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(*parts))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def written_at(self, *parts: str) -> int:
        """Return the modification time of a file under this directory, in epoch milliseconds."""
        return self._files.getFileStatus(self._locate(*parts)).getModificationTime()

    def create(self, *parts: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._files.mkdirs(self._locate(*parts))

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary name for uncommitted output, hidden from Spark's readers."""
        return f"_draft-{uuid.uuid4().hex}"

    def commit(self, temp_name: str, *target: str) -> None:
        """Atomically rename temporary output to its final path. If two writers race, one fails."""
        # Hadoop moves a directory into an existing target instead of failing, hence the last check.
        if (
            self.holds(*target)
            or not self._files.rename(self._locate(temp_name), self._locate(*target))
            or self.holds(*target, temp_name)
        ):
            raise FileExistsError(
                f"Could not commit {self.path_of(*target)}; another writer may have done so"
            )

    def write_json(self, value: Any, *parts: str) -> None:
        """Write a small new JSON file, creating parent directories as needed."""
        stream = self._files.create(self._locate(*parts), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, *parts: str) -> Any:
        """Read a small JSON file."""
        stream = self._files.open(self._locate(*parts))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
