"""File operations not covered by the DataFrame API, using the session's Hadoop file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Files and directories created by this process. Nothing else is ever deleted.
_created_dirs: set[str] = set()


class Files:
    """Operations on the file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, with the scheme resolved by Hadoop."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under a directory that match a glob pattern."""
        escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", directory)
        statuses = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
        return [status.getPath().toString() for status in statuses]

    def create_folder(self, path: str) -> None:
        """Create a directory if it doesn't exist."""
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        renamed = not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        )
        # If a concurrent writer creates the target first, Hadoop moves the source inside that directory.
        nested_path = f"{target}/{source.rsplit('/', 1)[-1]}"
        if renamed and self.exists(nested_path):
            self.rename(nested_path, source)
            renamed = False
        if not renamed:
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"Could not rename {source} to {target}.")
        if self._is_made(source):
            _created_dirs.discard(self._full(source))
            self.note_made(target)

    def note_made(self, path: str) -> None:
        """Record a new file or directory as created by this process."""
        _created_dirs.add(self._full(path))

    def discard(self, path: str) -> bool:
        """Delete a file or directory and return True if this process created it; otherwise return False."""
        if not self._is_made(path):
            return False
        self._system.delete(self._path(path), True)
        _created_dirs.discard(self._full(path))
        return True

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/_{name}-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.note_made(temp_path)
        self.rename(temp_path, path)

    def _full(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def _is_made(self, path: str) -> bool:
        parts = self._full(path).split("/")
        return any(
            "/".join(parts[:depth]) in _created_dirs
            for depth in range(len(parts), 0, -1)
        )
