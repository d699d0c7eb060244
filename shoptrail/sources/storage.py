"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths can point to any storage the cluster can read.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A path to a file or directory that may or may not exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def make_folder(self) -> Self:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding hidden and metadata files."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def modified_ms(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        fs, path = self._hadoop()
        return fs.getFileStatus(path).getModificationTime()

    def files(self) -> dict[str, int]:
        """Map the URI of this file, or of each data file under this directory, to its size."""
        fs, path = self._hadoop()
        file_sizes = {}
        for status in fs.listStatus(path) if fs.exists(path) else ():
            uri = status.getPath().toString()
            if uri.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                file_sizes |= StoragePath(self.spark, uri).files()
            else:
                file_sizes[uri] = status.getLen()
        return file_sizes

    def is_mounted(self) -> bool:
        """Return whether the path is on a mounted file system, such as a local disk or NFS."""
        fs, _ = self._hadoop()
        return fs.getUri().getScheme() == "file"

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def move_to(self, target: Self) -> None:
        """Rename to ``target``, which must not exist. Atomic on file systems with native rename."""
        fs, path = self._hadoop()
        _, destination = target._hadoop()
        fs.mkdirs(destination.getParent())
        if target.exists():
            raise FileExistsError(f"There already is something at {target.path}")
        if not fs.rename(path, destination):
            raise OSError(f"{self.path} cannot be moved to {target.path}")

    def read_note(self) -> dict:
        """Read the JSON file written by ``write_note``."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, payload: dict) -> dict:
        """Atomically write a small JSON file if it is absent, and return the stored contents."""
        if not self.exists():
            temp_file = (
                StoragePath(self.spark, self.path.rpartition("/")[0])
                / f"_{uuid.uuid4().hex}"
            )
            fs, path = temp_file._hadoop()
            stream = fs.create(path)
            try:
                stream.write(json.dumps(payload, indent=1).encode())
            finally:
                stream.close()
            temp_file.move_to(self)
        return self.read_note()

    def remove(self) -> None:
        """Delete the path recursively. Use only for data that the caller has just written."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Journal:
    """An append-only log of job metadata for later runs. Entries are immutable and zero-indexed."""

    place: StoragePath

    def __len__(self) -> int:
        upper_bound = 1
        while self._file(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda index: not self._file(index).exists()
        )

    def append(self, entry: dict, index: int | None = None) -> int:
        """Append an entry and return its index. Fail if ``index`` holds a different entry."""
        index = len(self) if index is None else index
        if self._file(index).write_note(entry) != entry:
            raise FileExistsError(f"Another job is writing to {self.place.path}")
        return index

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        size = len(self)
        return self._file(size - 1).read_note() if size else {}

    def notes(self, start: int = 0) -> list[dict]:
        """Return the entries from index ``start`` onwards."""
        return [self._file(index).read_note() for index in range(start, len(self))]

    def _file(self, index: int) -> StoragePath:
        return self.place / f"{index}.json"
