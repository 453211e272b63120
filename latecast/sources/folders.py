"""Hadoop file system helpers and atomic publishing of job output.

Existing data is never overwritten. Output is written to a hidden staging directory and renamed into place, so
readers never see partial output, and an interrupted job leaves previous output intact. Like Spark's streaming
checkpoints, this requires a file system with atomic rename.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from latecast.session import get_shared_folder

_VERSION = "version"


class FolderStats(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class Folder:
    """A path on the cluster's file system. ``folder / "name"`` returns a child; ``folder.path`` is the path string."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        fs, path = self._hadoop()
        with closing(fs.create(path, False)) as file:
            file.write(content)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        fs, path = self._hadoop()
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes())

    def contents(self) -> FolderStats:
        """Return the recursive file count and total size of this path."""
        fs, path = self._hadoop()
        summary = fs.getContentSummary(path)
        return FolderStats(summary.getFileCount(), summary.getLength())

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the directory doesn't exist."""
        fs, path = self._hadoop()
        if not fs.isDirectory(path):
            return []
        # Concatenate the paths in the JVM, since fetching each one over Py4J is much slower than the listing itself.
        children = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(children)
            .mkString("\0")
        )
        return sorted(
            child.rpartition("/")[2] for child in joined_paths.split("\0") if child
        )

    def values(self, key: str) -> list[str]:
        """Return the sorted partition values of children named ``key=value``."""
        return [
            name.removeprefix(f"{key}=")
            for name in self.names()
            if name.startswith(f"{key}=")
        ]

    def numbers(self, key: str) -> list[int]:
        """Return the integer partition values of children named ``key=number``, in ascending order."""
        return sorted(map(int, self.values(key)))

    def move_to(self, target: "Folder") -> None:
        fs, path = self._hadoop()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def discard(self) -> None:
        """Recursively delete a scratch directory that the caller created earlier in the same run."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    @contextmanager
    def drafting(self) -> Iterator["Folder"]:
        """Yield a hidden staging directory for the caller to write and move into place. Delete it on failure."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        except Exception:
            staging_dir.discard()
            raise

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a staging directory that is renamed to the child ``name`` on success."""
        with self.drafting() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self / name)

    def new_version(self) -> AbstractContextManager["Folder"]:
        """Yield a staging directory that is published as the next ``version=N`` on success."""
        return self.publishing(self.next_version().name)

    def next_version(self) -> "Folder":
        """Return the directory where the next version will be published."""
        return self / f"{_VERSION}={max(self.numbers(_VERSION), default=0) + 1}"

    def versions(self) -> list["Folder"]:
        """Return the published versions, oldest first."""
        return [self / f"{_VERSION}={version}" for version in self.numbers(_VERSION)]

    def current(self) -> "Folder":
        """Return the latest published version, or this directory if it has no versions."""
        return (self.versions() or [self])[-1]

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch directory on the cluster's shared storage for a single run."""
    return (
        Folder(spark, get_shared_folder(spark))
        / "latecast"
        / f"{prefix}-{uuid.uuid4().hex}"
    )
