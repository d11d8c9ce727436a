"""Directory operations backed by the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def parent(self) -> "Folder":
        return Folder(
            self._spark,
            self._files.makeQualified(self._location).getParent().toString(),
        )

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile((self / name)._location)

    @contextmanager
    def staging_area(self, prefix: str) -> Iterator["Folder"]:
        """Yield a unique staging subfolder, deleted on success and kept for recovery on failure."""
        staging_dir = self / f"{prefix}{uuid4().hex}"
        yield staging_dir
        self._files.delete(staging_dir._location, True)
