"""Directory listing, renaming and small text file I/O on any Hadoop-compatible file system."""

import re
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a Hadoop path, such as /data/store or s3a://bucket/store."""

    def __init__(self, spark: SparkSession, path: "Folder"):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def resolve(self) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last directory entry, by name, that matches a glob pattern, or None if nothing matches."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._text)
        fs, glob = Location(self._spark, f"{escaped_path}/{pattern}").resolve()
        matches = fs.globStatus(glob)  # Hadoop returns matches sorted by name.
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def uri(self) -> str:
        """Return the fully qualified URI of this location."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toString()

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def rename(self, target: "Location") -> None:
        """Move this file or directory to `target`, which must not exist."""
        fs, path = self.resolve()
        _, target_path = target.resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"Cannot move {self} to {target}")

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Fails if it already exists."""
        temp_file = Location(
            self._spark, f"{self._text.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        fs, path = temp_file.resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)


Folder = str | PathLike | Location
