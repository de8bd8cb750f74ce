"""Directory and small-file operations on the same Hadoop file systems that Spark writes to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STAGING_PREFIX = "_staging-"

# Writer options that stop Hadoop from creating checksum sidecar files on a local file system.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class Folder:
    """A directory on any Hadoop file system. Entry names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in listings."""
        return self._system.makeQualified(self._locate("")).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._locate("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def resolved(self) -> str:
        """Resolve the path through any Hadoop mount tables. The directory must exist."""
        return self._system.resolvePath(self._locate("")).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names_in(self, name: str, prefix: str = "") -> list[str]:
        """List a subdirectory's entries with a non-glob prefix; empty if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(
            self._locate(name), self._name_filter(f"{prefix}*")
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, name: str = "") -> None:
        """Create the directory or a subdirectory if it does not exist."""
        self._system.mkdirs(self._locate(name))

    def rename(self, source: str, target: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` rather than overwrite an existing target."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._system.rename(self._locate(source), self._locate(target)):
            raise OSError(f"Could not rename {self / source} to {self / target}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging directory and yield its name. Delete it if the block raises."""
        name = f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        except BaseException:
            self._system.delete(self._locate(name), True)
            raise

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield the path of an empty staging directory and rename it to ``name`` on success."""
        with self.staging() as staging_name:
            yield self / staging_name
            self.rename(staging_name, name)

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield self / name
        finally:
            self._system.delete(self._locate(name), True)

    def can_join_files(self) -> bool:
        """Check for the concat support that ``joining`` needs. On HDFS, concat reads no data."""
        return self._system.hasPathCapability(
            self._locate(""), "fs.capability.paths.concat"
        )

    @contextmanager
    def joining(self, name: str) -> Iterator[str]:
        """Yield a temporary directory path, then concatenate its ``part-`` files into ``name``."""
        with self.scratch("parts") as temp_dir:
            yield temp_dir
            parts = self._system.listStatus(
                self._hadoop_path(temp_dir), self._name_filter("part-*")
            )
            # HDFS can only concatenate non-empty files in the same directory.
            non_empty_paths = sorted(
                (part.getPath() for part in parts if part.getLen()), key=str
            )
            java_paths = self._gateway.new_array(
                self._hadoop_path, len(non_empty_paths)
            )
            java_paths[:], concat_target = (
                non_empty_paths,
                f"{temp_dir.rpartition('/')[2]}/joined",
            )
            self.write_text(concat_target, "")
            if non_empty_paths:
                self._system.concat(self._locate(concat_target), java_paths)
            self.rename(concat_target, name)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
