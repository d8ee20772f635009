"""Directory listing, small-file I/O and versioned directories on Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches a final path component that Spark treats as hidden, excluding checksum files.
_HIDDEN_FILE_PATTERN = re.compile(r"/(?:\.[^/]*(?<!\.crc)|_[^/=]*)\Z")


class FilePath:
    """A local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def total_bytes(self) -> int:
        """Return the file size, or the total size of the directory's contents."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def hidden_paths(self) -> list[str]:
        """List directories and non-empty files at or under this path that Spark treats as hidden."""
        statuses, glob_prefix = [self._system.getFileStatus(self._path)], ""
        while len(self._glob(f"{glob_prefix}*")):
            statuses += self._glob(f"{glob_prefix}[_.]*")
            glob_prefix += "*/"
        candidates = (
            s.getPath().toString() for s in statuses if s.isDirectory() or s.getLen()
        )
        return [path for path in candidates if _HIDDEN_FILE_PATTERN.search(path)]

    def read(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fail if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        """Atomically rename the file to `target`."""
        if not self._system.rename(self._path, self._new_path(target)):
            raise OSError(f"could not rename {self._path.toString()} to {target}")

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        escaped_path = re.sub(r"[\]\[*?{}\\]", r"\\\g<0>", self._path.toString())
        return (
            self._system.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or []
        )


class VersionedFolder:
    """A directory whose contents are replaced atomically.

    Each replacement writes a new numbered subdirectory and then a commit marker; readers use the
    latest committed version. Nothing is overwritten, so a job can read the version it is
    replacing, and a failed or killed job leaves that version intact. Assumes a single writer.

    Versions from earlier runs are never deleted. Of the versions written by this instance, only
    the latest `OWN_VERSIONS_KEPT` are retained.
    """

    OWN_VERSIONS_KEPT = 10
    _VERSION_NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")
    _COMPLETE_MARK = "_COMPLETE"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._own_versions: list[str] = []

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        for name in reversed(self._version_names()):
            if FilePath(
                self._spark, f"{self._root}/{name}/{self._COMPLETE_MARK}"
            ).exists():
                return f"{self._root}/{name}"
        return None

    def note(self, version_path: str) -> str:
        """Return the metadata stored in a version's commit marker."""
        return FilePath(self._spark, f"{version_path}/{self._COMPLETE_MARK}").read()

    def replace(self, write_fn: Callable[[str], None], metadata: str = "") -> str:
        """Call `write_fn` with a new version path, commit that version and return its path."""
        names = self._version_names()
        next_version = (
            int(self._VERSION_NAME.fullmatch(names[-1])[1]) + 1 if names else 1
        )
        version_path = f"{self._root}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(version_path)
        marker_path = f"{version_path}/{self._COMPLETE_MARK}"
        if metadata:
            # Write to a temporary file and rename so readers never see a partially written marker.
            temp_marker = FilePath(self._spark, f"{marker_path}.draft")
            temp_marker.create(metadata)
            temp_marker.rename(marker_path)
        else:
            FilePath(self._spark, marker_path).create()
        self._own_versions.append(version_path)
        self._remove_oldest_own_version()
        return version_path

    def _version_names(self) -> list[str]:
        names = FilePath(self._spark, self._root).child_names()
        return [name for name in names if self._VERSION_NAME.fullmatch(name)]

    def _remove_oldest_own_version(self) -> None:
        if len(self._own_versions) > self.OWN_VERSIONS_KEPT:
            oldest_version = FilePath(self._spark, self._own_versions.pop(0))
            oldest_version._system.delete(oldest_version._path, True)
