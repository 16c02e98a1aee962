"""File and directory operations on any file system the session can access: local, HDFS or an object store."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory returned by a listing."""

    path: str
    is_folder: bool
    size: int = 0

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _make_staging_path(path: str) -> str:
    """Return a unique hidden sibling of ``path`` for staging output before it is published."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )


class FileSystem:
    """A thin wrapper around the parts of the Hadoop FileSystem API that the jobs use."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._path_class = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        jpath = self._path_class(path)
        return jpath.getFileSystem(self._conf), jpath

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically on every executor."""
        fs, jpath = self._locate(path)
        return fs.makeQualified(jpath).toString()

    def exists(self, path: str) -> bool:
        fs, jpath = self._locate(path)
        return fs.exists(jpath)

    def is_folder(self, path: str) -> bool:
        fs, jpath = self._locate(path)
        return fs.isDirectory(jpath)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, jpath = self._locate(path)
        return fs.getContentSummary(jpath).getLength()

    def is_mounted(self, path: str) -> bool:
        """Return whether the operating system can open the path directly, as on a local or network drive."""
        return self.qualified(path).startswith("file:")

    def can_concatenate(self, path: str) -> bool:
        fs, jpath = self._locate(path)
        return fs.hasPathCapability(jpath, "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence[str], path: str) -> None:
        """Merge non-empty files from one directory into a new file using native concat, which may delete the sources."""
        staging_path = _make_staging_path(parts[0])
        fs, jpath = self._locate(staging_path)
        sources = self._gateway.new_array(self._path_class, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path_class(part)
        fs.create(jpath, False).close()
        fs.concat(jpath, sources)
        self.publish(staging_path, path)

    def require_absent(self, path: str) -> None:
        """Raise if ``path`` exists, so that a job fails before it does any work."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory's non-hidden entries in name order. For a file, list the file itself."""
        fs, jpath = self._locate(path)
        if not fs.exists(jpath):
            raise FileNotFoundError(f"{path} does not exist")
        listing = (
            FileEntry(stat.getPath().toString(), stat.isDirectory(), stat.getLen())
            for stat in fs.listStatus(jpath)
        )
        return sorted(
            (entry for entry in listing if not entry.name.startswith(("_", "."))),
            key=lambda e: e.name,
        )

    def make_folder(self, path: str) -> str:
        """Create a directory and its parents, and return its qualified path. Raises ``OSError`` on failure."""
        fs, jpath = self._locate(path)
        try:
            created = fs.mkdirs(jpath)
        except Py4JJavaError as error:
            raise OSError(
                f"cannot write to {path}: {error.java_exception.getMessage()}"
            ) from error
        if not created:
            raise OSError(f"cannot write to {path}")
        return self.qualified(path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent``. It is deleted when the application exits."""
        path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, jpath = self._locate(path)
        fs.mkdirs(jpath)
        fs.deleteOnExit(jpath)
        return path

    @contextmanager
    def draft_folder(self, beside: str) -> Iterator[str]:
        """Yield a hidden staging directory next to ``beside``, and delete it and any unpublished contents on exit."""
        staging_dir = self.make_folder(_make_staging_path(beside))
        try:
            yield staging_dir
        finally:
            self.remove(staging_dir)

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on uniquely named directories that the caller created."""
        fs, jpath = self._locate(path)
        fs.delete(jpath, True)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename completed staging output to its final path, which must not already exist."""
        self.require_absent(path)
        fs, jpath = self._locate(staging_path)
        if not fs.rename(jpath, self._path_class(path)):
            raise OSError(f"could not rename {staging_path} to {path}")

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so that readers never see a partial write."""
        staging_path = _make_staging_path(path)
        fs, jpath = self._locate(staging_path)
        with closing(fs.create(jpath, False)) as stream:
            stream.write(text.encode())
        self.publish(staging_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, jpath = self._locate(path)
        with closing(fs.open(jpath)) as stream:
            return bytes(stream.readAllBytes()).decode()
