"""File I/O inside Spark tasks using Arrow file systems, for formats that Spark has no writer for.

Paths must be fully qualified (see ``FileSystem.qualified``) and point to storage shared by all executors.
"""

import os
import posixpath
import shutil
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle by value so that executors can run this module without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFER_BYTES = 1 << 20


def _locate(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def require_supported_filesystem(path: str) -> None:
    """Raise if Arrow has no file system for the path, so that a job fails before doing any work."""
    try:
        _locate(path)
    except (pa.ArrowException, OSError) as error:
        raise OSError(f"tasks cannot write to {path}: {error}") from error


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a seekable binary input stream."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the output of an earlier attempt."""
    fs, fs_path = _locate(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def copy_to_offset(part_path: str, target_path: str, offset: int) -> None:
    """Copy a part file to an offset in a target file on a mounted file system, while other tasks write other ranges.

    Idempotent: a retried task writes the same bytes at the same offset.
    """
    with open_file(part_path) as source, open(
        os.open(_locate(target_path)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
    ) as stream:
        stream.seek(offset)
        shutil.copyfileobj(source, stream, BUFFER_BYTES)
        stream.flush()
        os.fsync(stream.fileno())
