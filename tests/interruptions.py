"""Helpers for injecting a failure into a job and checking which files it modified."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from kerbline.sources.filesystem import FileSystem


@contextmanager
def stop_at(name: str, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure when the block publishes a file or directory with this name, and assert that it raises."""
    original_publish = FileSystem.publish

    def publish_or_fail(fs: FileSystem, temp_path: str, path: str) -> None:
        if Path(path).name != name or after_publishing:
            original_publish(fs, temp_path, path)
        if Path(path).name == name:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileSystem, "publish", publish_or_fail)
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
