"""Helpers for injecting job failures and inspecting the files left on disk."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest

from doseflow.storage.releases import Release


@contextmanager
def dying_at_publish(after: bool = False):
    """Crash the enclosed job once all its files are written, before or `after` it publishes."""
    original_publish = Release.publish

    def failing_publish(release, **metadata):
        if after:
            original_publish(release, **metadata)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="power cut"
    ):
        monkeypatch.setattr(Release, "publish", failing_publish)
        yield


def get_file_mtimes(
    directory: str | Path, pattern: str = "part-*"
) -> set[tuple[Path, int]]:
    """Return the path and modification time in nanoseconds of each matching file."""
    return {(file, file.stat().st_mtime_ns) for file in Path(directory).rglob(pattern)}
