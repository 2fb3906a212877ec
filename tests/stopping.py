"""Fault injection: fail a job immediately before or after it writes a commit marker."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tastemill.sources.filesystem import Folder


@contextmanager
def stopped_at(
    label: str, after_commit: bool = False, skipping: int = 0
) -> Iterator[None]:
    """Let ``skipping`` commits of ``label`` succeed, inject a failure at the next, and assert that the block raises."""
    original_create = Folder.create
    committed_markers = []

    def create_or_fail(folder: Folder, name: str, text: str = "") -> None:
        is_marker = f".{label}." in name
        should_fail = is_marker and len(committed_markers) == skipping
        if after_commit or not should_fail:
            original_create(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")
        if is_marker:
            committed_markers.append(name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", create_or_fail)
        yield
