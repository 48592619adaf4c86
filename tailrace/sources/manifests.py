"""Manifest-based commits: write data to a new directory, then publish a manifest that lists it.

Readers use only the latest manifest, so writes are atomic and an interrupted job leaves only an
unreferenced directory. Nothing is ever overwritten.
"""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from tailrace.sources.filesystem import StorePath


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the job is safe to retry."""


class Manifest(NamedTuple):
    """The content committed as version ``number``. Version 0, with no content, means no commits."""

    number: int
    content: Any


class ManifestLog:
    """A commit log stored in a directory as ``1.json``, ``2.json`` and so on."""

    def __init__(self, folder: StorePath) -> None:
        self._folder = folder
        self._seen = Manifest(0, None)

    def newest(self) -> Manifest:
        """Find the latest manifest by exponential search, since a listing grows with each write."""
        version, stride = self._seen.number, 1
        while stride:
            if self._file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._seen.number:
            self._seen = Manifest(version, json.loads(self._file(version).read_text()))
        return self._seen

    def publish(self, previous: Manifest, content: Any) -> None:
        """Commit the version after ``previous``, or raise if another writer already has."""
        try:
            self._file(previous.number + 1).create(json.dumps(content, indent=1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._folder} was changed by another writer"
            ) from error

    def _file(self, version: int) -> StorePath:
        return self._folder / f"{version}.json"
