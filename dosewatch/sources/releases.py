"""Atomic publishing of multiple Parquet tables.

Each run writes to a new numbered folder and then commits it by creating an empty marker file.
Readers see only committed releases, so a failed run exposes no partial output. Nothing is
overwritten or deleted; earlier releases stay readable until their owner removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dosewatch.schema import TABLES
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import scratch_scope

_MARKERS_DIR = "_published"
# Audit tables describing how the record tables in the same release were produced.
_PROVENANCE_TABLES = {
    "load_manifest",
    "load_faults",
    "applied_changes",
    "rejected_changes",
}
_RELEASE_NAME_PATTERN = re.compile(r"(?P<number>\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class _MultiReleaseFolder(Folder):
    """A view for reading tables from multiple releases as if they were in the root folder."""

    locations: Mapping[str, str]

    def table_path(self, name: str) -> str:
        return self.locations.get(name) or super().table_path(name)

    def table_names(self) -> list[str]:
        return sorted({*self.locations, *super().table_names()})


@dataclass(frozen=True)
class Releases:
    """The releases under a root folder. Supports only one writer at a time.

    Use `current` to read tables that each run fully replaces, and `union` to read append-only
    tables across all releases.
    """

    root: Folder

    def published(self) -> dict[int, Folder]:
        """Return the committed releases keyed by number, in ascending order."""
        matches = map(
            _RELEASE_NAME_PATTERN.fullmatch, self.root.child(_MARKERS_DIR).entries()
        )
        return {
            int(match["number"]): self.root.child(match[0])
            for match in matches
            if match
        }

    def latest(self) -> Folder:
        published = self.published()
        if not published:
            raise FileNotFoundError(
                f"Nothing has been published under {self.root.path}"
            )
        return published[max(published)]

    def current(self) -> Folder:
        """Return a view of each table's latest published version, falling back to the root folder.

        The root holds tables that no job publishes, such as curated lists and feeds. Publishing
        any record table hides all earlier logs and findings, since they may now be stale.
        """
        locations: dict[str, str] = {}
        for release in reversed(self.published().values()):
            names = set(release.table_names()) - locations.keys()
            if locations.keys() & TABLES:
                names &= (
                    {*TABLES, *_PROVENANCE_TABLES} if names & TABLES.keys() else set()
                )
            locations |= {name: release.table_path(name) for name in names}
            if locations.keys() >= TABLES.keys():
                break
        return _MultiReleaseFolder(self.root.spark, self.root.path, locations)

    def union(self, name: str, schema: str | StructType, since: int = 0) -> DataFrame:
        """Union a table across all releases numbered `since` or later. Empty if there are none."""
        releases = (
            folder for number, folder in self.published().items() if number >= since
        )
        paths = [release.table_path(name) for release in releases]
        return self.root.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def draft(self, number: int | None = None) -> Iterator[Folder]:
        """Yield a staging folder and, on success, publish it as `number` (default: the next)."""
        if number is None:
            number = max(self.published(), default=-1) + 1
        release_name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        with scratch_scope():
            yield self.root.child(release_name)
        self.root.child(_MARKERS_DIR).touch(release_name)
