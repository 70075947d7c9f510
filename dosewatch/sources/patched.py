"""A merge-on-read Parquet table that supports small updates without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosewatch.functions.sql import exprs
from dosewatch.operators.joins import union_all
from dosewatch.sources.folder import Folder
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import materialize_with_size

# Release subfolder holding the compacted patches and the release number of their base snapshot.
_MERGED = "merged"


@dataclass(frozen=True)
class PatchedTable:
    """A full snapshot followed by patches, each replacing all rows for a set of keys.

    An update writes only the changed rows. When there are more than `max_patches` patches, they are
    compacted into one to keep reads cheap. The table is rewritten only when their total size
    exceeds `max_patch_share` of the snapshot size.
    """

    releases: Releases
    schema: str
    keys: Sequence[str]
    max_patches: int = 16
    max_patch_share: float = 0.25

    def create(self, df: DataFrame, release: Folder) -> None:
        """Write `df` to `release` as a full snapshot of the table."""
        release.write("snapshot", df)

    def update(
        self, keys_df: DataFrame, updates_df: DataFrame, release: Folder
    ) -> None:
        """Replace all rows matching `keys_df` with `updates_df`, deleting keys with no new rows."""
        snapshot, patches = self._live_releases()
        if snapshot is None:
            self.create(updates_df, release)
            return
        release.write("patch_keys", keys_df.select(*self.keys))
        release.write("patch_rows", updates_df)
        patches.append(release)
        patch_bytes = sum(patch.size("patch_rows") for patch in patches)
        max_patch_bytes = self.max_patch_share * snapshot.size("snapshot")
        if patch_bytes > max_patch_bytes:
            self.create(self._merge(snapshot, patches), release)
        elif len(patches) > self.max_patches:
            for name, compacted_df in zip(
                ("patch_keys", "patch_rows"), self._as_one(patches)
            ):
                release.child(_MERGED).write(name, compacted_df)
            release_numbers = {
                folder: number for number, folder in self.releases.published().items()
            }
            release.child(_MERGED).child("since").touch(str(release_numbers[snapshot]))

    def read(self) -> DataFrame:
        """Read the table as of the latest release. Empty if nothing has been published."""
        snapshot, patches = self._live_releases()
        if snapshot is None:
            return self.releases.union("snapshot", self.schema)
        return self._merge(snapshot, patches)

    def _live_releases(self) -> tuple[Folder | None, list[Folder]]:
        published, patches = self.releases.published(), []
        for release in reversed(published.values()):
            if "snapshot" in release:
                return release, patches
            if snapshot_markers := release.child(_MERGED).child("since").entries():
                return published[int(snapshot_markers[0])], [
                    release.child(_MERGED),
                    *patches,
                ]
            patches.insert(0, release)
        return None, patches

    def _merge(self, snapshot: Folder, patches: list[Folder]) -> DataFrame:
        snapshot_df = self._scan(snapshot, "snapshot")
        if not patches:
            return snapshot_df
        keys_df, updates_df = self._as_one(patches)
        unchanged_df = snapshot_df.join(
            materialize_with_size(keys_df).for_join(), list(self.keys), "left_anti"
        )
        return unchanged_df.unionByName(updates_df).select(*snapshot_df.columns)

    def _as_one(self, patches: list[Folder]) -> tuple[DataFrame, DataFrame]:
        """Compact the patches, returning the affected keys and the latest rows for those keys."""
        keys = list(self.keys)
        grouped_keys = self._stack(patches, "patch_keys").groupBy(*keys)
        latest_df = grouped_keys.agg(*exprs("max(_patch) AS _patch"))
        updates_df = self._stack(patches, "patch_rows").join(
            latest_df, [*keys, "_patch"], "left_semi"
        )
        return latest_df.drop("_patch"), updates_df.drop("_patch")

    def _stack(self, patches: list[Folder], name: str) -> DataFrame:
        return union_all(
            self._scan(patch, name).selectExpr("*", f"{patch_index} AS _patch")
            for patch_index, patch in enumerate(patches)
        )

    def _scan(self, release: Folder, name: str) -> DataFrame:
        return release.spark.read.schema(self.schema).parquet(release.table_path(name))
