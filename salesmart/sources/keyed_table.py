"""Merge-on-read upserts on plain Parquet, with write cost proportional to the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.keys import KeySet
from salesmart.operators.parallelism import estimated_bytes
from salesmart.operators.ranking import first_per_group
from salesmart.sources import files
from salesmart.sources.scratch import unique_name

# Segment types: a snapshot holds all rows, a patch holds one upsert, and a digest compacts all patches
# since the snapshot.
_SNAPSHOT = "snapshot"
_PATCH = "patch"
_DIGEST = "digest"
_VERSION = "_version"


class _Segment(NamedTuple):
    version: int
    kind: str
    name: str


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent patches.

    An upsert writes only its own rows to a new folder, then commits by creating an empty marker file. Readers
    ignore uncommitted folders, so an interrupted write leaves the previous version readable. Reads return
    the latest row per key, and compaction runs once ``max_patches`` patches accumulate. Keys must not be
    null, and only one job may write at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_patches: int = 64,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.key = list(key)
        self.max_patches = max_patches
        self._schema: StructType | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max((segment.version for segment in self._parts()), default=None)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        snapshot, *patches = self._visible(version)
        snapshot_df = self._scan([snapshot]).drop(_VERSION)
        if not patches:
            return snapshot_df
        return snapshot_df.join(self._scan(patches), self.key, "left_anti").unionByName(
            self._newest(patches)
        )

    def lookup(self, keys: KeySet, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows whose first key column is in ``keys``. Files are sorted by key."""
        matched_df = keys.pick(self._scan(self._visible(version)), self.key[0])
        return first_per_group(matched_df, self.key, [F.desc(_VERSION)]).drop(_VERSION)

    def written_since(self, version: int) -> DataFrame:
        """Return the latest row for each key upserted after ``version``, which must precede the current version."""
        return self._newest(
            [s for s in self._parts() if s.kind == _PATCH and s.version > version]
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key.

        Versions auto-increment from 0 unless the caller passes ``version``, e.g. to track an upstream table.
        """
        current_version = self.version()
        if current_version is None:
            self._write(df, version or 0, _SNAPSHOT)
            return
        if version is not None and version <= current_version:
            raise ValueError(f"{self.folder} is already at version {current_version}")
        self._write(df, version or current_version + 1, _PATCH)
        if len(self._visible()) > self.max_patches:
            self.compact()

    def compact(self) -> None:
        """Compact the patches into a digest, or into a new snapshot once they reach 25% of the snapshot size."""
        snapshot, *patches = self._visible()
        if not patches:
            return
        if 4 * estimated_bytes(self._scan(patches)) < estimated_bytes(
            self._scan([snapshot])
        ):
            self._write(self._newest(patches), patches[-1].version, _DIGEST)
        else:
            self._write(self.read(), patches[-1].version, _SNAPSHOT)

    def superseded_folders(self) -> list[str]:
        """Return the folders not needed by the current or previous version, for use by a retention policy."""
        segments = self._parts()
        previous_version = min(sorted({s.version for s in segments})[-2:])
        retained = self._visible(previous_version)
        return [
            f"{self.folder}/{s.name}"
            for s in segments
            if s.version <= previous_version and s not in retained
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        name = unique_name(f"{version:010d}_{kind}")
        versioned_df = df.withColumn(_VERSION, F.lit(version).cast("long"))
        versioned_df.sortWithinPartitions(self.key).write.parquet(
            f"{self.folder}/{name}"
        )
        files.create_marker_file(self.spark, f"{self.folder}/_finished/{name}")
        self._schema = self._schema or versioned_df.schema

    def _parts(self) -> list[_Segment]:
        names = files.list_names(self.spark, f"{self.folder}/_finished")
        return [
            _Segment(int(name.split("_")[0]), name.split("_")[1], name)
            for name in names
        ]

    def _visible(self, version: int | None = None) -> list[_Segment]:
        """Return the segments visible at ``version``: the latest snapshot, its latest digest and later patches."""
        segments = [s for s in self._parts() if version is None or s.version <= version]
        if not segments:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        snapshot = max(s for s in segments if s.kind == _SNAPSHOT)
        digests = [
            s for s in segments if s.kind == _DIGEST and s.version > snapshot.version
        ]
        base_segments = [snapshot, *digests[-1:]]
        return [
            *base_segments,
            *(s for s in segments if s.version > base_segments[-1].version),
        ]

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        paths = [f"{self.folder}/{segment.name}" for segment in segments]
        self._schema = self._schema or self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _newest(self, patches: list[_Segment]) -> DataFrame:
        df = self._scan(patches)
        if len(patches) > 1:
            df = first_per_group(df, self.key, [F.desc(_VERSION)])
        return df.drop(_VERSION)
