"""An incremental Parquet table with exactly-once commits of versioned batches.

Each batch is written to its own folder, so the cost of an update scales with the batch size
rather than the table size. Only fully written folders are read, so interrupted updates are never
visible. A manifest tracks the active folders, so updates do not need a directory listing.
"""

import json
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stampbook.operators.calendar import list_days
from stampbook.storage import FileStore, ManagedFolders

_SUCCESS_PATH_PATTERN = re.compile(r".*/batch-([0-9]+)-level-([0-9]+)/_SUCCESS")
_MANIFEST_NAME = "_current"


class _BatchFolder(NamedTuple):
    version: int
    level: int


def write_with_success_marker(df: DataFrame, path: str) -> None:
    """Write Parquet, overwriting any partial output, and add a `_SUCCESS` marker on completion."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode="overwrite")


@dataclass(frozen=True)
class IncrementalTable:
    """A single-writer incremental table stored at `path`.

    `merge` combines rows from multiple batches, for example by keeping the latest row per key. It
    must be associative, giving the same result whether applied at once or in stages. Without it,
    the table is append-only.

    Every `fan_in` folders at one level are compacted into one folder at the next, so write and
    read amplification are both logarithmic. With `releases_folded`, compaction also deletes
    folders that this instance wrote and an earlier compaction superseded, which bounds storage
    use for long-running streams.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 16
    releases_folded: bool = False

    def version(self) -> int | None:
        """Return the latest committed version, or None for a new table."""
        active_folders = self._current()
        return active_folders[-1].version if active_folders else None

    def read(self) -> DataFrame:
        active_folders = self._current()
        df = self._stored(active_folders)
        return self._merged(df) if len(active_folders) > 1 else df

    def commit(self, df: DataFrame, version: int) -> bool:
        """Commit a batch and return True, or return False if already at or past `version`."""
        active_folders = self._current()
        if active_folders and version <= active_folders[-1].version:
            return False
        level_counts = Counter(folder.level for folder in active_folders)
        level = next(
            level for level in count() if level_counts[level] < self.fan_in - 1
        )
        if folders_to_compact := [
            folder for folder in active_folders if folder.level < level
        ]:
            df = self._stored(folders_to_compact).unionByName(df)
            if self.releases_folded:
                self._written.release_all_but(map(self._path_of, active_folders))
        new_folder = _BatchFolder(version, level)
        self._written.expect(self._path_of(new_folder))
        write_with_success_marker(self._merged(df), self._path_of(new_folder))

        store = FileStore(self.spark, self.path)
        manifest_path = f"{self.path}/{_MANIFEST_NAME}"
        retained_folders = [
            folder for folder in active_folders if folder.level >= level
        ]
        store.write_text(
            f"{manifest_path}_draft", json.dumps([*retained_folders, new_folder])
        )
        store.publish(f"{manifest_path}_draft", manifest_path)
        return True

    def superseded(self) -> list[str]:
        """Return the paths of folders superseded by compaction, which are safe to delete."""
        return [self._path_of(folder) for folder in self._listed(self.version())[1]]

    @cached_property
    def _written(self) -> ManagedFolders:
        return ManagedFolders(FileStore(self.spark, self.path))

    def _merged(self, df: DataFrame) -> DataFrame:
        return df if self.merge is None else self.merge(df).select(*df.columns)

    def _stored(self, folders: list[_BatchFolder]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path_of, folders))

    def _path_of(self, folder: _BatchFolder) -> str:
        return f"{self.path}/batch-{folder.version}-level-{folder.level}"

    def _current(self) -> list[_BatchFolder]:
        store = FileStore(self.spark, self.path)
        manifest_path = f"{self.path}/{_MANIFEST_NAME}"
        if not store.exists(manifest_path):
            return self._listed()[0]
        return [
            _BatchFolder(*folder)
            for folder in json.loads(store.read_text(manifest_path))
        ]

    def _listed(
        self, max_version: int | None = None
    ) -> tuple[list[_BatchFolder], list[_BatchFolder]]:
        """List the active and superseded folders. Each supersedes all earlier lower-level ones."""
        markers = FileStore(self.spark, self.path).glob(self.path, "*/_SUCCESS")
        completed = [
            match.groups()
            for match in map(_SUCCESS_PATH_PATTERN.fullmatch, markers)
            if match
        ]
        active_folders, superseded_folders = [], []
        for folder in sorted(
            _BatchFolder(int(version), int(level)) for version, level in completed
        ):
            if max_version is not None and folder.version > max_version:
                break
            while active_folders and active_folders[-1].level < folder.level:
                superseded_folders.append(active_folders.pop())
            active_folders.append(folder)
        return active_folders, superseded_folders


@dataclass(frozen=True)
class LoadRange:
    """An inclusive range of load dates committed as one batch. The start may be unbounded."""

    first_day: date | None
    last_day: date

    @property
    def version(self) -> int:
        return int(f"{self.last_day:%Y%m%d}")


def get_pending_loads(
    version: int | None, backfill_end: date, end_date: date
) -> list[LoadRange]:
    """Return the daily loads pending after `version`, preceded by a full backfill for a new table."""
    watermark = (
        min(backfill_end, end_date)
        if version is None
        else date.fromisoformat(str(version))
    )
    backfill = [LoadRange(None, watermark)] if version is None else []
    return backfill + [
        LoadRange(day, day) for day in list_days(watermark, end_date)[1:]
    ]
