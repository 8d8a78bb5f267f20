"""A partitioned Parquet table where each upsert rewrites only the affected partitions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stampbook.sinks.files import replace_partitions
from stampbook.sinks.incremental import write_with_success_marker
from stampbook.sources.files import read_parquet_if_present
from stampbook.storage import FileStore, ManagedFolders


@dataclass(frozen=True)
class PartitionUpsertTable:
    """A single-writer table stored at `path`, compatible with any Parquet reader.

    `merge` combines a partition's existing rows with the incoming batch. Overwriting multiple
    partitions is not atomic, so the merged rows are first written to a hidden write-ahead journal,
    which is replayed if publishing is interrupted. Only the latest journal entry is ever read
    again, and each run deletes the older entries it wrote. `partition` must name a non-null date
    column.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return read_parquet_if_present(self.spark, self.path, self.schema)

    def recover(self) -> int | None:
        """Replay any interrupted commit and return the latest version, or None for a new table."""
        store = FileStore(self.spark, self.path)
        success_markers = store.glob(self.path, "_journal/*/_SUCCESS")
        latest_version = max(
            (int(marker.split("/")[-2]) for marker in success_markers), default=None
        )
        if latest_version is not None and not store.exists(
            f"{self._entry(latest_version)}/_PUBLISHED"
        ):
            self._publish(latest_version)
        return latest_version

    def commit(self, rows: DataFrame, version: int) -> None:
        """Upsert a batch. Versions must increase; any at or below the latest one are ignored."""
        latest_version = self.recover()
        if latest_version is not None:
            if version <= latest_version:
                return
            rows = self._partitions_touched_by(rows).unionByName(rows)
        self._written.expect(self._entry(version))
        write_with_success_marker(self.merge(rows), self._entry(version))
        self._publish(version)
        self._written.release_all_but([self._entry(version)])

    @cached_property
    def _written(self) -> ManagedFolders:
        return ManagedFolders(FileStore(self.spark, self.path))

    def _partitions_touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the partitions affected by `rows` by explicit path, avoiding a full table listing."""
        store = FileStore(self.spark, self.path)
        partition_dates = rows.select(self.partition).distinct().collect()
        partition_dirs = filter(
            store.exists,
            [f"{self.path}/{self.partition}={day}" for (day,) in partition_dates],
        )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )

    def _entry(self, version: int) -> str:
        return f"{self.path}/_journal/{version}"

    def _publish(self, version: int) -> None:
        merged_df = self.spark.read.schema(self.schema).parquet(self._entry(version))
        replace_partitions(merged_df, self.path, [self.partition])
        FileStore(self.spark, self.path).write_text(
            f"{self._entry(version)}/_PUBLISHED", ""
        )
