"""File system utilities for Spark reads and writes, and shared scratch storage.

All operations use the session's Hadoop file systems, so a path may be local or use any
scheme that the cluster has a connector for, such as `s3a://`, `gs://` or `hdfs://`.
"""

import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_ROWS_PER_TASK = 100_000
_SCRATCH_SCOPE_FOLDER: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileStore:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under `folder` that match `pattern`."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return [status.getPath().toString() for status in matches or []]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staged_path: str, name: str) -> None:
        """Rename a staged file to its final path `name`, overwriting any existing file."""
        source = self._path(staged_path)
        target = self._path(name)
        if self._fs.isFile(target):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(source, target, options)
            return
        self.move(staged_path, name)

    def move(self, path: str, name: str) -> None:
        """Move a file or folder to the path `name`, which must not already exist."""
        source = self._path(path)
        target = self._path(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Could not publish {path} as {name}")

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named hidden folder that is deleted when the context exits."""
        folder = self._new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")
        return folder


class ManagedFolders:
    """Tracks the folders created by this run, which it can therefore safely delete."""

    def __init__(self, store: FileStore):
        self._store = store
        self._folders: set[str] = set()

    def expect(self, folder: str) -> None:
        """Track `folder` if it does not exist yet. Call this just before writing to it."""
        if not self._store.exists(folder):
            self._folders.add(folder)

    def release_all_but(self, in_use: Iterable[str]) -> None:
        for folder in self._folders.difference(in_use):
            self._store._fs.delete(self._store._path(folder), True)
            self._folders.remove(folder)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stampbook-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder.

    Data written there is kept until the enclosing `scratch_scope` exits, or the session ends.
    """
    if scope_folder := _SCRATCH_SCOPE_FOLDER.get():
        return f"{scope_folder}/{uuid4().hex}/{name}"
    root = get_shared_folder(spark)
    return f"{FileStore(spark, root).temporary_folder(root, 'stampbook')}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that loops and streams do not accumulate it."""
    root = get_shared_folder(spark)
    with FileStore(spark, root).staging_folder(root) as folder:
        token = _SCRATCH_SCOPE_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE_FOLDER.reset(token)


def resolve_output_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return the path for the output `name`: under `target` if given, otherwise a scratch path.

    A job overwrites only its own named outputs, so the target folder may contain other data.
    """
    return f"{target}/{name}" if target else new_scratch_path(spark, name)


def coalesce_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce narrow `rows` to limit tasks and output files to what `max_rows` input rows need."""
    return rows.coalesce(max_rows // _ROWS_PER_TASK + 1)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the shared folder and read them back, truncating their lineage.

    Unlike a cache, the result survives executor loss. Pass `spark` to read it back in a different
    session from the one `rows` belongs to.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the count of all rows, or of those matching `condition`."""
    count = F.count("*") if condition is None else F.count_if(condition)
    materialized_df, metrics = materialize_with_metrics(rows, count=count)
    return materialized_df, metrics["count"]
