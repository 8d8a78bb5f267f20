"""Utilities for reading warehouse tables as streams and running restartable queries.

Each micro-batch is processed with regular batch operations, which partially aggregate rows before
the shuffle. Streaming state is persisted in tables rather than in Spark's state store.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.operators.id_sets import (
    BITMAP_SCHEMA,
    IdRanges,
    build_bitmap,
    merge_bitmaps,
    anti_join_bitmap,
)
from stampbook.sinks.incremental import IncrementalTable
from stampbook.sources.files import build_file_stream_reader
from stampbook.sources.schemas import TABLE_SCHEMAS
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import (
    FileStore,
    escape_glob,
    materialize,
    new_scratch_path,
    scratch_scope,
)

# Processes a micro-batch and its id. Must be idempotent, because a restart may replay the batch.
BatchHandler = Callable[[DataFrame, int], object]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FeedOptions:
    """Maximum files per micro-batch and the interval at which to poll for new files.

    Without `poll_seconds`, a job stops after processing the files available when it started.
    """

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


DEFAULT_FEED_OPTIONS = FeedOptions()


def read_feed(warehouse: Warehouse, table: str, feed: FeedOptions) -> DataFrame:
    """Read a warehouse table as a stream with its declared schema."""
    reader = build_file_stream_reader(warehouse.spark, feed.files_per_batch)
    if catalog_name := warehouse.catalog_name(table):
        return warehouse.conformed(reader.table(catalog_name), table)
    path = warehouse.path(table)
    pattern = escape_glob(path)
    # The file stream source accepts a folder or a glob, but not a literal path to a single file.
    if FileStore(warehouse.spark, path).is_file(path):
        pattern = f"{escape_glob(path[:-1])}[{path[-1]}]"
    return reader.schema(TABLE_SCHEMAS[table]).parquet(pattern)


def open_streaming_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    merge: Transform | None = None,
) -> IncrementalTable:
    """Open an incremental table configured for an unbounded number of micro-batches."""
    return IncrementalTable(spark, path, schema, merge, releases_folded=True)


def merge_stream(
    rows: DataFrame, merge: Transform, target: str | None, feed: FeedOptions
) -> DataFrame:
    """Merge each batch exactly once into the table `<target>/table`, and return that table."""
    target = target or new_scratch_path(rows.sparkSession, "stream")
    table = open_streaming_table(
        rows.sparkSession, f"{target}/table", rows.schema, merge
    )
    run_batches(rows, table.commit, table, target, feed)
    return table.read()


def merge_transactions(
    txn: DataFrame,
    compute_deltas: Transform,
    merge: Transform,
    target: str | None,
    feed: FeedOptions,
) -> DataFrame:
    """Like `merge_stream`, but deduplicate transactions and apply `compute_deltas` before merging."""
    spark = txn.sparkSession
    target = target or new_scratch_path(spark, "stream")
    schema = compute_deltas(spark.read.schema(txn.schema).parquet()).schema
    table = open_streaming_table(spark, f"{target}/table", schema, merge)

    def process_batch(new_txn_df: DataFrame, batch_id: int) -> None:
        _bind_table_to_query(table)
        table.commit(compute_deltas(new_txn_df), batch_id)

    run_deduplicated_batches(txn, process_batch, target, feed)
    return table.read()


def run_deduplicated_batches(
    txn: DataFrame, handler: BatchHandler, target: str, feed: FeedOptions
) -> None:
    """Pass each transaction to `handler` once, no matter how late its duplicates arrive.

    Seen ids are stored as a bitmap in `<target>/seen`, and each batch reads only its own id ranges.
    The bitmap is committed after `handler`, so an interrupted batch is replayed with the same rows.
    """
    spark = txn.sparkSession
    key = F.col("transaction_id")
    seen_ids = open_streaming_table(
        spark, f"{target}/seen", BITMAP_SCHEMA, merge_bitmaps
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_txn_df = distinct_df = materialize(batch_df.distinct(), spark)
        if seen_ids.version() is not None:
            pruned_bitmap_df = IdRanges.of(distinct_df, "transaction_id").part_of(
                seen_ids.read()
            )
            new_txn_df = materialize(
                anti_join_bitmap(distinct_df, key, pruned_bitmap_df)
            )
        handler(new_txn_df, batch_id)
        seen_ids.commit(build_bitmap(new_txn_df, key), batch_id)

    run_batches(txn, process_batch, seen_ids, target, feed)


def run_batches(
    rows: DataFrame,
    handler: BatchHandler,
    progress_table: IncrementalTable,
    target: str,
    feed: FeedOptions,
) -> None:
    """Run `handler` on each batch not yet in `progress_table`, which `handler` must commit last."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _bind_table_to_query(progress_table)
        last_batch_id = progress_table.version()
        next_batch_id = 0 if last_batch_id is None else last_batch_id + 1
        if batch_id == next_batch_id:
            handler(batch_df, batch_id)
        elif batch_id != last_batch_id:
            raise RuntimeError(
                f"{progress_table.path} is behind or ahead of its checkpoint"
            )

    run_streaming_query(rows, process_batch, f"{target}/checkpoints/feed", feed)


def run_streaming_query(
    rows: DataFrame, handler: BatchHandler, checkpoint: str, feed: FeedOptions
) -> None:
    """Run until the feed is drained or the query is stopped, deleting scratch data after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(rows.sparkSession):
            handler(batch_df, batch_id)

    if feed.poll_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{feed.poll_seconds} seconds"}
    writer = rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _bind_table_to_query(table: IncrementalTable) -> None:
    """Bind a table to the running query's id, since a different query would restart batch ids at 0."""
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    store = FileStore(table.spark, table.path)
    query_id_path = f"{table.path}/_query_id"
    if table.version() is None:
        store.write_text(query_id_path, query_id)
    elif not store.exists(query_id_path) or store.read_text(query_id_path) != query_id:
        raise RuntimeError(
            f"{table.path} is ahead of its checkpoint; restore it or start afresh"
        )
