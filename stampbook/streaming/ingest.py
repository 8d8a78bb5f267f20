"""Append-only streaming ingestion jobs.

Each micro-batch writes its own `batch=<number>` partitions, which are overwritten on replay.
"""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently
from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.numbers import card_number, is_malformed_card
from stampbook.functions.text import strip
from stampbook.operators.cleaning import map_text_columns
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.export.documents import (
    EXPORT_SCHEMA,
    build_nested_documents,
    render,
)
from stampbook.plans.landing.loading import (
    INBOX,
    parse_correction_records,
    decode_corrections,
    with_size_bytes,
)
from stampbook.plans.transactions import is_purchase
from stampbook.sinks.files import replace_partitions
from stampbook.sources.files import read_parquet_if_present
from stampbook.sources.objects import list_objects_with_locations, filter_by_prefix
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize_with_count, new_scratch_path, scratch_scope
from stampbook.streaming.feeds import (
    DEFAULT_FEED_OPTIONS,
    FeedOptions,
    open_streaming_table,
    read_feed,
    run_batches,
    run_streaming_query,
    run_deduplicated_batches,
)


def stream_txn_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Ingest transactions into `<target>/clean`, deduplicating rows and trimming text columns.

    Rows with a malformed card number are written unchanged to `<target>/quarantine` instead.
    Null card numbers are accepted.
    """
    target = target or new_scratch_path(spark, "ingest")
    txn = read_feed(Warehouse(spark, data_dir), "txn", feed)
    is_malformed = is_malformed_card().eqNullSafe(True)

    def clean_transactions(df: DataFrame) -> DataFrame:
        valid_df = df.where(~is_malformed).withColumn("card_no", card_number())
        return map_text_columns(valid_df, strip)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: _append_batch(
                clean_transactions(batch_df),
                batch_id,
                f"{target}/clean",
                "partition_dt",
            ),
            lambda: _append_batch(
                batch_df.where(is_malformed), batch_id, f"{target}/quarantine"
            ),
        )

    run_deduplicated_batches(txn, ingest_batch, target, feed)
    return read_parquet_if_present(
        spark, f"{target}/clean", clean_transactions(txn).schema
    )


def stream_transaction_export(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Stream purchases to `<target>/export` in the downstream schema, partitioned by load date.

    Headers are deduplicated first, so duplicate headers do not produce duplicate line items.
    """
    warehouse = Warehouse(spark, data_dir)
    target = target or new_scratch_path(spark, "export")
    dimensions = Dimensions.read(
        warehouse, snapshot_day, hierarchy_day, excluded_terminals
    )
    # Prepare the lookups up front; inside a batch they would be deleted with its scratch data.
    dimensions.prepare()

    def export_batch(txn: DataFrame, batch_id: int) -> None:
        nested_df = build_nested_documents(
            txn, warehouse.read("txn_detail"), dimensions, by_day=True
        )
        export_df = render(nested_df).drop("transaction_id")
        folder = f"{target}/export"
        _append_batch(
            export_df,
            batch_id,
            folder,
            "partition_dt",
            gathered=True,
            compression="zstd",
        )

    run_deduplicated_batches(
        read_feed(warehouse, "txn", feed).where(is_purchase()),
        export_batch,
        target,
        feed,
    )
    schema = f"{EXPORT_SCHEMA.toDDL()}, partition_dt date"
    return read_parquet_if_present(spark, f"{target}/export", schema)


def stream_landing_files(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = INBOX,
    store: str | None = None,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Load each partner file into `<target>/records` exactly once, as it arrives.

    Corrupt files are recorded in `<target>/undecodable`. If an object `store` is given, it is
    listed on every poll and anti-joined with the keys in `<target>/loaded`. Returns a manifest of
    the loaded records, with counts per file.
    """
    target = target or new_scratch_path(spark, "landing")
    loaded_keys = open_streaming_table(spark, f"{target}/loaded", "object_key string")

    def load_batch(objects_df: DataFrame, batch_id: int) -> None:
        files = decode_corrections(objects_df)
        _append_batch(parse_correction_records(files), batch_id, f"{target}/records")
        _append_batch(files.undecodable, batch_id, f"{target}/undecodable")
        loaded_keys.commit(objects_df.select("object_key"), batch_id)

    def load_new_objects(*_args: object) -> None:
        new_objects_df = list_objects_with_locations(spark, store, prefix).join(
            loaded_keys.read(), "object_key", "anti"
        )
        new_objects_df, count = materialize_with_count(new_objects_df)
        if count:
            load_batch(new_objects_df, (loaded_keys.version() or 0) + 1)

    if store is None:
        objects_df = filter_by_prefix(
            read_feed(Warehouse(spark, data_dir), "landing_files", feed), prefix
        )
        run_batches(with_size_bytes(objects_df), load_batch, loaded_keys, target, feed)
    elif feed.poll_seconds is None:
        with scratch_scope(spark):
            load_new_objects()
    else:
        trigger_df = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
        run_streaming_query(
            trigger_df, load_new_objects, new_scratch_path(spark, "ticks"), feed
        )
    schema = "object_key string, transaction_id bigint, amount double"
    return (
        read_parquet_if_present(spark, f"{target}/records", schema)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_if(F.isnull("amount")).alias("no_amount"),
        )
    )


def _append_batch(
    df: DataFrame, batch_id: int, folder: str, *partition_by: str, **write_options: Any
) -> None:
    batch_df = df.withColumn("batch", F.lit(batch_id))
    replace_partitions(batch_df, folder, [*partition_by, "batch"], **write_options)
