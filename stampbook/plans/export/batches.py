"""Write the export as numbered daily batches, and backfill pending days after an interruption."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import EXPORT_START_DATE, DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.escaping import FIELD_PATTERN
from stampbook.functions.keys import batch_number, partition_date
from stampbook.functions.numbers import total
from stampbook.functions.text import null_if_empty
from stampbook.operators.calendar import build_calendar
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.export.documents import (
    EXPORT_SCHEMA,
    FEED,
    validate_and_render_export,
)
from stampbook.plans.export.markers import (
    FEED_PREFIX,
    filter_delivered_batches,
    get_latest_completed_day,
)
from stampbook.plans.transactions import is_purchase
from stampbook.sinks.deliveries import (
    MARKER_NAME,
    get_date_partition_path,
    write_numbered_batches,
)
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import FileStore, new_scratch_path

FEED_FOLDER = FEED_PREFIX + FEED
BATCH_WIDTH = 1_000_000

# Checkpoint file that holds the resume date during a catch-up and is emptied on completion.
CATCH_UP_MARKER = "_catching_up_from"

# Matches a record's card, user, amount and gateway fields, capturing the amount and transaction ID.
_RECORD_START_PATTERN = rf'\A{FIELD_PATTERN},{FIELD_PATTERN},([-0-9.E]*),\{{[^t]*transactionId[\\":]+(-?[0-9]+)'


def write_daily_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    snapshot_day: date | None = None,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    batch_width: int = BATCH_WIDTH,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a day's export as numbered CSV batches, with `0.csv` last as the completion marker.

    A rerun overwrites the day's partition. An empty day writes nothing and deletes its existing
    batches. Returns one row per file, with statistics computed from the written files.
    """
    warehouse = Warehouse(spark, data_dir)
    root = f"{target or new_scratch_path(spark, 'outbound')}/{FEED_FOLDER}"
    txn = warehouse.loads(run_day, run_day)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    dimensions = Dimensions.read(
        warehouse, snapshot_day or run_day, hierarchy_day, excluded_terminals
    )
    records = validate_and_render_export(warehouse, txn, dimensions, rejects)
    return (
        _read_delivered_records(
            spark, deliver_export(records, txn, run_day, run_day, root, batch_width)
        )
        .groupBy("object_key")
        .agg(
            batch_number("object_key").alias("batch_no"),
            F.count("*").alias("record_count"),
            F.min("transaction_id").alias("min_transaction_id"),
            F.max("transaction_id").alias("max_transaction_id"),
        )
    )


def export_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    default_start: date = EXPORT_START_DATE,
    snapshot_day: date | None = None,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    batch_width: int = BATCH_WIDTH,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill the export from the latest completed day through the run day.

    A day is complete if it has a marker in the warehouse's listing or in the target. All pending
    days share one query plan and one set of lookups, and their markers are written in date order.
    Earlier days, including gaps, are not modified. Returns one row per day, with statistics
    computed from the written files.
    """
    warehouse = Warehouse(spark, data_dir)
    target = target or new_scratch_path(spark, "outbound")
    root = f"{target}/{FEED_FOLDER}"
    store = FileStore(spark, target)
    first_day = _get_resume_date(warehouse, target, default_start)
    txn = warehouse.loads(first_day, run_day)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    dimensions = Dimensions.read(
        warehouse, snapshot_day or run_day, hierarchy_day, excluded_terminals
    )
    records = validate_and_render_export(warehouse, txn, dimensions, rejects)

    # Overwriting the first day temporarily removes its completion marker. Without this checkpoint,
    # a run interrupted at that point would resume from an earlier day.
    store.write_text(f"{root}/{CATCH_UP_MARKER}", first_day.isoformat())
    partition_paths = deliver_export(
        records, txn, first_day, run_day, root, batch_width
    )
    store.write_text(f"{root}/{CATCH_UP_MARKER}", "")

    daily_stats = (
        _read_delivered_records(spark, partition_paths)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.sum("amount").alias("amount"),
        )
        .groupBy(partition_date("object_key").alias("export_date"))
        .agg(
            F.count("*").alias("file_count"),
            *[
                total(name).alias(name)
                for name in ("record_count", "transaction_count", "amount")
            ],
        )
    )
    pending_days = build_calendar(spark, first_day, run_day, "export_date")
    return pending_days.join(daily_stats, "export_date", "left").fillna(0)


def deliver_export(
    records: DataFrame,
    txn: DataFrame,
    first_day: date,
    last_day: date,
    root: str,
    batch_width: int,
) -> list[str]:
    """Write the `records` rendered from `txn` as batches, and return their date partition paths."""
    keys = txn.where(is_purchase()).select("partition_dt", "transaction_id")
    days = write_numbered_batches(
        records, EXPORT_SCHEMA, keys, first_day, last_day, root, batch_width
    )
    return [get_date_partition_path(root, day) for day in days]


def _get_resume_date(warehouse: Warehouse, target: str, default_start: date) -> date:
    store = FileStore(warehouse.spark, target)
    root = f"{target}/{FEED_FOLDER}"
    batches = filter_delivered_batches(warehouse.read("export_listing"), [FEED])
    completed_days = [
        batches.where(F.col("file_name") == MARKER_NAME).agg(F.max("day")).first()[0],
        get_latest_completed_day(store, root),
    ]
    resume_day = max(filter(None, completed_days), default=default_start)
    checkpoint_path = f"{root}/{CATCH_UP_MARKER}"
    if store.exists(checkpoint_path) and (
        checkpoint := store.read_text(checkpoint_path)
    ):
        return max(resume_day, date.fromisoformat(checkpoint))
    return resume_day


def _read_delivered_records(
    spark: SparkSession, partition_paths: list[str]
) -> DataFrame:
    """Read each delivered record's `object_key`, ID and amount without shuffling the raw text.

    No field up to the gateway can contain a line break, so these values are on the record's first
    line. Continuation lines never match the pattern: they cannot have a numeric or empty value in
    the amount position followed by JSON.
    """
    object_key = F.concat(
        F.lit(f"{FEED_FOLDER}/"), F.substring_index("_metadata.file_path", "/", -4)
    )
    amount, transaction_id = (
        F.regexp_extract("value", _RECORD_START_PATTERN, group) for group in (1, 2)
    )
    lines = spark.read.text(partition_paths, lineSep="\n")
    return lines.where(F.col("value").rlike(_RECORD_START_PATTERN)).select(
        object_key.alias("object_key"),
        transaction_id.cast("bigint").alias("transaction_id"),
        null_if_empty(amount).cast("double").alias("amount"),
    )
