"""Determine each feed's delivery status from the outbound store's object listing."""

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import EXPORT_START_DATE, DEFAULT_RUN_DATE
from stampbook.functions.keys import (
    extract_file_name,
    partition_date,
    extract_partition_root,
)
from stampbook.operators.calendar import build_calendar
from stampbook.plans.export.documents import FEED
from stampbook.plans.transactions import deduplicate_transactions, purchases
from stampbook.sinks.deliveries import MARKER_NAME
from stampbook.sources.objects import list_objects, filter_by_prefix
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import FileStore

# A feed's date partitions are stored under this prefix followed by the feed name.
FEED_PREFIX = "txn/type="
FEEDS = ("issue", "redeem", "expire")


def latest_completed_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    prefix: str = FEED_PREFIX,
    feeds: tuple[str, ...] = FEEDS,
    marker: str = MARKER_NAME,
    default_day: date = EXPORT_START_DATE,
) -> DataFrame:
    """Find each feed's resume date: its latest completed partition, or the default.

    Object keys are listed from the `store` directory if given, otherwise read from the warehouse's
    listing table.
    """
    if store is None:
        listing = Warehouse(spark, data_dir).read("export_listing")
    else:
        listing = list_objects(spark, store, prefix)
    return get_resume_dates(listing, prefix, feeds, marker, default_day)


def get_resume_dates(
    listing: DataFrame,
    prefix: str,
    feeds: Sequence[str],
    marker: str,
    default_day: date,
) -> DataFrame:
    """Return each feed's resume date. Partitions compare as dates, so `month=10` follows `month=9`."""
    completion_stats = (
        parse_dated_objects(listing, prefix)
        .where(F.col("file_name") == marker)
        .groupBy("root")
        .agg(F.max("day").alias("latest"), F.size(F.collect_set("day")).alias("days"))
    )
    return (
        listing.sparkSession.range(0, 1, 1, 1)
        .select(F.explode(F.lit(list(feeds))).alias("feed"))
        .withColumn("root", F.concat(F.lit(prefix), "feed", F.lit("/")))
        .join(completion_stats, "root", "left")
        .select(
            "feed",
            F.coalesce("latest", F.lit(default_day)).alias("resume_date"),
            F.isnull("latest").alias("is_default"),
            F.coalesce("days", F.lit(0)).cast("bigint").alias("completed_days"),
        )
    )


def parse_dated_objects(listing: DataFrame, prefix: str) -> DataFrame:
    """Parse keys under `prefix` into `root`, `day` and `file_name`, keeping valid date partitions."""
    key_parts = {
        "root": extract_partition_root("object_key"),
        "day": partition_date("object_key"),
        "file_name": extract_file_name("object_key"),
    }
    return (
        filter_by_prefix(listing, prefix)
        .withColumns(key_parts)
        .where(F.isnotnull("day"))
    )


def filter_delivered_batches(
    listing: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Filter the output of `parse_dated_objects` to the numbered batch files of `feeds`."""
    is_feed = F.col("root").isin([f"{FEED_PREFIX}{feed}/" for feed in feeds])
    is_batch = F.col("file_name").rlike(r"\A[0-9]+\.csv\z")
    return parse_dated_objects(listing, FEED_PREFIX).where(is_feed & is_batch)


def get_latest_completed_day(store: FileStore, root: str) -> date | None:
    """Return the latest completed day in a feed's directory, without listing any batch files."""
    partitions = []
    for partition_path in store.glob(root, "year=*/month=*/day=*"):
        if date_match := re.search(
            r"year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})\Z", partition_path
        ):
            with suppress(ValueError):
                partitions.append(
                    (date(*map(int, date_match.groups())), partition_path)
                )
    latest_first = sorted(partitions, reverse=True)
    return next(
        (day for day, path in latest_first if store.is_file(f"{path}/{MARKER_NAME}")),
        None,
    )


def export_gap_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = EXPORT_START_DATE,
    run_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Reconcile the outbound store with the warehouse to find missing and unfinished days."""
    warehouse = Warehouse(spark, data_dir)
    delivered = (
        filter_delivered_batches(warehouse.read("export_listing"), [FEED])
        .groupBy(F.col("day").alias("export_date"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.bool_or(F.col("file_name") == MARKER_NAME).alias("has_marker"),
        )
    )
    expected = (
        deduplicate_transactions(
            purchases(warehouse.loads(first_day, run_day)), "partition_dt"
        )
        .groupBy(F.col("partition_dt").alias("export_date"))
        .agg(F.count("*").alias("purchases"))
    )
    status = (
        F.when(F.col("has_marker"), "complete")
        .when(F.col("file_count") > 0, "unfinished")
        .when(F.col("purchases") > 0, "missing")
        .otherwise("empty")
    )
    return (
        build_calendar(spark, first_day, run_day, "export_date")
        .join(expected, "export_date", "left")
        .join(delivered, "export_date", "left")
        .fillna(0)
        .select(
            "export_date",
            "purchases",
            "file_count",
            "size_bytes",
            status.alias("status"),
        )
    )
