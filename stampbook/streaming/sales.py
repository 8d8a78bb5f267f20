"""Streaming jobs that maintain sales aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import hour_of
from stampbook.functions.numbers import number, total
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import header_points, purchases
from stampbook.sources.warehouse import Warehouse
from stampbook.streaming.feeds import (
    DEFAULT_FEED_OPTIONS,
    FeedOptions,
    merge_stream,
    merge_transactions,
    read_feed,
)

_HOURLY_TOTAL_COLUMNS = ("purchases", "amount", "points")


def stream_partner_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Maintain hourly totals of purchases and points for each partner.

    Each batch writes a delta for every hour it affects, including hours with late-arriving data.
    """
    warehouse = Warehouse(spark, data_dir)
    timestamped_df = purchases(read_feed(warehouse, "txn", feed)).where(
        F.isnotnull("transaction_date")
    )
    entries = timestamped_df.select(
        "transaction_id",
        "terminal_id",
        hour_of("transaction_date").alias("hour_start"),
        F.lit(1).cast("bigint").alias("purchases"),
        F.col("total_txn_value").alias("amount"),
        header_points().alias("points"),
    )
    site_lookup = build_site_lookup(warehouse, snapshot_day)

    def with_partner_id(batch_df: DataFrame) -> DataFrame:
        return site_lookup.attach(batch_df).select(
            "partner_id", "hour_start", *_HOURLY_TOTAL_COLUMNS
        )

    return merge_transactions(
        entries, with_partner_id, _merge_hourly_totals, target, feed
    )


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    totals = [total(name).alias(name) for name in _HOURLY_TOTAL_COLUMNS]
    return hours.groupBy("partner_id", "hour_start").agg(*totals)


def stream_header_line_match(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Match purchase headers with their line items when the two arrive as separate feeds.

    Both feeds upsert one row per transaction, so either may arrive first and individual lines are
    not kept in state. Totals for lines whose header has not arrived are stored but not returned.
    """
    warehouse = Warehouse(spark, data_dir)
    headers_df = purchases(read_feed(warehouse, "txn", feed)).select(
        "transaction_id", "partition_dt", "total_txn_value"
    )
    lines_df = read_feed(warehouse, "txn_detail", feed).select(
        "transaction_id",
        F.lit(1).cast("bigint").alias("line_count"),
        number("value").alias("line_amount"),
    )
    combined_df = headers_df.unionByName(lines_df, allowMissingColumns=True)
    return merge_stream(combined_df, _merge_header_and_line_totals, target, feed).where(
        F.isnotnull("partition_dt")
    )


def _merge_header_and_line_totals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("transaction_id").agg(
        *[F.max(name).alias(name) for name in ("partition_dt", "total_txn_value")],
        *[total(name).alias(name) for name in ("line_count", "line_amount")],
    )
