"""Streaming jobs that maintain per-card tables.

Each micro-batch is aggregated by card and merged into an `IncrementalTable`. The merges use min,
max and sum, so results are order-independent and hot card keys are combined map-side.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.identity import user_identity
from stampbook.functions.numbers import or_zero
from stampbook.operators.ranking import first_per_key
from stampbook.operators.sessions import merge_sessions
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    first_purchases,
    build_new_member_lookup,
    get_qualifying_purchases,
)
from stampbook.plans.export.dimensions import filter_reachable_contacts
from stampbook.plans.points.balances import get_point_entries, with_earned_and_spent
from stampbook.plans.transactions import filter_card_purchases
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import new_scratch_path
from stampbook.streaming.feeds import (
    DEFAULT_FEED_OPTIONS,
    FeedOptions,
    open_streaming_table,
    merge_stream,
    merge_transactions,
    read_feed,
    run_batches,
)

FIRST_PURCHASE_SCHEMA = """
    card_no bigint, transaction_id bigint, partition_dt date, transaction_date timestamp_ntz,
    total_txn_value double
"""


def stream_first_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date | None = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Maintain each new member's first qualifying purchase without rescanning the campaign.

    A purchase with a lower transaction id replaces the stored one, however late it arrives. Rows
    loaded after `last_day` are ignored. The member tables are reloaded for each batch.
    """
    warehouse = Warehouse(spark, data_dir)
    target = target or new_scratch_path(spark, "first_purchases")
    table = open_streaming_table(
        spark, f"{target}/table", FIRST_PURCHASE_SCHEMA, first_purchases
    )
    columns = table.read().columns

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        members = build_new_member_lookup(
            warehouse.read("cards"), warehouse.read("app_members"), rules
        )
        qualifying_df = get_qualifying_purchases(batch_df, members, rules, last_day)
        table.commit(qualifying_df.select(columns), batch_id)

    txn = read_feed(warehouse, "txn", feed).select(
        *columns, "terminal_id", "tx_type_code"
    )
    run_batches(txn, merge_batch, table, target, feed)
    return table.read()


def stream_contact_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Upsert incoming contact snapshots into a table of each card's latest known identity.

    A late-arriving older snapshot never overwrites a newer one, and cards missing from later
    snapshots are retained.
    """
    user = user_identity()
    identities_df = filter_reachable_contacts(
        read_feed(Warehouse(spark, data_dir), "contacts", feed)
    ).select(
        "card_no",
        user["id"].alias("user_id"),
        user["type"].alias("user_type"),
        "snapshot_date",
    )
    latest_first = [F.desc(name) for name in ("snapshot_date", "user_id", "user_type")]
    keep_latest = partial(first_per_key, keys=["card_no"], order=latest_first)
    return merge_stream(identities_df, keep_latest, target, feed)


def stream_points_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Maintain each card's points balance from the transaction feed."""
    entries = get_point_entries(read_feed(Warehouse(spark, data_dir), "txn", feed))
    return merge_transactions(
        entries, _compute_balance_deltas, _merge_balances, target, feed
    )


def _compute_balance_deltas(entries: DataFrame) -> DataFrame:
    return with_earned_and_spent(entries).select(
        "card_no",
        "earned",
        "spent",
        F.col("points").alias("balance"),
        F.lit(1).cast("bigint").alias("transactions"),
        F.col("transaction_id").alias("last_transaction_id"),
    )


def _merge_balances(balances: DataFrame) -> DataFrame:
    return balances.groupBy("card_no").agg(
        *[
            F.sum(name).alias(name)
            for name in ("earned", "spent", "balance", "transactions")
        ],
        F.max("last_transaction_id").alias("last_transaction_id"),
    )


def stream_card_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    target: str | None = None,
    feed: FeedOptions = DEFAULT_FEED_OPTIONS,
) -> DataFrame:
    """Sessionize each card's purchases into visits, so that split payments count as one visit.

    A late-arriving purchase may extend a visit or merge two. Open visits are included.
    """
    purchases_df = filter_card_purchases(
        read_feed(Warehouse(spark, data_dir), "txn", feed)
    )
    timestamped_df = purchases_df.where(F.isnotnull("transaction_date")).select(
        "transaction_id", "card_no", "transaction_date", "total_txn_value"
    )
    merge_visits = partial(merge_sessions, keys=["card_no"], gap_minutes=gap_minutes)
    return merge_transactions(
        timestamped_df, _to_single_purchase_visits, merge_visits, target, feed
    )


def _to_single_purchase_visits(timed: DataFrame) -> DataFrame:
    return timed.select(
        "card_no",
        F.col("transaction_date").alias("started_at"),
        F.col("transaction_date").alias("ended_at"),
        F.lit(1).cast("bigint").alias("purchases"),
        or_zero("total_txn_value").alias("amount"),
    )
