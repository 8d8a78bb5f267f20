"""Points ledger and ageing per card."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import trunc_to_month
from stampbook.operators.windows import with_running_totals
from stampbook.plans.transactions import (
    header_points,
    get_hot_card_slices,
    build_load_order_slices,
    deduplicate_transactions,
    filter_valid_cards,
)
from stampbook.sources.warehouse import Warehouse


def get_point_entries(txn_df: DataFrame) -> DataFrame:
    """Return transactions of any type with a valid card, and their `points`. Keeps duplicates."""
    return filter_valid_cards(txn_df).select(
        "transaction_id", "card_no", "partition_dt", header_points().alias("points")
    )


def with_earned_and_spent(entries_df: DataFrame) -> DataFrame:
    """Split `points` into non-negative `earned` and `spent` columns."""
    points, zero = F.col("points"), F.lit(0.0)
    return entries_df.withColumns(
        {"earned": F.greatest(zero, points), "spent": F.greatest(zero, -points)}
    )


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger of each card's transactions, in load order, with a running balance."""
    txn_df = Warehouse(spark, data_dir).read("txn")
    return with_running_totals(
        get_point_entries(txn_df).distinct(),
        keys=["card_no"],
        order=["partition_dt", "transaction_id"],
        slices=get_hot_card_slices(txn_df, build_load_order_slices()),
        totals={"entry_no": F.lit(1), "balance": F.col("points")},
    ).select(
        "transaction_id", "card_no", "partition_dt", "entry_no", "points", "balance"
    )


def points_ageing(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Age each card's unspent points by the month they were earned, applying spend FIFO."""
    entries_df = get_point_entries(Warehouse(spark, data_dir).loads(last_day=run_day))
    deduped_df = deduplicate_transactions(
        entries_df,
        "card_no",
        trunc_to_month("partition_dt").alias("earn_month"),
        "points",
    )
    card_window = Window.partitionBy("card_no")
    prior_months_window = card_window.orderBy("earn_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_earned = F.coalesce(F.sum("earned").over(prior_months_window), F.lit(0.0))
    unallocated_spend = F.greatest(
        F.lit(0.0), F.sum("spent").over(card_window) - prior_earned
    )
    return (
        with_earned_and_spent(deduped_df)
        .groupBy("card_no", "earn_month")
        .agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"))
        .select(
            "card_no",
            "earn_month",
            "earned",
            F.least("earned", unallocated_spend).alias("used"),
        )
        .where(F.col("earned") > 0)
        .withColumn("remaining", F.col("earned") - F.col("used"))
    )
