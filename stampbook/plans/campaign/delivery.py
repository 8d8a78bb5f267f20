"""Daily file delivery of the members who have earned the reward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently
from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.text import delivery_text
from stampbook.operators.cleaning import find_cells_with_commas, map_text_columns
from stampbook.operators.ranking import first_per_key
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    first_purchases,
    read_qualifying_purchases,
)
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import filter_valid_cards
from stampbook.sinks.deliveries import write_daily_files
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, new_scratch_path

FILE_NAME = "first_purchases.csv"


def first_qualifying_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
    quarantine_from: date | None = None,
) -> DataFrame:
    """Deliver the new members whose first qualifying purchase was loaded on the run day.

    Purchases are ranked over the whole campaign before filtering to the run day, so that a repeat
    buyer is not rewarded again. The output is `<target>/<run day>/first_purchases.csv`. Malformed
    card numbers and cells that had a comma removed are written to `rejects_dir`. With `strict`,
    malformed card numbers fail the job before anything is delivered.

    Checking for malformed cards requires a second scan of the campaign. A daily schedule that has
    already checked earlier loads can avoid it by passing the run day as `quarantine_from`.
    """
    warehouse = Warehouse(spark, data_dir)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    return deliver_first_purchases(
        warehouse, run_day, rules, target, rejects, quarantine_from
    )


def deliver_first_purchases(
    warehouse: Warehouse,
    run_day: date,
    rules: CampaignRules,
    target: str | None,
    rejects: RejectsWriter,
    quarantine_from: date | None = None,
) -> DataFrame:
    """Write the delivery file for one day and return its rows."""
    first_purchases_df = first_purchases(
        read_qualifying_purchases(warehouse, rules, run_day)
    )
    return _write_delivery(
        warehouse,
        first_purchases_df,
        rules,
        run_day,
        run_day,
        target,
        rejects,
        quarantine_from,
    )


def first_purchase_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill the daily files from `first_day` through the run day, matching each daily run.

    `first_day` defaults to `rules.scan_start`. All days come from one pass over the purchases.
    """
    warehouse = Warehouse(spark, data_dir)
    first_purchases_df = get_first_purchases_per_load(
        read_qualifying_purchases(warehouse, rules, run_day)
    )
    rejects = RejectsWriter(spark, rejects_dir, strict)
    first_day = first_day or rules.scan_start
    return _write_delivery(
        warehouse, first_purchases_df, rules, first_day, run_day, target, rejects
    )


def partner_first_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the campaign separately per partner, counting only purchases at its own terminals."""
    warehouse = Warehouse(spark, data_dir)
    qualifying_df = read_qualifying_purchases(warehouse, rules, run_day)
    partner_purchases_df = build_site_lookup(warehouse, run_day).attach(
        qualifying_df, "inner"
    )
    return first_purchases(partner_purchases_df, "partner_id").select(
        "card_no",
        "partner_id",
        "transaction_id",
        "partition_dt",
        "total_txn_value",
        "day_diff",
    )


def get_first_purchases_per_load(qualifying_df: DataFrame) -> DataFrame:
    """Return the purchases that were their card's first as of their load date.

    A card appears again when a lower transaction id arrives late. The window input has only one
    row per card and load date.
    """
    running_window = (
        Window.partitionBy("card_no")
        .orderBy("partition_dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        first_purchases(qualifying_df, "partition_dt")
        .withColumn("lowest_so_far", F.min("transaction_id").over(running_window))
        .where(F.col("transaction_id") == F.col("lowest_so_far"))
        .drop("lowest_so_far")
    )


def get_valid_card_holders(cards_df: DataFrame) -> DataFrame:
    """Apply `select_holder_details` to the rows with a valid card number."""
    return select_holder_details(filter_valid_cards(cards_df))


def select_holder_details(cards_df: DataFrame) -> DataFrame:
    """Select the uncleaned cardholder columns, with `mobile` falling back to `mobile_original`."""
    return cards_df.select(
        "card_no",
        F.col("assign_date").alias("registration_date"),
        F.coalesce("mobile", "mobile_original").alias("mobile"),
        F.col("first_name").alias("name"),
    )


def with_holder_details(
    first_purchases_df: DataFrame, cards_df: DataFrame
) -> DataFrame:
    """Join holder details from the earliest qualifying card and return uncleaned delivery rows."""
    cleaned_text_order = [
        delivery_text(name).asc_nulls_last() for name in ("mobile", "name")
    ]
    join_keys = ["card_no", "registration_date"]
    holders_df = first_per_key(
        get_valid_card_holders(cards_df),
        join_keys,
        [*cleaned_text_order, "mobile", "name"],
    )
    return (
        first_purchases_df.withColumnRenamed("first_issue", "registration_date")
        .join(holders_df, join_keys)
        .select(
            "transaction_id",
            "card_no",
            "total_txn_value",
            "transaction_date",
            "registration_date",
            "day_diff",
            "mobile",
            "name",
            F.col("partition_dt").cast("string"),
        )
    )


def _write_delivery(
    warehouse: Warehouse,
    first_purchases_df: DataFrame,
    rules: CampaignRules,
    first_day: date,
    last_day: date,
    target: str | None,
    rejects: RejectsWriter,
    quarantine_from: date | None = None,
) -> DataFrame:
    cards_df = warehouse.read("cards")
    # The quarantine scan may cover the whole campaign, so read only the transaction key columns.
    txn_df = warehouse.loads(quarantine_from or rules.scan_start, last_day)
    txn_keys_df = txn_df.select("transaction_id", "partition_dt", "card_no")
    in_range_df = first_purchases_df.where(
        F.col("partition_dt").between(first_day, last_day)
    )
    _, uncleaned_df = run_concurrently(
        warehouse.spark,
        lambda: rejects.quarantine_malformed_cards(txn=txn_keys_df, cards=cards_df),
        lambda: materialize(
            with_holder_details(in_range_df, cards_df.where(rules.is_recent_card()))
        ),
    )
    rejects.report(
        "comma_cells", find_cells_with_commas(uncleaned_df, ["partition_dt", "card_no"])
    )
    delivery_df = map_text_columns(uncleaned_df, delivery_text)
    target = target or new_scratch_path(warehouse.spark, "campaign")
    write_daily_files(
        delivery_df, "partition_dt", first_day, last_day, target, FILE_NAME
    )
    return delivery_df
