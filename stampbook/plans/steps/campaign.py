"""Campaign steps from transactions to the first-purchase file, in pipeline order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date
from stampbook.functions.numbers import card_number
from stampbook.operators.joins import Lookup
from stampbook.plans.campaign.delivery import select_holder_details
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    first_purchases,
    read_qualifying_purchases,
)
from stampbook.plans.transactions import (
    is_purchase,
    deduplicate_transactions,
    purchases,
    filter_valid_cards,
)
from stampbook.sources.warehouse import Warehouse

PURCHASE_COLUMNS = ("card_no", "partition_dt", "transaction_date", "total_txn_value")


def shift_dates(
    spark: SparkSession, data_dir: str, *, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Add the first and last date of the qualifying purchase window to each sign-up."""
    signups = Warehouse(spark, data_dir).read("app_members")
    day_offsets = {"opens_on": rules.min_days, "closes_on": rules.max_days}
    return signups.withColumns(
        {
            name: F.date_add(to_calendar_date("created_at"), days)
            for name, days in day_offsets.items()
        }
    )


def filter_code_in(
    spark: SparkSession, data_dir: str, *, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Return the transaction rows whose trimmed type code is a purchase code."""
    return Warehouse(spark, data_dir).read("txn").where(is_purchase(rules.type_codes))


def join_normalized_key(
    spark: SparkSession, data_dir: str, *, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Join each purchase to its card's latest issue and sign-up on the normalised card number."""
    warehouse = Warehouse(spark, data_dir)
    card_issues = filter_valid_cards(warehouse.read("cards")).select(
        "card_no", "assign_date"
    )
    signups = warehouse.read("app_members").withColumnRenamed("card_id", "card_no")
    events = card_issues.unionByName(signups, allowMissingColumns=True)
    latest_dates = events.groupBy("card_no").agg(
        F.max("assign_date").alias("latest_issue"),
        F.max("created_at").alias("latest_signup"),
    )
    purchases_df = deduplicate_transactions(
        purchases(warehouse.read("txn"), rules.type_codes), *PURCHASE_COLUMNS
    )
    joined = Lookup.store(latest_dates, ["card_no"]).attach(purchases_df)
    return joined.select(*purchases_df.columns, "latest_issue", "latest_signup")


def filter_thresholds(
    spark: SparkSession, data_dir: str, *, rules: CampaignRules = DEFAULT_RULES
) -> DataFrame:
    """Filter purchases by the amount threshold and the campaign's purchase and sign-up dates."""
    meets_thresholds = (
        rules.is_large_enough() & rules.is_during_campaign() & rules.is_new_signup()
    )
    joined = join_normalized_key(spark, data_dir, rules=rules)
    joined = joined.withColumnRenamed("latest_signup", "created_at")
    return joined.where(meets_thresholds).select("transaction_id", *PURCHASE_COLUMNS)


def filter_day_window(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the purchases that also fall within both the card and sign-up date windows."""
    qualifying = read_qualifying_purchases(Warehouse(spark, data_dir), rules, run_day)
    return deduplicate_transactions(qualifying, *PURCHASE_COLUMNS, "day_diff")


def first_purchase_per_card(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each card's qualifying purchase with the lowest id, regardless of load date."""
    qualifying = read_qualifying_purchases(Warehouse(spark, data_dir), rules, run_day)
    return first_purchases(
        qualifying.select("transaction_id", *PURCHASE_COLUMNS, "day_diff")
    )


def filter_run_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first purchases due on the run date, without delivering them."""
    first_purchases_df = first_purchase_per_card(
        spark, data_dir, run_day=run_day, rules=rules
    )
    return first_purchases_df.where(F.col("partition_dt") == run_day)


def coalesce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card rows with the mobile used for delivery: the current number, else the original."""
    cards = Warehouse(spark, data_dir).read("cards")
    return select_holder_details(cards.withColumn("card_no", card_number()))
