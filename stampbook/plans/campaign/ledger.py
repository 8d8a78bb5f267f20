"""The ledger of rewarded cards, and audits for reversed, duplicate and missed rewards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.numbers import to_exact_decimal
from stampbook.operators.ranking import first_per_key
from stampbook.plans.campaign.delivery import get_first_purchases_per_load
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    first_purchases,
    read_qualifying_purchases,
)
from stampbook.plans.fraud.reversals import get_linked_reversals
from stampbook.sinks.incremental import IncrementalTable, get_pending_loads
from stampbook.sources.warehouse import Warehouse, filter_by_load_date
from stampbook.storage import materialize, new_scratch_path

LEDGER_SCHEMA = (
    "card_no bigint, rewarded_on date, transaction_id bigint, total_txn_value double"
)


def reward_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    daily_merges: int = 5,
    rules: CampaignRules = DEFAULT_RULES,
    target: str | None = None,
) -> DataFrame:
    """Update the reward ledger through the run day, so that no card is rewarded twice.

    A new ledger is bootstrapped from all history before the last `daily_merges` days. Each later
    day is merged and committed separately, and a restart resumes after the last committed day.
    Merges are insert-only and skip cards already in the ledger. Returns the full ledger.
    """
    ledger = IncrementalTable(
        spark, target or new_scratch_path(spark, "ledger"), LEDGER_SCHEMA
    )
    pending_loads = get_pending_loads(
        ledger.version(), run_day - timedelta(days=daily_merges), run_day
    )
    if pending_loads:
        qualifying_df = read_qualifying_purchases(
            Warehouse(spark, data_dir), rules, run_day
        )
        pending_df = filter_by_load_date(
            qualifying_df, pending_loads[0].first_day, run_day
        )
        candidates_df = pending_df.select(
            "card_no", "partition_dt", "transaction_id", "total_txn_value"
        )
        daily_candidates_df = materialize(
            first_purchases(candidates_df, "partition_dt")
        )
        for load in pending_loads:
            batch_df = filter_by_load_date(
                daily_candidates_df, load.first_day, load.last_day
            )
            new_entries_df = build_ledger_entries(batch_df).join(
                ledger.read(), "card_no", "left_anti"
            )
            ledger.commit(new_entries_df, load.version)
    return ledger.read()


def build_ledger_entries(qualifying_df: DataFrame) -> DataFrame:
    """Return one entry per card: the lowest transaction id in its earliest qualifying load."""
    rewarded_on = F.col("partition_dt").alias("rewarded_on")
    first_purchases_df = first_per_key(
        qualifying_df, ["card_no"], ["partition_dt", "transaction_id"]
    )
    return first_purchases_df.select(
        "card_no", rewarded_on, "transaction_id", "total_txn_value"
    )


def reward_clawback(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Find rewarded first purchases that were reversed, so that the reward can be withdrawn.

    Reversals are matched to purchases only by the link entered at the point of sale. `withdraw`
    is true when the net purchase amount is below the campaign minimum.
    """
    warehouse = Warehouse(spark, data_dir)
    reversals_df = (
        get_linked_reversals(
            warehouse.loads(last_day=run_day), warehouse.read("reversal_links")
        )
        .groupBy(F.col("purchase_id").alias("transaction_id"))
        .agg(
            F.count("*").alias("reversals"),
            F.min("partition_dt").alias("reversed_on"),
            F.sum(to_exact_decimal("amount")).alias("reversed_amount"),
        )
    )
    rewards_df = build_ledger_entries(
        read_qualifying_purchases(warehouse, rules, run_day)
    )
    net_amount = F.round(
        to_exact_decimal("total_txn_value") - F.col("reversed_amount"), 2
    ).cast("double")
    return rewards_df.join(reversals_df, "transaction_id").select(
        *rewards_df.columns,
        "reversals",
        "reversed_on",
        F.col("reversed_amount").cast("double"),
        net_amount.alias("net_amount"),
        (net_amount < rules.min_amount).alias("withdraw"),
    )


def double_rewarded_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Find cards delivered in multiple daily files because a lower transaction id arrived late."""
    qualifying_df = read_qualifying_purchases(
        Warehouse(spark, data_dir), rules, run_day
    )
    return (
        get_first_purchases_per_load(qualifying_df)
        .groupBy("card_no")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("partition_dt").alias("first_day"),
            F.max("partition_dt").alias("last_day"),
            F.min_by("transaction_id", "partition_dt").alias("first_transaction_id"),
            F.max_by("transaction_id", "partition_dt").alias("last_transaction_id"),
        )
        .where(F.col("deliveries") > 1)
    )


def missed_first_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Find members the daily run missed because their card or sign-up came after the purchase load.

    `partition_dt` is the run day to reprocess.
    """
    qualifying_df = read_qualifying_purchases(
        Warehouse(spark, data_dir), rules, run_day
    )
    known_on = F.greatest("first_issue", "first_signup")
    return (
        first_purchases(qualifying_df.withColumn("known_on", known_on))
        .select("card_no", "transaction_id", "partition_dt", "known_on")
        .withColumn("days_missed_by", F.datediff("known_on", "partition_dt"))
        .where(F.col("days_missed_by") > 0)
    )
