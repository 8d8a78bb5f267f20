"""Customer support reports: reward rejection reasons and member reminder lists."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date
from stampbook.functions.text import delivery_text
from stampbook.operators.ranking import first_per_key
from stampbook.plans.campaign.delivery import get_valid_card_holders
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    build_member_lookup,
    has_day_in_window,
    has_any_days,
    read_qualifying_purchases,
)
from stampbook.plans.transactions import is_purchase, with_clean_keys
from stampbook.sinks.deliveries import write_daily_files
from stampbook.sources.delimited import read_escaped_csv
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import new_scratch_path

REMINDER_FILE_NAME = "reminders.csv"


def campaign_rejection_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Report why each scanned transaction did or did not earn the reward.

    `outcome` is the name of the first failed check. If all checks pass, it is `first` for the
    card's first purchase and `repeat` otherwise.
    """
    warehouse = Warehouse(spark, data_dir)
    member_lookup = build_member_lookup(
        warehouse.read("cards"), warehouse.read("app_members"), rules
    )
    txn_df = rules.with_window(
        with_clean_keys(warehouse.loads(rules.scan_start, run_day))
    )
    checks = _build_eligibility_checks(rules)
    failures = [
        F.when(~condition.eqNullSafe(True), index)
        for index, condition in enumerate(checks.values())
    ]
    checked_df = (
        member_lookup.attach(txn_df)
        .select(
            "transaction_id",
            "card_no",
            "partition_dt",
            F.coalesce(*failures).alias("failed"),
        )
        .dropDuplicates(["transaction_id"])
    )
    # Use every column of `checked_df` so Spark reuses its shuffle instead of rescanning the tables.
    first_purchases_df = (
        checked_df.where(F.isnull("failed"))
        .groupBy("card_no")
        .agg(F.min(F.struct("transaction_id", "partition_dt")).alias("lowest"))
        .select("lowest.transaction_id", F.lit("first").alias("rewarded"))
    )
    outcome = F.coalesce(
        F.get(F.lit(list(checks)), "failed"), "rewarded", F.lit("repeat")
    )
    return checked_df.join(first_purchases_df, "transaction_id", "left").select(
        "transaction_id", "card_no", "partition_dt", outcome.alias("outcome")
    )


def _build_eligibility_checks(rules: CampaignRules) -> dict[str, Column]:
    """Return the conditions a transaction must meet, in order, keyed by rejection reason."""
    return {
        "type": is_purchase(rules.type_codes),
        "card_number": F.isnotnull("card_no"),
        "unknown_card": F.col("in_cards"),
        "no_app": F.col("in_app"),
        "before_campaign": rules.is_during_campaign(),
        "old_member": has_any_days("signup_days"),
        "signup_window": has_day_in_window("signup_days"),
        "card_window": has_day_in_window("assign_days"),
        "amount": rules.is_large_enough(),
    }


def campaign_reminder_list(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    notice_days: int = 7,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """List new members with a mobile number and no qualifying purchase whose window closes soon.

    The window is the intersection of the card issue and sign-up windows, and must be non-empty.
    """
    warehouse = Warehouse(spark, data_dir)
    closing_range = (run_day + timedelta(days=1), run_day + timedelta(days=notice_days))
    # Earlier issue or sign-up dates cannot match, so filter out old members before the join.
    cutoff_date = closing_range[0] - timedelta(days=rules.max_days)
    contacts_df = (
        get_valid_card_holders(
            warehouse.read("cards").where(F.col("assign_date") >= cutoff_date)
        )
        .withColumn("mobile", delivery_text("mobile"))
        .where(F.col("mobile") != "")
        .groupBy("card_no", "registration_date")
        .agg(F.min("mobile").alias("mobile"))
    )
    signups_df = (
        warehouse.read("app_members")
        .where(rules.is_new_signup() & (to_calendar_date("created_at") >= cutoff_date))
        .select(
            F.col("card_id").alias("card_no"),
            to_calendar_date("created_at").alias("signup_day"),
        )
        .distinct()
    )
    opens_on = F.date_add(F.greatest("registration_date", "signup_day"), rules.min_days)
    closes_on = F.date_add(F.least("registration_date", "signup_day"), rules.max_days)
    windows_df = (
        contacts_df.join(signups_df, "card_no")
        .where(closes_on.between(*closing_range) & (opens_on <= closes_on))
        .withColumn("closes_on", closes_on)
    )
    rewarded_df = (
        read_qualifying_purchases(warehouse, rules, run_day)
        .select("card_no")
        .distinct()
    )
    days_left = F.datediff("closes_on", F.lit(run_day)).alias("days_left")
    return (
        first_per_key(windows_df, ["card_no"], [F.desc("closes_on"), "mobile"])
        .join(rewarded_df, "card_no", "left_anti")
        .select("card_no", "closes_on", days_left, "mobile")
    )


def deliver_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
    target: str | None = None,
) -> DataFrame:
    """Write the reminder list to `<target>/<run day>/reminders.csv` and return the file's rows."""
    reminders_df = campaign_reminder_list(spark, data_dir, run_day=run_day, rules=rules)
    target = target or new_scratch_path(spark, "campaign")
    day_col = F.lit(run_day)
    files = write_daily_files(
        reminders_df, day_col, run_day, run_day, target, REMINDER_FILE_NAME
    )
    return read_escaped_csv(spark, files, reminders_df.schema)
