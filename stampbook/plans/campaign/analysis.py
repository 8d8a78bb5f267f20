"""Campaign conversion metrics and what-if analysis of alternative rules."""

from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date, days_between, trunc_to_week
from stampbook.functions.numbers import total
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    build_member_lookup,
    has_day_in_window,
    build_new_member_lookup,
    get_qualifying_purchases,
    read_qualifying_purchases,
)
from stampbook.plans.transactions import purchases
from stampbook.sources.warehouse import Warehouse

FUNNEL_STAGES = ("signed_up", "has_card", "purchased", "in_window", "qualified")


def campaign_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Count how many new app members reach each stage from sign-up to a qualifying purchase."""
    warehouse = Warehouse(spark, data_dir)
    stage_numbers = {name: number for number, name in enumerate(FUNNEL_STAGES, start=1)}
    signups_df = warehouse.read("app_members").where(rules.is_new_signup())
    issued_cards_df = warehouse.read("cards").where(F.isnotnull("assign_date"))
    member_lookup = build_member_lookup(issued_cards_df, signups_df, rules).where(
        F.col("in_app")
    )
    signup_stage = F.when(F.col("in_cards"), stage_numbers["has_card"]).otherwise(
        stage_numbers["signed_up"]
    )

    txn_df = warehouse.loads(rules.scan_start, run_day).where(
        rules.is_during_campaign()
    )
    purchases_df = member_lookup.where(F.col("in_cards")).attach(
        rules.with_window(purchases(txn_df, rules.type_codes)), "inner"
    )
    in_window = has_day_in_window("assign_days") & has_day_in_window("signup_days")
    purchase_stage = (
        F.when(in_window & rules.is_large_enough(), stage_numbers["qualified"])
        .when(in_window, stage_numbers["in_window"])
        .otherwise(stage_numbers["purchased"])
    )

    stage_counts = F.array(
        *[F.count_if(F.col("furthest") >= number) for number in stage_numbers.values()]
    )
    return (
        member_lookup.rows.select("card_no", signup_stage.alias("stage"))
        .union(purchases_df.select("card_no", purchase_stage))
        .groupBy("card_no")
        .agg(F.max("stage").alias("furthest"))
        .agg(stage_counts.alias("reached"))
        .select(
            F.posexplode("reached").alias("index", "cards"),
            F.get("reached", 0).alias("all"),
        )
        .select(
            (F.col("index") + 1).alias("stage"),
            F.get(F.lit(list(FUNNEL_STAGES)), "index").alias("stage_name"),
            "cards",
            F.try_divide("cards", "all").alias("share"),
        )
    )


def campaign_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    min_amounts: tuple[int, ...] = (10, 20, 30, 50, 100),
    window_lengths: tuple[int, ...] = (7, 14, 30, 45),
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the members rewarded under each combination of minimum amount and window length.

    Purchases are filtered once using the loosest rules. Each variant is then a column in the same
    aggregation, so the shuffle has one row per card regardless of the number of variants.
    """
    loosest_rules = replace(
        rules, min_amount=min(min_amounts), max_days=max(window_lengths)
    )
    window_start = F.least("last_issue", "last_signup")
    qualifying_df = read_qualifying_purchases(
        Warehouse(spark, data_dir), loosest_rules, run_day
    ).withColumn("days_needed", days_between(window_start, "transaction_date"))
    amount = F.col("total_txn_value")
    days_needed = F.col("days_needed")
    first_amounts, summaries = [], []
    for index, (min_amount, max_days) in enumerate(
        product(min_amounts, window_lengths)
    ):
        name = f"variant_{index}"
        sort_key = F.when(
            (amount >= min_amount) & (days_needed <= max_days), F.col("transaction_id")
        )
        first_amounts.append(F.min_by(amount, sort_key).alias(name))
        summaries.append(
            F.struct(F.lit(min_amount), F.lit(max_days), F.count(name), total(name))
        )
    return (
        qualifying_df.groupBy("card_no")
        .agg(*first_amounts)
        .agg(F.array(*summaries).alias("variants"))
        .select(
            F.inline("variants").alias(
                "min_amount", "max_days", "cards", "first_amount"
            )
        )
    )


def get_first_signups(
    app_members_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each card's earliest sign-up if it is in the date range. Reinstalls are ignored."""
    return (
        app_members_df.where(F.isnotnull("card_id"))
        .groupBy("card_id")
        .agg(F.min("created_at").alias("created_at"))
        .where(to_calendar_date("created_at").between(first_day, last_day))
    )


def signup_cohort_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute cumulative conversion by days since sign-up for each weekly sign-up cohort."""
    warehouse = Warehouse(spark, data_dir)
    signups_df = get_first_signups(
        warehouse.read("app_members"), rules.signup_start, run_day
    )
    member_lookup = build_new_member_lookup(warehouse.read("cards"), signups_df, rules)
    conversions_df = (
        get_qualifying_purchases(warehouse.read("txn"), member_lookup, rules, run_day)
        .groupBy(F.col("card_no").alias("card_id"))
        .agg(F.min("day_diff").alias("days_needed"))
    )
    converted_count = F.when(
        F.col("days_needed") <= F.col("day_offset"), F.col("count")
    )
    return (
        signups_df.join(conversions_df, "card_id", "left")
        .groupBy(
            trunc_to_week(to_calendar_date("created_at")).alias("cohort_week"),
            "days_needed",
        )
        .count()
        .withColumn(
            "day_offset", F.explode(F.sequence(F.lit(0), F.lit(rules.max_days)))
        )
        .groupBy("cohort_week", "day_offset")
        .agg(F.sum("count").alias("members"), total(converted_count).alias("converted"))
        .withColumn("rate", F.col("converted") / F.col("members"))
    )
