"""Propensity model for new members earning the first-purchase reward without a reminder."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date
from stampbook.functions.text import strip
from stampbook.operators.joins import Lookup
from stampbook.operators.regression import fit_logistic_regression
from stampbook.plans.campaign.analysis import get_first_signups
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    read_qualifying_purchases,
)
from stampbook.plans.transactions import (
    filter_card_purchases,
    deduplicate_transactions,
    filter_valid_cards,
)
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, materialize_with_count

FEATURES = (
    "days_eligible",
    "can_qualify",
    "issued_at_signup",
    "has_email",
    "has_mobile",
    "log_purchases",
    "log_large_purchases",
    "just_bought_enough",
)


def first_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    test_from: date = date(2024, 8, 22),
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict at sign-up which new members will qualify, so that reminders can target the rest.

    Includes members whose qualifying window has closed by the run date. Sign-ups before `test_from`
    form the training set and the rest form the test set. Features use only the card's own records
    and the transactions loaded before its sign-up date.
    """
    warehouse = Warehouse(spark, data_dir)
    last_signup_day = run_day - timedelta(days=rules.max_days)
    signups_df, signup_count = materialize_with_count(
        get_first_signups(
            warehouse.read("app_members"), rules.signup_start, last_signup_day
        ).select(
            F.col("card_id").alias("card_no"),
            to_calendar_date("created_at").alias("signup_day"),
        )
    )
    signup_lookup = Lookup.of_rows(signups_df, ["card_no"], signup_count)
    labels_df = read_qualifying_purchases(warehouse, rules, run_day).select(
        "card_no", F.lit(1).alias("label")
    )
    history_df = _build_history_features(
        warehouse.loads(last_day=last_signup_day), signup_lookup, rules
    )
    features_df = materialize(
        _build_card_features(warehouse.read("cards"), signup_lookup, rules)
        .join(history_df, "card_no", "left")
        .join(labels_df.distinct(), "card_no", "left")
        .fillna(0)
        .withColumn(
            "split", F.when(F.col("signup_day") < test_from, "train").otherwise("test")
        )
    )
    score = fit_logistic_regression(
        features_df.where(F.col("split") == "train"), FEATURES, "label"
    )
    return features_df.select("card_no", "split", "label", score.alias("score"))


def _build_card_features(
    cards_df: DataFrame, signup_lookup: Lookup, rules: CampaignRules
) -> DataFrame:
    days_apart = F.abs(F.datediff("signup_day", "assign_date"))
    overlap_days = F.greatest(
        rules.max_days - rules.min_days + 1 - days_apart, F.lit(0)
    )
    return (
        signup_lookup.attach(filter_valid_cards(cards_df), "inner")
        .groupBy("card_no")
        .agg(
            F.min("signup_day").alias("signup_day"),
            F.max(overlap_days).alias("days_eligible"),
            _max_flag(overlap_days > 0).alias("can_qualify"),
            _max_flag(days_apart == 0).alias("issued_at_signup"),
            _max_flag(strip("email") != "").alias("has_email"),
            _max_flag(strip(F.coalesce("mobile", "mobile_original")) != "").alias(
                "has_mobile"
            ),
        )
    )


def _build_history_features(
    txn_df: DataFrame, signup_lookup: Lookup, rules: CampaignRules
) -> DataFrame:
    purchases_df = signup_lookup.attach(
        filter_card_purchases(txn_df, rules.type_codes), "inner"
    )
    pre_signup_df = purchases_df.where(F.col("partition_dt") < F.col("signup_day"))
    in_window = to_calendar_date("transaction_date") >= F.date_add(
        "signup_day", rules.min_days
    )
    return (
        deduplicate_transactions(
            pre_signup_df,
            "card_no",
            "signup_day",
            "transaction_date",
            "total_txn_value",
        )
        .withColumns({"large": rules.is_large_enough(), "new": in_window})
        .groupBy("card_no")
        .agg(
            F.log1p(F.count("*")).alias("log_purchases"),
            F.log1p(F.count_if("large")).alias("log_large_purchases"),
            _max_flag(F.col("large") & F.col("new")).alias("just_bought_enough"),
        )
    )


def _max_flag(condition: Column) -> Column:
    return F.max(condition.cast("int"))
