"""Estimation of the incremental spend caused by the first-purchase reward.

Rewarded members are buyers by definition, so comparing them with all other members would introduce
selection bias. The control group is instead new app members who made an equivalent purchase but got
no reward because their card was assigned outside the required window. Remaining differences are
adjusted with both propensity weighting and an outcome regression, so the estimate holds if either
model is correct. Unmeasured confounders, such as habits linked to an older card, can still bias it.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import HOUSE_CARDS, DEFAULT_RUN_DATE
from stampbook.functions.dates import days_between, trunc_to_week
from stampbook.functions.numbers import total
from stampbook.operators.joins import Lookup
from stampbook.operators.ranking import first_per_key
from stampbook.operators.regression import (
    fit_linear_regression,
    fit_logistic_regression,
)
from stampbook.plans.campaign.rules import (
    DEFAULT_RULES,
    CampaignRules,
    build_member_lookup,
    has_day_in_window,
    get_candidate_purchases,
    filter_days_in_window,
)
from stampbook.plans.transactions import get_card_spending
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, materialize_with_count

# Pre-treatment covariates, known on the day of the purchase.
COVARIATES = (
    "log_amount",
    "days_since_signup",
    "log_purchases_before",
    "log_spend_before",
)

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def campaign_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    follow_up_days: int = 28,
    house_cards: tuple[int, ...] = HOUSE_CARDS,
    rules: CampaignRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the incremental spend per rewarded member during the follow-up period.

    Returns one row per week in which the entry purchases were loaded, plus an overall row. Only
    members with a complete follow-up are included. House cards are excluded, as they do not belong
    to a member.
    """
    warehouse = Warehouse(spark, data_dir)
    last_entry_day = run_day - timedelta(days=follow_up_days)
    entries_df, entry_count = materialize_with_count(
        _get_entry_purchases(warehouse, rules, last_entry_day).where(
            ~F.col("card_no").isin(*house_cards)
        )
    )
    spending_df = get_card_spending(
        warehouse.loads(rules.scan_start, run_day), rules.type_codes
    )
    days_since_entry = F.datediff("partition_dt", "entered_on")
    in_pre_period = days_since_entry.between(
        rules.min_days - F.col("days_since_signup"), 0
    )
    members_df = (
        Lookup.of_rows(entries_df, ["card_no"], entry_count)
        .attach(spending_df, "inner")
        .groupBy(*entries_df.columns)
        .agg(
            F.log1p(F.count_if(in_pre_period)).alias("log_purchases_before"),
            F.log1p(total(F.when(in_pre_period, F.col("spend")))).alias(
                "log_spend_before"
            ),
            total(
                F.when(days_since_entry.between(1, follow_up_days), F.col("spend"))
            ).alias("outcome"),
        )
    )
    return estimate_reward_effect(
        materialize(members_df.withColumn("week", trunc_to_week("entered_on")))
    )


def _get_entry_purchases(
    warehouse: Warehouse, rules: CampaignRules, last_day: date
) -> DataFrame:
    """Return the purchase that enters each card into the treatment or control group.

    This is its rewarded purchase, or else its earliest that fails only the card assignment window.
    """
    signups_df = warehouse.read("app_members").where(rules.is_new_signup())
    member_lookup = build_member_lookup(warehouse.read("cards"), signups_df, rules)
    in_signup_window_df = (
        member_lookup.where(F.col("in_app") & F.col("in_cards"))
        .attach(
            get_candidate_purchases(warehouse.read("txn"), rules, last_day), "inner"
        )
        .where(has_day_in_window("signup_days"))
        .withColumn("signup_day", F.array_max(filter_days_in_window("signup_days")))
        .withColumn("rewarded", has_day_in_window("assign_days").cast("int"))
    )
    order_by = [F.desc("rewarded"), "partition_dt", "transaction_id"]
    return first_per_key(in_signup_window_df, ["card_no"], order_by).select(
        "card_no",
        "rewarded",
        F.col("partition_dt").alias("entered_on"),
        F.log1p(F.greatest("total_txn_value", F.lit(0.0))).alias("log_amount"),
        days_between("signup_day", "partition_dt").alias("days_since_signup"),
    )


def estimate_reward_effect(members_df: DataFrame) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT), per `week` and overall.

    Uses a doubly robust estimator of the effect of `rewarded` on `outcome`. `imbalance` is the
    largest standardised mean difference among the covariates after weighting; above about 0.1 the
    comparison is unreliable. The confidence interval ignores uncertainty in the two fitted models.
    """
    is_rewarded = F.col("rewarded") == 1
    propensity = fit_logistic_regression(
        members_df, COVARIATES, "rewarded", penalty=1e-3
    )
    counterfactual = fit_linear_regression(
        members_df.where(~is_rewarded), COVARIATES, "outcome"
    )
    scored_df = members_df.withColumns(
        {
            "treated": F.when(is_rewarded, 1.0),
            "matched": F.when(~is_rewarded, F.try_divide(propensity, 1 - propensity)),
            "residual": F.col("outcome") - counterfactual,
        }
    )

    def weighted_mean(value_col: str, weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(weight_col) * F.col(value_col)), F.sum(weight_col)
        )

    def mean_difference(value_col: str) -> Column:
        return weighted_mean(value_col, "treated") - weighted_mean(value_col, "matched")

    def variance_of_mean(weight_col: str) -> Column:
        mean = weighted_mean("residual", weight_col)
        m0, m1, m2 = (
            F.sum(F.pow(weight_col, 2) * F.pow("residual", power)) for power in range(3)
        )
        return F.try_divide(
            m2 - 2 * mean * m1 + mean * mean * m0, F.pow(F.sum(weight_col), 2)
        )

    standardised_diffs = [
        F.abs(F.try_divide(mean_difference(name), F.stddev_pop(name)))
        for name in COVARIATES
    ]
    estimates = {
        "rewarded_members": F.count("treated"),
        "compared_members": F.count("matched"),
        "rewarded_spend": weighted_mean("outcome", "treated"),
        "raw_difference": weighted_mean("outcome", "treated")
        - F.avg(F.when(~is_rewarded, F.col("outcome"))),
        "uplift": mean_difference("residual"),
        "std_error": F.sqrt(
            F.abs(variance_of_mean("treated") + variance_of_mean("matched"))
        ),
        "imbalance": F.greatest(*standardised_diffs),
    }
    margin_of_error = Z_95 * F.col("std_error")
    return (
        scored_df.rollup("week")
        .agg(*[estimate.alias(name) for name, estimate in estimates.items()])
        .select(F.when(F.isnull("week"), "total").otherwise("week").alias("level"), "*")
        .withColumn("uplift_low", F.col("uplift") - margin_of_error)
        .withColumn("uplift_high", F.col("uplift") + margin_of_error)
    )
