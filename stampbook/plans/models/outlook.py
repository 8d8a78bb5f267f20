"""Four-week lapse (churn) and spend predictions for active members.

Both models train on members who were active at several earlier cutoffs, whose outcomes are already
known, and score the members who are active at the requested cutoff. Features use all history up to
each cutoff and are expressed as rates, so that cutoffs with different history lengths are
comparable. Data loaded after the requested cutoff only supplies the actual outcome returned with
each prediction.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.numbers import total
from stampbook.operators.regression import (
    fit_linear_regression,
    fit_logistic_regression,
)
from stampbook.plans.transactions import get_card_spending
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize

DEFAULT_CUTOFF = date(2024, 9, 7)
PERIOD_DAYS = 28

# Training cutoffs, as days before the latest cutoff with a fully observed outcome.
TRAINING_LAGS = (0, 4, 8, 12)

FEATURES = (
    "log_last_week",
    "log_last_fortnight",
    "log_last_period",
    "log_lifetime_rate",
    "log_past_spend",
    "log_mean_spend",
    "days_silent",
    "known_share",
    "unusual_silence",
    "online_share",
)


def member_lapse_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    training_lags: tuple[int, ...] = TRAINING_LAGS,
) -> DataFrame:
    """Predict which active members will make no purchases in the four weeks after the cutoff."""
    train_df, scoring_df = _build_training_and_scoring_sets(
        Warehouse(spark, data_dir), cutoff, training_lags
    )
    score = fit_logistic_regression(train_df, FEATURES, "label")
    return scoring_df.select("card_no", "label", score.alias("score"))


def member_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    training_lags: tuple[int, ...] = TRAINING_LAGS,
) -> DataFrame:
    """Predict each active member's spend in the four weeks after the cutoff.

    The target is ln(1 + spend), so the model forecasts a typical spend rather than the mean.
    Predictions are capped at the maximum spend in the training set.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(
        Warehouse(spark, data_dir), cutoff, training_lags
    )
    train_df = train_df.withColumn("log_spend", F.log1p("actual_spend"))
    max_spend = train_df.agg(F.max("actual_spend")).first()[0] or 0.0
    forecast = F.expm1(
        F.greatest(fit_linear_regression(train_df, FEATURES, "log_spend"), F.lit(0.0))
    )
    predicted_spend = F.least(forecast, F.lit(max_spend)).alias("predicted_spend")
    return scoring_df.select("card_no", "past_spend", "actual_spend", predicted_spend)


def _build_training_and_scoring_sets(
    warehouse: Warehouse, cutoff: date, training_lags: tuple[int, ...]
) -> tuple[DataFrame, DataFrame]:
    if min(training_lags) < 0:
        raise ValueError("A negative lag would learn from loads after the cutoff")
    training_cutoffs = {
        cutoff - timedelta(days=PERIOD_DAYS + lag) for lag in training_lags
    }
    first_day = (
        warehouse.loads(last_day=cutoff).agg(F.min("partition_dt")).first()[0] or cutoff
    )
    txn_df = warehouse.loads(last_day=cutoff + timedelta(days=PERIOD_DAYS))
    features_df = materialize(
        build_active_member_features(
            txn_df, first_day, [*sorted(training_cutoffs), cutoff]
        )
    )
    return features_df.where(F.col("cutoff") < cutoff), features_df.where(
        F.col("cutoff") == cutoff
    )


def build_active_member_features(
    txn_df: DataFrame, first_day: date, cutoffs: list[date]
) -> DataFrame:
    """Compute `FEATURES` and outcomes for cards with a purchase in the period up to each cutoff."""
    age = F.col("age")
    history_days = F.greatest(F.datediff("cutoff", F.lit(first_day)), F.lit(0)) + 1

    def spend_in_range(start_age: int, end_age: int) -> Column:
        return F.when((age >= start_age) & (age < end_age), F.col("spend"))

    def up_to_cutoff(col_name: str = "spend") -> Column:
        return F.when(age >= 0, F.col(col_name))

    return (
        get_card_spending(txn_df)
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.datediff("cutoff", "partition_dt"))
        .where(age >= -PERIOD_DAYS)
        .groupBy("card_no", "cutoff")
        .agg(
            F.log1p(F.count(spend_in_range(0, 7))).alias("log_last_week"),
            F.log1p(F.count(spend_in_range(0, 14))).alias("log_last_fortnight"),
            F.log1p(F.count(spend_in_range(0, PERIOD_DAYS))).alias("log_last_period"),
            F.log1p(F.count(up_to_cutoff()) * PERIOD_DAYS / history_days).alias(
                "log_lifetime_rate"
            ),
            F.log1p(F.avg(up_to_cutoff())).alias("log_mean_spend"),
            F.min(up_to_cutoff("age")).alias("days_silent"),
            (F.max(age) / history_days).alias("known_share"),
            F.avg(up_to_cutoff("online")).alias("online_share"),
            total(spend_in_range(0, PERIOD_DAYS)).alias("past_spend"),
            total(spend_in_range(-PERIOD_DAYS, 0)).alias("actual_spend"),
            (F.min(age) >= 0).cast("int").alias("label"),
        )
        .where(F.col("days_silent") < PERIOD_DAYS)
        .withColumn("log_past_spend", F.log1p("past_spend"))
        .withColumn("unusual_silence", F.col("days_silent") * F.col("log_last_period"))
    )
