"""Daily purchase forecasts per outlet.

Most outlets have too little data to fit a trend, so the forecast multiplies three factors:
network-wide demand, from a regression on trend and weekday; the outlet's share of that demand; and
the outlet's weekday seasonality, shrunk towards the network's when data is sparse. All three use
exponential decay to give recent days more weight.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.numbers import or_zero
from stampbook.operators.calendar import fill_missing_days
from stampbook.operators.regression import fit_linear_regression
from stampbook.plans.sales.daily import aggregate_outlet_daily_sales
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize_with_metrics

HALF_LIFE_DAYS = 21

# Smoothing prior: an outlet's own weekday seasonality gets 50% weight at this many purchases.
PRIOR_PURCHASES = 100


def outlet_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 9, 15),
    horizon_days: int = 14,
    snapshot_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Forecast each outlet's daily purchases after the cutoff, using data loaded on or before it.

    `actual` is the observed purchase count. `baseline` is a seasonal naive forecast that repeats
    the week ending on the cutoff.
    """
    last_day = cutoff + timedelta(days=horizon_days)
    counts_df = aggregate_outlet_daily_sales(
        Warehouse(spark, data_dir), None, last_day, snapshot_day
    ).drop("amount")
    daily_df, metrics = materialize_with_metrics(
        counts_df, first_day=F.min("partition_dt")
    )
    days_ahead = F.datediff("partition_dt", F.lit(cutoff))
    decay_weight = F.when(days_ahead <= 0, F.pow(2, days_ahead / HALF_LIFE_DAYS))
    network_demand = _fit_network_demand(
        daily_df.where(days_ahead <= 0), days_ahead, decay_weight
    )

    outlet_window = Window.partitionBy("outlet_id")
    weekday_window = Window.partitionBy("outlet_id", F.weekday("partition_dt"))

    def decayed_sum(col_name: str, window: Window) -> Column:
        return or_zero(F.sum(decay_weight * F.col(col_name)).over(window))

    outlet_share = F.try_divide(
        decayed_sum("purchases", outlet_window), decayed_sum("network", outlet_window)
    )
    weekday_factor = (decayed_sum("purchases", weekday_window) + PRIOR_PURCHASES) / (
        outlet_share * decayed_sum("network", weekday_window) + PRIOR_PURCHASES
    )
    last_week_purchases = F.when(days_ahead.between(-6, 0), F.col("purchases"))
    first_day = metrics["first_day"] or cutoff
    return (
        fill_missing_days(daily_df, ["outlet_id"], "partition_dt", first_day, last_day)
        .withColumn("network", network_demand)
        .select(
            "outlet_id",
            F.col("partition_dt").alias("forecast_day"),
            F.col("purchases").alias("actual"),
            or_zero(F.max(last_week_purchases).over(weekday_window)).alias("baseline"),
            (F.col("network") * outlet_share * weekday_factor).alias("predicted"),
            (outlet_share > 0).alias("has_history"),
        )
        .where(F.col("has_history") & (F.col("forecast_day") > cutoff))
        .drop("has_history")
    )


def _fit_network_demand(
    history_df: DataFrame, days_ahead: Column, weight: Column
) -> Column:
    """Fit a log-linear model and return the predicted network-wide purchases on `partition_dt`."""
    weekday_dummies = [
        (F.weekday("partition_dt") == day).cast("int") for day in range(1, 7)
    ]
    totals_df = history_df.groupBy("partition_dt").agg(
        F.log(F.sum("purchases")).alias("log_total")
    )
    return F.exp(
        fit_linear_regression(
            totals_df, [days_ahead, *weekday_dummies], "log_total", weight, penalty=1e-4
        )
    )
