"""Data quality checks for the transaction loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.dates import days_between
from stampbook.functions.numbers import is_malformed_card, number, or_zero, total
from stampbook.plans.transactions import header_points, is_purchase, line_points
from stampbook.sources.warehouse import Warehouse


def daily_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily load for duplicates, late-arriving rows and missing values.

    Delays are whole days, so the exact 99th percentile is computed from a small histogram.
    """
    delay = F.col("delay")
    histogram = (
        Warehouse(spark, data_dir)
        .read("txn")
        .groupBy(
            "transaction_id",
            "partition_dt",
            days_between("transaction_date", "partition_dt").alias("delay"),
            F.coalesce(is_malformed_card(), F.lit(True)).alias("bad_card"),
            F.isnull("total_txn_value").alias("no_amount"),
        )
        .count()
        .groupBy("partition_dt", "delay")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("transactions"),
            F.count("delay").alias("dated"),
            F.count_if("bad_card").alias("bad_card"),
            F.count_if("no_amount").alias("no_amount"),
        )
    )

    def count_transactions_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("transactions")))

    by_day = Window.partitionBy("partition_dt")
    reaches_p99 = 100 * F.sum("dated").over(by_day.orderBy("delay")) >= 99 * F.sum(
        "dated"
    ).over(by_day)
    return (
        histogram.withColumn("covers_most", reaches_p99)
        .groupBy("partition_dt")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("transactions").alias("transactions"),
            count_transactions_where(delay > 0).alias("late"),
            count_transactions_where(delay < 0).alias("ahead"),
            count_transactions_where(F.isnull(delay)).alias("undated"),
            F.max(delay).alias("max_delay"),
            F.min(F.when(F.col("covers_most"), delay)).alias("p99_delay"),
            F.sum("bad_card").alias("bad_card"),
            F.sum("no_amount").alias("no_amount"),
        )
    )


def header_line_reconciliation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.005
) -> DataFrame:
    """Find purchases with missing lines or mismatched totals, and lines without a header.

    Both sides are reduced to one row per transaction id first, so large baskets cannot skew the
    join.
    """
    warehouse = Warehouse(spark, data_dir)
    line_aggregates = {
        "line_count": F.count("*"),
        "line_amount": total(number("value")),
        "line_points": total(line_points()),
    }
    line_totals = (
        warehouse.read("txn_detail")
        .where(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(*[expr.alias(name) for name, expr in line_aggregates.items()])
    )
    headers = (
        warehouse.read("txn")
        .select(
            "transaction_id",
            is_purchase().eqNullSafe(True).alias("is_purchase"),
            or_zero("total_txn_value").alias("header_amount"),
            header_points().alias("header_points"),
        )
        .dropDuplicates(["transaction_id"])
    )

    def exceeds_tolerance(measure: str) -> Column:
        return F.abs(F.col(f"header_{measure}") - F.col(f"line_{measure}")) > tolerance

    problem = (
        F.when(F.isnull("is_purchase"), "no_header")
        .when(~F.col("is_purchase"), None)
        .when(F.col("line_count") == 0, "no_lines")
        .when(exceeds_tolerance("amount"), "amount")
        .when(exceeds_tolerance("points"), "points")
    )
    return (
        headers.join(line_totals, "transaction_id", "full")
        .fillna(0, list(line_aggregates))
        .select(
            "transaction_id",
            problem.alias("problem"),
            "line_count",
            "header_amount",
            "line_amount",
            "header_points",
            "line_points",
        )
        .where(F.isnotnull("problem"))
    )
