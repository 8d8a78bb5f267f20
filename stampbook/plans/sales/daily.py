"""Daily totals per outlet and per terminal."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date
from stampbook.functions.numbers import total
from stampbook.operators.calendar import fill_missing_days
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import deduplicate_transactions, purchases
from stampbook.sinks.incremental import get_pending_loads
from stampbook.sinks.restated import PartitionUpsertTable
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import new_scratch_path

TOTALS_SCHEMA = """
    business_day date, terminal_id string, purchases bigint, amount double, last_loaded date
"""


def outlet_daily_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 7, 1),
    run_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build a daily series per outlet, including days without sales, with a moving average."""
    daily_sales = aggregate_outlet_daily_sales(
        Warehouse(spark, data_dir), first_day, run_day, snapshot_day=run_day
    )
    outlet_window = Window.partitionBy("outlet_id").orderBy("partition_dt")
    return fill_missing_days(
        daily_sales, ["outlet_id"], "partition_dt", first_day, run_day
    ).withColumns(
        {
            "average_7d": F.avg("purchases").over(outlet_window.rowsBetween(-6, 0)),
            "week_before": F.lag("purchases", 7).over(outlet_window),
        }
    )


def aggregate_outlet_daily_sales(
    warehouse: Warehouse, first_day: date | None, last_day: date, snapshot_day: date
) -> DataFrame:
    """Aggregate `purchases` and `amount` by outlet and load date, omitting days without sales."""
    purchases_df = purchases(warehouse.loads(first_day, last_day))
    with_site = build_site_lookup(warehouse, snapshot_day).attach(purchases_df, "inner")
    return (
        deduplicate_transactions(
            with_site, "outlet_id", "partition_dt", "total_txn_value"
        )
        .groupBy("outlet_id", "partition_dt")
        .agg(F.count("*").alias("purchases"), total("total_txn_value").alias("amount"))
    )


def restate_late_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    daily_merges: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Incrementally upsert terminal totals by business day, including late-arriving transactions.

    A new table is backfilled with all history before the last `daily_merges` days. Each later load
    is read once and rewrites only the affected business-day partitions. A restart resumes after
    the last committed load without double counting. Returns the full table.
    """
    warehouse = Warehouse(spark, data_dir)
    target = target or new_scratch_path(spark, "terminal_totals")
    table = PartitionUpsertTable(
        spark, target, TOTALS_SCHEMA, "business_day", _merge_totals
    )
    for load in get_pending_loads(
        table.recover(), run_day - timedelta(days=daily_merges), run_day
    ):
        txn = warehouse.loads(load.first_day, load.last_day)
        table.commit(_compute_business_day_totals(txn), load.version)
    return table.read()


def _compute_business_day_totals(txn: DataFrame) -> DataFrame:
    dated_purchases = purchases(txn).where(F.isnotnull("transaction_date"))
    deduplicated = deduplicate_transactions(
        dated_purchases,
        to_calendar_date("transaction_date").alias("business_day"),
        "terminal_id",
        F.col("total_txn_value").alias("amount"),
        F.col("partition_dt").alias("last_loaded"),
    )
    return _merge_totals(deduplicated.withColumn("purchases", F.lit(1)))


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("business_day", "terminal_id").agg(
        F.sum("purchases").alias("purchases"),
        total("amount").alias("amount"),
        F.max("last_loaded").alias("last_loaded"),
    )
