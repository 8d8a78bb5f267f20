"""Date spine for scheduled runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.dates import date_partition_path
from stampbook.functions.numbers import or_zero
from stampbook.operators.calendar import build_calendar
from stampbook.sources.warehouse import Warehouse


def date_spine(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "02/07/2024",
    end: str = "10/10/2024",
    input_format: str = "dd/MM/yyyy",
    output_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Return each date in an inclusive range with the number of transaction rows loaded that day.

    The formats are Spark datetime patterns. The result is empty if `start` is after `end`.
    """
    start_date, end_date = (
        F.to_date(F.lit(bound), input_format) for bound in (start, end)
    )
    daily_counts_df = (
        Warehouse(spark, data_dir)
        .read("txn")
        .where(F.col("partition_dt").between(start_date, end_date))
        .groupBy(F.col("partition_dt").alias("run_day"))
        .count()
    )
    return (
        build_calendar(spark, start_date, end_date, "run_day")
        .join(daily_counts_df, "run_day", "left")
        .select(
            "run_day",
            F.date_sub("run_day", 1).alias("previous_day"),
            F.date_add("run_day", 1).alias("next_day"),
            F.date_format("run_day", output_format).alias("iso_text"),
            date_partition_path("run_day").alias("folder_text"),
            or_zero("count").alias("row_count"),
        )
    )
