"""Steps that read and clean the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date, days_between
from stampbook.functions.numbers import (
    format_code,
    is_malformed_card,
    number,
    strict_card_number,
    whole_number,
)
from stampbook.functions.text import remove_commas, strip
from stampbook.operators.cleaning import map_text_columns
from stampbook.plans.campaign.rules import DEFAULT_RULES
from stampbook.plans.transactions import deduplicate_transactions
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse


def partition_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = DEFAULT_RULES.scan_start,
    run_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Read the transactions loaded in an inclusive date range, pruning all other partitions."""
    return Warehouse(spark, data_dir).loads(first_day, run_day)


def snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "contacts",
    snapshot_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Read a lookup table's snapshot for the given date, with no fallback to an earlier one."""
    return Warehouse(spark, data_dir).snapshot(table, snapshot_day)


def strip_whitespace(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "txn",
    columns: tuple[str, ...] = ("card_no", "terminal_id", "merch_ref", "form_of_pmt"),
) -> DataFrame:
    """Trim whitespace from the given columns of a table."""
    df = Warehouse(spark, data_dir).read(table)
    return df.withColumns({name: strip(name) for name in columns})


def strip_all_strings(
    spark: SparkSession, data_dir: str, *, table: str = "cards"
) -> DataFrame:
    """Trim whitespace from every string column of a table."""
    return map_text_columns(Warehouse(spark, data_dir).read(table), strip)


def remove_delimiters(
    spark: SparkSession, data_dir: str, *, table: str = "cards"
) -> DataFrame:
    """Remove commas from every string column of a table."""
    return map_text_columns(Warehouse(spark, data_dir).read(table), remove_commas)


def strict_cast(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "txn",
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast a table's card numbers to integers and quarantine rows where they are malformed.

    Rejected rows are written in full under `rejects_dir`, and raise an error if `strict` is set.
    Null card numbers pass through.
    """
    df = Warehouse(spark, data_dir).read(table)
    RejectsWriter(spark, rejects_dir, strict).quarantine_malformed_cards(**{table: df})
    valid_df = df.where(~is_malformed_card().eqNullSafe(True))
    return valid_df.withColumn("card_no", strict_card_number())


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw value in the numeric line columns with its frequency and parsed number."""
    lines = Warehouse(spark, data_dir).read("txn_detail")
    unpivoted = lines.unpivot(
        [], ["value", "std_pts", "bonus_pts"], "column_name", "text"
    )
    return (
        unpivoted.groupBy("column_name", "text")
        .agg(F.count("*").alias("line_count"))
        .withColumn("number", number("text"))
    )


def code_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw group code with its frequency and exported category code."""
    return (
        Warehouse(spark, data_dir)
        .read("txn_detail")
        .groupBy("group_code")
        .agg(F.count("*").alias("line_count"))
        .withColumn("category_code", format_code(whole_number("group_code")))
    )


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each transaction timestamp to the day and flag whether it was loaded that day."""
    business_day = to_calendar_date("transaction_date")
    return deduplicate_transactions(
        Warehouse(spark, data_dir).read("txn"),
        business_day.cast("timestamp_ntz").alias("day_start"),
        (business_day == F.col("partition_dt")).alias("loaded_same_day"),
    )


def day_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed delay in calendar days from each transaction date to its load date."""
    delay = days_between("transaction_date", "partition_dt").alias("delay_days")
    txn = Warehouse(spark, data_dir).read("txn")
    return deduplicate_transactions(txn, "transaction_date", "partition_dt", delay)
