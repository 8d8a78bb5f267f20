"""Data quality checks for the export's lookups: freshness, duplicate keys and join coverage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.numbers import (
    card_number,
    total,
    truncated_number,
    whole_number,
)
from stampbook.functions.text import strip
from stampbook.operators.calendar import build_calendar
from stampbook.operators.joins import Lookup
from stampbook.operators.stacking import union_tables_with_source
from stampbook.plans.export.dimensions import Dimensions, is_included_terminal
from stampbook.plans.merchants.sites import build_terminal_chains
from stampbook.plans.transactions import purchases, terminal_totals
from stampbook.sources.schemas import SNAPSHOT_TABLES
from stampbook.sources.warehouse import Warehouse

# Reasons a terminal is missing from the outlet lookup, indexed by the number of stages it passed.
UNMAPPED_REASONS = ("unknown", "excluded", "no_chain", "no_location")


def snapshot_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 10, 1),
    days: int = 7,
) -> DataFrame:
    """Check each lookup table for missing daily snapshots, which would leave the lookup empty."""
    warehouse = Warehouse(spark, data_dir)
    last_day = first_day + timedelta(days=days - 1)
    actual = union_tables_with_source(
        {name: warehouse.read(name).select("snapshot_date") for name in SNAPSHOT_TABLES}
    )
    expected = build_calendar(spark, first_day, last_day, "snapshot_date").withColumn(
        "source_table", F.explode(F.lit(list(SNAPSHOT_TABLES)))
    )
    preceding_window = (
        Window.partitionBy("source_table")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_snapshot_columns = {
        name: F.last(F.when(~F.col("missing"), F.col(source)), ignorenulls=True).over(
            preceding_window
        )
        for name, source in (
            ("previous_date", "snapshot_date"),
            ("previous_count", "row_count"),
        )
    }
    return (
        actual.where(F.col("snapshot_date") <= last_day)
        .withColumn("is_row", F.lit(True))
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("source_table", "snapshot_date")
        .agg(F.count("is_row").alias("row_count"))
        .withColumn("missing", F.col("row_count") == 0)
        .withColumns(previous_snapshot_columns)
        .where(F.col("snapshot_date") >= first_day)
    )


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate normalised join keys within a snapshot, which fan out the exported items.

    `variants` is 1 if the rows are identical in all other columns.
    """
    warehouse = Warehouse(spark, data_dir)
    key_specs = {
        "contacts": ("card_no", card_number),
        "terminals": ("terminal_id", strip),
        "product_groups": ("group_code", truncated_number),
        "participants": ("participant_id", F.col),
        "outlets": ("outlet_id", F.col),
    }
    variants_by_table = {}
    for table, (key, normalise) in key_specs.items():
        df = (
            warehouse.read(table)
            .withColumn("key_text", normalise(key).cast("string"))
            .drop(key)
        )
        variants_by_table[table] = df.groupBy(*df.columns).count()
    return (
        union_tables_with_source(variants_by_table)
        .groupBy("source_table", "snapshot_date", "key_text")
        .agg(F.sum("count").alias("row_count"), F.count("key_text").alias("variants"))
        .where((F.col("row_count") > 1) & (F.col("variants") > 0))
    )


def lookup_coverage(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count, per load date, the unmatched purchases and lines that would export with defaults."""
    warehouse = Warehouse(spark, data_dir)
    dimensions = Dimensions.read(warehouse, snapshot_day)
    lines = warehouse.read("txn_detail").withColumn(
        "group_code", whole_number("group_code")
    )
    line_counts = (
        _flag_unmatched(lines, dimensions.groups, "group_code", "no_group")
        .groupBy("transaction_id")
        .agg(F.count("*").alias("line_count"), F.count_if("no_group").alias("no_group"))
    )
    purchases_df = purchases(warehouse.read("txn"))
    purchases_df = _flag_unmatched(
        purchases_df, dimensions.outlets, "terminal_id", "no_outlet"
    )
    purchases_df = _flag_unmatched(
        purchases_df, dimensions.contacts, "card_no", "no_contact"
    )
    return (
        purchases_df.dropDuplicates(["transaction_id"])
        .join(line_counts, "transaction_id", "left")
        .groupBy("partition_dt")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if("no_contact").alias("no_contact"),
            F.count_if("no_outlet").alias("no_outlet"),
            F.count_if(F.isnull("line_count")).alias("no_lines"),
            total("line_count").alias("line_count"),
            total("no_group").alias("no_group"),
        )
    )


def _flag_unmatched(
    df: DataFrame, dimension: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    dimension_keys = dimension.select(join_key, F.lit(False).alias(flag_column))
    lookup = Lookup.measure(dimension_keys.distinct(), [join_key], bound=dimension_keys)
    return lookup.attach(df).fillna(True, [flag_column])


def unmapped_terminals(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
) -> DataFrame:
    """List terminals exported without a partner or location, with the reason and sales totals."""
    warehouse = Warehouse(spark, data_dir)
    terminals = warehouse.snapshot("terminals", snapshot_day)
    included = terminals.where(is_included_terminal(excluded_terminals))
    chains = build_terminal_chains(
        included, warehouse.snapshot("participants", snapshot_day)
    )
    with_location = chains.join(
        warehouse.snapshot("outlets", snapshot_day), "outlet_id", "left_semi"
    )
    ids_by_stage = {
        stage: df.select(strip("terminal_id").alias("terminal_id"))
        for stage, df in enumerate(
            (terminals, included, chains, with_location), start=1
        )
    }
    stages_passed = (
        union_tables_with_source(ids_by_stage, "passed")
        .groupBy("terminal_id")
        .agg(F.max("passed").alias("passed"))
    )
    reason = F.when(F.isnull("terminal_id"), "no_id").otherwise(
        F.get(F.lit(list(UNMAPPED_REASONS)), F.coalesce("passed", F.lit(0)))
    )
    return (
        terminal_totals(warehouse.read("txn"))
        .join(stages_passed, "terminal_id", "left")
        .select(
            "terminal_id", reason.alias("reason"), "purchases", "amount", "last_day"
        )
        .where(F.isnotnull("reason"))
    )
