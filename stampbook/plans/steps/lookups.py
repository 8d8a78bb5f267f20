"""Steps that build the export's lookups from the snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.identity import identity_type
from stampbook.functions.numbers import whole_number
from stampbook.functions.text import strip
from stampbook.plans.export.dimensions import (
    Dimensions,
    build_group_dimension,
    is_included_terminal,
    filter_reachable_contacts,
)
from stampbook.plans.merchants.sites import build_terminal_chains
from stampbook.plans.transactions import terminal_totals
from stampbook.sources.warehouse import Warehouse


def filter_any_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts from all snapshots that have a card and either an email or a mobile."""
    return filter_reachable_contacts(Warehouse(spark, data_dir).read("contacts"))


def label_identity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each contact row with the type of identifier it would use for the member."""
    return (
        Warehouse(spark, data_dir)
        .read("contacts")
        .withColumn("user_type", identity_type())
    )


def drop_invalid_keys(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the product groups that have a numeric code, with their matching line counts."""
    warehouse = Warehouse(spark, data_dir)
    line_counts = (
        warehouse.read("txn_detail")
        .groupBy(whole_number("group_code").alias("group_code"))
        .agg(F.count("*").alias("line_count"))
    )
    groups = build_group_dimension(warehouse.snapshot("product_groups", snapshot_day))
    return groups.join(line_counts, "group_code", "left").fillna(0, ["line_count"])


def filter_not_in(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
) -> DataFrame:
    """Return the terminals not excluded from the outlet lookup, with their purchase counts."""
    warehouse = Warehouse(spark, data_dir)
    terminals = warehouse.snapshot("terminals", snapshot_day)
    included = terminals.where(is_included_terminal(excluded_terminals))
    return _with_purchase_counts(
        included.withColumn("terminal_id", strip("terminal_id")), warehouse
    )


def flatten_hierarchy(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every terminal-outlet-partner hierarchy path, with the terminal's purchase count."""
    warehouse = Warehouse(spark, data_dir)
    terminals = warehouse.snapshot("terminals", snapshot_day)
    chains = build_terminal_chains(
        terminals, warehouse.snapshot("participants", snapshot_day)
    )
    return _with_purchase_counts(chains, warehouse).select(
        "terminal_id",
        "outlet_id",
        "outlet_name",
        "partner_id",
        "partner_name",
        "purchases",
    )


def join_outlet_locations(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the outlet lookup with the number of purchases matching each row."""
    warehouse = Warehouse(spark, data_dir)
    return _with_purchase_counts(
        Dimensions.read(warehouse, snapshot_day).outlets, warehouse
    )


def _with_purchase_counts(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    purchase_counts = terminal_totals(warehouse.read("txn")).select(
        "terminal_id", "purchases"
    )
    return df.join(purchase_counts, "terminal_id", "left").fillna(0, ["purchases"])
