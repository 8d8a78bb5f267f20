"""Map terminals to sites: the outlet (participant's parent) and partner (its grandparent)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date
from stampbook.functions.geo import is_valid_coordinate
from stampbook.functions.text import strip
from stampbook.operators.calendar import with_effective_date
from stampbook.operators.joins import Lookup
from stampbook.plans.transactions import deduplicate_transactions, purchases
from stampbook.sources.warehouse import Warehouse


def build_terminal_chains(
    terminals_df: DataFrame, participants_df: DataFrame
) -> DataFrame:
    """Return every terminal -> lane -> outlet -> partner path within each snapshot.

    The lane, outlet and partner must all exist as participants, but the partner need not be a root.
    Duplicate input rows produce duplicate paths.
    """
    outlets_df = _select_hierarchy_level(participants_df, "outlet", "partner")
    partners_df = _select_hierarchy_level(participants_df, "partner", "owner").drop(
        "owner_id"
    )
    return (
        _with_outlet_ids(terminals_df, participants_df)
        .join(outlets_df, ["snapshot_date", "outlet_id"])
        .join(partners_df, ["snapshot_date", "partner_id"])
    )


def resolve_terminal_sites(
    terminals_df: DataFrame, participants_df: DataFrame
) -> DataFrame:
    """Return one site per snapshot and trimmed terminal ID.

    Ties go to the lowest outlet ID, then the lowest partner ID. Each outlet's partner is resolved
    first, so that duplicate rows do not fan out across the joins.
    """
    partners_df = _select_hierarchy_level(participants_df, "partner", "owner")
    outlets_df = (
        _select_hierarchy_level(participants_df, "outlet", "partner")
        .join(partners_df, ["snapshot_date", "partner_id"], "left_semi")
        .groupBy("snapshot_date", "outlet_id")
        .agg(F.min("partner_id").alias("partner_id"))
    )
    return (
        _with_outlet_ids(terminals_df, participants_df)
        .join(outlets_df, ["snapshot_date", "outlet_id"])
        .groupBy("snapshot_date", "terminal_id")
        .agg(
            F.min("outlet_id").alias("outlet_id"),
            F.min_by("partner_id", "outlet_id").alias("partner_id"),
        )
    )


def _select_hierarchy_level(
    participants_df: DataFrame, role: str, parent_role: str
) -> DataFrame:
    return participants_df.select(
        "snapshot_date",
        F.col("participant_id").alias(f"{role}_id"),
        F.col("parent_id").alias(f"{parent_role}_id"),
        strip("description").alias(f"{role}_name"),
    )


def _with_outlet_ids(terminals_df: DataFrame, participants_df: DataFrame) -> DataFrame:
    return (
        terminals_df.withColumnRenamed("participant_id", "lane_id")
        .join(
            _select_hierarchy_level(participants_df, "lane", "outlet"),
            ["snapshot_date", "lane_id"],
        )
        .select("snapshot_date", strip("terminal_id").alias("terminal_id"), "outlet_id")
    )


def build_site_lookup(warehouse: Warehouse, snapshot_day: date) -> Lookup:
    """Build a lookup from trimmed `terminal_id` to `outlet_id` and `partner_id`."""
    terminals_df = warehouse.snapshot("terminals", snapshot_day)
    sites_df = resolve_terminal_sites(
        terminals_df, warehouse.snapshot("participants", snapshot_day)
    )
    return Lookup.measure(
        sites_df.drop("snapshot_date"), ["terminal_id"], bound=terminals_df
    )


def build_position_lookup(warehouse: Warehouse, snapshot_day: date) -> Lookup:
    """Build a lookup from `outlet_id` to its lowest valid (`latitude`, `longitude`) pair."""
    outlets_df = warehouse.snapshot("outlets", snapshot_day)
    positions_df = (
        outlets_df.where(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .groupBy("outlet_id")
        .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
        .select("outlet_id", "position.*")
    )
    return Lookup.measure(positions_df, ["outlet_id"], bound=outlets_df)


def point_in_time_attribution(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Attribute each purchase to its terminal's site as of the purchase date.

    Uses the latest snapshot present in both terminals and participants on or before the transaction
    date, falling back to the load date for undated rows. `moved` flags purchases whose terminal
    belongs to a different partner on the run date.
    """
    warehouse = Warehouse(spark, data_dir)
    terminals_df = warehouse.read("terminals")
    participants_df = warehouse.read("participants")
    terminal_dates_df = terminals_df.select("snapshot_date").distinct()
    snapshot_dates_df = terminal_dates_df.intersect(
        participants_df.select("snapshot_date").distinct()
    )
    sites_df = resolve_terminal_sites(terminals_df, participants_df)
    historical_lookup = Lookup.measure(
        sites_df, ["snapshot_date", "terminal_id"], bound=terminals_df
    )
    current_partners_df = sites_df.where(F.col("snapshot_date") == run_day).select(
        "terminal_id", F.col("partner_id").alias("current_partner_id")
    )
    current_lookup = Lookup.measure(
        current_partners_df,
        ["terminal_id"],
        bound=warehouse.snapshot("terminals", run_day),
    )

    purchase_date = F.coalesce(
        to_calendar_date("transaction_date"), "partition_dt"
    ).alias("bought_on")
    purchases_df = deduplicate_transactions(
        purchases(warehouse.read("txn")), "terminal_id", purchase_date
    )
    as_of_df = with_effective_date(purchases_df, F.col("bought_on"), snapshot_dates_df)
    partner_changed = F.coalesce(
        F.col("partner_id") != F.col("current_partner_id"), F.lit(False)
    )
    return current_lookup.attach(historical_lookup.attach(as_of_df)).select(
        "transaction_id",
        "snapshot_date",
        "outlet_id",
        "partner_id",
        "current_partner_id",
        partner_changed.alias("moved"),
    )
