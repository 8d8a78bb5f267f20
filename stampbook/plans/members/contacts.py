"""Change detection and history for contact details, derived from full snapshots."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.text import strip
from stampbook.operators.joins import Lookup
from stampbook.plans.transactions import filter_valid_cards
from stampbook.sinks.files import write_parquet
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import resolve_output_path


def _build_contact_struct() -> Column:
    """Build a struct of trimmed contact details.

    Callers deduplicate a card's rows within a snapshot by taking the maximum struct.
    """
    return F.struct(strip("email").alias("email"), strip("mobile").alias("mobile"))


def contact_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    compared_day: date | None = None,
) -> DataFrame:
    """List cards added, removed or changed since `compared_day` (by default, the previous day)."""
    snapshot_days = {
        "old": compared_day or snapshot_day - timedelta(days=1),
        "new": snapshot_day,
    }
    date_col = F.col("snapshot_date")
    contacts = (
        Warehouse(spark, data_dir)
        .read("contacts")
        .where(date_col.isin(*snapshot_days.values()))
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    detail_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in snapshot_days
        for name in ("email", "mobile")
    ]
    return (
        filter_valid_cards(contacts)
        .select(
            "card_no",
            *[
                F.when(date_col == snapshot_days[side], _build_contact_struct()).alias(
                    side
                )
                for side in snapshot_days
            ],
        )
        .groupBy("card_no")
        .agg(*[F.max(side).alias(side) for side in snapshot_days])
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select("card_no", change_type.alias("change"), *detail_cols)
    )


def contact_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history table from all contact snapshots."""
    periods = build_validity_periods(Warehouse(spark, data_dir).read("contacts"))
    return write_parquet(periods, resolve_output_path(spark, target, "contact_history"))


def build_validity_periods(contacts: DataFrame) -> DataFrame:
    """Return one row per period of consecutive snapshots in which a card's details are unchanged.

    A period also ends when the card is missing from a snapshot. `valid_to` is the first snapshot
    after the period, or null if it is still current. Each card's window partition holds at most
    one row per snapshot.
    """
    snapshots = contacts.select("snapshot_date").distinct()
    next_snapshot = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    next_snapshot_lookup = Lookup.store(
        snapshots.withColumn("next_snapshot", next_snapshot), ["snapshot_date"]
    )
    daily_contacts = (
        filter_valid_cards(contacts)
        .select("card_no", "snapshot_date", _build_contact_struct().alias("details"))
        .groupBy("card_no", "snapshot_date")
        .agg(F.max("details").alias("details"))
    )
    card_window = Window.partitionBy("card_no").orderBy("snapshot_date")
    in_previous_snapshot = (
        F.lag("next_snapshot").over(card_window).eqNullSafe(F.col("snapshot_date"))
    )
    is_unchanged = F.lag("details").over(card_window).eqNullSafe(F.col("details"))
    return (
        next_snapshot_lookup.attach(daily_contacts)
        .withColumn("starts_run", ~(in_previous_snapshot & is_unchanged))
        .withColumn("version", F.count_if("starts_run").over(card_window).cast("int"))
        .groupBy("card_no", "version", "details.email", "details.mobile")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_snapshot", "snapshot_date").alias("valid_to"),
        )
    )
