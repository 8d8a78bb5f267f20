"""Consolidate the card, app and contact tables into member master data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.text import delivery_text, null_if_empty
from stampbook.operators.stacking import union_tables_with_source
from stampbook.plans.transactions import filter_valid_cards
from stampbook.sinks.catalog import replace_table
from stampbook.sinks.files import write_parquet
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import resolve_output_path


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three member extracts by column name, leaving values unchanged."""
    warehouse = Warehouse(spark, data_dir)
    return union_tables_with_source(
        {
            "cards": warehouse.read("cards"),
            "contacts": warehouse.read("contacts"),
            "app_members": warehouse.read("app_members").withColumnRenamed(
                "card_id", "card_no"
            ),
        }
    )


def member_master(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    catalog_name: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write one cleaned record per card to `<target>/members`, overwriting existing data.

    If `catalog_name` is given, the table is registered in the session catalog under that name.
    """
    warehouse = Warehouse(spark, data_dir)
    contacts = warehouse.snapshot("contacts", snapshot_day)
    members = build_member_records(
        warehouse.read("cards"), warehouse.read("app_members"), contacts
    )
    path = resolve_output_path(spark, target, "members")
    if catalog_name is None:
        return write_parquet(members, path)
    return replace_table(members, catalog_name, path)


def build_member_records(
    cards: DataFrame, app_members: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build one row per card found in any of the three tables, using a single aggregation.

    The name comes from the most recently issued card record. Email and mobile from `contacts`
    take precedence over those from `cards`.
    """
    cardholder = F.struct(
        "assign_date",
        _clean_text("first_name").alias("name"),
        F.coalesce(_clean_text("mobile"), _clean_text("mobile_original")).alias(
            "mobile"
        ),
        _clean_text("email").alias("email"),
    )
    sources = {
        "cards": filter_valid_cards(cards).select(
            "card_no", cardholder.alias("holder")
        ),
        "app": app_members.where(F.isnotnull("card_id")).withColumnRenamed(
            "card_id", "card_no"
        ),
        "contacts": filter_valid_cards(contacts).select(
            "card_no",
            _clean_text("email").alias("email"),
            _clean_text("mobile").alias("mobile"),
        ),
    }
    source_flags = {
        f"in_{name}": F.bool_or(F.col("source_table") == name) for name in sources
    }
    return (
        union_tables_with_source(sources)
        .groupBy("card_no")
        .agg(
            *[F.max(name).alias(name) for name in ("holder", "email", "mobile")],
            F.min("created_at").alias("signed_up_at"),
            *[flag.alias(name) for name, flag in source_flags.items()],
        )
        .select(
            "card_no",
            "holder.name",
            F.coalesce("email", "holder.email").alias("email"),
            F.coalesce("mobile", "holder.mobile").alias("mobile"),
            "holder.assign_date",
            "signed_up_at",
            *source_flags,
        )
    )


def _clean_text(col_name: str) -> Column:
    return null_if_empty(delivery_text(col_name))
