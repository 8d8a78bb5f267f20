"""Traversal and rollups of the full merchant hierarchy, from kiosks to holding companies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.numbers import total
from stampbook.functions.text import strip
from stampbook.operators.hierarchy import find_ancestors, find_root_paths
from stampbook.plans.transactions import terminal_totals
from stampbook.sources.warehouse import Warehouse


def get_parent_edges(participants_df: DataFrame) -> DataFrame:
    return participants_df.where(F.isnotnull("participant_id")).select(
        "snapshot_date",
        F.col("participant_id").alias("node"),
        F.col("parent_id").alias("parent"),
    )


def participant_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each participant to its root in every snapshot, flagging orphans and cycles.

    If a participant has multiple parents, the lowest parent ID is used.
    """
    edges_df = (
        get_parent_edges(Warehouse(spark, data_dir).read("participants"))
        .groupBy("snapshot_date", "node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_root_paths(edges_df, scope=["snapshot_date"]).select(
        "snapshot_date",
        F.col("node").alias("participant_id"),
        "status",
        F.get("path", 0).alias("root_id"),
        (F.array_size("path") - 1).alias("depth"),
        "path",
    )


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll purchases up the hierarchy, counting each once for its participant and every ancestor.

    Purchases are pre-aggregated per terminal, so only the totals are joined to the hierarchy.
    """
    warehouse = Warehouse(spark, data_dir)
    ancestors_df = find_ancestors(
        get_parent_edges(warehouse.snapshot("participants", snapshot_day))
    )
    terminal_owners_df = (
        warehouse.snapshot("terminals", snapshot_day)
        .groupBy(strip("terminal_id").alias("terminal_id"))
        .agg(F.min("participant_id").alias("node"))
    )
    node_totals_df = (
        terminal_totals(warehouse.read("txn"))
        .join(terminal_owners_df, "terminal_id")
        .groupBy("node")
        .agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount"))
    )
    is_self = F.col("node") == F.col("ancestor")
    return (
        ancestors_df.join(node_totals_df, "node", "left")
        .groupBy(F.col("ancestor").alias("participant_id"))
        .agg(
            total(F.when(is_self, F.col("purchases"))).alias("own_purchases"),
            total("purchases").alias("purchases"),
            total("amount").alias("amount"),
            F.bool_or(is_self).alias("is_listed"),
        )
        .where("is_listed")
        .drop("is_listed")
    )
