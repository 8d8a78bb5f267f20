"""Audience overlap between partners and between outlets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.operators.cooccurrence import count_cooccurrences
from stampbook.operators.similarity import find_similar_sets
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import filter_card_purchases
from stampbook.sources.warehouse import Warehouse


def partner_overlap(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the members shared by each pair of partners to measure cross-shopping.

    Each card counts once per partner, regardless of its number of purchases.
    """
    partner_sets = (
        _read_cards_with_sites(Warehouse(spark, data_dir), snapshot_day)
        .groupBy("card_no")
        .agg(F.collect_set("partner_id").alias("items"))
    )
    intersection_size = F.col("together")
    union_size = F.col("sets_a") + F.col("sets_b") - F.col("together")
    return count_cooccurrences(partner_sets).select(
        F.col("item_a").alias("partner_a"),
        F.col("item_b").alias("partner_b"),
        F.col("sets_a").alias("cards_a"),
        F.col("sets_b").alias("cards_b"),
        intersection_size.alias("shared"),
        (intersection_size / union_size).alias("jaccard"),
    )


def similar_outlets(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    min_similarity: float = 0.15,
) -> DataFrame:
    """Find pairs of outlets with overlapping audiences, as candidates for joint offers.

    `similarity` estimates the Jaccard similarity of the outlets' card sets. Pairs at least 0.05
    above or below `min_similarity` are classified correctly with very high probability.
    """
    visits = _read_cards_with_sites(Warehouse(spark, data_dir), snapshot_day).select(
        "outlet_id", "card_no"
    )
    pairs = find_similar_sets(visits.toDF("owner", "member"), min_similarity)
    return pairs.toDF("outlet_a", "outlet_b", "cards_a", "cards_b", "similarity")


def _read_cards_with_sites(warehouse: Warehouse, snapshot_day: date) -> DataFrame:
    card_purchases = filter_card_purchases(warehouse.read("txn"))
    return build_site_lookup(warehouse, snapshot_day).attach(card_purchases, "inner")
