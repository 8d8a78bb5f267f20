"""Approximate purchase amount quantiles and heavy-hitter keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.numbers import card_number, whole_number
from stampbook.functions.text import strip
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import deduplicate_transactions, purchases
from stampbook.sources.warehouse import Warehouse

PERCENTILES = (25, 50, 90, 99)

# The rank error of an approximate percentile is at most 1 / RANK_ACCURACY of the group's rows.
RANK_ACCURACY = 1000

# A frequent-items sketch of this size overcounts a key by under 0.05% of all rows.
MAX_TRACKED_KEYS = 4096

# Input partitions are pre-aggregated into this many groups, so no single task merges them all.
NUM_MERGE_GROUPS = 1024


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    threshold: int = 30,
) -> DataFrame:
    """Estimate purchase amount percentiles per partner, to help set a campaign's minimum amount."""
    warehouse = Warehouse(spark, data_dir)
    amount = F.col("total_txn_value")
    purchases_df = purchases(warehouse.read("txn").where(F.isnotnull(amount)))
    fractions = [percentile / 100 for percentile in PERCENTILES]
    return (
        deduplicate_transactions(
            build_site_lookup(warehouse, snapshot_day).attach(purchases_df),
            "partner_id",
            amount,
        )
        .groupBy("partner_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(amount >= threshold).alias(f"at_least_{threshold}"),
            F.percentile_approx(amount, fractions, RANK_ACCURACY).alias("spread"),
        )
        .withColumns(
            {
                f"p{level}": F.get("spread", index)
                for index, level in enumerate(PERCENTILES)
            }
        )
        .drop("spread")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the heavy hitters by row count among cards, terminals and products.

    Counts are never underestimated, so every key with at least `min_share` of its table's
    parseable keys is returned.
    """
    if min_share * MAX_TRACKED_KEYS < 4:
        raise ValueError(
            f"The sketch cannot tell shares below {4 / MAX_TRACKED_KEYS} apart"
        )
    warehouse = Warehouse(spark, data_dir)
    header_keys_df = warehouse.read("txn").select(
        card_number().cast("string").alias("card"),
        strip("terminal_id").alias("terminal"),
    )
    line_keys_df = warehouse.read("txn_detail").select(
        F.lit("product"), whole_number("product_code").cast("string")
    )
    sketch_size = F.lit(MAX_TRACKED_KEYS)
    sketch = F.call_function("approx_top_k_accumulate", "key_text", sketch_size)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", sketch_size)
    top_keys = F.call_function("approx_top_k_estimate", "sketch", sketch_size)
    return (
        header_keys_df.unpivot([], header_keys_df.columns, "kind", "key_text")
        .union(line_keys_df)
        .groupBy(
            "kind", (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
        )
        .agg(sketch.alias("sketch"), F.count("key_text").alias("total_rows"))
        .groupBy("kind")
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select("kind", F.inline(top_keys).alias("key_text", "row_count"), "total_rows")
        .where(
            F.isnotnull("key_text")
            & (F.try_divide("row_count", "total_rows") >= min_share)
        )
    )
