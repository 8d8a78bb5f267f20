"""Partner settlement totals and the audit sample that partners use to verify them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import trunc_to_month
from stampbook.functions.numbers import total
from stampbook.operators.ranking import top_n_per_key
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import deduplicate_transactions, purchases
from stampbook.sources.warehouse import Warehouse

# Rollup level names, indexed by how many of month, partner and outlet are aggregated away.
AGGREGATION_LEVELS = ("outlet", "partner", "month", "total")


def partner_settlement(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the points issued per month, partner and outlet, with subtotals, for billing.

    Purchases with no matching site are grouped under a null partner, so the subtotals reconcile.
    """
    warehouse = Warehouse(spark, data_dir)
    sum_cols = {
        "amount": "total_txn_value",
        "standard_points": "std_points_value",
        "bonus_points": "bonus_points_value",
    }
    group_cols = ("month", "partner_id", "outlet_id")
    purchases_df = purchases(warehouse.read("txn")).withColumn(
        "month", trunc_to_month("partition_dt")
    )
    enriched_df = build_site_lookup(warehouse, snapshot_day).attach(purchases_df)
    return (
        deduplicate_transactions(
            enriched_df, *group_cols, "card_no", *sum_cols.values()
        )
        .rollup(*group_cols)
        .agg(
            F.get(F.lit(list(AGGREGATION_LEVELS)), F.bit_count(F.grouping_id())).alias(
                "level"
            ),
            F.count("*").alias("purchases"),
            F.count_distinct("card_no").alias("cards"),
            *[total(source_col).alias(name) for name, source_col in sum_cols.items()],
        )
        .select("level", *group_cols, "purchases", "cards", *sum_cols)
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    sample_size: int = 25
) -> DataFrame:
    """Sample purchases, stratified by partner and month, to check against receipts.

    Selects the transaction IDs with the lowest SHA-256 digests, so partners can reproduce the
    sample. `weight` is the number of purchases that each sampled row represents.
    """
    warehouse = Warehouse(spark, data_dir)
    enriched_df = build_site_lookup(warehouse, snapshot_day).attach(
        purchases(warehouse.read("txn"))
    )
    purchases_df = deduplicate_transactions(
        enriched_df, "partner_id", trunc_to_month("partition_dt").alias("month")
    )
    digest = F.sha2(F.col("transaction_id").cast("string"), 256)
    sample_df = top_n_per_key(
        purchases_df, ["partner_id", "month"], [digest], sample_size
    )

    # A struct join key is null-safe, so rows with a null partner still match.
    group_key = F.struct("partner_id", "month").alias("group")
    group_sizes_df = (
        purchases_df.groupBy("partner_id", "month").count().select(group_key, "count")
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    return (
        sample_df.select("transaction_id", group_key)
        .join(group_sizes_df, "group")
        .select(
            "transaction_id",
            "group.*",
            F.col("count").alias("group_size"),
            weight.alias("weight"),
        )
    )
