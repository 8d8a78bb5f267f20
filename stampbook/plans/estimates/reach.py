"""Approximate distinct counts of purchasing cards, using HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import trunc_to_week
from stampbook.operators.calendar import explode_days
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import filter_card_purchases, deduplicate_transactions
from stampbook.sinks.incremental import IncrementalTable
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import new_scratch_path

# 2^13 registers give a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13

# Aggregation levels of the active-card report, indexed by the grouping id of (partner, week).
AGGREGATION_LEVELS = ("partner_week", "partner", "week", "total")

SKETCH_SCHEMA = "partner_id bigint, partition_dt date, sketch binary"


def approx_active_cards(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the distinct purchasing cards per partner and week, with totals.

    Only the finest grain is computed from purchases. Coarser levels merge its sketches.
    """
    warehouse = Warehouse(spark, data_dir)
    purchases_df = build_site_lookup(warehouse, snapshot_day).attach(
        filter_card_purchases(warehouse.read("txn"))
    )
    return (
        deduplicate_transactions(
            purchases_df,
            "partner_id",
            trunc_to_week("partition_dt").alias("week"),
            "card_no",
        )
        .groupBy("partner_id", "week")
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg("card_no", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .cube("partner_id", "week")
        .agg(
            F.get(F.lit(list(AGGREGATION_LEVELS)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.sum("purchases").alias("purchases"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cards"),
        )
        .select("level", "partner_id", "week", "purchases", "cards")
    )


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 7, 30),
    run_day: date = DEFAULT_RUN_DATE,
    window_days: tuple[int, ...] = (7, 30),
    target: str | None = None,
) -> DataFrame:
    """Estimate each partner's distinct buyers over trailing windows, from stored daily sketches.

    Each run reads incrementally, starting at the latest stored load date. That date is reprocessed
    because it may have been incomplete, which is safe because merging sketches is idempotent.
    """
    warehouse = Warehouse(spark, data_dir)
    target = target or new_scratch_path(spark, "daily_reach")
    sketch_table = IncrementalTable(spark, target, SKETCH_SCHEMA, _merge_sketches)
    version = sketch_table.version()
    watermark = (
        None
        if version is None
        else sketch_table.read().agg(F.max("partition_dt")).first()[0]
    )
    new_sketches_df = (
        build_site_lookup(warehouse, run_day)
        .attach(filter_card_purchases(warehouse.loads(watermark)), "inner")
        .groupBy("partner_id", "partition_dt")
        .agg(F.hll_sketch_agg("card_no", HLL_LG_CONFIG_K).alias("sketch"))
    )
    sketch_table.commit(new_sketches_df, (version or 0) + 1)
    return estimate_rolling_reach(sketch_table.read(), first_day, run_day, window_days)


def estimate_rolling_reach(
    summaries: DataFrame, first_day: date, last_day: date, window_days: tuple[int, ...]
) -> DataFrame:
    """Return one row per partner and report day, with a `cards_<n>d` column per window length."""
    report_start = F.greatest("partition_dt", F.lit(first_day))
    report_end = F.least(
        F.date_add("partition_dt", max(window_days) - 1), F.lit(last_day)
    )
    age_days = F.datediff("report_day", "partition_dt")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("sketch")))
        ).alias(f"cards_{days}d")
        for days in window_days
    ]
    reach_df = (
        summaries.withColumn("report_day", explode_days(report_start, report_end))
        .groupBy("partner_id", "report_day")
        .agg(*estimates)
    )
    return (
        summaries.select("partner_id")
        .distinct()
        .withColumn("report_day", explode_days(first_day, last_day))
        .join(reach_df, ["partner_id", "report_day"], "left")
        .fillna(0)
    )


def _merge_sketches(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("partner_id", "partition_dt").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
