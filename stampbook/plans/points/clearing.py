"""Clearing between partners for points issued by one and redeemed at another.

Running totals turn a card's earnings, and separately its spending, into consecutive intervals on a
cumulative points axis. Under FIFO, a redemption consumes the earnings whose intervals overlap its
own. A single sweep over the interval starts finds all overlaps, which avoids joining every earning
to every redemption.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import REDEMPTION_CODE, DEFAULT_RUN_DATE
from stampbook.functions.dates import trunc_to_month
from stampbook.functions.numbers import card_number, to_exact_decimal
from stampbook.functions.text import is_one_of, strip
from stampbook.operators.skew import build_hot_key_condition
from stampbook.operators.windows import with_running_maxima, with_running_totals
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import (
    header_points,
    build_load_order_slices,
    deduplicate_transactions,
    filter_valid_cards,
)
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize

# To limit skew, a hot card's cumulative points axis is split into slices of this many points.
SLICE_POINTS = 1 << 20


def points_clearing(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    snapshot_day: date | None = None
) -> DataFrame:
    """Allocate redeemed points FIFO to the partners that issued them, aggregated by month.

    Every negative entry consumes points, including points earned later, but only redemptions are
    reported. Points redeemed in excess of a card's total earnings are not `funded` and have no
    issuer.
    """
    warehouse = Warehouse(spark, data_dir)
    txn_df = warehouse.loads(last_day=run_day)
    is_hot_key = build_hot_key_condition(
        txn_df.withColumn("card_no", card_number()), ["card_no"]
    )

    def slice_hot_keys(slices: Column) -> Column | None:
        return None if is_hot_key is None else F.when(is_hot_key, slices)

    points = to_exact_decimal(header_points())
    card_txn_df = filter_valid_cards(txn_df).withColumn(
        "terminal_id", strip("terminal_id")
    )
    entries_df = deduplicate_transactions(
        build_site_lookup(warehouse, snapshot_day or run_day).attach(
            card_txn_df.where(points != 0)
        ),
        "card_no",
        "partition_dt",
        "partner_id",
        F.abs(points).alias("size"),
        (points < 0).alias("is_spent"),
        is_one_of("tx_type_code", [REDEMPTION_CODE]).alias("is_redemption"),
    )
    intervals_df = with_running_totals(
        entries_df,
        keys=["card_no", "is_spent"],
        order=["partition_dt", "transaction_id"],
        slices=slice_hot_keys(build_load_order_slices()),
        totals={"end": F.col("size")},
    ).withColumn("start", F.col("end") - F.col("size"))

    spending_struct = F.struct(
        "end", "partner_id", "partition_dt", "transaction_id", "is_redemption"
    )
    matched_df = with_running_maxima(
        materialize(intervals_df),
        keys=["card_no"],
        order=["start", "is_spent"],
        slices=slice_hot_keys(F.floor(F.col("start").cast("double") / SLICE_POINTS)),
        maxima={
            "earning": F.when(~F.col("is_spent"), F.struct("end", "partner_id")),
            "spending": F.when(F.col("is_spent"), spending_struct),
        },
    )
    group_cols = ["month", "issuer_id", "redeemer_id", "funded"]
    return (
        _build_funding_allocations(matched_df.where("spending.is_redemption"))
        .groupBy(*group_cols, "transaction_id")
        .agg(F.sum("points").alias("points"))
        .where(F.col("points") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("points").cast("double").alias("points"),
            F.count("*").alias("redemptions"),
        )
    )


def _build_funding_allocations(matched_df: DataFrame) -> DataFrame:
    """Emit a funded and an unfunded allocation for each input row.

    A redemption starts fully unfunded, and each overlap reallocates part of it to an issuer.
    """
    overlap_end = F.least(F.coalesce("earning.end", F.lit(0)), "spending.end")
    overlap = F.greatest(overlap_end - F.col("start"), F.lit(0))
    unfunded_delta = F.when(F.col("is_spent"), F.col("size")).otherwise(0) - overlap
    is_funded = F.col("funded")
    return matched_df.withColumn("funded", F.explode(F.lit([True, False]))).select(
        trunc_to_month("spending.partition_dt").alias("month"),
        F.when(is_funded, F.col("earning.partner_id")).alias("issuer_id"),
        F.col("spending.partner_id").alias("redeemer_id"),
        "funded",
        "spending.transaction_id",
        F.when(is_funded, overlap).otherwise(unfunded_delta).alias("points"),
    )
