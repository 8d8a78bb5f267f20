"""Fraud rules that flag individual purchases or days. High-volume cards are not excluded."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date, minute_number, seconds_between
from stampbook.functions.geo import distance_km
from stampbook.operators.joins import Lookup
from stampbook.operators.quantiles import lower_median_rank, values_at_ranks
from stampbook.operators.windows import with_previous_value, with_running_totals
from stampbook.plans.merchants.sites import build_position_lookup, build_site_lookup
from stampbook.plans.transactions import (
    filter_card_purchases,
    get_hot_card_slices,
    deduplicate_transactions,
    purchases,
)
from stampbook.sources.warehouse import Warehouse

# Below this amount, rounding the points distorts a purchase's rate.
MIN_RATE_CHECK_AMOUNT = 10.0
INFLATION_FACTOR = 4.0


def card_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_swipes: int = 5,
    within_seconds: int = 3600,
) -> DataFrame:
    """Flag days on which a card was swiped at least `min_swipes` times in `within_seconds`.

    This pattern suggests that staff are collecting their customers' points.
    """
    txn = Warehouse(spark, data_dir).read("txn")
    alert_day = to_calendar_date("transaction_date").alias("alert_day")
    peak_sort_key = F.struct(
        (-F.col("burst")).alias("order"), "transaction_date", "burst"
    )
    daily_peaks = (
        compute_burst_counts(txn, timedelta(seconds=within_seconds))
        .where(F.col("burst") >= min_swipes)
        .groupBy("card_no", alert_day)
        .agg(F.min(peak_sort_key).alias("top"))
    )
    daily_counts = (
        _get_distinct_swipes(txn)
        .groupBy("card_no", alert_day)
        .agg(F.count("*").alias("purchases"))
    )
    return daily_peaks.join(daily_counts, ["card_no", "alert_day"]).select(
        "card_no",
        "alert_day",
        F.col("top.burst").alias("peak"),
        F.col("top.transaction_date").alias("peak_at"),
        "purchases",
    )


def compute_burst_counts(txn: DataFrame, window_duration: timedelta) -> DataFrame:
    """Compute `burst`, the card's purchase count in the trailing window, for each dated purchase.

    Each purchase adds 1 to a running total at its timestamp and subtracts 1 just after
    `window_duration` has elapsed. This is linear in the row count, whereas a sliding window
    frame is re-aggregated for every row.
    """

    def build_event(offset: timedelta, delta: int) -> Column:
        event_time = F.col("transaction_date") + offset
        return F.struct(
            event_time.alias("transaction_date"), F.lit(delta).alias("change")
        )

    window_events = F.array(
        build_event(timedelta(), 1),
        build_event(window_duration + timedelta.resolution, -1),
    )
    running_counts = with_running_totals(
        _get_distinct_swipes(txn).select("card_no", F.inline(window_events)),
        keys=["card_no"],
        order=["transaction_date"],
        slices=get_hot_card_slices(txn, minute_number("transaction_date")),
        totals={"burst": F.col("change")},
    )
    return running_counts.where(F.col("change") > 0).drop("change")


def _get_distinct_swipes(txn: DataFrame) -> DataFrame:
    valid_purchases = purchases(txn).where(
        F.isnotnull("card_no") & F.isnotnull("transaction_date")
    )
    return deduplicate_transactions(valid_purchases, "card_no", "transaction_date")


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    min_km: float = 50.0,
    max_km_per_hour: float = 200.0,
) -> DataFrame:
    """Flag consecutive purchases on one card at outlets too far apart for the time between them."""
    warehouse = Warehouse(spark, data_dir)
    txn = warehouse.read("txn")
    dated_purchases = filter_card_purchases(txn).where(F.isnotnull("transaction_date"))
    with_sites = build_site_lookup(warehouse, snapshot_day).attach(
        dated_purchases, "inner"
    )
    with_coordinates = build_position_lookup(warehouse, snapshot_day).attach(
        deduplicate_transactions(
            with_sites, "card_no", "transaction_date", "outlet_id"
        ),
        "inner",
    )
    stop = F.struct(
        "transaction_date", "transaction_id", "latitude", "longitude"
    ).alias("stop")
    slices = get_hot_card_slices(txn, minute_number("stop.transaction_date"))
    minutes = seconds_between("before.transaction_date", "stop.transaction_date") / 60
    km = F.col("km")
    return (
        with_previous_value(
            with_coordinates.select("card_no", stop),
            ["card_no"],
            "stop",
            slices,
            "before",
        )
        .select(
            "stop.transaction_id",
            F.col("before.transaction_id").alias("previous_transaction_id"),
            "card_no",
            distance_km(F.col("before"), F.col("stop")).alias("km"),
            minutes.alias("minutes"),
        )
        .where((km > min_km) & (km > F.col("minutes") * max_km_per_hour / 60))
    )


def points_rate_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    min_amount: float = MIN_RATE_CHECK_AMOUNT,
    factor: float = INFLATION_FACTOR,
) -> DataFrame:
    """Flag purchases that earned far more points per unit paid than their partner's median."""
    warehouse = Warehouse(spark, data_dir)
    site_lookup = build_site_lookup(warehouse, snapshot_day)
    return inflated_purchases(warehouse.read("txn"), site_lookup, min_amount, factor)


def inflated_purchases(
    txn: DataFrame,
    site_lookup: Lookup,
    min_amount: float = MIN_RATE_CHECK_AMOUNT,
    factor: float = INFLATION_FACTOR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return purchases whose `rate` exceeds `factor` times their partner's exact median rate.

    `keep` lists additional transaction header columns to include in the result.
    """
    has_rate = (F.col("total_txn_value") >= min_amount) & F.isnotnull(
        "std_points_value"
    )
    with_sites = site_lookup.attach(purchases(txn.where(has_rate)), "inner")
    with_rates = (
        deduplicate_transactions(
            with_sites, *keep, "partner_id", "total_txn_value", "std_points_value"
        )
        .withColumn("rate", F.try_divide("std_points_value", "total_txn_value"))
        .where(F.isnotnull("partner_id") & F.isnotnull("rate"))
    )
    median_rates = values_at_ranks(
        with_rates, ["partner_id"], "rate", {"usual_rate": lower_median_rank}
    )
    # There are no more partners than sites, so the site lookup's size is an upper bound.
    median_lookup = Lookup(median_rates, ["partner_id"], site_lookup.size_bytes)
    return (
        median_lookup.attach(with_rates, "inner")
        .where(
            (F.col("usual_rate") > 0) & (F.col("rate") > factor * F.col("usual_rate"))
        )
        .select(*with_rates.columns, "usual_rate")
    )
