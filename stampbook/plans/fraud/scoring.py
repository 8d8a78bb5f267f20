"""Rank all cards by anomaly score.

There is no labelled data, so each signal is scored by its rarity: the negative log of the fraction
of cards with at least that value. The scores are additive across signals, need no manual weights,
and can each be explained to the fraud team (Li et al., "ECOD", TKDE 2022).
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently
from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.numbers import or_zero, total
from stampbook.operators.joins import Lookup
from stampbook.operators.quantiles import value_band
from stampbook.operators.stacking import union_tables
from stampbook.operators.windows import with_running_totals
from stampbook.plans.fraud.alerts import (
    compute_burst_counts,
    impossible_travel,
    inflated_purchases,
)
from stampbook.plans.members.households import linked_card_groups
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, materialize_with_count

SIGNALS = (
    "swipes_in_an_hour",
    "impossible_trips",
    "inflated_purchases",
    "linked_cards",
)


def card_abuse_scoring(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank cards by anomalies in swipe velocity, travel, points and shared contact details.

    Rank 1 is the most anomalous, and equal scores share a rank. `main_reason` is the card's
    rarest signal, or null if its score is zero.
    """
    card_signals = materialize(
        compute_card_signals(Warehouse(spark, data_dir), snapshot_day)
    )
    profiles, profile_count = materialize_with_count(
        _score_signal_profiles(card_signals)
    )
    cumulative_counts = with_running_totals(
        profiles,
        [],
        [F.desc("score")],
        -value_band("score"),
        {"at_least": F.col("cards")},
    )
    tie_count = F.sum("cards").over(Window.partitionBy("score"))
    ranked_profiles = cumulative_counts.withColumn(
        "rank", F.col("at_least") - tie_count + 1
    )
    reason = F.when(F.col("score") > 0, F.get(F.lit(list(SIGNALS)), "rarest")).alias(
        "main_reason"
    )
    return (
        Lookup.of_rows(ranked_profiles, SIGNALS, profile_count)
        .attach(card_signals)
        .select("card_no", "rank", "score", reason, *SIGNALS)
    )


def compute_card_signals(warehouse: Warehouse, snapshot_day: date) -> DataFrame:
    """Compute the `SIGNALS` for every card that has a holder or a dated purchase."""
    spark = warehouse.spark
    txn = warehouse.read("txn")
    swipes_col, trips_col, inflated_col, linked_col = SIGNALS
    burst_counts, travel_alerts, rate_anomalies, card_groups = run_concurrently(
        spark,
        lambda: compute_burst_counts(txn, timedelta(hours=1)),
        lambda: impossible_travel(spark, warehouse.root, snapshot_day=snapshot_day),
        lambda: inflated_purchases(
            txn, build_site_lookup(warehouse, snapshot_day), keep=["card_no"]
        ),
        lambda: linked_card_groups(spark, warehouse.root),
    )
    signal_dfs = [
        burst_counts.select("card_no", F.col("burst").alias(swipes_col)),
        travel_alerts.select("card_no", F.lit(1).alias(trips_col)),
        rate_anomalies.select("card_no", F.lit(1).alias(inflated_col)),
        card_groups.select("card_no", (F.col("group_size") - 1).alias(linked_col)),
    ]
    return (
        union_tables(signal_dfs)
        .groupBy("card_no")
        .agg(
            or_zero(F.max(swipes_col)).alias(swipes_col),
            *[
                total(name).alias(name)
                for name in (trips_col, inflated_col, linked_col)
            ],
        )
        .where(F.isnotnull("card_no"))
    )


def _score_signal_profiles(card_signals: DataFrame) -> DataFrame:
    """Return the `cards` count, `score` and `rarest` signal per combination of signal values.

    Signals are row counts, so n rows yield fewer than sqrt(2n) + 1 distinct values per signal.
    """
    # A single swipe is no more suspicious than none, so both get the same score.
    signal_array = F.array(F.greatest(SIGNALS[0], F.lit(1)), *SIGNALS[1:])
    signal_values = (
        card_signals.groupBy(*SIGNALS)
        .agg(F.count("*").alias("cards"))
        .select("*", F.posexplode(signal_array).alias("signal", "value"))
    )
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum(F.sum("cards")).over(signal_window.orderBy(F.desc("value")))
    rarity = F.log(F.sum(F.sum("cards")).over(signal_window) / tail_count)
    return (
        signal_values.groupBy("signal", "value")
        .agg(rarity.alias("rarity"))
        .join(signal_values, ["signal", "value"])
        .groupBy(*SIGNALS, "cards")
        .agg(
            F.round(F.sum("rarity"), 6).alias("score"),
            F.max(F.struct("rarity", "signal"))["signal"].alias("rarest"),
        )
    )
