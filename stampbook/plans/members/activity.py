"""Member purchase activity: RFM scores and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import to_calendar_date, trunc_to_week
from stampbook.functions.numbers import or_zero, total
from stampbook.operators.quantiles import quantile_rank, values_at_ranks
from stampbook.plans.transactions import (
    filter_card_purchases,
    deduplicate_transactions,
    filter_valid_cards,
)
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize

SCORE_LEVELS = 5


def rfm_scores(
    spark: SparkSession, data_dir: str, *, run_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score every card with purchases from 1 to 5 on recency, frequency and spend.

    A score increases by one for each full 20% of cards that rank strictly lower. This is
    equivalent to the value exceeding the corresponding quintile, so cards are compared against
    twelve exact cut points, which avoids a global sort.
    """
    card_purchases = filter_card_purchases(
        Warehouse(spark, data_dir).loads(last_day=run_day)
    )
    amount_cents = F.round(F.col("total_txn_value") * 100).cast("bigint")
    card_metrics = materialize(
        deduplicate_transactions(
            card_purchases, "card_no", "partition_dt", "total_txn_value"
        )
        .groupBy("card_no")
        .agg(
            F.datediff(F.lit(run_day), F.max("partition_dt")).alias("recency_days"),
            F.count("*").alias("frequency"),
            total(amount_cents).alias("spend_cents"),
        )
    )
    metric_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend_cents"),
    }
    ranks = {
        f"cut_{level}": quantile_rank(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    unpivoted = card_metrics.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score", "merit"
    )
    quintiles = values_at_ranks(unpivoted, ["score"], "merit", ranks)
    cut_points = {name: values for name, *values in quintiles.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metric_exprs[name] > cut).cast("int")
                for cut in cut_points.get(name, ())
            ),
            start=F.lit(1),
        )

    return card_metrics.withColumns(
        {name: compute_score(name) for name in metric_exprs}
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 7, 1),
    last_day: date = date(2024, 10, 6),
) -> DataFrame:
    """Compute the share of each weekly cohort of new cardholders who buy in that and later weeks."""
    warehouse = Warehouse(spark, data_dir)
    cohorts = (
        filter_valid_cards(warehouse.read("cards"))
        .groupBy("card_no")
        .agg(F.min("assign_date").alias("first_issued"))
        .where(F.col("first_issued").between(first_day, last_day))
        .select("card_no", trunc_to_week("first_issued").alias("cohort_week"))
    )

    def weeks_since_cohort_start(day: Column) -> Column:
        return F.floor(F.datediff(day, "cohort_week") / 7).cast("int")

    active_counts = (
        filter_card_purchases(warehouse.read("txn"))
        .select(
            "card_no", trunc_to_week(to_calendar_date("transaction_date")).alias("week")
        )
        .distinct()
        .join(cohorts, "card_no")
        .groupBy(
            "cohort_week", weeks_since_cohort_start(F.col("week")).alias("week_no")
        )
        .agg(F.count("*").alias("active"))
    )
    return (
        cohorts.groupBy("cohort_week")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "week_no",
            F.explode(F.sequence(F.lit(0), weeks_since_cohort_start(F.lit(last_day)))),
        )
        .join(active_counts, ["cohort_week", "week_no"], "left")
        .withColumn("active", or_zero("active"))
        .withColumn("rate", F.col("active") / F.col("cohort_size"))
    )
