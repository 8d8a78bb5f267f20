"""Gap-based sessionization of events or previously computed sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampbook.functions.dates import minute_number
from stampbook.functions.numbers import floor_divide


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge each key's `started_at` to `ended_at` intervals that are at most `gap_minutes` apart.

    All other columns are summed. Intervals that start in the same time bucket of `gap_minutes`
    always belong to the same session, so they are pre-aggregated. This bounds the number of rows
    per key and day in the window function, even for hot keys.
    """
    measures = [
        name for name in spans.columns if name not in (*keys, "started_at", "ended_at")
    ]
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in measures],
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("started_at") > prev_max_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        spans.groupBy(*keys, floor_divide(minute_number("started_at"), gap_minutes))
        .agg(*agg_exprs)
        .withColumn("_starts_session", is_new_session)
        .withColumn("_session", F.count_if("_starts_session").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
