"""Exact order statistics for groups of any size.

Spark's exact `percentile` and `median` hold all of a group's values in one task. This module first
counts values in narrow buckets, then sorts only the buckets that contain a requested rank.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName
from stampbook.functions.numbers import floor_divide

# Maps a group's size to a 1-based position in its sorted values.
Rank = Callable[[Column], Column]

# Gives each log-scale bucket a relative width of about 0.1%.
BANDS_PER_LOG_UNIT = 1024


def value_band(value: ColumnOrName) -> Column:
    """Return a monotonic log-scale bucket index. All doubles fit in under 1.5 million buckets."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)


def quantile_rank(numerator: int, denominator: int) -> Rank:
    """Return a rank function for the quantile, using the nearest-rank method."""
    return lambda size: floor_divide(size * numerator + (denominator - 1), denominator)


def upper_middle_rank(size: Column) -> Column:
    return floor_divide(size, 2) + 1


lower_median_rank = quantile_rank(1, 2)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: dict[str, Rank],
    copies: str | None = None,
) -> DataFrame:
    """Return one row per key, with a column for the value at each of `ranks` in ascending order.

    Rows with a null key or value are ignored. `copies` optionally names a frequency weight column.
    """
    histogram = (
        df.where(reduce(operator.and_, map(F.isnotnull, [*keys, value_col])))
        .groupBy(*keys, value_col)
        .agg((F.sum(copies) if copies else F.count("*")).alias("_copies"))
        .withColumn("_band", F.coalesce(value_band(value_col), F.lit(0)))
    )
    positions = {name: rank(F.col("_size")) for name, rank in ranks.items()}

    def contains_rank(position: Column, count_col: str) -> Column:
        return (position > F.col("_below")) & (
            position <= F.col("_below") + F.col(count_col)
        )

    key_window = Window.partitionBy(*keys)
    target_buckets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_copies").alias("_width"))
        .withColumn(
            "_below",
            F.sum("_width").over(key_window.orderBy("_band")) - F.col("_width"),
        )
        .withColumn("_size", F.sum("_width").over(key_window))
        .where(
            reduce(
                operator.or_,
                [contains_rank(position, "_width") for position in positions.values()],
            )
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    agg_exprs = [
        F.min(F.when(contains_rank(position, "_copies"), F.col(value_col))).alias(name)
        for name, position in positions.items()
    ]
    return (
        histogram.join(target_buckets, [*keys, "_band"])
        .withColumn(
            "_below",
            F.col("_below") + F.sum("_copies").over(bucket_window) - F.col("_copies"),
        )
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, copies: str | None = None
) -> DataFrame:
    """Compute the exact median per key, averaging the two middle values for an even count."""
    middle_ranks = {"_lower": lower_median_rank, "_upper": upper_middle_rank}
    median = F.col("_lower") / 2 + F.col("_upper") / 2
    return values_at_ranks(df, keys, value_col, middle_ranks, copies).select(
        *keys, median.alias(value_col)
    )
