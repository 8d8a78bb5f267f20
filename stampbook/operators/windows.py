"""Skew-tolerant ordered window functions that can split a key across tasks.

The caller splits a key's rows into slices: contiguous ranges of the sort order, such as minutes.
Each slice is its own window partition, and a DataFrame with one row per slice carries state over
to the next slice. A key with a null slice is processed in one partition and needs no carry-over.
Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName
from stampbook.functions.numbers import or_zero
from stampbook.operators.skew import build_hot_key_condition

_SLICE_COL = "_slice"
_CARRY_COL = "_carried"


def get_hot_key_slices(
    df: DataFrame, keys: Sequence[str], slices: Column
) -> Column | None:
    """Restrict `slices` to the hot keys of `df`, or return None if there are none."""
    is_hot = build_hot_key_condition(df, keys)
    return None if is_hot is None else F.when(is_hot, slices)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slices: Column | None,
    totals: dict[str, Column],
) -> DataFrame:
    """Add a per-key cumulative sum column for each entry in `totals`.

    Rows that tie in `order` get the same total. `slices` must be non-decreasing in `order`.
    """
    return _with_running_aggregates(
        df, keys, order, slices, totals, F.sum, lambda *sums: sum(map(or_zero, sums))
    )


def with_running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slices: Column | None,
    maxima: dict[str, Column],
) -> DataFrame:
    """Like `with_running_totals`, but add running maxima, which are null until the first value."""
    return _with_running_aggregates(
        df,
        keys,
        order,
        slices,
        maxima,
        F.max,
        lambda *cols: F.array_max(F.array(*cols)),
    )


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slices: Column | None,
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[..., Column],
) -> DataFrame:
    def build_running_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return {
            name: combine(aggregate(value).over(window))
            for name, value in values.items()
        }

    if slices is None:
        return df.withColumns(build_running_columns(*keys))

    sliced_df = df.withColumn(_SLICE_COL, slices)
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = [
        aggregate(aggregate(values[name])).over(prior_window).alias(name)
        for name in values
    ]
    carry_df = (
        sliced_df.where(F.isnotnull(_SLICE_COL))
        .groupBy(*keys, _SLICE_COL)
        .agg(F.struct(*prior_aggs).alias(_CARRY_COL))
    )
    return (
        sliced_df.withColumns(build_running_columns(*keys, _SLICE_COL))
        .join(carry_df, [*keys, _SLICE_COL], "left")
        .withColumns(
            {name: combine(F.col(name), F.col(_CARRY_COL)[name]) for name in values}
        )
        .drop(_SLICE_COL, _CARRY_COL)
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], value_col: str, slices: Column | None, name: str
) -> DataFrame:
    """Add column `name` with the per-key lag of `value_col`, or null for a key's first row.

    Rows are ordered by `value_col` itself, usually a struct whose first field is a timestamp.
    `slices` must be non-decreasing in that order.
    """

    def lag_over(*partition_cols: str) -> Column:
        return F.lag(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(value_col)
        )

    if slices is None:
        return df.withColumn(name, lag_over(*keys))

    sliced_df = df.withColumn(_SLICE_COL, slices)
    carry_df = (
        sliced_df.where(F.isnotnull(_SLICE_COL))
        .groupBy(*keys, _SLICE_COL)
        .agg(F.max(value_col).alias(value_col))
        .select(*keys, _SLICE_COL, lag_over(*keys).alias(_CARRY_COL))
    )
    return (
        sliced_df.withColumn(name, lag_over(*keys, _SLICE_COL))
        .join(carry_df, [*keys, _SLICE_COL], "left")
        .withColumn(name, F.coalesce(name, _CARRY_COL))
        .drop(_SLICE_COL, _CARRY_COL)
    )
