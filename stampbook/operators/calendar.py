"""Calendar tables and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.numbers import or_zero
from stampbook.operators.joins import Lookup


def list_days(start: date, end: date) -> list[date]:
    """List the dates in an inclusive range, for jobs that commit one day at a time."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def explode_days(start: date | Column, end: date | Column) -> Column:
    """Generate one row per day of an inclusive range, or no rows if `start` is after `end`."""
    start, end = F.lit(start), F.lit(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def build_calendar(
    spark: SparkSession, start: date | Column, end: date | Column, name: str = "day"
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(explode_days(start, end).alias(name))


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], day_col: str, start: date, end: date
) -> DataFrame:
    """Return one row per key and day in the range, filling missing measures with zero.

    `daily_df` must be unique by key and day, which bounds each series by the number of days.
    """
    measures = [name for name in daily_df.columns if name not in (*keys, day_col)]
    series = F.map_from_entries(F.collect_list(F.struct(day_col, F.struct(*measures))))
    day_values = F.try_element_at("_series", F.col(day_col))
    return (
        daily_df.groupBy(*keys)
        .agg(series.alias("_series"))
        .withColumn(day_col, explode_days(start, end))
        .select(
            *keys,
            day_col,
            *[or_zero(day_values[name]).alias(name) for name in measures]
        )
    )


def with_effective_date(
    df: DataFrame, day: Column, start_dates_df: DataFrame
) -> DataFrame:
    """Add the latest start date on or before `day`, or null if there is none.

    The new column is named after the only column of `start_dates_df`. Each start date is exploded
    into the days it covers, which turns the as-of join into an equi-join against a calendar.
    """
    (name,) = start_dates_df.columns
    earliest, latest = start_dates_df.agg(F.min(name), F.max(name)).first()
    if latest is None:
        return df.withColumn(name, F.lit(None).cast("date"))
    valid_to = F.coalesce(F.date_sub(F.lead(name).over(Window.orderBy(name)), 1), name)
    calendar_df = (
        start_dates_df.distinct()
        .withColumn("_until", valid_to)
        .select(name, explode_days(F.col(name), F.col("_until")).alias("_day"))
    )
    lookup = Lookup.of_rows(calendar_df, ["_day"], (latest - earliest).days + 1)
    capped_day = F.when(day > latest, latest).otherwise(day)
    return lookup.attach(df.withColumn("_day", capped_day)).drop("_day")
