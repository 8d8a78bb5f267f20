"""Date and time expressions.

Timestamps are UTC, stored without a time zone. Spark's `date_format` and `date_trunc` would convert
them through the session time zone, so these expressions avoid both and work in any session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName, as_column
from stampbook.functions.text import padded, strip

# Date formats found in partner files, as (name, regex, Spark datetime pattern).
DATE_FORMATS = (
    ("iso", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "yyyy-M-d"),
    ("dmy", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "dd/MM/yyyy"),
    ("compact", "[0-9]{8}", "yyyyMMdd"),
)
MIN_YEAR = 1900


def to_calendar_date(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from `start` to `end`, ignoring time of day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start))


def trunc_to_week(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def trunc_to_month(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def hour_of(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def minute_number(moment: ColumnOrName) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    epoch_hours = F.unix_date(to_calendar_date(moment)).cast("bigint") * 24 + F.hour(
        moment
    )
    return epoch_hours * 60 + F.minute(moment)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def timestamp_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as `2024-10-05 13:04:09.000000`."""
    text = as_column(moment).cast("string")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def date_partition_path(day: ColumnOrName) -> Column:
    """Format a date as a partition path such as `year=2024/month=7/day=2`."""
    return F.format_string(
        "year=%d/month=%d/day=%d", F.year(day), F.month(day), F.day(day)
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in any of `DATE_FORMATS`. Return null if it is invalid or before `MIN_YEAR`."""
    stripped = strip(text)
    parsed_date = F.coalesce(
        *[
            F.when(
                F.rlike(text, F.lit(padded(regex))), F.try_to_date(stripped, pattern)
            )
            for _, regex, pattern in DATE_FORMATS
        ]
    )
    return F.when(F.year(parsed_date) >= MIN_YEAR, parsed_date)


def detect_date_format(text: ColumnOrName) -> Column:
    """Return the name of the date format whose regex matches the text, or null."""
    return F.coalesce(
        *[
            F.when(F.rlike(text, F.lit(padded(regex))), name)
            for name, regex, _ in DATE_FORMATS
        ]
    )
