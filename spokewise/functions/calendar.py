"""Date and time arithmetic on timezone-naive timestamps.

Trip timestamps have no time zone. ``date_format``, ``date_trunc`` and ``timestampdiff`` would
convert them to the session time zone and shift any that fall in a daylight-saving gap, so this
module avoids those functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
SEASON_NAMES = ("winter", "spring", "summer", "autumn")
MORNING, AFTERNOON, EVENING, NIGHT = 1, 2, 3, 4


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def midnight_of(timestamp: ColumnOrName) -> Column:
    return date_of(timestamp).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(date_of(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    return midnight_of(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def epoch_second(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds since 0001-01-01."""
    return (as_column(timestamp) - F.lit("0001-01-01").cast("timestamp_ntz")).cast(
        "long"
    )


def is_midnight(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp) == midnight_of(timestamp)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete 24-hour periods, rather than calendar day boundaries crossed."""
    return F.floor((as_column(end) - as_column(start)).cast("long") / SECONDS_PER_DAY)


def month_index(timestamp: ColumnOrName) -> Column:
    """Return months since January of year 0, so that subtracting indexes gives calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def season_of_month(month: ColumnOrName) -> Column:
    """Return the season number: 1 for December to February, 2 for March to May, and so on."""
    return (as_column(month) % 12 / 3).cast("int") + 1


def season(timestamp: ColumnOrName) -> Column:
    return season_of_month(F.month(timestamp))


def time_period(hour: ColumnOrName) -> Column:
    """Bucket an hour of the day into morning, afternoon, evening or night."""
    hour = as_column(hour)
    return (
        F.when((hour < 5) | (hour >= 22), NIGHT)
        .when(hour < 12, MORNING)
        .when(hour < 17, AFTERNOON)
        .when(hour < 22, EVENING)
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    return F.weekday(timestamp) >= 5


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS', truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def month_key(timestamp: ColumnOrName) -> Column:
    """Format as 'YYYY-MM'."""
    return F.substring(date_of(timestamp).cast("string"), 1, 7)


def week_key(timestamp: ColumnOrName) -> Column:
    """Format as 'YYYY-Wnn'. Weeks start on Monday; days before the first Monday are in week 00."""
    week = F.floor((F.dayofyear(timestamp) + 6 - F.weekday(timestamp)) / 7)
    return F.concat(
        F.substring(date_of(timestamp).cast("string"), 1, 5),
        F.lit("W"),
        F.lpad(week.cast("string"), 2, "0"),
    )
