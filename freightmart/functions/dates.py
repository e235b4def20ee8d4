"""Date and calendar column expressions."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, trunc

from freightmart.functions.text import string_array_literal
from freightmart.settings import Calendar

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_start(date_col: str = "date_key") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday number, where Monday is 0."""
    return get(string_array_literal(WEEKDAYS), weekday)


def is_weekend(weekday: Column) -> Column:
    """Check whether a weekday number is Saturday or Sunday."""
    return weekday >= WEEKDAYS.index("Saturday")


def in_calendar(calendar: Calendar, date_col: str = "date_key") -> Column:
    """Check whether a date is within the calendar's range and outside its gaps. A null date returns null."""
    outside_gaps = (~in_calendar(gap, date_col) for gap in calendar.gaps)
    return reduce(
        and_, outside_gaps, col(date_col).between(calendar.first_day, calendar.last_day)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
