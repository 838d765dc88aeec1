"""Trading calendar helpers. Weeks run from Wednesday to Tuesday."""

from calendar import WEDNESDAY
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, date_add, date_sub, explode, next_day, to_date


def week_start(date_col: Column | str) -> Column:
    """Return the Wednesday on or before a date or timestamp."""
    return next_day(date_sub(to_date(date_col), 7), "Wed")


def week_of(day: date) -> date:
    """Return the Wednesday on or before ``day``."""
    return day - timedelta(days=(day.weekday() - WEDNESDAY) % 7)


def add_weeks(date_col: Column | str, num_weeks: Column | int) -> Column:
    """Add ``num_weeks`` weeks to a date. Negative values subtract weeks."""
    return date_add(date_col, num_weeks * 7)


def explode_period_starts(week: Column | str, period_weeks: int) -> Column:
    """Explode a week into the start dates of all ``period_weeks``-week periods containing it."""
    return explode(array(*[add_weeks(week, -offset) for offset in range(period_weeks)]))
