"""Date and `timestamp_ntz` arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would interpret the value in the local time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_between(column: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range predicate that allows partition and row group pruning.

    Bounds are cast from strings because `lit` would fail on an open-ended bound such as `date.min`.
    """
    return F.col(column).between(
        *(F.lit(bound.isoformat()).cast("date") for bound in (start_date, end_date))
    )


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{duration // MICROSECOND} microseconds"


def to_time_units(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the number of whole time units since `datetime.min`, which is never negative."""
    return F.call_function(
        "div", as_column(timestamp) - timestamp_ntz_literal(datetime.min), F.lit(unit)
    )


def count_time_boundaries(
    start_ts: Column | str, end_ts: Column | str, unit: timedelta
) -> Column:
    """Count the `unit` boundaries crossed: for hours, 10:59 to 11:01 gives 1 and 10:00 to 10:59 gives 0."""
    return to_time_units(end_ts, unit) - to_time_units(start_ts, unit)


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(column).cast("date"), "month")


def month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a month given as YYYY-MM."""
    month_start = date.fromisoformat(f"{month}-01")
    return month_start, (month_start + 31 * DAY).replace(day=1) - DAY
