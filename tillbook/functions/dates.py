"""Date and time column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.policy import Policy

# Daily export filenames have a date directly before the extension. Year 0000 is rejected as invalid.
# Match the extension first and use a lookbehind to avoid attempting a date match at every character.
FILE_DATE_PATTERN = r"\.csv(?<=(?!0000)(\d{4}-\d{2}-\d{2})\.csv)"


def file_date(path: Column) -> Column:
    """Extract the date from a file path. Return null if it is missing or invalid."""
    return F.regexp_extract(path, FILE_DATE_PATTERN, 1).try_cast("date")


def date_parts(date: Column) -> dict[str, Column]:
    """Return year, month and day expressions, keyed by column name."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns. Names are in English and weeks start on Sunday (day 1)."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "quarter": F.quarter(date),
        "year": F.year(date),
        "day_of_week": F.dayofweek(date),
        "day_of_week_name": F.date_format(date, "EEEE"),
    }


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def to_month_index(date: Column | str) -> Column:
    """Convert a date to a sequential month index for use in month arithmetic and window range frames."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_date(month_index: Column) -> Column:
    """Convert an index from :func:`to_month_index` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def in_business_period(date: Column, policy: Policy) -> Column:
    """Return whether the date falls within the policy's business period, inclusive."""
    return date.between(policy.first_date, policy.last_date)


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp - F.make_dt_interval(
        mins=F.minute(timestamp), secs=F.second(timestamp)
    )
