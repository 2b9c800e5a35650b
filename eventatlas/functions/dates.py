"""Date key, week and formatting helpers, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, expr, lit, trunc

SECONDS_PER_DAY = 86_400

# Literal dates that apply to the whole table, or a Column when dates vary by group.
type Day = date | Column | None
type Days = Sequence[date] | Column


def date_to_int_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer, enabling predicate pushdown in filters."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_key(date_col: str) -> Column:
    """Convert a date column to a yyyymmdd integer."""
    return expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + dayofmonth({date_col})"
    )


def try_parse_date_key(key: str) -> Column:
    """Parse the eight-digit yyyymmdd integer column `key` as a date, or null if invalid."""
    date_string_sql = (
        f"concat_ws('-', {key} div 10000, {key} div 100 % 100, {key} % 100)"
    )
    return expr(
        f"if({key} BETWEEN 10000101 AND 99991231, try_cast({date_string_sql} AS date), NULL)"
    )


def parse_date_key(key: str) -> Column:
    """Parse a date key like `try_parse_date_key`, but fail the job on an invalid date."""
    error_expr = expr(
        f"raise_error('{key} ' || {key} || ' is not a yyyymmdd calendar date')"
    )
    return coalesce(try_parse_date_key(key), error_expr)


def month_key(key: str) -> Column:
    """Convert a yyyymmdd column to a yyyymm integer."""
    return expr(f"int({key} div 100)")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
    )


def date_literal(day: Day) -> Column:
    """Convert a date, which may be null, to a date column."""
    return lit(day).cast("date")


def date_array(days: Days) -> Column:
    """Convert a possibly empty sequence of dates to an array column."""
    if isinstance(days, Column):
        return days
    literals_sql = ", ".join(f"DATE'{day.isoformat()}'" for day in days)
    return expr(f"cast(array({literals_sql}) AS array<date>)")


def format_iso_date(date_col: Column | str) -> Column:
    """Format a date as ISO 8601, e.g. 2026-06-05."""
    return date_format(date_col, "yyyy-MM-dd")


def format_display_date(date_col: Column | str) -> Column:
    """Format a date for display in English, e.g. 05 Jun 2026."""
    return date_format(date_col, "dd MMM yyyy")
