"""Date utilities. Weeks run from Monday to Sunday, and all dates are time zone independent."""

from calendar import monthrange
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each weekly run is due on the Sunday after the week ends.
RUN_DUE_DAYS = 13


def published_date(text: Column | str) -> Column:
    """Parse an ISO string's yyyy-MM-dd prefix without time zone conversion; null if invalid."""
    return F.regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after a date."""
    return F.date_add(week_start(day), 6)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def previous_month(day: Column | str) -> Column:
    """Return the first day of the previous month, rolling back from January to December."""
    return F.add_months(month_start(day), -1)


def as_date(day: date | str) -> date:
    """Convert a job parameter to a date. Raise ValueError if a string is not an ISO date."""
    if isinstance(day, datetime):
        return day.date()
    return day if isinstance(day, date) else date.fromisoformat(day)


def week_bounds(day: date | str) -> tuple[date, date]:
    """Return the Monday and Sunday of the week containing `day`."""
    day = as_date(day)
    monday = day - timedelta(days=day.weekday())
    return monday, monday + min(timedelta(days=6), date.max - monday)


def months_overlapping_weeks(week_starts: Iterable[date]) -> set[date]:
    """Return the start dates of the months that overlap the given weeks."""
    return {day.replace(day=1) for monday in week_starts for day in week_bounds(monday)}


def weeks_overlapping_months(month_starts: Iterable[date | None]) -> set[date]:
    """Return the start dates of the weeks that overlap the given months, ignoring None."""
    return {
        week_bounds(month.replace(day=day + 1))[0]
        for month in filter(None, month_starts)
        for day in range(monthrange(month.year, month.month)[1])
    }


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Build an IN predicate from literals to allow partition pruning. None matches null dates."""
    literals = ", ".join(f"DATE'{day}'" for day in dates if day)
    predicates = (
        [f"({column} IS NOT NULL AND {column} IN ({literals}))"] if literals else []
    )
    if None in dates:
        predicates.append(f"{column} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def distinct_dates(rows: DataFrame, day: Column | str) -> list[date | None]:
    """Collect distinct dates, ascending. Result size is bounded by date range, not row count."""
    dates = [row[0] for row in rows.select(day).distinct().collect()]
    return sorted(dates, key=lambda value: value or date.min)
