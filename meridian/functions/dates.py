"""Date parameters of the dated jobs, as column expressions.

Run dates may be given as ``datetime.date``, ISO text or a Column (for
example a scalar subquery over the data), so one definition serves both fixed
schedules and "latest day present" defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = Column | _dt.date | str


def as_date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def previous_day(run_date: DateLike) -> tuple[Column, Column]:
    """Daily mode: the single day before the run date."""
    d = F.date_sub(as_date(run_date), 1)
    return d, d


def trailing_days(run_date: DateLike, days: int = 31) -> tuple[Column, Column]:
    """Backfill mode: the ``days`` days before the run date, both ends inclusive."""
    d = as_date(run_date)
    return F.date_sub(d, days), F.date_sub(d, 1)


def run_range(run_date: DateLike, mode: str) -> tuple[Column, Column]:
    mode = mode.lower()
    if mode == "daily":
        return previous_day(run_date)
    if mode == "backfill":
        return trailing_days(run_date)
    raise ValueError(f"mode must be 'daily' or 'backfill', not {mode!r}")


def month_window(end_date: DateLike, months: int = 6) -> tuple[Column, Column]:
    """Month-ends from N months before the end date's month to the month before it.

    Both bounds are last days of months; ``months = 0`` gives an empty window
    because the first bound then lies after the last.
    """
    if months < 0:
        raise ValueError("months must not be negative")
    e = as_date(end_date)
    return F.last_day(F.add_months(e, -months)), F.last_day(F.add_months(e, -1))


def month_label(date: Column | str) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def day_after_latest(df: DataFrame, date_col: str) -> _dt.date | None:
    """The day after the latest date present: the default run date.

    Resolved once, with a one-column aggregate, so the run's date range is a
    literal that Spark pushes into the Parquet scan and uses to prune dated
    partitions. None when the table is empty.
    """
    return df.select(F.date_add(F.max(date_col), 1)).first()[0]
