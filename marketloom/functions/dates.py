"""Calendar expressions: surrogate date keys, calendar parts, month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd: 2020-02-29 gives 20200229."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column) -> list[Column]:
    """Year, month, day and quarter of a date, as integers."""
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def calendar_date(value: Column) -> Column:
    """Calendar date of a zone-less timestamp, with no zone shift."""
    return F.to_date(value)


def iso_date(text: Column) -> Column:
    """Calendar date from the first ten characters of an ISO string."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def month_end(d: Column) -> Column:
    """Label of the monthly bucket holding ``d``: the month's last day."""
    return F.last_day(d)


def month_ends_between(first: Column, last: Column) -> Column:
    """Array of every month end from ``first``'s month to ``last``'s month.

    Steps over month starts and then takes ``last_day``, because stepping
    month ends directly drifts (29 February + 1 month is 29 March).
    """
    starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(starts, lambda s: F.last_day(s))
