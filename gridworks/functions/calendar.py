"""Calendar expressions: month bounds, ISO-week one-hot, scaled month, days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_WEEKS = 53


def month_bounds(year: Column, month: Column) -> tuple[Column, Column]:
    """First and last second of a calendar month as naive timestamps."""
    first = F.make_date(year, month, F.lit(1))
    start = first.cast("timestamp_ntz")
    end = F.timestamp_add("SECOND", F.lit(-1), F.add_months(first, 1).cast("timestamp_ntz"))
    return start, end


def week_one_hot(ts: Column) -> Column:
    """53 integers with a 1 at the ISO week of ``ts`` (week 1 first)."""
    before = F.weekofyear(ts) - 1
    zeros = lambda n: F.array_repeat(F.lit(0), n)
    return F.coalesce(F.concat(zeros(before), F.array(F.lit(1)), zeros(ISO_WEEKS - 1 - before)), zeros(F.lit(ISO_WEEKS)))


def scaled_month(ts: Column, lo_month: Column, hi_month: Column) -> Column:
    """(month - a) / (b - a) for the month number of ``ts``; 0 when a = b."""
    month = F.month(ts)
    return F.when(hi_month == lo_month, F.lit(0.0)).otherwise(
        F.try_divide((month - lo_month).cast("double"), (hi_month - lo_month).cast("double")))


def axis_month_range(first_ts: Column, last_ts: Column) -> tuple[Column, Column]:
    """Smallest and largest month number among all instants from first to last.

    Enumerates calendar months between the two instants (at most twelve distinct
    numbers matter), so it never touches the rows of the axis itself.
    """
    months = F.sequence(F.trunc(F.to_date(first_ts), "month"), F.trunc(F.to_date(last_ts), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    numbers = F.transform(months, lambda d: F.month(d))
    return F.array_min(numbers), F.array_max(numbers)
