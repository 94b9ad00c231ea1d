"""Calendar expressions over timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendweave.functions.numeric import col_of


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def calendar_columns(ts) -> dict[str, Column]:
    """Calendar fields of a timestamp: day, year, 0-based month, month bounds, ISO day text."""
    ts = col_of(ts)
    day = F.to_date(ts)
    return {
        "day": day,
        "year": F.year(ts),
        "month0": F.month(ts) - 1,
        "month_start": F.trunc(day, "month"),
        "month_end": F.last_day(day),
        "day_text": F.date_format(day, "yyyy-MM-dd"),
    }
