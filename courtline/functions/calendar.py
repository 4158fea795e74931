"""Calendar parts of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def date_parts(date: Column | str) -> dict[str, Column]:
    """Weekday (Monday 0), day of year, leap year, quarter, ISO week and year."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "weekday": F.weekday(d),
        "day_of_year": F.dayofyear(d),
        "leap_year": leap_year(F.year(d)),
        "quarter": F.quarter(d),
        "iso_week": F.weekofyear(d),
        "year": F.year(d),
    }
