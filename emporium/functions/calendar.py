"""Calendar attributes of a date column.

The same expressions build the date dimension and give measures their date
attributes directly from a fact's purchase date, so slicing by month never
needs a join to the calendar.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'September'."""
    return F.date_format(d, "MMMM")


def year_month(d: Column) -> Column:
    """Sortable month label 'YYYY-MM'; NULL for a NULL date."""
    return F.date_format(d, "yyyy-MM")


def iso_day_of_week(d: Column) -> Column:
    """ISO day of week: Monday is 1, Sunday is 7."""
    return F.weekday(d) + F.lit(1)


def month_index(d: Column) -> Column:
    """Months since year 0, for whole-month distances between dates."""
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


# Attribute name -> expression of the calendar date, in the column order of
# the date dimension.
CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "year": lambda d: F.year(d),
    "quarter_number": lambda d: F.quarter(d),
    "quarter_name": lambda d: F.concat(F.lit("Q"), F.quarter(d).cast("string")),
    "month_number": lambda d: F.month(d),
    "month_name": month_name,
    "month_short": lambda d: F.date_format(d, "MMM"),
    "year_month": year_month,
    "year_month_number": lambda d: F.year(d) * F.lit(100) + F.month(d),
    "day_of_month": lambda d: F.dayofmonth(d),
    "day_of_week_number": iso_day_of_week,
    "day_name": lambda d: F.date_format(d, "EEEE"),
    "week_number": lambda d: F.weekofyear(d),
    "is_weekend": lambda d: iso_day_of_week(d).isin(6, 7),
}


def calendar_attribute(name: str, d: Column) -> Column:
    """One calendar attribute of date ``d``, typed as in the date dimension."""
    expr = CALENDAR_ATTRIBUTES[name](d)
    if name == "is_weekend":
        return expr.cast("boolean")
    if name in ("quarter_name", "month_name", "month_short", "year_month", "day_name"):
        return expr
    return expr.cast("int")
