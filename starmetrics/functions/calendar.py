"""Calendar expressions: date sequences, date parts, weekday names, weekends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_sequence(start: str, end: str, step: str = "1 day") -> Column:
    """Inclusive array of dates from ``start`` to ``end`` (``yyyy-MM-dd``)."""
    return F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr(f"interval {step}"))


def weekday_name(day: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(day, "EEEE")


def day_of_week(day: Column) -> Column:
    """Weekday number, Sunday 1 to Saturday 7."""
    return F.dayofweek(day)


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday, false on other days."""
    return F.when(day_of_week(day).isin(1, 7), F.lit(True)).otherwise(F.lit(False))


def date_parts(day: Column) -> dict[str, Column]:
    """Year, quarter, month and day of month of a date."""
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
    }
