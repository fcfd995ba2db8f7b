"""Calendar, season and cyclic features of a date."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropledger.functions.literals import constant_array

CALENDAR_FEATURES = ("year", "month", "day", "day_of_week", "day_of_year", "quarter")
CYCLIC_FEATURES = ("month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos")

# The agricultural seasons and their months.
SEASONS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
}


def season(date: Column | str) -> Column:
    """Return the name of the date's season."""
    season_by_month = {
        month: name for name, months in SEASONS.items() for month in months
    }
    return F.element_at(
        F.lit([season_by_month[month] for month in range(1, 13)]), F.month(date)
    )


def year_month(date: Column | str) -> Column:
    """Format the date as yyyy-MM, such as '2024-03', regardless of the session time zone."""
    return F.substring_index(F.to_date(date).cast("string"), "-", 2)


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the CALENDAR_FEATURES columns by name. ``day_of_week`` is 0 for Monday."""
    extractors = (F.year, F.month, F.dayofmonth, F.weekday, F.dayofyear, F.quarter)
    return {name: extract(date) for name, extract in zip(CALENDAR_FEATURES, extractors)}


def cyclic_features(date: Column | str) -> dict[str, Column]:
    """Encode month and day of year as sine and cosine, so December is adjacent to January.

    The day-of-year period is 365, even in leap years. Values are rounded to nine decimals so that
    mathematically equal values compare equal. Each feature is looked up in a constant array that
    Spark evaluates once rather than per row.
    """
    cycles = (("month", F.month(date), 12), ("day_of_year", F.dayofyear(date), 365))
    return {
        f"{name}_{trig_func.__name__}": F.element_at(
            _cyclic_lookup_array(trig_func, period), index
        )
        for name, index, period in cycles
        for trig_func in (math.sin, math.cos)
    }


def _cyclic_lookup_array(trig_func: Callable[[float], float], period: int) -> Column:
    values = (
        round(trig_func(math.tau * index / period), 9) + 0.0
        for index in range(1, period + 2)
    )
    return constant_array(values, "double")


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def year_and_month(index: Column) -> list[Column]:
    """Convert a month index to ``year`` and ``month`` columns."""
    return [
        F.floor(index / 12).cast("int").alias("year"),
        (F.pmod(index, 12) + 1).alias("month"),
    ]
