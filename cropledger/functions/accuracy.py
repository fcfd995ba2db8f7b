"""Aggregate expressions for evaluating predictions against actual prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("mae", "rmse", "r2")

# Inclusive absolute error thresholds, in price per quintal, for counting a prediction as a hit.
ERROR_TOLERANCES = (500, 1000, 2000, 5000)


def regression_metrics(
    actual: Column, abs_error: Column, where: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates over the rows that satisfy ``where``.

    r2 is null when all actual prices are equal.
    """
    if where is not None:
        actual = F.when(where, actual)
        abs_error = F.when(where, abs_error)
    mse = F.avg(abs_error * abs_error)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    metrics = (F.avg(abs_error), F.sqrt(mse), r2)
    return [metric.alias(prefix + name) for name, metric in zip(METRICS, metrics)]


def hit_counts(abs_error: Column) -> dict[str, Column]:
    """Count the absolute errors within each of the ERROR_TOLERANCES."""
    return {
        f"within_{tolerance}": F.count_if(abs_error <= tolerance)
        for tolerance in ERROR_TOLERANCES
    }


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)
