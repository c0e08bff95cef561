"""Aggregate expressions shared by the reports and the backtests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.functions.numbers import finite_or_null


def total(measure: Column) -> Column:
    """Sum the finite values, returning 0 if the group has none."""
    return F.coalesce(F.sum(finite_or_null(measure)), F.lit(0.0))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    error = actual - predicted
    return F.sqrt(F.avg(error * error))


def mean_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean of actual minus predicted, ignoring nulls. A positive result indicates under-forecasting."""
    return F.avg(actual - predicted)
