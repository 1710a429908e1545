"""Numeric helpers: NaN cleaning, safe ratios, half-up rounding, safe casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it neither poisons averages nor compares."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column, digits: int, empty: float | None = 0.0) -> Column:
    """Percentage rounded half-up; ``empty`` when the denominator is 0."""
    value = F.round(ratio(numerator * 100.0, denominator), digits)
    return value if empty is None else F.coalesce(value, F.lit(float(empty)))


def mean_of_scores(a: Column, b: Column) -> Column:
    """Mean of two scores of one decimal, exact so that ties round half-up."""
    return ((a.cast("decimal(9,1)") + b.cast("decimal(9,1)")) / 2).cast("double")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as not true."""
    return F.count(F.when(cond, F.lit(1)))
