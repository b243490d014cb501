"""Measure arithmetic shared by the Gold tables and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0.0))


def sum_or_zero(c: Column | str) -> Column:
    """Group sum in which nulls count as 0 and an all-null group gives 0."""
    return zero_if_null(F.sum(c))


def row_total(cols: Iterable[Column | str]) -> Column:
    """Row-wise sum that skips nulls, added in the given fixed order."""
    total = None
    for c in cols:
        term = zero_if_null(c)
        total = term if total is None else total + term
    return total


def round_half_even_2(x: Column) -> Column:
    """Round a double to two decimals, ties to even, in double precision."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def percent(part: Column, total: Column) -> Column:
    """round(part / total * 100, 2); null when total is 0 or null."""
    return round_half_even_2(F.try_divide(part, F.when(total != 0, total)) * F.lit(100.0))
