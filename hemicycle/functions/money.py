"""Exact decimal casting and aggregation for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions.columns import as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def money(number: Column | str) -> Column:
    """Round a number to cents, half away from zero. NaN, infinite and out-of-range values become null."""
    return as_column(number).try_cast(AMOUNT_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts or subtotals exactly, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
