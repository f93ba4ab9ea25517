"""Money arithmetic in whole cents.

Amounts arrive as doubles with at most two decimals. Summing doubles makes the last digits depend
on row order, so sums are taken over exact integer cents (64-bit, cheap in generated code) and
turned back into dollars once at the end. A mean is that exact sum over the count of values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column) -> Column:
    """Dollars to whole cents as BIGINT (NULL stays NULL; a non-finite value becomes NULL)."""
    return F.round(col * F.lit(100)).try_cast("bigint")


def dollars(cents_col: Column) -> Column:
    """Whole cents back to dollars as DOUBLE, the nearest double to the exact decimal value."""
    return cents_col.cast("double") / F.lit(100.0)


def exact_sum(col: Column) -> Column:
    """Aggregate: exact sum of a money column as DOUBLE; NULLs ignored, NULL if all are NULL."""
    return dollars(F.sum(cents(col)))


def exact_mean(col: Column) -> Column:
    """Aggregate: exact sum of the non-NULL values over their count, NULL if there are none."""
    return dollars(F.sum(cents(col))) / F.count(col)
