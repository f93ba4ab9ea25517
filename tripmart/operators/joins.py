"""Joins of trips (or trip aggregates) to the code tables.

Code tables are tiny, so they are broadcast, but only after their size has been checked: a code
table above ``max_rows`` is joined with an ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import integer_text

# Largest code table that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, n: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged. Rows are counted unless ``n`` gives their number."""
    if n is None:
        n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_name(
    df: DataFrame,
    codes: DataFrame,
    key: Column,
    name_as: str,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner-join ``codes (id, name)`` on ``key = id`` and add the name as ``name_as``.

    A NULL or unknown code drops the row. The code table's columns are renamed first, so
    several code tables can be joined in a row without ambiguous names.
    """
    tag = f"__{name_as}_id"
    dim = codes.select(F.col("id").alias(tag), F.col("name").alias(name_as))
    dim = bounded_broadcast(dim, max_rows)
    return df.join(dim, key == F.col(tag), "inner").drop(tag)


def vendor_key(column: str = "vendor_id") -> Column:
    """The vendor code text read as an integer ('01' reads as 1); other text gives NULL."""
    return integer_text(F.col(column), "bigint")


def attach_vendor(df: DataFrame, vendors: DataFrame, column: str = "vendor_id") -> DataFrame:
    """Add ``vendor_name``; the trip keeps its own vendor text."""
    return attach_name(df, vendors, vendor_key(column), "vendor_name")


def attach_payment(df: DataFrame, payments: DataFrame, column: str = "payment_type") -> DataFrame:
    """Add ``payment_name``."""
    return attach_name(df, payments, F.col(column), "payment_name")


def attach_rate(df: DataFrame, rates: DataFrame, column: str = "ratecode_id") -> DataFrame:
    """Add ``rate_name``."""
    return attach_name(df, rates, F.col(column), "rate_name")


def attach_star(df: DataFrame, vendors: DataFrame, rates: DataFrame, payments: DataFrame) -> DataFrame:
    """Add vendor, rate and payment names; rows whose three codes do not all match drop out."""
    return attach_payment(attach_rate(attach_vendor(df, vendors), rates), payments)
