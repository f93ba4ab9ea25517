"""Aggregates over trips. All of them aggregate partially before the shuffle, so a hot key
(a zone or payment type holding a large share of trips) costs one row per task, not one per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import dollars, cents

DAILY_KEYS = ["vendor_id", "payment_type", "ratecode_id", "dt"]


def pickup_day(ts: str = "tpep_pickup_datetime") -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(F.col(ts))


def daily_sum_avg(trips: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Total amount and mean tip per vendor text, payment type, rate code and pickup day.

    NULL keys form groups. ``sum_amount`` is the exact sum of ``total_amount`` (NULL if all are
    NULL); ``avg_tips`` the exact sum of non-NULL tips over their count (NULL if none).
    """
    return (
        trips.groupBy("vendor_id", "payment_type", "ratecode_id", pickup_day(ts).alias("dt"))
        .agg(
            F.sum(cents(F.col("total_amount"))).alias("_amount_cents"),
            F.sum(cents(F.col("tip_amount"))).alias("_tip_cents"),
            F.count("tip_amount").alias("_tip_n"),
        )
        .select(
            "dt",
            "vendor_id",
            "payment_type",
            "ratecode_id",
            dollars(F.col("_amount_cents")).alias("sum_amount"),
            (dollars(F.col("_tip_cents")) / F.col("_tip_n")).alias("avg_tips"),
        )
    )


def sum_amount_by(trips: DataFrame, keys: list[str | Column], amount: str = "total_amount",
                  alias: str = "total_sum_amount") -> DataFrame:
    """Exact money sum per group: NULLs ignored, negative amounts kept, NULL keys form groups."""
    return trips.groupBy(*keys).agg(dollars(F.sum(cents(F.col(amount)))).alias(alias))


def count_by(trips: DataFrame, keys: list[str | Column], alias: str = "cnt") -> DataFrame:
    """Rows per group."""
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sum_by_key(pairs: DataFrame, key: str = "key", weight: str = "count", alias: str = "total") -> DataFrame:
    """Sum of integer weights per key; weights may be zero, negative or beyond 32 bits."""
    return pairs.groupBy(key).agg(F.sum(F.col(weight)).cast("bigint").alias(alias))
