"""Comparing the stored trip table with the topic it was loaded from, and mending it.

A load that failed or ran twice leaves trips missing or stored too often. Each pickup day has a digest that adds up over tasks, so
a day that is right costs one row per task and no trip of it is shuffled, however large the table is. Only trips of days
whose digests differ are counted one by one and written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.json import decode_trips
from tripmart.operators.aggregates import pickup_day
from tripmart.schemas import TRIP_COLUMNS, TRIP_FIELDS


def topic_trips(messages: DataFrame) -> DataFrame:
    """One trip with its pickup day ``dt`` per message that holds a JSON object, resends included."""
    return decode_trips(messages, is_trip="is_trip").filter("is_trip").select(*TRIP_COLUMNS, pickup_day().alias("dt"))


def _trip_hash() -> Column:
    """A hash that is equal for trips equal in all fields: hashes skip NULLs, so their places count, too, and -0.0 becomes 0.0."""
    fields = [F.col(n) + F.lit(0.0) if isinstance(t, T.DoubleType) else F.col(n) for n, t in TRIP_FIELDS]
    return F.xxhash64(*fields, *[F.isnull(n) for n in TRIP_COLUMNS])


def differing_days(expected: DataFrame, stored: DataFrame) -> list[dt.date | None]:
    """The days ``dt`` on which two sets of trips do not hold the same trips equally often; at most one entry per calendar day."""
    both = expected.select("dt", _trip_hash().alias("hash"), F.lit(1).alias("side")).unionAll(
        stored.select("dt", _trip_hash(), F.lit(-1)))
    # The halves of the hash are summed apart: neither sum can overflow below two billion trips a day.
    digests = both.groupBy("dt").agg(
        F.sum("side").alias("trips"), F.sum(F.col("side") * F.shiftright("hash", 32)).alias("high"),
        F.sum(F.col("side") * F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("low"))
    return [row.dt for row in digests.filter("trips <> 0 OR high <> 0 OR low <> 0").collect()]


def _on_days(days: list[dt.date | None]) -> Column:
    known = F.col("dt").isin([day for day in days if day is not None])
    return known | F.col("dt").isNull() if None in days else known


def count_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The 18 trip columns, ``n_topic`` and ``n_table`` of every distinct trip that the two sets do not hold equally often."""
    both = expected.select(*TRIP_COLUMNS, F.lit(1).alias("topic"), F.lit(0).alias("table")).unionAll(
        stored.select(*TRIP_COLUMNS, F.lit(0), F.lit(1)))
    return both.groupBy(*TRIP_COLUMNS).agg(F.sum("topic").alias("n_topic"), F.sum("table").alias("n_table")).filter("n_topic <> n_table")


def reconcile_load(spark: SparkSession, messages: DataFrame, table: str, report: str) -> DataFrame:
    """Mend ``table`` so that it holds each trip as often as the topic, and return what was wrong.

    ``table`` has the 18 trip columns and is partitioned by the pickup day ``dt``. ``messages`` must be all that it was loaded from:
    trips that the topic does not hold are removed. The differences, as of :func:`count_differences`, are written to the new
    Parquet folder ``report`` before anything is changed. Partitions of days without differences are not touched. After a crash,
    running this again mends and reports the days that are still wrong. Nothing else may write to the table meanwhile.
    """
    stored = spark.table(table)
    if stored.columns != [*TRIP_COLUMNS, "dt"]:
        raise ValueError(f"{table} is not a table of the trip columns partitioned by dt")
    trips = topic_trips(messages)
    days = differing_days(trips, stored)
    expected = trips.filter(_on_days(days)).persist()
    try:
        differences = count_differences(expected, stored.filter(_on_days(days)))
        differences.write.parquet(report)
        _replace_days(spark, table, expected, days)
        if left := differing_days(expected, spark.table(table).filter(_on_days(days))):
            raise RuntimeError(f"{table} changed while it was mended; days that still differ: {left}")
    finally:
        expected.unpersist()
    return spark.read.schema(differences.schema).parquet(report)


def _replace_days(spark: SparkSession, table: str, trips: DataFrame, days: list[dt.date | None]) -> None:
    """Let the partitions of ``days`` hold exactly ``trips``."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")  # only partitions that get rows are replaced
    try:
        trips.hint("rebalance", "dt").write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    filled = {row.dt for row in trips.select("dt").distinct().collect()}
    for day in set(days) - filled:
        value = "NULL" if day is None else f"DATE'{day}'"
        spark.sql(f"INSERT OVERWRITE {table} PARTITION (dt = {value}) SELECT {', '.join(['NULL'] * len(TRIP_COLUMNS))} WHERE false")
