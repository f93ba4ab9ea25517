"""Trip-level jobs: filters, labels and payment reports over a trip table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.json import encode_trip
from tripmart.functions.money import cents, dollars
from tripmart.operators import aggregates as agg
from tripmart.operators import filters, joins
from tripmart.plans.common import DEFAULT_DAY, code_tables, trip_records
from tripmart.schemas import TRIP_COLUMNS
from tripmart.tables import read_table


# ---- jobs over DataFrames -------------------------------------------------------------------

def _per_payment_name(trips: DataFrame, payments: DataFrame, keys: list) -> DataFrame:
    """Trip count and exact amount per payment name (and ``keys``).

    Trips are aggregated per payment code first, so only one row per code and key meets the
    join; groups are then re-formed by name, since two codes may share one.
    """
    per_code = trips.groupBy("payment_type", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col("total_amount"))).alias("_cents")
    )
    named = joins.attach_payment(per_code, payments)
    return named.groupBy(F.col("payment_name").alias("name"), *keys).agg(
        F.sum("_n").cast("bigint").alias("cnt"), dollars(F.sum("_cents")).alias("total_sum_amount")
    )


def payment_revenue(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue per payment name, smallest total first; trips without a known payment code drop out."""
    out = _per_payment_name(trips, payments, []).select("name", "total_sum_amount")
    return out.orderBy(F.col("total_sum_amount").asc_nulls_first(), "name")


def payment_revenue_sql(spark: SparkSession, trips: DataFrame, payments: DataFrame, pickup_literal: str) -> DataFrame:
    """Revenue per payment name over trips whose pickup equals ``pickup_literal``, in Spark SQL.

    Written as a comma join with the join condition and the filter in ``WHERE``; Catalyst plans it
    as a broadcast equi-join. The literal is read as a timestamp, so a bare date means midnight.
    """
    from tripmart.workspace import unique_name

    t, p = unique_name("trips"), unique_name("payment")
    trips.createOrReplaceTempView(t)
    payments.createOrReplaceTempView(p)
    return spark.sql(
        f"""SELECT p.name, CAST(SUM(TRY_CAST(ROUND(t.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_sum_amount
            FROM {t} t, {p} p
            WHERE p.id = t.payment_type AND t.tpep_pickup_datetime = CAST(:pickup AS TIMESTAMP_NTZ)
            GROUP BY p.name ORDER BY 2""",
        args={"pickup": pickup_literal},
    )


def payment_trip_counts(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips per payment name, largest count first."""
    out = _per_payment_name(trips.select("payment_type", F.lit(None).cast("double").alias("total_amount")),
                            payments, [])
    return out.select("cnt", "name").orderBy(F.col("cnt").desc(), "name")


def payment_day_counts(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips per payment name and pickup day, ordered by name then day (no vendor filter)."""
    counts = agg.count_by(trips, ["payment_type", agg.pickup_day().alias("dt")])
    named = joins.attach_payment(counts, payments)
    totals = named.groupBy(F.col("payment_name").alias("name"), "dt").agg(F.sum("cnt").alias("cnt"))
    return totals.orderBy("name", "dt")


# ---- queries over a folder of tables --------------------------------------------------------

def trips_with_vendor_query(spark: SparkSession, tables: str) -> DataFrame:
    """Trips whose vendor is known (vendor_id not NULL), every column unchanged."""
    return filters.not_null(trip_records(spark, tables), "vendor_id")


def trips_on_day_query(spark: SparkSession, tables: str, day: str | _dt.date = DEFAULT_DAY) -> DataFrame:
    """All trips picked up during one calendar day."""
    return filters.on_day(trip_records(spark, tables), day)


def trips_at_instant_query(spark: SparkSession, tables: str, day: str | _dt.date = DEFAULT_DAY) -> DataFrame:
    """Trips picked up exactly at midnight of ``day``."""
    return filters.at_instant(trip_records(spark, tables), day)


def payment_named_trips_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip with a known payment code, plus its payment name."""
    return joins.attach_payment(trip_records(spark, tables), read_table(spark, tables, "payment_codes"))


def trip_vendor_names_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip whose vendor text reads as a known vendor id, plus the vendor name."""
    return joins.attach_vendor(trip_records(spark, tables), read_table(spark, tables, "vendor_codes"))


def trips_star_labelled_query(spark: SparkSession, tables: str) -> DataFrame:
    """Trips whose vendor, rate and payment codes all match, labelled with the three names."""
    codes = code_tables(spark, tables)
    out = joins.attach_star(trip_records(spark, tables), codes.vendors, codes.rates, codes.payments)
    return out.select(*TRIP_COLUMNS, "vendor_name", "rate_name", "payment_name")


def payment_amount_totals_query(spark: SparkSession, tables: str) -> DataFrame:
    """Exact total amount per payment code (NULL code is a group)."""
    return agg.sum_amount_by(trip_records(spark, tables), ["payment_type"])


def payment_code_counts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per payment code, largest first."""
    out = agg.count_by(trip_records(spark, tables), ["payment_type"])
    return out.orderBy(F.col("cnt").desc(), F.col("payment_type").asc_nulls_first())


def payment_revenue_at_instant_query(spark: SparkSession, tables: str,
                                     day: str | _dt.date = DEFAULT_DAY) -> DataFrame:
    """Revenue per payment name over trips picked up exactly at midnight of ``day``."""
    return payment_revenue_sql(spark, trip_records(spark, tables), read_table(spark, tables, "payment_codes"), str(day))


def payment_revenue_by_day_query(spark: SparkSession, tables: str,
                                 day: str | _dt.date = DEFAULT_DAY) -> DataFrame:
    """Revenue per payment name over all trips picked up during ``day``."""
    trips = filters.on_day(trip_records(spark, tables), day)
    return payment_revenue(trips, read_table(spark, tables, "payment_codes"))


def payment_revenue_daily_query(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and trip count per payment name and pickup day, all days at once."""
    trips = trip_records(spark, tables).withColumn("dt", agg.pickup_day())
    return _per_payment_name(trips, read_table(spark, tables, "payment_codes"), ["dt"])


def payment_day_trip_counts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per payment name and pickup day: the batch form of the live payment report."""
    return payment_day_counts(trip_records(spark, tables), read_table(spark, tables, "payment_codes"))


def zone_daily_pickups_query(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and exact revenue per pickup zone and pickup day (NULL keys form groups).

    Zones are heavily skewed (one zone holds about a tenth of all trips); the aggregation combines
    partially in every task, so the hot zone costs one row per task and day in the shuffle.
    """
    trips = trip_records(spark, tables)
    return trips.groupBy("pulocation_id", agg.pickup_day().alias("dt")).agg(
        F.count(F.lit(1)).alias("cnt"), dollars(F.sum(cents(F.col("total_amount")))).alias("total_sum_amount")
    )


def repeated_rows_by_day(trips: DataFrame) -> DataFrame:
    """Per pickup day: groups of rows equal in all columns that occur more than once, and the
    number of extra copies. Copies are counted with partial aggregation, so even a group of
    copies holding a large share of the rows is combined inside every task first."""
    copies = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return copies.groupBy(agg.pickup_day().alias("dt")).agg(
        F.count(F.lit(1)).alias("n_repeat_groups"), F.sum(F.col("_n") - 1).cast("bigint").alias("n_extra_rows")
    )


def trip_repeat_audit_query(spark: SparkSession, tables: str) -> DataFrame:
    """Exact repeated trip rows per pickup day, to size resent rows before they reach the mart."""
    return repeated_rows_by_day(trip_records(spark, tables))


def trip_json_encode_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each trip as one JSON object text, NULL fields left out."""
    return trip_records(spark, tables).select(encode_trip().alias("value"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

_VENDOR_INT = "CASE WHEN regexp_full_match(vendor_id, '[+-]?[0-9]+') THEN TRY_CAST(vendor_id AS BIGINT) END"
_EXACT = "CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"

TRIPS_WITH_VENDOR_SQL = "SELECT * FROM trip_records WHERE vendor_id IS NOT NULL"

TRIPS_ON_DAY_SQL = f"""
SELECT * FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '{DEFAULT_DAY} 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '{DEFAULT_DAY} 00:00:00' + INTERVAL 1 DAY
"""

TRIPS_AT_INSTANT_SQL = f"SELECT * FROM trip_records WHERE tpep_pickup_datetime = TIMESTAMP '{DEFAULT_DAY} 00:00:00'"

PAYMENT_NAMED_TRIPS_SQL = """
SELECT t.*, p.name AS payment_name FROM trip_records t JOIN payment_codes p ON t.payment_type = p.id
"""

TRIP_VENDOR_NAMES_SQL = f"""
SELECT t.*, v.name AS vendor_name FROM trip_records t JOIN vendor_codes v ON {_VENDOR_INT} = v.id
"""

TRIPS_STAR_LABELLED_SQL = f"""
SELECT t.*, v.name AS vendor_name, r.name AS rate_name, p.name AS payment_name
FROM trip_records t
JOIN vendor_codes v ON {_VENDOR_INT} = v.id
JOIN rate_codes r ON t.ratecode_id = r.id
JOIN payment_codes p ON t.payment_type = p.id
"""

PAYMENT_AMOUNT_TOTALS_SQL = f"""
SELECT payment_type, {_EXACT.format(c='total_amount')} AS total_sum_amount
FROM trip_records GROUP BY payment_type
"""

PAYMENT_CODE_COUNTS_SQL = "SELECT payment_type, COUNT(*) AS cnt FROM trip_records GROUP BY payment_type ORDER BY cnt DESC"

PAYMENT_REVENUE_AT_INSTANT_SQL = f"""
SELECT p.name, {_EXACT.format(c='t.total_amount')} AS total_sum_amount
FROM trip_records t, payment_codes p
WHERE p.id = t.payment_type AND t.tpep_pickup_datetime = TIMESTAMP '{DEFAULT_DAY} 00:00:00'
GROUP BY p.name ORDER BY 2
"""

PAYMENT_REVENUE_BY_DAY_SQL = f"""
SELECT p.name, {_EXACT.format(c='t.total_amount')} AS total_sum_amount
FROM trip_records t JOIN payment_codes p ON p.id = t.payment_type
WHERE CAST(t.tpep_pickup_datetime AS DATE) = DATE '{DEFAULT_DAY}'
GROUP BY p.name ORDER BY 2
"""

PAYMENT_REVENUE_DAILY_SQL = f"""
SELECT p.name, CAST(t.tpep_pickup_datetime AS DATE) AS dt, COUNT(*) AS cnt,
       {_EXACT.format(c='t.total_amount')} AS total_sum_amount
FROM trip_records t JOIN payment_codes p ON p.id = t.payment_type
GROUP BY 1, 2
"""

PAYMENT_DAY_TRIP_COUNTS_SQL = """
SELECT p.name, CAST(t.tpep_pickup_datetime AS DATE) AS dt, COUNT(*) AS cnt
FROM trip_records t JOIN payment_codes p ON p.id = t.payment_type
GROUP BY 1, 2 ORDER BY 1, 2
"""

ZONE_DAILY_PICKUPS_SQL = f"""
SELECT pulocation_id, CAST(tpep_pickup_datetime AS DATE) AS dt, COUNT(*) AS cnt,
       {_EXACT.format(c='total_amount')} AS total_sum_amount
FROM trip_records GROUP BY 1, 2"""

TRIP_REPEAT_AUDIT_SQL = f"""
WITH g AS (SELECT {', '.join(TRIP_COLUMNS)}, COUNT(*) AS n FROM trip_records
           GROUP BY {', '.join(TRIP_COLUMNS)} HAVING COUNT(*) > 1)
SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, COUNT(*) AS n_repeat_groups, CAST(SUM(n - 1) AS BIGINT) AS n_extra_rows
FROM g GROUP BY 1"""
