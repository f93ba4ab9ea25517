"""Demand for cabs: a forecast per zone and hour, and trips that could have shared a cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans.common import trip_records
from tripmart.schemas import TRIP_COLUMNS

_PICKUP = "tpep_pickup_datetime"
_ZONES = ["pulocation_id", "dolocation_id"]

FORECAST_START = "2024-01-25 00:00:00"

# Weeks that the forecast learns from, and how many further weeks the profile of the whole city counts as.
HISTORY_WEEKS = 8
CITY_WEEKS = 4


def demand_forecast(trips: DataFrame, start: str = FORECAST_START, weeks: int = HISTORY_WEEKS, city_weeks: int = CITY_WEEKS) -> DataFrame:
    """``(pulocation_id, hour_start, actual, forecast)`` for the 168 hours from ``start`` and every zone with an earlier trip.

    The forecast is the mean demand at the same hour of the last ``weeks`` weeks. A zone with few trips has too few of them to tell
    its hours apart, so the zone's weekly trips, spread over the week as those of the whole city are, count as ``city_weeks``
    weeks more. Trips are counted in one pass, into at most 168 rows per zone and task.
    """
    since = F.expr(f"CAST(CAST({_PICKUP} - TIMESTAMP_NTZ'{start}' AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    hours = trips.dropna(subset=[_PICKUP, "pulocation_id"]).select("pulocation_id", F.floor(since / 3600).alias("ahead")).filter("ahead < 168")
    counts = hours.groupBy("pulocation_id", F.pmod("ahead", F.lit(168)).cast("int").alias("hour")).agg(
        F.count_if(F.col("ahead") >= 0).alias("actual"), F.count_if(F.col("ahead") < 0).alias("earlier"),
        F.count_if(F.col("ahead").between(-168 * weeks, -1)).alias("recent"))
    zones = counts.groupBy("pulocation_id").agg(
        F.sum("recent").alias("zone_recent"), F.sum("earlier").alias("earlier"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("actual", "recent")))).alias("by_hour")).filter("earlier > 0")
    filled = zones.select("pulocation_id", "zone_recent", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour")).select(
        "pulocation_id", "zone_recent", "hour", *[
            F.coalesce(F.col("by_hour")[F.col("hour")][n], F.lit(0)).alias(n) for n in ("actual", "recent")])
    city = Window.partitionBy("hour")  # a row per zone
    share = F.coalesce(F.try_divide(F.sum("recent").over(city), F.sum("zone_recent").over(city)), F.lit(0.0))
    forecast = (F.col("recent") + F.col("zone_recent") * share * city_weeks / weeks) / (weeks + city_weeks)
    return filled.select(
        "pulocation_id", F.expr(f"TIMESTAMP_NTZ'{start}' + make_dt_interval(0, hour)").alias("hour_start"), "actual", forecast.alias("forecast"))


def shared_rides(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """``(pulocation_id, dolocation_id, n_trips, n_pairs)``: the most pairs of trips that could have shared a cab.

    Two trips can share one if they have the same zones and start at most ``minutes`` apart. Rows equal in all columns are one trip.

    In a row of trips of which each starts soon enough after the one before, neighbours can be paired off, so ``n`` trips
    give ``n DIV 2`` pairs. Trips of one stretch of ``minutes`` are always in the same row. They are counted before anything is put
    in order, so a busy pair of zones costs one row per stretch and task.
    """
    placed = trips.dropna(subset=[_PICKUP, *_ZONES]).dropDuplicates(TRIP_COLUMNS)
    stretches = placed.groupBy(*_ZONES, F.window(_PICKUP, f"{minutes} minutes").start.alias("stretch")).agg(
        F.count("*").alias("n"), F.min(_PICKUP).alias("first"), F.max(_PICKUP).alias("last"))
    in_order = Window.partitionBy(*_ZONES).orderBy("stretch")
    apart = F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {minutes} MINUTES")
    rows = stretches.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("row", F.sum("apart").over(in_order))
    return rows.groupBy(*_ZONES, "row").agg(F.sum("n").alias("n")).groupBy(*_ZONES).agg(
        F.sum("n").alias("n_trips"), F.sum(F.expr("n DIV 2")).alias("n_pairs"))


# ---- queries over a folder of tables --------------------------------------------------------

def zone_demand_forecast_query(spark: SparkSession, tables: str) -> DataFrame:
    return demand_forecast(trip_records(spark, tables))


def shared_ride_potential_query(spark: SparkSession, tables: str) -> DataFrame:
    return shared_rides(trip_records(spark, tables))


# ---- the same result stated in SQL (DuckDB dialect), used by the tests ----------------------

SHARED_RIDE_POTENTIAL_SQL = f"""
WITH t AS (SELECT pulocation_id AS p, dolocation_id AS d, tpep_pickup_datetime AS moment
           FROM (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM trip_records)
           WHERE p IS NOT NULL AND d IS NOT NULL AND moment IS NOT NULL),
g AS (SELECT p, d, moment,
             CASE WHEN moment - LAG(moment) OVER (PARTITION BY p, d ORDER BY moment) > INTERVAL 5 MINUTES THEN 1 ELSE 0 END AS gap FROM t),
r AS (SELECT p, d, SUM(gap) OVER (PARTITION BY p, d ORDER BY moment) AS r FROM g),
n AS (SELECT p, d, COUNT(*) AS n FROM r GROUP BY p, d, r)
SELECT p AS pulocation_id, d AS dolocation_id, CAST(SUM(n) AS BIGINT) AS n_trips, CAST(SUM(n // 2) AS BIGINT) AS n_pairs FROM n GROUP BY 1, 2"""
