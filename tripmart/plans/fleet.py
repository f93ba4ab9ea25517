"""How trips use the fleet: trips under way at once, travel times between zones, and waits between pickups."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.aggregates import pickup_day
from tripmart.operators.usercode import reduce_sorted
from tripmart.plans.common import trip_records

_PICKUP, _DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """``(dt, peak, peak_at)``: the most trips under way at one moment of each day, and when that was first so.

    A trip is under way from its pickup up to, but not at, its drop-off, on every day that it touches. Trips without
    both times or with a drop-off that is not after the pickup are never under way. Changes are added up per moment
    before a day is put in order, so a busy day costs one row per moment and not one per trip.
    """
    days = trips.where(F.col(_DROPOFF) > F.col(_PICKUP)).select(
        _PICKUP, _DROPOFF, F.explode(F.sequence(F.to_date(_PICKUP), F.to_date(_DROPOFF))).alias("dt"))
    midnight, next_midnight = F.col("dt").cast("timestamp_ntz"), F.date_add("dt", 1).cast("timestamp_ntz")
    starts = F.struct(F.greatest(_PICKUP, midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least(_DROPOFF, next_midnight).alias("at"), F.lit(-1).alias("change"))
    changes = days.where(F.col(_DROPOFF) > midnight).select("dt", F.inline(F.array(starts, ends)))
    so_far = Window.partitionBy("dt").orderBy("at")
    levels = changes.groupBy("dt", "at").agg(F.sum("change").alias("change")).select(
        "dt", "at", F.sum("change").over(so_far).alias("n"))
    highest = F.min(F.struct((-F.col("n")).alias("minus_n"), "at")).alias("highest")
    return levels.groupBy("dt").agg(highest).select(
        "dt", (-F.col("highest.minus_n")).alias("peak"), F.col("highest.at").alias("peak_at"))


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Per pickup and drop-off zone: trips, and the times in seconds within which half and 90 % of them arrived.

    Both times are exact and occur among the trips. Trips that lack a zone or a time, or that end no later than they
    begin, are left out. Equal times are counted before they are put in order, so a busy pair of zones costs one row
    per distinct time.
    """
    zones = ["pulocation_id", "dolocation_id"]
    seconds = F.expr(f"CAST(CAST({_DROPOFF} - {_PICKUP} AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    counts = trips.where(F.col(_DROPOFF) > F.col(_PICKUP)).dropna(subset=zones).groupBy(
        *zones, seconds.alias("seconds")).agg(F.count("*").alias("n"))
    pair = Window.partitionBy(*zones)
    ranked = counts.withColumn("within", F.sum("n").over(pair.orderBy("seconds"))).withColumn("total", F.sum("n").over(pair))
    return ranked.groupBy(*zones).agg(
        F.sum("n").alias("n_trips"),
        F.min(F.when(F.expr("2 * within >= total"), F.col("seconds"))).cast("double").alias("median_seconds"),
        F.min(F.when(F.expr("10 * within >= 9 * total"), F.col("seconds"))).cast("double").alias("p90_seconds"))


def longest_wait(place: dict, pickups: Iterator[datetime]) -> Iterator[tuple]:
    """The first of the longest waits between two neighbouring pickups; nothing for a single pickup."""
    before, longest = next(pickups), None
    for at in pickups:
        if longest is None or at - before > longest[0]:
            longest = at - before, before
        before = at
    if longest:
        yield place["pulocation_id"], place["dt"], longest[1], longest[0] / timedelta(seconds=1)


def zone_waits(trips: DataFrame) -> DataFrame:
    """``(pulocation_id, dt, waiting_from, wait_seconds)``: the longest wait between two pickups per zone and day.

    Pickup times are read in order, per zone and day, so a busy zone is spread over its days.
    """
    placed = trips.dropna(subset=["pulocation_id", _PICKUP]).select(
        F.struct("pulocation_id", pickup_day().alias("dt")).alias("place"), _PICKUP)
    return reduce_sorted(placed, "place", _PICKUP, [_PICKUP], longest_wait,
                         "pulocation_id int, dt date, waiting_from timestamp_ntz, wait_seconds double")


# ---- queries over a folder of tables --------------------------------------------------------

def peak_trips_in_progress_query(spark: SparkSession, tables: str) -> DataFrame:
    return peak_in_progress(trip_records(spark, tables))


def zone_pair_travel_times_query(spark: SparkSession, tables: str) -> DataFrame:
    return zone_travel_times(trip_records(spark, tables))


def zone_longest_waits_query(spark: SparkSession, tables: str) -> DataFrame:
    return zone_waits(trip_records(spark, tables))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM trip_records
           WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
d AS (SELECT b, e, UNNEST(generate_series(date_trunc('day', b)::TIMESTAMP, date_trunc('day', e)::TIMESTAMP, INTERVAL 1 DAY)) AS day
      FROM t),
c AS (SELECT day, GREATEST(b, day) AS moment, 1 AS change FROM d WHERE e > day
      UNION ALL SELECT day, LEAST(e, day + INTERVAL 1 DAY), -1 FROM d WHERE e > day),
s AS (SELECT day, moment, SUM(change) AS change FROM c GROUP BY day, moment),
n AS (SELECT day, moment, SUM(change) OVER (PARTITION BY day ORDER BY moment) AS n FROM s)
SELECT CAST(day AS DATE) AS dt, CAST(n AS BIGINT) AS peak, moment AS peak_at
FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1"""

ZONE_PAIR_TRAVEL_TIMES_SQL = """
SELECT pulocation_id, dolocation_id, COUNT(*) AS n_trips,
       QUANTILE_DISC(seconds, 0.5) AS median_seconds, QUANTILE_DISC(seconds, 0.9) AS p90_seconds
FROM (SELECT pulocation_id, dolocation_id,
             date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 AS seconds
      FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
        AND pulocation_id IS NOT NULL AND dolocation_id IS NOT NULL)
GROUP BY 1, 2"""

ZONE_LONGEST_WAITS_SQL = """
SELECT pulocation_id, CAST(a AS DATE) AS dt, a AS waiting_from, date_diff('microsecond', a, b) / 1e6 AS wait_seconds
FROM (SELECT pulocation_id, tpep_pickup_datetime AS b, LAG(tpep_pickup_datetime) OVER w AS a FROM trip_records
      WHERE pulocation_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
      WINDOW w AS (PARTITION BY pulocation_id, CAST(tpep_pickup_datetime AS DATE) ORDER BY tpep_pickup_datetime))
WHERE a IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY pulocation_id, CAST(a AS DATE) ORDER BY b - a DESC, a) = 1"""
