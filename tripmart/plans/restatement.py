"""The daily trip mart as a stored table that is brought up to date when files land.

The store holds mergeable parts: per landing and group, the number of trips and exact sums in cents. A figure of the mart is
the sum of its parts, so a landing adds one small row per group that it touches and never rewrites another. Each landing has
folders of its own, and only its record, written last in a single file, makes it count. A landing that died half-way is
simply landed again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.money import cents, dollars
from tripmart.operators import filters
from tripmart.operators.aggregates import DAILY_KEYS, pickup_day
from tripmart.sources.files import read_trip_csv

_PARTS = ["trips", "amount_cents", "tip_cents", "tip_n"]
_PARTS_SCHEMA = ("vendor_id string, payment_type int, ratecode_id int, dt date, "
                 "trips bigint, amount_cents bigint, tip_cents bigint, tip_n bigint, landing string")


def mergeable_parts(trips: DataFrame) -> DataFrame:
    """Counts and sums of trips with a known vendor per mart group; parts of several sets of trips can be added up."""
    return filters.not_null(trips, "vendor_id").groupBy(*DAILY_KEYS[:3], pickup_day().alias("dt")).agg(
        F.count("*").alias("trips"), F.sum(cents(F.col("total_amount"))).alias("amount_cents"),
        F.sum(cents(F.col("tip_amount"))).alias("tip_cents"), F.count("tip_amount").alias("tip_n"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def landed_files(spark: SparkSession, store: str) -> DataFrame:
    """``(file_name, landing)`` of every file whose trips are in the mart."""
    return _read(spark, f"{store}/landed", "file_name string, landing string")


def _stored_parts(spark: SparkSession, store: str) -> DataFrame:
    landings = landed_files(spark, store).select("landing").distinct()
    return _read(spark, f"{store}/parts", _PARTS_SCHEMA).join(landings, "landing", "left_semi")


def stored_mart(spark: SparkSession, store: str) -> DataFrame:
    """The unlabelled daily mart of all landed files: ``dt, vendor_id, payment_type, ratecode_id, sum_amount, avg_tips``."""
    sums = _stored_parts(spark, store).groupBy(*DAILY_KEYS).agg(*[F.sum(p).alias(p) for p in _PARTS])
    return sums.select("dt", *DAILY_KEYS[:3], dollars(F.col("amount_cents")).alias("sum_amount"), _mean_tip("").alias("avg_tips"))


def _mean_tip(prefix: str):
    tips = F.col(f"{prefix}tip_n")
    return F.when(tips > 0, dollars(F.col(f"{prefix}tip_cents")) / tips)


def land_files(spark: SparkSession, store: str, files: str | list[str]) -> DataFrame:
    """Add the trips of CSV files to the mart at ``store`` and return what that changes.

    ``files`` are paths, folders or globs. A file counts once, by its name: those that landed before are left out, and with
    none left nothing is written. The result has a row per group with new trips: ``old_*`` before and ``new_*`` after the landing,
    for ``trips``, ``sum_amount`` and ``avg_tips``. It is also kept at ``store/reports``. One landing at a time may run.
    """
    name = F.element_at(F.split("path", "/"), -1)
    offered = spark.read.format("binaryFile").load(files).select("path", name.alias("file_name"))
    new = offered.join(landed_files(spark, store), "file_name", "left_anti").dropDuplicates(["file_name"]).collect()
    landing = uuid.uuid4().hex
    if new:
        trips = read_trip_csv(spark, [row.path for row in new])
        mergeable_parts(trips).write.parquet(f"{store}/parts/landing={landing}")
    added = _read(spark, f"{store}/parts", _PARTS_SCHEMA).filter(F.col("landing") == landing)
    report = _changes(_stored_parts(spark, store), added)
    if not new:
        return report
    report.write.parquet(f"{store}/reports/landing={landing}")
    record = spark.createDataFrame([(row.file_name,) for row in new], "file_name string")
    record.coalesce(1).write.parquet(f"{store}/landed/landing={landing}")
    return spark.read.schema(report.schema).parquet(f"{store}/reports/landing={landing}")


def _changes(before: DataFrame, added: DataFrame) -> DataFrame:
    """Figures of the groups in ``added``, without and with it. Days that it does not touch are not read."""
    days = F.broadcast(added.select(F.col("dt").alias("day")).distinct())  # a row per calendar day
    touched = before.join(days, F.col("dt").eqNullSafe(F.col("day")), "left_semi")
    both = touched.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
    old = [F.sum(F.when(~F.col("is_new"), F.col(p))).alias(f"old_{p}") for p in _PARTS]
    all_parts = [F.sum(p).alias(f"new_{p}") for p in _PARTS]
    sums = both.groupBy(*DAILY_KEYS).agg(*old, *all_parts, F.bool_or("is_new").alias("is_new")).filter("is_new")
    return sums.select(
        "dt", *DAILY_KEYS[:3], F.coalesce("old_trips", F.lit(0)).alias("old_trips"), "new_trips",
        *[dollars(F.col(f"{age}_amount_cents")).alias(f"{age}_sum_amount") for age in ("old", "new")],
        *[_mean_tip(f"{age}_").alias(f"{age}_avg_tips") for age in ("old", "new")])
