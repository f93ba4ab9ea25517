"""The daily trip mart: revenue and mean tip per vendor, payment type, rate code and pickup day.

Plan: drop trips without a vendor, aggregate (partial aggregation before the one shuffle), then
label the few aggregate rows with the three code tables through size-checked broadcast joins.
Aggregating before joining keeps the joins off the trip-sized data. The aggregate is computed
once and shared by the preview and the export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.money import cents, dollars
from tripmart.operators import aggregates as agg
from tripmart.operators import filters, joins
from tripmart.operators.ordering import top_n, with_position
from tripmart.plans.common import CodeTables, code_tables, trip_records
from tripmart.sinks.jdbc import JdbcTarget, append_jdbc
from tripmart.workspace import new_dir

MART_COLUMNS = [
    "dt", "vendor_id", "payment_type", "ratecode_id", "sum_amount", "avg_tips",
    "rate_name", "vendor_name", "payment_name",
]


def preview_order() -> list:
    """Newest day first (unknown day last), then vendor text, payment type and rate code."""
    return [
        F.col("dt").desc_nulls_last(),
        F.col("vendor_id").asc_nulls_first(),
        F.col("payment_type").asc_nulls_first(),
        F.col("ratecode_id").asc_nulls_first(),
    ]


def daily_aggregate(trips: DataFrame) -> DataFrame:
    """The unlabelled daily aggregate of trips with a known vendor."""
    return agg.daily_sum_avg(filters.not_null(trips, "vendor_id"))


def label(aggregate: DataFrame, codes: CodeTables) -> DataFrame:
    """Attach vendor, rate and payment names; groups with an unmatched code drop out."""
    out = joins.attach_star(aggregate, codes.vendors, codes.rates, codes.payments)
    return out.select(*MART_COLUMNS)


def preview(aggregate: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` aggregate rows in preview order, with their position."""
    return top_n(aggregate, preview_order(), n)


def sorted_aggregate(aggregate: DataFrame) -> DataFrame:
    """Every aggregate row with its position in preview order (a distributed global sort)."""
    return with_position(aggregate, preview_order())


@dataclass
class MartRun:
    aggregate: DataFrame
    preview: DataFrame
    mart: DataFrame


def run_daily_mart(
    trips: DataFrame,
    codes: CodeTables,
    jdbc: JdbcTarget | None = None,
    show_preview: bool = False,
    preview_rows: int = 100,
    reuse: bool | None = None,
    on_preview=None,
) -> MartRun:
    """Compute the aggregate once, preview it, label it and append it to ``jdbc`` if given.

    A rerun with the same target appends the rows again. ``on_preview`` receives the preview
    DataFrame (for example to log or store it); ``show_preview`` prints it. The aggregate, which is
    small, is written to the work folder and read twice when it has two consumers here (a preview
    and an export), or when ``reuse`` is true. Otherwise the returned frames stay lazy.
    """
    aggregate = daily_aggregate(trips)
    previewed = show_preview or on_preview is not None
    if reuse or (reuse is None and previewed and jdbc is not None):
        path = new_dir(trips.sparkSession, "mart-aggregate")
        aggregate.write.parquet(path)
        aggregate = trips.sparkSession.read.schema(aggregate.schema).parquet(path)
    head = preview(aggregate, preview_rows)
    if show_preview:
        head.show(preview_rows, truncate=False)
    if on_preview is not None:
        on_preview(head)
    mart = label(aggregate, codes)
    if jdbc is not None:
        append_jdbc(mart, jdbc)
    return MartRun(aggregate, head, mart)


def revenue_coverage(trips: DataFrame, codes: CodeTables) -> DataFrame:
    """Trips and exact revenue per pickup day, split by which of a trip's three codes are known.

    The mart holds the trips whose codes are all known; the other groups show what it leaves out. A missing code is
    unknown. Trips are added up by code before they meet the code tables.
    """
    groups = trips.groupBy(agg.pickup_day().alias("dt"), "vendor_id", "payment_type", "ratecode_id").agg(
        F.count("*").alias("n_trips"), F.sum(cents(F.col("total_amount"))).alias("amount_cents"))
    known = {
        "vendor_known": (joins.vendor_key(), codes.vendors),
        "payment_known": (F.col("payment_type"), codes.payments),
        "rate_known": (F.col("ratecode_id"), codes.rates),
    }
    for name, (key, table) in known.items():
        ids = joins.bounded_broadcast(table.select(F.col("id").alias("__id")).distinct())
        groups = groups.join(ids, key == F.col("__id"), "left").withColumn(name, F.col("__id").isNotNull()).drop("__id")
    return groups.groupBy("dt", *known).agg(
        F.sum("n_trips").alias("n_trips"), dollars(F.sum("amount_cents")).alias("sum_amount"))


# ---- queries over a folder of tables --------------------------------------------------------

def daily_sum_avg_query(spark: SparkSession, tables: str) -> DataFrame:
    """Daily aggregate over every trip, NULL keys as groups (no vendor filter, no labels)."""
    return agg.daily_sum_avg(trip_records(spark, tables))


def daily_mart_sorted_query(spark: SparkSession, tables: str) -> DataFrame:
    """The unlabelled aggregate of trips with a known vendor, with its full-order position."""
    return sorted_aggregate(daily_aggregate(trip_records(spark, tables)))


def daily_trip_mart_typed_query(spark: SparkSession, tables: str, jdbc: JdbcTarget | None = None) -> DataFrame:
    """The labelled daily mart over the typed trip table."""
    return run_daily_mart(trip_records(spark, tables), code_tables(spark, tables), jdbc=jdbc).mart


def previewed_trip_mart_query(spark: SparkSession, tables: str, jdbc: JdbcTarget | None = None,
                              on_preview=DataFrame.collect) -> DataFrame:
    """The same mart with a preview; the aggregate is computed once for both.

    ``on_preview`` gets the 100-row preview, to show or store it; by default it is only read.
    """
    return run_daily_mart(trip_records(spark, tables), code_tables(spark, tables), jdbc=jdbc, on_preview=on_preview, reuse=True).mart


def mart_revenue_coverage_query(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_coverage(trip_records(spark, tables), code_tables(spark, tables))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

_VENDOR_INT = "CASE WHEN regexp_full_match(vendor_id, '[+-]?[0-9]+') THEN TRY_CAST(vendor_id AS BIGINT) END"


def daily_aggregate_sql(source: str, where: str = "vendor_id IS NOT NULL") -> str:
    """DuckDB SQL of the daily aggregate over relation ``source``."""
    return f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, vendor_id, payment_type, ratecode_id,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount,
       CAST(SUM(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(tip_amount) AS avg_tips
FROM {source} {'WHERE ' + where if where else ''}
GROUP BY 1, 2, 3, 4"""


def labelled_mart_sql(source: str) -> str:
    return f"""
WITH a AS ({daily_aggregate_sql(source)})
SELECT a.dt, a.vendor_id, a.payment_type, a.ratecode_id, a.sum_amount, a.avg_tips,
       r.name AS rate_name, v.name AS vendor_name, p.name AS payment_name
FROM a
JOIN vendor_codes v ON {_VENDOR_INT} = v.id
JOIN payment_codes p ON a.payment_type = p.id
JOIN rate_codes r ON a.ratecode_id = r.id"""


DAILY_SUM_AVG_SQL = daily_aggregate_sql("trip_records", where="")

DAILY_TRIP_MART_TYPED_SQL = labelled_mart_sql("trip_records")

DAILY_MART_SORTED_SQL = f"""
WITH a AS ({daily_aggregate_sql("trip_records")})
SELECT ROW_NUMBER() OVER (ORDER BY dt DESC NULLS LAST, vendor_id ASC NULLS FIRST,
                          payment_type ASC NULLS FIRST, ratecode_id ASC NULLS FIRST) AS position, *
FROM a"""

MART_REVENUE_COVERAGE_SQL = f"""
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS dt, v.id IS NOT NULL AS vendor_known, p.id IS NOT NULL AS payment_known,
       r.id IS NOT NULL AS rate_known, COUNT(*) AS n_trips,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount
FROM trip_records t
LEFT JOIN vendor_codes v ON {_VENDOR_INT} = v.id
LEFT JOIN payment_codes p ON t.payment_type = p.id
LEFT JOIN rate_codes r ON t.ratecode_id = r.id
GROUP BY 1, 2, 3, 4"""
