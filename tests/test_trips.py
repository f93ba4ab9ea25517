"""Trip reports and the daily mart, against the same results in SQL and on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from tripmart.operators import filters, joins
from tripmart.plans import mart, trips
from tripmart.plans.common import CodeTables
from tripmart.schemas import TRIP_SCHEMA

CASES = [
    (trips.trips_with_vendor_query, trips.TRIPS_WITH_VENDOR_SQL),
    (trips.trips_on_day_query, trips.TRIPS_ON_DAY_SQL),
    (trips.trips_at_instant_query, trips.TRIPS_AT_INSTANT_SQL),
    (trips.payment_named_trips_query, trips.PAYMENT_NAMED_TRIPS_SQL),
    (trips.trip_vendor_names_query, trips.TRIP_VENDOR_NAMES_SQL),
    (trips.trips_star_labelled_query, trips.TRIPS_STAR_LABELLED_SQL),
    (trips.payment_amount_totals_query, trips.PAYMENT_AMOUNT_TOTALS_SQL),
    (trips.payment_code_counts_query, trips.PAYMENT_CODE_COUNTS_SQL),
    (trips.payment_revenue_at_instant_query, trips.PAYMENT_REVENUE_AT_INSTANT_SQL),
    (trips.payment_revenue_by_day_query, trips.PAYMENT_REVENUE_BY_DAY_SQL),
    (trips.payment_revenue_daily_query, trips.PAYMENT_REVENUE_DAILY_SQL),
    (trips.payment_day_trip_counts_query, trips.PAYMENT_DAY_TRIP_COUNTS_SQL),
    (mart.daily_sum_avg_query, mart.DAILY_SUM_AVG_SQL),
    (mart.daily_trip_mart_typed_query, mart.DAILY_TRIP_MART_TYPED_SQL),
    (mart.daily_mart_sorted_query, mart.DAILY_MART_SORTED_SQL),
    (trips.zone_daily_pickups_query, trips.ZONE_DAILY_PICKUPS_SQL),
    (trips.trip_repeat_audit_query, trips.TRIP_REPEAT_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_sf001, query, sql):
    assert_same(query(spark, tables_sf001), tables_sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[6:], ids=[c[0].__name__ for c in CASES[6:]])
def test_matches_sql_on_odd_tables(spark, tables_odd, query, sql):
    assert_same(query(spark, tables_odd), tables_odd, sql)


def _trip(vendor=None, pickup=None, payment=None, rate=None, total=None, tip=None):
    row = [None] * 18
    row[0], row[1], row[9], row[5], row[16], row[13] = vendor, pickup, payment, rate, total, tip
    return tuple(row)


def _codes(spark):
    def mk(rows):
        return spark.createDataFrame(rows, "id int, name string")

    return CodeTables(mk([(1, "V, one"), (2, "V two")]), mk([(1, "R1")]), mk([(1, "P1"), (2, "P2")]))


def test_vendor_text_joins_as_integer_but_keeps_its_text(spark):
    day = dt.datetime(2024, 1, 19, 8)
    rows = [_trip("1", day, 1, 1, 10.0, 1.0), _trip("01", day, 1, 1, 5.0, None), _trip("x", day, 1, 1, 1.0, 1.0),
            _trip("", day, 1, 1, 1.0, 1.0), _trip(None, day, 1, 1, 1.0, 1.0), _trip("6", day, 1, 1, 1.0, 1.0)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    out = {r["vendor_id"]: r for r in mart.run_daily_mart(df, _codes(spark)).mart.collect()}
    assert set(out) == {"1", "01"}
    assert out["1"]["vendor_name"] == out["01"]["vendor_name"] == "V, one"
    assert out["01"]["avg_tips"] is None and out["1"]["sum_amount"] == 10.0


def test_mean_tip_ignores_nulls_and_null_keys_form_groups(spark):
    day = dt.datetime(2024, 1, 19, 8)
    rows = [_trip("1", day, 1, 1, 1.0, 1.0), _trip("1", day, 1, 1, 2.0, None), _trip("1", day, 1, 1, 3.0, 3.0),
            _trip("1", None, 1, 1, 4.0, None), _trip("1", day, None, 1, 5.0, 5.0)]
    got = {(r["dt"], r["payment_type"]): (r["sum_amount"], r["avg_tips"])
           for r in mart.daily_aggregate(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got == {(day.date(), 1): (6.0, 2.0), (None, 1): (4.0, None), (day.date(), None): (5.0, 5.0)}


def test_instant_keeps_midnight_only_and_day_keeps_the_whole_day(spark):
    rows = [_trip("1", dt.datetime(2024, 1, 19)), _trip("1", dt.datetime(2024, 1, 19, 0, 0, 1)),
            _trip("1", dt.datetime(2024, 1, 20)), _trip("1", None)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert filters.at_instant(df, "2024-01-19").count() == 1
    assert filters.on_day(df, "2024-01-19").count() == 2


def test_preview_is_ordered_and_numbered(spark, tables_sf001):
    run = mart.run_daily_mart(spark.read.parquet(f"{tables_sf001}/trip_records.parquet"),
                              CodeTables(*(spark.read.parquet(f"{tables_sf001}/{n}.parquet")
                                           for n in ("vendor_codes", "rate_codes", "payment_codes"))))
    head = run.preview.orderBy("position").collect()
    assert [r["position"] for r in head] == list(range(1, 101))
    keys = [(r["dt"], r["vendor_id"]) for r in head]
    assert keys == sorted(keys, key=lambda k: (-(k[0].toordinal() if k[0] else -10**9), k[1] or ""))
    assert not run.aggregate.is_cached


def test_aggregate_is_stored_when_reused(spark, tables_sf001):
    codes = CodeTables(*(spark.read.parquet(f"{tables_sf001}/{n}.parquet")
                         for n in ("vendor_codes", "rate_codes", "payment_codes")))
    run = mart.run_daily_mart(spark.read.parquet(f"{tables_sf001}/trip_records.parquet"), codes, reuse=True)
    files = [f for f in run.mart.inputFiles() if "mart-aggregate" in f]
    assert files and not run.aggregate.is_cached
    assert not any("trip_records" in f for f in run.mart.inputFiles())


def test_code_tables_are_broadcast_only_under_the_bound(spark):
    small = spark.createDataFrame([(1, "a")], "id int, name string")
    plan = small.join(joins.bounded_broadcast(small.withColumnRenamed("name", "n2")), "id")._jdf.queryExecution().toString()
    assert "broadcast" in plan.lower()
    big = joins.bounded_broadcast(spark.range(10).select(F.col("id").cast("int"), F.lit("x").alias("name")), max_rows=5)
    assert "broadcast" not in big._jdf.queryExecution().logical().toString().lower()


def test_repeat_audit_counts_extra_copies(spark):
    day = dt.datetime(2024, 1, 19, 8)
    rows = [_trip("1", day, 1, 1, 5.0, 1.0)] * 3 + [_trip("2", day, 1, 1, 5.0, 1.0)] + [_trip(None, None)] * 2
    got = {r["dt"]: (r["n_repeat_groups"], r["n_extra_rows"])
           for r in trips.repeated_rows_by_day(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got == {day.date(): (1, 2), None: (1, 1)}


def test_preview_consumer_reads_the_stored_aggregate(spark, tables_sf001):
    codes = CodeTables(*(spark.read.parquet(f"{tables_sf001}/{n}.parquet")
                         for n in ("vendor_codes", "rate_codes", "payment_codes")))
    seen = []
    run = mart.run_daily_mart(spark.read.parquet(f"{tables_sf001}/trip_records.parquet"), codes,
                              on_preview=lambda head: seen.append(head.count()), reuse=True)
    assert seen == [100] and run.mart.count() > 0


def test_two_codes_with_one_name_share_a_row(spark):
    day = dt.datetime(2024, 1, 19, 8)
    rows = spark.createDataFrame([_trip("1", day, 1, 1, 5.0, 1.0), _trip("1", day, 2, 1, 5.0, 1.0)], TRIP_SCHEMA)
    codes = spark.createDataFrame([(1, "card"), (2, "card")], "id int, name string")
    assert [tuple(r) for r in trips.payment_day_counts(rows, codes).collect()] == [("card", day.date(), 2)]
