"""Plan shape and distributed ordering: what a large run depends on."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same
from tripmart.operators.ordering import with_position
from tripmart.plans import mart, text, trips
from tripmart.plans.common import code_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").desc(), F.col("k").asc()]
    got = with_position(df, order, partitions=7)
    want = df.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "k", "g")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_positions_under_ties_are_gapless_and_ordered(spark):
    df = spark.range(0, 3000).select((F.col("id") % 4).alias("g"), F.col("id").alias("v"))
    rows = with_position(df, [F.col("g").asc()], partitions=5).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 3001))
    assert [r["g"] for r in rows] == sorted(r["g"] for r in rows)


def test_preview_and_mart_share_one_aggregate(spark, tables_sf001):
    previews = []
    out = mart.previewed_trip_mart_query(spark, tables_sf001, on_preview=lambda head: previews.append(head.collect()))
    assert_same(out, tables_sf001, mart.DAILY_TRIP_MART_TYPED_SQL)
    assert [r.position for r in previews[0]] == list(range(1, 101))
    assert "trip_records" not in out._jdf.queryExecution().executedPlan().toString()  # read from the stored aggregate


def test_mart_plan_has_one_trip_shuffle_and_broadcast_joins(spark, tables_sf001):
    out = mart.daily_trip_mart_typed_query(spark, tables_sf001)
    phys = out._jdf.queryExecution().sparkPlan().toString()
    assert phys.count("BroadcastHashJoin") == 3
    planned = out._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1 and "partial_sum" in planned
    # Only the aggregate's shuffle touches trip rows: the joins run on the aggregate.
    assert "PythonUDF" not in phys and "ArrowEvalPython" not in phys


def test_filters_and_columns_reach_the_scan(spark, tables_sf001):
    df = trips.payment_revenue_by_day_query(spark, tables_sf001)
    phys = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in phys
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,payment_type:int,total_amount:double>" in phys


def test_word_count_aggregates_partially_without_python(spark, tables_sf001):
    counts = text.word_counts(spark.read.parquet(f"{tables_sf001}/text_lines.parquet"))
    phys = counts._jdf.queryExecution().sparkPlan().toString()
    assert phys.count("HashAggregate") == 2 and "partial_count" in phys
    assert "Python" not in phys


def test_code_tables_are_small_enough_to_broadcast(spark, tables_sf001):
    codes = code_tables(spark, tables_sf001)
    for df in (codes.vendors, codes.rates, codes.payments):
        assert df.count() <= 1000
