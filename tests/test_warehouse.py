"""Catalog, ORC and partitioned tables."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import assert_same
from tripmart.plans import warehouse
from tripmart.plans.common import code_tables
from tripmart.schemas import TRIP_SCHEMA


def _trip(vendor, pickup, payment=1, total=1.0, rate=None):
    row = [None] * 18
    row[0], row[1], row[9], row[16], row[5] = vendor, pickup, payment, total, rate
    return tuple(row)


def test_orc_roundtrip_keeps_every_value_and_files_survive_drop(spark, tables_odd, tmp_path):
    loc = str(tmp_path / "db")
    back = warehouse.trip_orc_roundtrip_query(spark, tables_odd, loc)
    assert_same(back, tables_odd, warehouse.TRIP_ORC_ROUNDTRIP_SQL)
    files = [f for f in os.listdir(os.path.join(loc, "trip")) if f.endswith(".orc")]
    assert files
    db = [d.name for d in spark.catalog.listDatabases() if d.locationUri.rstrip("/").endswith(os.path.basename(loc))]
    spark.sql(f"DROP TABLE {db[0]}.trip")
    assert [f for f in os.listdir(os.path.join(loc, "trip")) if f.endswith(".orc")] == files


def test_code_tables_load_and_append(spark, tables_sf001, tmp_path):
    loc = str(tmp_path / "codes")
    out = warehouse.load_code_tables(spark, code_tables(spark, tables_sf001), loc)
    assert_same(out, tables_sf001, warehouse.DIMENSION_TABLES_LOAD_SQL)
    assert any("," in r["name"] for r in out.collect() if r["code_table"] == "vendor")
    db = next(d.name for d in spark.catalog.listDatabases() if d.locationUri.rstrip("/").endswith("codes"))
    warehouse.insert_by_position(spark, f"{db}.rate", warehouse.code_rows(spark, [(7, "Seven")]))
    warehouse.insert_by_position(spark, f"{db}.rate", warehouse.code_rows(spark, [(7, "Seven")]))
    assert spark.table(f"{db}.rate").where("id = 7").count() == 2


def test_day_partition_load_appends_and_prunes(spark, tmp_path):
    rows = [_trip("1", dt.datetime(2024, 1, 19)), _trip("1", dt.datetime(2024, 1, 19, 23, 59, 59)),
            _trip("2", dt.datetime(2024, 1, 20)), _trip("2", None), _trip("2", dt.datetime(2024, 1, 18, 23))]
    src = spark.createDataFrame(rows, TRIP_SCHEMA)
    table = warehouse.declare_partitioned_trips(spark, str(tmp_path / "wh"))
    warehouse.load_day_partition(spark, table, src, "2024-01-19")
    warehouse.load_day_partition(spark, table, src, "2024-01-19")
    part = spark.table(table)
    assert part.count() == 4 and {r["dt"] for r in part.collect()} == {dt.date(2024, 1, 19)}
    warehouse.load_all_partitions(table, src)
    all_rows = spark.table(table)
    assert all_rows.count() == 9
    assert {r["dt"] for r in all_rows.collect()} == {dt.date(2024, 1, 19), dt.date(2024, 1, 20), dt.date(2024, 1, 18), None}
    one_day = all_rows.where("dt = DATE'2024-01-20'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-20" in plan
    assert one_day.count() == 1


def test_mart_from_partitions_reads_only_the_range(spark, tmp_path, tables_sf001):
    rows = [_trip("1", dt.datetime(2024, 1, d, 10), 1, float(d), rate=1) for d in range(1, 6)]
    table = warehouse.declare_partitioned_trips(spark, str(tmp_path / "wh2"))
    warehouse.load_all_partitions(table, spark.createDataFrame(rows, TRIP_SCHEMA))
    codes = code_tables(spark, tables_sf001)
    mart = warehouse.mart_from_partitions(spark, table, codes, "2024-01-02", "2024-01-03")
    assert sorted(r["sum_amount"] for r in mart.collect()) == [2.0, 3.0]
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_csv_tables_over_landed_files(spark, tmp_path):
    d = tmp_path / "csv"
    d.mkdir()
    (d / "a.csv").write_text("h1,h2,h3\n1,2024-01-01 00:00:00,x\n\n2,bad\n")
    (d / "b.csv").write_text("H\n3,2024-01-02 00:00:00,2024-01-02 00:10:00,1\n")
    counts = {r[0]: r[1] for r in warehouse.register_trip_csv_tables(spark, str(d), str(tmp_path / "db")).collect()}
    assert counts == {"taxi_data": 3, "taxi_data_part": 3}
