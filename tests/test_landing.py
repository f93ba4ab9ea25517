"""Jobs over landed files, on small files written by the tests."""

from __future__ import annotations

import gzip
import os

import pytest

from tests.conftest import assert_same
from tripmart.plans import landing


def _write(folder, name, lines, gz=False):
    os.makedirs(folder, exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


HEADER_A = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
            "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
            "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
HEADER_B = HEADER_A.lower().replace("vendorid", "vendor_id").replace("ratecodeid", "ratecode_id")
ROW = "2,2024-01-05 10:00:00,2024-01-05 10:10:00,1,1.5,1,N,10,20,1,8.0,0.0,0.5,1.0,0.0,0.3,9.8,0.0"


@pytest.fixture()
def csv_dir(tmp_path):
    d = str(tmp_path / "landed")
    _write(d, "trips_2023-11_000-0.csv", [HEADER_A, ROW, '"1",2023-11-02 00:00:00,,2,x,1,"N",1,2,2,5,0,0.5,,0,0.3,5.8,2.5',
                                          "", "junk", ROW + ",", "3,2024-01-05 10:00:00", ""])
    _write(d, "trips_2024-01_000-0.csv", [HEADER_B, ROW, ROW, ""])
    return d


def test_typed_scan_rules(spark, csv_dir):
    rows = landing.typed_scan(spark, csv_dir).collect()
    assert len(rows) == 7  # 2 headers and 3 blank lines skipped
    by_vendor = {}
    for r in rows:
        by_vendor.setdefault(r["vendor_id"], []).append(r)
    assert by_vendor["1"][0]["trip_distance"] is None and by_vendor["1"][0]["tip_amount"] is None
    assert by_vendor["1"][0]["tpep_dropoff_datetime"] is None and by_vendor["1"][0]["store_and_fwd_flag"] == "N"
    assert by_vendor["junk"][0]["payment_type"] is None
    assert by_vendor["3"][0]["total_amount"] is None
    assert len(by_vendor["2"]) == 4 and all(r["total_amount"] == 9.8 for r in by_vendor["2"])
    narrow = landing.narrow_scan(spark, csv_dir).collect()
    assert len(narrow) == 7 and {r["tpep_pickup_datetime"] for r in narrow if r["vendor_id"] == "1"} == {"2023-11-02 00:00:00"}


def test_glob_scan_reads_only_matching_files(spark, csv_dir):
    assert landing.glob_scan(spark, csv_dir, "trips_2023-1*").count() == 5
    assert landing.glob_scan(spark, csv_dir, "trips_2024-*").count() == 2


def test_audit_and_quarantine(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", 1, HEADER_A), ("f", 2, ROW), ("f", 3, ""), ("f", 4, "junk"), ("f", 5, ROW.replace("1.5", "1O.5")),
         ("f", 6, ROW + ",extra"), ("f", 7, ROW.replace("2024-01-05 10:00:00", "2024-02-30 10:00:00")),
         ("f", 8, '"2",' + ROW[2:])],
        "file_name string, line_no long, line string")
    q = str(tmp_path / "quarantine")
    row = landing.audit_csv_lines(lines, q).first()
    assert tuple(row) == ("f", 8, 1, 6, 4)
    assert sorted(r["line_no"] for r in spark.read.parquet(q).collect()) == [4, 5, 6, 7]


@pytest.mark.parametrize("split_bytes", ["64", "100000000"])
def test_head_and_tail_across_splits(spark, tmp_path, split_bytes):
    d = str(tmp_path / "files")
    _write(d, "a.txt", [f"a{i}" for i in range(1, 51)] + [""])
    _write(d, "b.txt", ["b1", "b2", "b3"])
    _write(d, "_hidden.txt", ["h"])
    open(os.path.join(d, "empty.txt"), "wb").close()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        head = {(r["file_name"], r["line_no"]): r["line"] for r in landing.head(spark, d, 10).collect()}
        tail = {(r["file_name"], r["line_no"]): r["line"] for r in landing.tail(spark, d, 10).collect()}
        inv = {r["file_name"]: (r["n_bytes"], r["n_lines"]) for r in landing.inventory(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert head == {**{("a.txt", i): f"a{i}" for i in range(1, 11)}, ("b.txt", 1): "b1", ("b.txt", 2): "b2",
                    ("b.txt", 3): "b3"}
    assert tail == {**{("a.txt", i): f"a{i}" for i in range(42, 51)}, ("a.txt", 51): "", ("b.txt", 1): "b1",
                    ("b.txt", 2): "b2", ("b.txt", 3): "b3"}
    assert inv == {"a.txt": (os.path.getsize(os.path.join(d, "a.txt")), 51), "b.txt": (9, 3)}


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_tail_reads_the_files_once_whatever_their_batches(spark, tmp_path, batch_rows):
    d = str(tmp_path / "files")
    sizes = {f"{i}.txt": i for i in range(1, 30, 4)}
    for name, size in sizes.items():
        _write(d, name, [f"line {i}" for i in range(1, size + 1)])
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(conf)
    spark.conf.set(conf, batch_rows)
    try:
        tail = landing.tail(spark, d, 5)
        got = sorted(map(tuple, tail.collect()))
    finally:
        spark.conf.set(conf, old)
    assert got == sorted((name, i, f"line {i}") for name, size in sizes.items() for i in range(max(1, size - 4), size + 1))
    assert tail._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_copy_keeps_records_and_source_names(spark, csv_dir, tmp_path):
    dest = str(tmp_path / "copy")
    got = landing.copy_matching(spark, csv_dir, "trips_2023-1*", dest)
    rows = sorted((r["source_file"], r["line"]) for r in got.collect())
    assert len(rows) == 8 and {r[0] for r in rows} == {"trips_2023-11_000-0.csv"}
    assert os.path.isdir(os.path.join(dest, "source_file=trips_2023-11_000-0.csv"))


def test_word_count_mixes_gzip_and_plain_files(spark, tmp_path):
    plain, mixed = str(tmp_path / "plain"), str(tmp_path / "mixed")
    files = {"x.txt": ["a b", "b  c\t"], "y.txt": ["c c", ""], "z.txt": ["é é"]}
    for i, (name, lines) in enumerate(files.items()):
        _write(plain, name, lines)
        _write(mixed, name + (".gz" if i % 2 else ""), lines, gz=bool(i % 2))
    a = landing.word_count_files(spark, plain, str(tmp_path / "o1"))
    b = landing.word_count_files(spark, mixed, str(tmp_path / "o2"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert dict(map(tuple, b.collect())) == {"a": 1, "b": 2, "c": 3, "é": 1, "é": 1}


def test_mart_export_round_trip(spark, csv_dir, tmp_path):
    codes_rows = [(1, "Vendor, LLC"), (2, "Two")]
    from tripmart.plans.common import CodeTables

    mk = spark.createDataFrame
    codes = CodeTables(mk(codes_rows, "id int, name string"), mk([(1, "R")], "id int, name string"),
                       mk([(1, "P")], "id int, name string"))
    run = landing.daily_mart_csv(spark, csv_dir, codes)
    out = str(tmp_path / "export")
    _write(out, "stale.csv", ["old"])
    back = landing.export_mart_csv(spark, run.mart, out, replace=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, run.mart.collect()))
    assert not os.path.exists(os.path.join(out, "stale.csv"))
    assert any("Two" in open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))


CASES = [
    (landing.trip_csv_line_parse_query, landing.TRIP_CSV_LINE_PARSE_SQL),
    (landing.csv_line_audit_query, landing.CSV_LINE_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_sf001, tables_odd, query, sql):
    assert_same(query(spark, tables_sf001), tables_sf001, sql)
    assert_same(query(spark, tables_odd), tables_odd, sql)


def test_store_options_reach_the_read(spark, csv_dir):
    from tripmart.sources.files import object_store_options

    opts = object_store_options("http://store.example:9000", anonymous=True)
    assert opts == {"fs.s3a.endpoint": "http://store.example:9000",
                    "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"}
    assert landing.glob_scan(spark, "file://" + csv_dir, "trips_2023-1*", store_options=opts).count() == 5
