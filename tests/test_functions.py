"""Column functions: tokens, stripping, integer text, CSV fields, JSON payloads, money."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions.csv import parse_trip_line, record_is_malformed, typed_trip
from tripmart.functions.money import exact_mean, exact_sum
from tripmart.functions.text import integer_text, split_first_tab, strip_whitespace, tokens

PY_SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(
    chr(c) for c in range(0x2000, 0x200B)
) + "    　"


def test_the_whitespace_class_is_pythons():
    assert {c for c in map(chr, range(0x3001)) if c.isspace()} == set(PY_SPACES)


def test_tokens_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("a  A\ta, a",), ("   ",), ("",)], "line string")
    got = [r[0] for r in df.select(tokens(F.col("line"))).collect()]
    assert got == [["a", "A", "a,", "a"], [], []]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab,.É") + list(PY_SPACES[:12]) + ["　", " "]),
                        max_size=12), min_size=1, max_size=8))
def test_tokens_equal_python_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(tokens(F.col("line"))).collect()]
    assert got == [x.split() for x in lines]


def test_strip_removes_all_python_whitespace(spark):
    df = spark.createDataFrame([("　\t a b \x1c ",)], "line string")
    assert df.select(strip_whitespace(F.col("line"))).first()[0] == "a b"


def test_integer_text(spark):
    vals = ["1", "01", "+5", "-3", " 1", "1.0", "1e3", "", "x", "99999999999", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(integer_text(F.col("v"), "bigint")).collect()]
    assert got == [1, 1, 5, -3, None, None, None, None, None, 99999999999, None]


def test_split_first_tab(spark):
    df = spark.createDataFrame([("a\t1\t2",), ("a",), ("\t5",)], "v string")
    key, rest = split_first_tab(F.col("v"))
    assert [tuple(r) for r in df.select(key, rest).collect()] == [("a", "1\t2"), ("a", None), ("", "5")]


def test_csv_line_rules(spark):
    lines = [
        '"1",2024-01-01 10:00:00,,3,1.5,1,"N",1,2,1,5.0,0,0.5,1,0,0.3,7.3,2.5',
        "junk line without commas",
        "2,2024-01-01 10:00:00",
        "2,2024-01-01 10:00:00,2024-01-01 10:05:00,ten,1O.5,1,N,1,2,1,5,0,0.5,1,0,0.3,7.3,2.5,",
        "01,2024-02-30 10:00:00,,,,,,,,,,,,,,,,",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(parse_trip_line(F.col("line")).alias("t"), record_is_malformed(F.col("line")).alias("m")).select(
        F.struct(*typed_trip("t")).alias("t"), "m").collect()
    first = rows[0]["t"]
    assert first["vendor_id"] == "1" and first["tpep_dropoff_datetime"] is None and first["passenger_count"] == 3
    assert first["store_and_fwd_flag"] == "N" and first["total_amount"] == 7.3
    junk = rows[1]["t"]
    assert junk["vendor_id"] == "junk line without commas" and junk["payment_type"] is None
    short = rows[2]["t"]
    assert short["tpep_pickup_datetime"] == dt.datetime(2024, 1, 1, 10) and short["fare_amount"] is None
    bad = rows[3]["t"]
    assert bad["passenger_count"] is None and bad["trip_distance"] is None and bad["congestion_surcharge"] == 2.5
    assert rows[4]["t"]["vendor_id"] == "01" and rows[4]["t"]["tpep_pickup_datetime"] is None
    assert [r["m"] for r in rows] == [False, True, True, True, True]


def test_exact_money(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", None)], "k string, v double")
    rows = {r[0]: (r[1], r[2]) for r in df.groupBy("k").agg(exact_sum(F.col("v")), exact_mean(F.col("v"))).collect()}
    assert rows["a"] == (0.3, 0.15) and rows["b"] == (None, None)
