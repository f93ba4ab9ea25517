"""Values that readers, writers and parsers must neither change nor drop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.functions.text import integer_text
from tripmart.operators.usercode import reduce_groups
from tripmart.plans import text
from tripmart.sinks.text import write_csv
from tripmart.sources.files import read_lines, read_trip_csv


def test_carriage_returns_stay_in_their_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\rtwo\r\nthree\n")
    assert [r[0] for r in read_lines(spark, str(tmp_path)).collect()] == ["one\rtwo\r", "three"]


def test_junk_numbers_are_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\n" + "".join(f"1,,,,{x}\n" for x in ("1.5", "1.5d", "0x1p3", "NaN", "Infinity")))
    assert [r[0] for r in read_trip_csv(spark, str(tmp_path)).select("trip_distance").collect()] == [1.5] + [None] * 4


def test_csv_export_keeps_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(" R ",)], "name string"), str(tmp_path / "out"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "out")).collect()] == [" R "]


def test_integer_text_takes_no_line_end(spark):
    df = spark.createDataFrame([("1\n",), ("1",)], "v string")
    assert [r[0] for r in df.select(integer_text(F.col("v"))).collect()] == [None, 1]


def test_counts_over_64_bits_fail_loudly_or_cancel(spark):
    big = 99999999999999999999
    lines = spark.createDataFrame([(f"a\t{big}",), (f"a\t-{big}",), ("a\t5",)], "line string")
    assert [tuple(r) for r in text.pair_totals(lines).collect()] == [("a", 5)]
    with pytest.raises(Exception, match="OVERFLOW|overflow"):
        text.pair_totals(lines.filter("line NOT LIKE '%-%'")).collect()


def test_null_keys_survive_the_combiner(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v bigint")
    for combinable in (True, False):
        got = {r[0]: r[1] for r in reduce_groups(df, "k", "v", text.sum_counts, combinable=combinable).collect()}
        assert got == {None: 3, "a": 3}
