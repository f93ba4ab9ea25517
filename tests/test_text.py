"""Token counts, pair totals, shards and the user-code hooks."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tests.conftest import assert_same
from tripmart.operators import usercode
from tripmart.plans import text


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


CASES = [
    (text.line_tokens_query, text.LINE_TOKENS_SQL),
    (text.word_count_top_words_query, text.WORD_COUNT_TOP_WORDS_SQL),
    (text.pair_totals_query, text.PAIR_TOTALS_SQL),
    (text.word_count_user_code_query, text.WORD_COUNT_SQL),
    (text.pair_totals_user_code_query, text.PAIR_TOTALS_SQL),
    (text.pair_totals_sharded_query, text.PAIR_TOTALS_SHARDED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_sf001, query, sql):
    assert_same(query(spark, tables_sf001), tables_sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_tables(spark, tables_odd, query, sql):
    assert_same(query(spark, tables_odd), tables_odd, sql)


def test_word_count_edge_cases(spark):
    got = {r[0]: r[1] for r in text.word_counts(_lines(spark, ["a  A\ta, a"])).collect()}
    assert got == {"a": 2, "A": 1, "a,": 1}
    assert text.word_counts(_lines(spark, ["", "  \t ", "　"])).count() == 0
    assert text.word_counts(spark.createDataFrame([], "line string")).count() == 0


def test_pair_totals_edge_cases(spark):
    lines = ["a\t2", "a\t-1", "b\tx", "a", "a\t1\t2", "a\t1.0", " c \t 3", "  d\t+4  ", "\t7",
             "e\t0", "f\t3000000000", "G\t1", "g h\t1", "", "k\t1e3", "k\t"]
    got = {r[0]: r[1] for r in text.pair_totals(_lines(spark, lines)).collect()}
    # "\t7" loses its leading tab to the strip and then has no tab at all.
    assert got == {"a": 1, "d": 4, "e": 0, "f": 3000000000, "G": 1, "g h": 1}


def test_user_code_equals_builtin(spark, tables_sf001):
    lines = spark.read.parquet(f"{tables_sf001}/text_lines.parquet")
    a = text.word_counts(lines)
    b = text.word_count_with_user_code(lines)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pairs = spark.read.parquet(f"{tables_sf001}/pair_lines.parquet")
    c = text.pair_totals(pairs)
    for combinable in (True, False):
        d = text.pair_totals_with_user_code(pairs, combinable=combinable)
        assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def test_reducer_reads_each_key_in_order(spark, monkeypatch):
    monkeypatch.setattr(usercode, "RESULT_ROWS", 7)
    rows = [(k, v, -v) for k, n in ((None, 3), ("few", 2), ("many", 30_000)) for v in range(n)]
    table = spark.createDataFrame(rows, "k string, v int, back int").repartition(5)

    def first_two_and_the_rest(key, values):
        yield key, next(values), next(values)
        if key != "many":  # a reducer need not read all values
            yield key, sum(values), 0

    for order, many in (("v", (0, 1)), ("back", (29_999, 29_998))):
        got = reduce_sorted_rows(table, order, first_two_and_the_rest)
        few = [(0, 1), (0, 0)] if order == "v" else [(1, 0), (0, 0)]
        assert got == {"many": [many], "few": few, None: [(0, 1), (2, 0)] if order == "v" else [(2, 1), (0, 0)]}


def reduce_sorted_rows(table, order, fn):
    found = {}
    for r in usercode.reduce_sorted(table, "k", "v", [order], fn, "k string, a int, b int").collect():
        found.setdefault(r.k, []).append((r.a, r.b))
    return found


def test_user_code_leaves_other_plans_alone(spark):
    before = cloudpickle.list_registry_pickle_by_value()
    text.pair_totals_with_user_code(_lines(spark, ["a\t1"])).collect()
    text.word_count_with_user_code(_lines(spark, ["a b"])).collect()
    assert cloudpickle.list_registry_pickle_by_value() == before


def test_hot_key_is_split_before_the_user_reducer(spark):
    # One key holding most rows: the combinable path must still give the exact total.
    lines = _lines(spark, ["hot\t1"] * 5000 + ["cold\t2"] * 3)
    got = {r[0]: r[1] for r in text.pair_totals_with_user_code(lines, combinable=True).collect()}
    assert got == {"hot": 5000, "cold": 6}


def test_shards_hold_each_key_once_and_sorted(spark, tmp_path):
    lines = _lines(spark, [f"w{i % 97} x{i % 13}" for i in range(2000)])
    out = str(tmp_path / "shards")
    text.write_word_counts(text.word_counts(lines), out, shards=10)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 1 <= len(files) <= 10
    seen = []
    for f in files:
        words = [ln.split("\t")[0] for ln in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]
        assert words == sorted(words)
        seen += words
    assert len(seen) == len(set(seen)) == 97 + 13
    back = {r["word"]: r["cnt"] for r in text.read_word_counts(spark, out).collect()}
    assert back["w0"] == 21 and sum(back.values()) == 4000
    # Writing over an existing folder needs an explicit replace, which leaves nothing of the earlier run.
    with pytest.raises(Exception):
        text.write_word_counts(text.word_counts(_lines(spark, ["only"])), out, shards=10)
    text.write_word_counts(text.word_counts(_lines(spark, ["only"])), out, shards=10, replace=True)
    assert [r[0] for r in spark.read.text(out).collect()] == ["only\t1"]


def test_top_words_break_ties_by_code_point(spark):
    lines = _lines(spark, ["b a c é B", "a b"])
    got = [(r["position"], r["word"], r["cnt"]) for r in text.top_words(lines, 4).orderBy("position").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "B", 1), (4, "c", 1)]


def test_line_tokens_positions(spark):
    df = spark.createDataFrame([("f", 1, "  x y z "), ("f", 2, "")], "file_name string, line_no long, line string")
    got = [tuple(r) for r in text.line_tokens(df, keep=["file_name", "line_no"]).orderBy("pos").collect()]
    assert got == [("f", 1, 1, "x"), ("f", 1, 2, "y"), ("f", 1, 3, "z")]


def test_counts_do_not_depend_on_partitioning(spark, tables_sf001):
    lines = spark.read.parquet(f"{tables_sf001}/text_lines.parquet")
    base = text.word_counts(lines)
    for n in (1, 3, 17):
        other = text.word_counts(lines.repartition(n))
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_external_mapper_program_equals_builtin(spark, tables_sf001, tmp_path):
    script = tmp_path / "mapper.py"
    script.write_text("import sys\nfor line in sys.stdin:\n    for word in line.split():\n        print(word + '\\t1')\n")
    lines = spark.read.parquet(f"{tables_sf001}/text_lines.parquet")
    a = text.word_counts(lines)
    b = text.word_count_with_program(lines, f"python3 {script}")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _python_pair_totals(lines):
    """Brute force: strip with Python, split at the first tab, keep optionally signed digit counts."""
    import re

    totals = {}
    for raw in lines:
        line = raw.strip()
        if "\t" not in line:
            continue
        key, count = line.split("\t", 1)
        if not re.fullmatch(r"[+-]?[0-9]+", count, flags=re.ASCII):
            continue
        totals[key] = totals.get(key, 0) + int(count)
    return totals


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab A+-0123.9x\t") + ["　", "\x1c", "\xa0"]),
                        max_size=10), max_size=12))
def test_pair_totals_equal_brute_force(spark, lines):
    got = {r[0]: r[1] for r in text.pair_totals(_lines(spark, lines)).collect()} if lines else {}
    assert got == _python_pair_totals(lines)
