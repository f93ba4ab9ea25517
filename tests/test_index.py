"""The word index against SQL, and lookups that read one shard."""

from __future__ import annotations

from tests.conftest import duck
from tripmart.plans import index


def test_matches_sql(spark, tables_sf001, tables_odd):
    for tables in (tables_sf001, tables_odd):
        found = {tuple(r[:3]): r[3] for r in index.word_index_query(spark, tables).collect()}
        assert found == {row[:3]: row[3] for row in duck(tables).sql(index.WORD_INDEX_SQL).fetchall()}


def test_a_lookup_reads_only_the_words_shard(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", 2, "b a\ta"), ("f", 1, "a"), ("g", 7, "A a,"), ("g", 8, ""), ("g", 9, "a")], "file_name string, line_no bigint, line string")
    path = str(tmp_path / "index")
    index.write_word_index(lines, path, shards=3)
    entries = index.find_word(spark, path, "a", shards=3)
    assert {(*r[:3], *r[3]) for r in entries.collect()} == {("a", "f", 3, 1, 2), ("a", "g", 1, 9)}
    assert "PartitionFilters: [isnotnull(shard" in entries._jdf.queryExecution().executedPlan().toString()
    assert index.find_word(spark, path, "c", shards=3).isEmpty() and index.read_word_index(spark, path).count() == 5
