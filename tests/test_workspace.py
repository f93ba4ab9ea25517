"""Stored intermediate tables are deleted with their block, and nothing else is."""

from __future__ import annotations

import os

import pytest

from tripmart.workspace import local_path, new_dir, temporary_files


def _store(spark, name):
    path = new_dir(spark, name)
    spark.range(3).write.parquet(path)
    return path


def _exists(path):
    return os.path.exists(local_path(path))


def test_only_files_of_the_block_are_deleted(spark, tmp_path):
    before, given = _store(spark, "before"), str(tmp_path / "given")
    with temporary_files(spark):
        outer = _store(spark, "outer")
        spark.range(3).write.parquet(given)
        new_dir(spark, "never-written")
        with temporary_files(spark):
            inner = _store(spark, "inner")
        assert _exists(outer) and not _exists(inner)
    after = _store(spark, "after")
    assert [_exists(path) for path in (before, given, outer, after)] == [True, True, False, True]


def test_files_are_deleted_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_files(spark):
        path = _store(spark, "failed")
        1 / 0
    assert not _exists(path)
