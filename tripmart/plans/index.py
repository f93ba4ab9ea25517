"""An index of the words of a text file set: where each word stands, without reading the texts again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.text import tokens
from tripmart.plans.text import DEFAULT_SHARDS, tokens_sql
from tripmart.tables import read_table
from tripmart.workspace import new_dir

_STORED = "word string, file_name string, cnt bigint, line_nos array<bigint>, shard int"


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, file_name, cnt, line_nos)`` of numbered lines: how often a file holds a word, and its lines in order, each once."""
    words = lines.select("file_name", "line_no", F.explode(tokens(F.col("line"))).alias("word"))
    return words.groupBy("word", "file_name").agg(
        F.count("*").alias("cnt"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def _shard(word: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def write_word_index(lines: DataFrame, path: str, shards: int = DEFAULT_SHARDS) -> None:
    """Write the index to the new folder ``path``, each word in one of ``shards`` sub-folders.

    A large shard has several files, each with a range of words in order, so a lookup skips most of its shard, too.
    """
    index = word_index(lines).withColumn("shard", _shard(F.col("word"), shards))
    index.repartitionByRange("shard", "word").sortWithinPartitions("shard", "word").write.partitionBy("shard").parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path).drop("shard")


def find_word(spark: SparkSession, path: str, word: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """The entries of one word, read from its shard only. ``shards`` must be as it was when the index was written."""
    index = spark.read.schema(_STORED).parquet(path)
    return index.filter((F.col("shard") == _shard(F.lit(word), shards)) & (F.col("word") == word)).drop("shard")


def word_index_query(spark: SparkSession, tables: str) -> DataFrame:
    path = new_dir(spark, "word-index")
    write_word_index(read_table(spark, tables, "text_lines"), path)
    return read_word_index(spark, path)


# ---- the same result stated in SQL (DuckDB dialect), used by the tests ----------------------

WORD_INDEX_SQL = f"""
SELECT token AS word, file_name, COUNT(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
FROM ({tokens_sql("text_lines")}) GROUP BY 1, 2"""
