"""Text and CSV outputs.

A write fails if its target folder exists, unless the caller passes ``replace=True``, which
deletes the folder's current contents first. Deleting is always the caller's explicit choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import format_pair


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_sharded_pairs(df: DataFrame, key: str, value: str, path: str, shards: int = 10,
                        replace: bool = False) -> None:
    """Write ``key<TAB>value`` lines to ``path`` in at most ``shards`` files.

    Rows are hash-partitioned by key, so every key lands in exactly one shard, and sorted by key
    inside each shard; there is no order across shards. A shard that receives no key writes no
    file, so fewer than ``shards`` files may appear.
    """
    (
        df.repartition(shards, F.col(key))
        .sortWithinPartitions(key)
        .select(format_pair(F.col(key), F.col(value)).alias("value"))
        .write.mode(_mode(replace))
        .text(path)
    )


def read_pairs(spark, path: str, key: str = "word", value: str = "cnt", value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` shards back; the key is everything before the last tab."""
    lines = spark.read.option("lineSep", "\n").text(path)
    k = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 1)
    v = F.regexp_extract("value", r"^(.*)\t([^\t]*)$", 2)
    return lines.select(k.alias(key), v.cast(value_type).alias(value))


def write_csv(df: DataFrame, path: str, header: bool = False, replace: bool = False) -> None:
    """Write CSV files to ``path``: values keep their spaces, those holding a comma are quoted, NULL is an empty field,
    dates are ``yyyy-MM-dd``."""
    df.write.mode(_mode(replace)).options(
        header=header, dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def copy_files(lines: DataFrame, path: str, source_col: str = "source_file", replace: bool = False) -> None:
    """Write lines grouped by their source file under ``path/<source_col>=<name>/``.

    Every task writes the lines it read; records are copied as lines, not as bytes.
    """
    lines.select(F.col("line").alias("value"), source_col).write.mode(_mode(replace)).partitionBy(source_col).text(path)


def read_copied_files(spark, path: str, source_col: str = "source_file") -> DataFrame:
    """Read a folder written by :func:`copy_files`: ``source_col`` and ``line``."""
    return (
        spark.read.schema(f"value string, {source_col} string")
        .option("basePath", path)
        .option("lineSep", "\n")
        .text(path)
        .select(F.col(source_col), F.col("value").alias("line"))
    )
