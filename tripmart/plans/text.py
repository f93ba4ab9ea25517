"""Token counts over text lines, and totals over ``key<TAB>count`` lines.

Tokens are the pieces of a line between runs of Python 3's whitespace, with case, punctuation
and Unicode form kept. Counting is a ``groupBy`` with partial aggregation: each task sends one
row per distinct token, so a very frequent token costs nothing extra in the shuffle. Shard files
are written after the aggregation, hash-partitioned by token and sorted within each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.text import integer_text, split_first_tab, strip_whitespace, tokens
from tripmart.operators.ordering import top_n
from tripmart.operators.usercode import flat_map_pairs, reduce_groups
from tripmart.sinks.text import read_pairs, write_sharded_pairs
from tripmart.tables import read_table

DEFAULT_SHARDS = 10


# ---- jobs over DataFrames -------------------------------------------------------------------

def line_tokens(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence with its 1-based position ``pos`` in the line."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(tokens(F.col(line))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, cnt)``: occurrences of every token over all lines."""
    words = lines.select(F.explode(tokens(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(lines: DataFrame, n: int = 100, line: str = "line") -> DataFrame:
    """The ``n`` most frequent tokens: cnt descending, ties by word in code point order."""
    return top_n(word_counts(lines, line), [F.col("cnt").desc(), F.col("word").asc()], n).select(
        "position", "word", "cnt"
    )


def word_collocations(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(first_word, second_word, cnt, score)`` for every two tokens that follow each other in a line.

    ``score`` is the Dice coefficient: twice the pair's count over the number of pairs that begin with the first word
    plus the number that end with the second. It is 1 for words that occur only together.
    """
    words = lines.select(tokens(F.col(line)).alias("words")).where(F.size("words") > 1)
    pairs = words.select(F.expr(
        "inline(transform(sequence(1, size(words) - 1), i -> struct(words[i - 1] AS first_word, words[i] AS second_word)))"))
    counts = pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))
    firsts = counts.groupBy("first_word").agg(F.sum("cnt").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("cnt").alias("n_second"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "cnt", (2 * F.col("cnt") / (F.col("n_first") + F.col("n_second"))).alias("score"))


def valid_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(key, count)`` of every valid ``key<TAB>count`` line.

    A line is stripped of surrounding whitespace and split at its first tab; the count must be
    an optionally signed base-10 integer of up to 38 digits. Lines without a tab or with another count
    are dropped silently.
    """
    key, rest = split_first_tab(strip_whitespace(F.col(line)))
    pairs = lines.select(key.alias("key"), integer_text(rest, "decimal(38,0)").alias("count"))
    return pairs.where(F.col("count").isNotNull())


def pair_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(key, total)``: sum of the valid counts of every key. A total beyond 64 bits is an error."""
    return valid_pairs(lines, line).groupBy("key").agg(F.sum("count").cast("bigint").alias("total"))


def write_word_counts(counts: DataFrame, path: str, shards: int = DEFAULT_SHARDS, replace: bool = False) -> None:
    write_sharded_pairs(counts, "word", "cnt", path, shards, replace)


# ---- user code ------------------------------------------------------------------------------

def python_split_pairs(line):
    """Map step as user code: one ``(word, 1)`` per whitespace-separated token of a line."""
    for word in (line or "").split():
        yield word, 1


def sum_counts(key, batches: Iterator[pd.Series]) -> int:
    """Reduce step as user code: the total of a key's counts, read batch by batch."""
    total = 0
    for s in batches:
        total += int(s.sum())
    return total


def word_count_with_user_code(lines: DataFrame, mapper=python_split_pairs, line: str = "line") -> DataFrame:
    """Word count whose map step is a Python function ``line -> pairs``."""
    pairs = flat_map_pairs(lines, line, mapper, "string", "bigint")
    return pairs.groupBy(F.col("key").alias("word")).agg(F.sum("value").cast("bigint").alias("cnt"))


def word_count_with_program(lines: DataFrame, command: str, line: str = "line") -> DataFrame:
    """Word count whose map step is an external program printing ``word<TAB>count`` lines."""
    from tripmart.operators.usercode import pipe_through_program

    pairs = pipe_through_program(lines, line, command, "key string, value bigint")
    return pairs.groupBy(F.col("key").alias("word")).agg(F.sum("value").cast("bigint").alias("cnt"))


def pair_totals_with_user_code(lines: DataFrame, reducer=sum_counts, line: str = "line",
                               combinable: bool = False) -> DataFrame:
    """Key totals whose reduce step is a Python function over all counts of one key.

    ``combinable`` says that the function may also reduce its own results, as a sum may.
    """
    pairs = valid_pairs(lines, line).withColumn("count", F.col("count").cast("bigint"))
    out = reduce_groups(pairs, "key", "count", reducer, "bigint", combinable=combinable)
    return out.select("key", "total")


# ---- queries over a folder of tables --------------------------------------------------------

def line_tokens_query(spark: SparkSession, tables: str) -> DataFrame:
    return line_tokens(read_table(spark, tables, "text_lines"), keep=["file_name", "line_no"])


def word_count_top_words_query(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    return top_words(read_table(spark, tables, "text_lines"), n)


def pair_totals_query(spark: SparkSession, tables: str) -> DataFrame:
    return pair_totals(read_table(spark, tables, "pair_lines"))


def word_count_user_code_query(spark: SparkSession, tables: str) -> DataFrame:
    return word_count_with_user_code(read_table(spark, tables, "text_lines"))


def pair_totals_user_code_query(spark: SparkSession, tables: str) -> DataFrame:
    return pair_totals_with_user_code(read_table(spark, tables, "pair_lines"), combinable=True)


def pair_totals_sharded_query(spark: SparkSession, tables: str, shards: int = DEFAULT_SHARDS,
                              out: str | None = None) -> DataFrame:
    """Write ``key<TAB>total`` shards to ``out`` (a new folder unless given; a given folder is
    replaced) and read all their lines back."""
    from tripmart.workspace import new_dir

    out = out or new_dir(spark, "pair-totals")
    totals = pair_totals(read_table(spark, tables, "pair_lines"))
    write_sharded_pairs(totals, "key", "total", out, shards, replace=True)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word-count shards back as ``(word, cnt)``."""
    return read_pairs(spark, path, "word", "cnt")


def word_collocations_query(spark: SparkSession, tables: str) -> DataFrame:
    return word_collocations(read_table(spark, tables, "text_lines"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def tokens_sql(source: str, line: str = "line") -> str:
    """DuckDB SQL of every token of ``source.line`` with file, line number and position."""
    return f"""
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT file_name, line_no, UNNEST(parts) AS token, GENERATE_SUBSCRIPTS(parts, 1) AS pos FROM (
    SELECT file_name, line_no,
           list_filter(regexp_split_to_array({line}, '{_WS}+'), lambda x: x <> '') AS parts
    FROM {source}))"""


def word_count_sql(source: str, line: str = "line") -> str:
    return f"SELECT token AS word, COUNT(*) AS cnt FROM ({tokens_sql(source, line)}) GROUP BY 1"


LINE_TOKENS_SQL = tokens_sql("text_lines")

WORD_COUNT_SQL = word_count_sql("text_lines")

WORD_COUNT_TOP_WORDS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS position, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 100"""

WORD_COLLOCATIONS_SQL = f"""
WITH t AS (SELECT list_filter(regexp_split_to_array(line, '{_WS}+'), lambda x: x <> '') AS w FROM text_lines),
p AS (SELECT UNNEST(w[1:len(w) - 1]) AS first_word, UNNEST(w[2:len(w)]) AS second_word FROM t WHERE len(w) > 1),
c AS (SELECT first_word, second_word, COUNT(*) AS cnt FROM p GROUP BY 1, 2)
SELECT first_word, second_word, cnt,
       CAST(2 * cnt AS DOUBLE) / (SUM(cnt) OVER (PARTITION BY first_word) + SUM(cnt) OVER (PARTITION BY second_word)) AS score
FROM c"""

_STRIPPED = f"regexp_replace(regexp_replace(line, '^{_WS}+', ''), '{_WS}+$', '')"

PAIR_TOTALS_SQL = f"""
WITH s AS (SELECT {_STRIPPED} AS l FROM pair_lines),
p AS (SELECT CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, 1, strpos(l, chr(9)) - 1) END AS key,
             CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, strpos(l, chr(9)) + 1) END AS cnt
      FROM s)
SELECT key, CAST(SUM(CAST(cnt AS BIGINT)) AS BIGINT) AS total FROM p
WHERE key IS NOT NULL AND regexp_full_match(cnt, '[+-]?[0-9]+')
GROUP BY key"""

PAIR_TOTALS_SHARDED_SQL = f"SELECT key || chr(9) || CAST(total AS VARCHAR) AS line FROM ({PAIR_TOTALS_SQL})"
