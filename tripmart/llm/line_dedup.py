"""Remove passages that repeat across documents, found as windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import ROW_KEY, attach_groups, parted_by_marks, stored, with_row_key
from tripmart.tables import read_table

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """A 128-bit hash of every three consecutive lines, with the place of the first.

    ``place`` orders all windows of the corpus: by doc_id (null last), by place in the files, by line. Windows of blank
    lines only are left out.
    """
    lines = docs.select("doc_id", *ROW_KEY, F.split("text", "\n", -1).alias("lines")).filter(
        F.size("lines") >= WINDOW_LINES)
    window = f"array_join(slice(lines, i, {WINDOW_LINES}), '\\n')"
    hashes = F.expr(
        f"transform(sequence(1, size(lines) - {WINDOW_LINES - 1}), "
        f"i -> IF({window} RLIKE '\\\\S', unhex(md5({window})), NULL))")
    return lines.select("doc_id", *ROW_KEY, F.posexplode(hashes).alias("line", "hash")).filter("hash IS NOT NULL").select(
        "hash", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY, "line").alias("place"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (with its row key) the 0-based lines that later occurrences of a window cover.

    The first occurrence of every line always stays, because a later occurrence covers only lines that stand earlier too.
    """
    windows = stored(line_windows(docs), "line-windows")
    repeated = stored(
        windows.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1"), "repeated-windows")
    again = attach_groups(windows, repeated, "hash", "n")
    covered = F.explode(F.sequence(F.col("place.line"), F.col("place.line") + WINDOW_LINES - 1))
    return again.filter("place != first").select(
        *[F.col(f"place.{key}").alias(key) for key in ROW_KEY], covered.alias("line")).groupBy(*ROW_KEY).agg(
        F.collect_set("line").alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)`` for every row of ``docs (doc_id, text, ...)``.

    Of every window of three lines that occurs again anywhere, in another document or the same, only the first
    occurrence stays, and windows of blank lines always do. A line of a first occurrence goes all the same where it also belongs
    to a later occurrence of another window: of the lines a b a b a b, only a b stay. Documents with fewer than three
    lines and null texts are unchanged; a null text has no lines. Other columns are ignored. An empty table gives no rows.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    marks = stored(repeated_lines(keyed), "repeated-lines")
    unmarked, marked = parted_by_marks(keyed, marks)
    rows = marked.join(marks, ROW_KEY, "left").select("doc_id", "text", "repeated")
    if unmarked is not None:
        rows = rows.unionByName(unmarked.select("doc_id", "text"), allowMissingColumns=True)
    lines = F.split("text", "\n", -1)
    stay = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), repeated), i -> lines[i]), '\\n')")
    return rows.select("*", lines.alias("lines")).select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("repeated").isNull(), 0).otherwise(F.size("repeated")).alias("n_removed"),
        F.when(F.col("repeated").isNull(), F.col("text")).otherwise(stay).alias("text"),
    )


def drop_repeated_lines_query(spark: SparkSession, tables: str) -> DataFrame:
    return drop_repeated_lines(read_table(spark, tables, "documents"))
