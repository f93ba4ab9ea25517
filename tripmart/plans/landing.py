"""Jobs over landed raw files: typed and narrow CSV scans, line audits, file inventories,
head and tail previews, copies of file sets and token counts over raw lines.

File-set jobs take a folder (or URI glob) of files. Line jobs take a DataFrame of landed lines
``(file_name, line_no, line)``, as a landing step that records line numbers provides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.csv import parse_trip_line, record_is_malformed, trip_line_fields, typed_trip
from tripmart.operators import files as file_ops
from tripmart.operators.verify import compare_files
from tripmart.plans import mart as mart_plan
from tripmart.plans import text as text_plan
from tripmart.plans import trips as trip_plan
from tripmart.plans.common import CodeTables
from tripmart.schemas import TRIP_COLUMNS
from tripmart.sinks import text as text_sink
from tripmart.sinks.jdbc import JdbcTarget
from tripmart.sources import files as src
from tripmart.tables import read_table
from tripmart.workspace import new_dir


# ---- lines of landed files ------------------------------------------------------------------

def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that are CSV records: not the header (line 1 of a file) and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the 18 typed trip fields of every record line."""
    parsed = record_lines(lines).select("file_name", "line_no", F.explode(F.array(parse_trip_line(F.col("line")))).alias("t"))
    return parsed.select("file_name", "line_no", *typed_trip("t"))


def audit_csv_lines(lines: DataFrame, quarantine: str | None = None, replace: bool = False) -> DataFrame:
    """Per file: all lines, blank lines, records and malformed records.

    Malformed records (other than 18 fields, or a field that does not parse as its type) are
    written with file name and line number to ``quarantine`` (Parquet) when it is given; an
    existing quarantine folder is an error unless ``replace`` is true. The malformed records are then
    counted from there, so that every line is parsed once.
    """
    is_record = (F.col("line_no") > 1) & (F.col("line") != F.lit(""))
    # The parsed fields come out of a one-row generator: a filter on them (the quarantine) then
    # stays above it instead of being pushed down with the parse copied into every field test.
    fields = lines.select(
        "file_name",
        "line_no",
        "line",
        is_record.alias("is_record"),
        F.explode_outer(F.array(F.when(is_record, trip_line_fields(F.col("line"))))).alias("_fields"),
    )
    malformed = fields.where(
        F.col("is_record") & record_is_malformed(F.col("line"), F.col("_fields"))
    ).select("file_name", "line_no", "line")
    if quarantine is not None:
        malformed.write.mode("overwrite" if replace else "errorifexists").parquet(quarantine)
        malformed = lines.sparkSession.read.schema(malformed.schema).parquet(quarantine)

    def tally(rows: DataFrame, **flags: Column) -> DataFrame:
        return rows.select("file_name", *[F.coalesce(flag.cast("bigint"), F.lit(0)).alias(name) for name, flag in flags.items()])

    none, one = F.lit(0), F.lit(1)
    every_line = tally(lines, n_lines=one, n_blank=F.col("line") == F.lit(""), n_records=is_record, n_malformed=none)
    bad_lines = tally(malformed, n_lines=none, n_blank=none, n_records=none, n_malformed=one)
    return every_line.unionByName(bad_lines).groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in ("n_lines", "n_blank", "n_records", "n_malformed")])


# ---- file sets ------------------------------------------------------------------------------

def typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files under ``path`` (a folder or URI glob) as typed trips."""
    return src.read_trip_csv(spark, path)


def narrow_scan(spark: SparkSession, path: str) -> DataFrame:
    """The first three fields of every CSV record as text."""
    return src.read_trip_csv_narrow(spark, path)


def glob_scan(spark: SparkSession, root: str, pattern: str,
              store_options: dict[str, str] | None = None) -> DataFrame:
    """Typed trips of only the files under ``root`` (a local path or a store URI such as
    ``s3a://bucket/prefix``) whose names match ``pattern``."""
    return src.read_trip_csv(spark, src.glob_uri(root, pattern), store_options=store_options)


def inventory(spark: SparkSession, path: str) -> DataFrame:
    """Name, size in bytes and line count of every (non-hidden, non-empty) file under ``path``."""
    return file_ops.file_inventory(file_ops.scan_lines(spark, path))


def head(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of every file under ``path``."""
    return file_ops.file_head(file_ops.scan_lines(spark, path), n)


def tail(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The last ``n`` lines of every file under ``path``, numbered from the file's start."""
    return file_ops.file_tail(file_ops.scan_lines(spark, path), n)


def verify_copy(spark: SparkSession, source: str, copy: str) -> DataFrame:
    """Per file under ``source``: its lines, those of its copy under ``copy``, and the first line that differs."""
    return compare_files(file_ops.scan_lines(spark, source), file_ops.scan_lines(spark, copy))


def copy_matching(spark: SparkSession, root: str, pattern: str, dest: str,
                  store_options: dict[str, str] | None = None, replace: bool = False) -> DataFrame:
    """Copy the records of files matching ``pattern`` to ``dest``, split by source file name,
    and return the copy read back as ``(source_file, line)``."""
    lines = src.read_lines(spark, src.glob_uri(root, pattern), with_file=True, store_options=store_options)
    text_sink.copy_files(lines, dest, replace=replace)
    return text_sink.read_copied_files(spark, dest)


def word_count_files(spark: SparkSession, path: str, out: str, shards: int = text_plan.DEFAULT_SHARDS,
                     replace: bool = False) -> DataFrame:
    """Count tokens over every line of every file under ``path`` (plain or gzip), write
    ``word<TAB>count`` shards to ``out`` (replacing it if ``replace``), and return the shards read
    back as ``(word, cnt)``."""
    counts = text_plan.word_counts(src.read_lines(spark, path))
    text_plan.write_word_counts(counts, out, shards, replace)
    return text_plan.read_word_counts(spark, out)


# ---- trip jobs over CSV files ---------------------------------------------------------------

def payment_trip_counts_csv(spark: SparkSession, path: str, payments: DataFrame) -> DataFrame:
    """Trips per payment name over the CSV trip files, largest count first."""
    return trip_plan.payment_trip_counts(typed_scan(spark, path), payments)


def daily_mart_csv(spark: SparkSession, path: str, codes: CodeTables, jdbc: JdbcTarget | None = None,
                   show_preview: bool = False, on_preview=None, reuse: bool | None = None) -> mart_plan.MartRun:
    """The labelled daily mart from CSV trip files, previewed and optionally appended over JDBC."""
    return mart_plan.run_daily_mart(typed_scan(spark, path), codes, jdbc=jdbc, show_preview=show_preview,
                                    on_preview=on_preview, reuse=reuse)


def export_mart_csv(spark: SparkSession, mart: DataFrame, out: str, replace: bool = False) -> DataFrame:
    """Write the mart to ``out`` as headerless CSV (replacing it if ``replace``) and read it back
    with the mart's schema."""
    text_sink.write_csv(mart.select(*mart_plan.MART_COLUMNS), out, header=False, replace=replace)
    return spark.read.schema(mart.select(*mart_plan.MART_COLUMNS).schema).option("header", "false").csv(out)


# ---- queries over a folder of tables --------------------------------------------------------

def trip_csv_line_parse_query(spark: SparkSession, tables: str) -> DataFrame:
    return parse_trip_lines(read_table(spark, tables, "trip_csv_lines"))


def csv_line_audit_query(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    quarantine = quarantine or new_dir(spark, "csv-quarantine")
    return audit_csv_lines(read_table(spark, tables, "trip_csv_lines"), quarantine, replace=True)


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

# Fields of a CSV line: commas outside double quotes split, quotes are removed, empty is NULL.
_FIELDS = r"""list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1),
                lambda f: NULLIF(regexp_replace(f, '^"(.*)"$', '\1'), ''))"""


def _typed(idx: int, name: str, dtype: str) -> str:
    f = f"f[{idx}]"
    if dtype == "string":
        return f"{f} AS {name}"
    if dtype == "int":
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END AS {name}"
    if dtype == "double":
        return f"TRY_CAST({f} AS DOUBLE) AS {name}"
    return f"TRY_STRPTIME({f}, '%Y-%m-%d %H:%M:%S') AS {name}"


def parsed_lines_sql(source: str = "trip_csv_lines") -> str:
    """DuckDB SQL of the typed record lines of ``source``."""
    from tripmart.schemas import TRIP_FIELDS

    cols = ",\n  ".join(_typed(i + 1, n, t.simpleString()) for i, (n, t) in enumerate(TRIP_FIELDS))
    return f"""
SELECT file_name, line_no,
  {cols}
FROM (SELECT file_name, line_no, {_FIELDS} AS f FROM {source} WHERE line_no > 1 AND line <> '')"""


TRIP_CSV_LINE_PARSE_SQL = parsed_lines_sql()


def _valid_sql(idx: int, dtype: str) -> str:
    f = f"f[{idx}]"
    if dtype == "int":
        return f"({f} IS NULL OR (regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL))"
    if dtype == "double":
        return rf"({f} IS NULL OR regexp_full_match({f}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))"
    if dtype == "timestamp_ntz":
        return (f"({f} IS NULL OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
                f" AND TRY_STRPTIME({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL))")
    return "TRUE"


def _audit_sql() -> str:
    from tripmart.schemas import TRIP_FIELDS

    checks = " AND ".join(_valid_sql(i + 1, t.simpleString()) for i, (_, t) in enumerate(TRIP_FIELDS))
    return f"""
WITH l AS (SELECT file_name, line = '' AS is_blank, line_no > 1 AND line <> '' AS is_record, {_FIELDS} AS f
           FROM trip_csv_lines),
m AS (SELECT *, is_record AND (len(f) <> 18 OR NOT ({checks})) AS is_malformed FROM l)
SELECT file_name, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE is_blank) AS n_blank,
       COUNT(*) FILTER (WHERE is_record) AS n_records, COUNT(*) FILTER (WHERE is_malformed) AS n_malformed
FROM m GROUP BY file_name"""


CSV_LINE_AUDIT_SQL = _audit_sql()
