"""File sets: every file of a directory (or the files matching a URI glob) read as lines or CSV.

Paths are URIs: ``file://``, ``hdfs://`` or ``s3a://`` all work once the cluster has the matching
file system. Hidden files (names starting with ``_`` or ``.``) are not read. Gzip files
(``.gz``) are decompressed by the reader and can sit next to plain files; each is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.csv import CSV_SCHEMA, TRIP_CSV_OPTIONS, typed_trip
from tripmart.schemas import NARROW_SCHEMA


def read_lines(spark: SparkSession, path: str, with_file: bool = False,
               store_options: dict[str, str] | None = None) -> DataFrame:
    """Every line of every file under ``path`` as ``line``; optionally with ``source_file``."""
    df = spark.read.options(**(store_options or {})).option("lineSep", "\n").text(path)
    cols = [F.col("value").alias("line")]
    if with_file:
        cols.append(F.col("_metadata.file_name").alias("source_file"))
    return df.select(*cols)


def read_trip_csv(spark: SparkSession, path: str | list[str], header: bool = True,
                  store_options: dict[str, str] | None = None) -> DataFrame:
    """Typed trips from CSV files with the declared 18-column schema.

    The first line of each file is skipped as a header (its spelling does not matter); blank
    lines are skipped; fields bind by position; a bad or missing field is NULL; extra fields are
    ignored. Filters and column selections on the result reach the scan. ``store_options``
    (see :func:`object_store_options`) configure the file system for this read only.
    """
    return (
        spark.read.schema(CSV_SCHEMA)
        .options(**(store_options or {}))
        .options(**TRIP_CSV_OPTIONS)
        .option("header", str(header).lower())
        .csv(path)
        .select(*typed_trip())
    )


def read_trip_csv_narrow(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The first three fields of every CSV record, as text; the rest of a line is ignored."""
    return (
        spark.read.schema(NARROW_SCHEMA)
        .options(**{k: v for k, v in TRIP_CSV_OPTIONS.items() if not k.startswith("timestamp")})
        .option("header", str(header).lower())
        .csv(path)
    )


def glob_uri(root: str, pattern: str) -> str:
    """URI of the files under ``root`` whose names match ``pattern`` (a glob such as ``trips_2023-1*``)."""
    return f"{root.rstrip('/')}/{pattern}"


def object_store_options(endpoint: str | None = None, anonymous: bool = False) -> dict[str, str]:
    """Hadoop options for reading an S3-compatible store: an endpoint and anonymous access.

    File sources copy reader options into the Hadoop configuration of that read, so these can be
    passed as ``store_options`` to the readers here.
    """
    opts: dict[str, str] = {}
    if endpoint:
        opts["fs.s3a.endpoint"] = endpoint
    if anonymous:
        opts["fs.s3a.aws.credentials.provider"] = "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
    return opts
