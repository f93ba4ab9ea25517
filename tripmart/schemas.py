"""Schemas of the trip data model.

Every trip column is nullable and no key is declared: the raw feeds carry dirty and repeated rows.
Times are wall-clock values without zone, hence ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip columns in their fixed file order, with their types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.StringType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocation_id", T.IntegerType()),
    ("dolocation_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Narrow view over the same files: the first three fields as text.
NARROW_FIELDS = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
NARROW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in NARROW_FIELDS])

# Code tables (vendors, rate codes, payment types) are (id, name).
CODE_SCHEMA = T.StructType([T.StructField("id", T.IntegerType(), True), T.StructField("name", T.StringType(), True)])

# Format of timestamps in landed CSV files and in most messages.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def trip_ddl(extra: str = "") -> str:
    """Column list of the trip table for ``CREATE TABLE``, optionally followed by more columns."""
    cols = ",\n  ".join(f"{n} {t.simpleString().upper()}" for n, t in TRIP_FIELDS)
    return f"(\n  {cols}{',' + extra if extra else ''}\n)"
