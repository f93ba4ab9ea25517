"""Shared inputs and parameters of the batch jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.tables import read_table

# Day used by the one-day reports when no other day is given.
DEFAULT_DAY = "2024-01-19"


@dataclass
class CodeTables:
    """The three code tables, each ``(id INT, name STRING)``."""

    vendors: DataFrame
    rates: DataFrame
    payments: DataFrame


def code_tables(spark: SparkSession, tables: str) -> CodeTables:
    return CodeTables(
        vendors=read_table(spark, tables, "vendor_codes"),
        rates=read_table(spark, tables, "rate_codes"),
        payments=read_table(spark, tables, "payment_codes"),
    )


def trip_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_records")
