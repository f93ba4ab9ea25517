"""Warehouse jobs in Spark SQL: a database at a storage location, external CSV tables over
landed files, columnar (ORC) code and trip tables, and a trip table partitioned by pickup day.

Tables are declared with a ``LOCATION``, so they are external: dropping one leaves its files.
Inserts append (a rerun stores rows twice) and bind columns by position.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.csv import TRIP_CSV_OPTIONS
from tripmart.operators.aggregates import pickup_day
from tripmart.plans import mart as mart_plan
from tripmart.plans.common import CodeTables
from tripmart.schemas import NARROW_FIELDS, TRIP_COLUMNS, trip_ddl
from tripmart.workspace import unique_name

CODE_TABLES = ("vendor", "rate", "payment")


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _options_sql(options: dict[str, str]) -> str:
    return ", ".join(f"{_sql_str(k)} = {_sql_str(v)}" for k, v in options.items())


def create_database(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create a database whose tables live under ``location``; returns its name."""
    name = name or unique_name("taxi")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_str(location)}")
    return name


def declare_trip_csv_table(spark: SparkSession, db: str, csv_path: str, table: str = "taxi_data") -> str:
    """An external table of typed trips over the CSV files at ``csv_path`` (files stay in place)."""
    opts = dict(TRIP_CSV_OPTIONS, header="true")
    spark.sql(
        f"CREATE TABLE {db}.{table} {trip_ddl()} USING csv OPTIONS ({_options_sql(opts)}) "
        f"LOCATION {_sql_str(csv_path)}"
    )
    return f"{db}.{table}"


def declare_narrow_csv_table(spark: SparkSession, db: str, csv_path: str, table: str = "taxi_data_part") -> str:
    """An external table of the first three CSV fields as text, over the same files.

    It is declared without header skipping, which is switched on afterwards.
    """
    cols = ", ".join(f"{c} STRING" for c in NARROW_FIELDS)
    opts = {k: v for k, v in TRIP_CSV_OPTIONS.items() if not k.startswith("timestamp")}
    spark.sql(
        f"CREATE TABLE {db}.{table} ({cols}) USING csv OPTIONS ({_options_sql(opts)}) "
        f"LOCATION {_sql_str(csv_path)}"
    )
    enable_header_skipping(spark, f"{db}.{table}")
    return f"{db}.{table}"


def enable_header_skipping(spark: SparkSession, table: str) -> None:
    """Skip the first line of every file of an existing CSV table."""
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('header' = 'true')")
    spark.sql(f"REFRESH TABLE {table}")


def register_trip_csv_tables(spark: SparkSession, csv_path: str, db_location: str) -> DataFrame:
    """Declare both CSV tables in a new database and report ``(table_name, row_count)``."""
    db = create_database(spark, db_location)
    wide = declare_trip_csv_table(spark, db, csv_path)
    narrow = declare_narrow_csv_table(spark, db, csv_path)
    return spark.sql(
        f"SELECT 'taxi_data' AS table_name, COUNT(*) AS row_count FROM {wide} "
        f"UNION ALL SELECT 'taxi_data_part', COUNT(*) FROM {narrow}"
    )


def declare_orc_table(spark: SparkSession, table: str, columns_ddl: str, location: str,
                      partitioned_by: str | None = None) -> str:
    """An empty columnar (ORC) table at ``location``."""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {table} {columns_ddl} USING orc{part} LOCATION {_sql_str(location)}")
    return table


def code_rows(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    """A code table from literal ``(id, name)`` rows, as a local relation of known size."""
    if not rows:
        return spark.createDataFrame([], "id INT, name STRING")
    values = ", ".join(f"({int(i)}, {_sql_str(str(n))})" for i, n in rows)
    return spark.sql(f"SELECT CAST(id AS INT) AS id, CAST(name AS STRING) AS name FROM VALUES {values} AS t(id, name)")


def insert_by_position(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to ``table`` binding columns by position, through ``WITH ... INSERT INTO``."""
    view = unique_name("rows")
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(f"WITH t AS (SELECT * FROM {view}) INSERT INTO {table} SELECT * FROM t")
    finally:
        spark.catalog.dropTempView(view)


def load_code_tables(spark: SparkSession, codes: CodeTables, location: str) -> DataFrame:
    """Declare the three code tables in ORC under ``location`` and fill them from one union of all
    code rows (tagged by table), each by column position; read every row back as
    ``(code_table, id, name)``. Duplicates are kept and loading again appends."""
    db = create_database(spark, location)
    sources = {"vendor": codes.vendors, "rate": codes.rates, "payment": codes.payments}
    union = None
    for name in CODE_TABLES:
        rows = sources[name].select(F.lit(name).alias("code_table"), F.col("id").cast("int"), F.col("name").cast("string"))
        union = rows if union is None else union.unionAll(rows)
    reads = []
    for name in CODE_TABLES:
        table = declare_orc_table(spark, f"{db}.{name}", "(id INT, name STRING)", f"{location}/{name}")
        insert_by_position(spark, table, union.where(F.col("code_table") == F.lit(name)).select("id", "name"))
        reads.append(spark.table(table).select(F.lit(name).alias("code_table"), "id", "name"))
    out = reads[0]
    for r in reads[1:]:
        out = out.unionAll(r)
    return out


def orc_roundtrip(spark: SparkSession, trips: DataFrame, location: str) -> DataFrame:
    """Append trips to a new ORC trip table at ``location``; read it back by qualified name."""
    db = create_database(spark, location)
    table = declare_orc_table(spark, f"{db}.trip", trip_ddl(), f"{location}/trip")
    trips.select(*TRIP_COLUMNS).write.insertInto(table)
    return spark.table(table)


def declare_partitioned_trips(spark: SparkSession, location: str) -> str:
    """An ORC trip table partitioned by pickup day ``dt`` in a new database."""
    db = create_database(spark, location)
    return declare_orc_table(spark, f"{db}.trip_part", trip_ddl("dt DATE"), f"{location}/trip_part", "dt")


def load_day_partition(spark: SparkSession, table: str, source: DataFrame, day: str | _dt.date) -> None:
    """Append the trips picked up on ``day`` to the static partition ``dt = day``, in few files of a reasonable size."""
    d = _dt.date.fromisoformat(str(day))
    view = unique_name("src")
    source.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT INTO {table} PARTITION (dt = DATE'{d.isoformat()}') "
            f"SELECT /*+ REBALANCE */ {', '.join(TRIP_COLUMNS)} FROM {view} "
            f"WHERE tpep_pickup_datetime >= TIMESTAMP_NTZ'{d.isoformat()} 00:00:00' "
            f"AND tpep_pickup_datetime < TIMESTAMP_NTZ'{(d + _dt.timedelta(days=1)).isoformat()} 00:00:00'"
        )
    finally:
        spark.catalog.dropTempView(view)


def load_all_partitions(table: str, source: DataFrame) -> None:
    """Append every trip to the partition of its pickup day (NULL day: the default partition).

    Rows are rebalanced by day before the write: adaptive execution gathers each day into few
    files of a reasonable size and splits a day holding a large share of all trips over several
    tasks, instead of every input task writing a small file into every day.
    """
    source.select(*TRIP_COLUMNS, pickup_day().alias("dt")).hint("rebalance", "dt").write.insertInto(table)


def load_clustered_partitions(table: str, source: DataFrame) -> None:
    """Like :func:`load_all_partitions`, with the trips of each file in order of pickup zone and time.

    ORC keeps the smallest and largest zone of every 10,000 rows, so a filter on ``pulocation_id`` reads little of a large day.
    """
    trips = source.select(*TRIP_COLUMNS, pickup_day().alias("dt")).hint("rebalance", "dt")
    trips.sortWithinPartitions("dt", "pulocation_id", "tpep_pickup_datetime").write.insertInto(table)


def mart_from_partitions(spark: SparkSession, table: str, codes: CodeTables,
                         first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """The labelled daily mart over days ``first``..``last``; only those partitions are read."""
    f = _dt.date.fromisoformat(str(first))
    la = _dt.date.fromisoformat(str(last))
    trips = spark.table(table).where(
        (F.col("dt") >= F.lit(f.isoformat()).cast("date")) & (F.col("dt") <= F.lit(la.isoformat()).cast("date"))
    )
    aggregate = mart_plan.daily_aggregate(trips)
    return mart_plan.label(aggregate, codes)


# ---- queries over a folder of tables --------------------------------------------------------

def trip_orc_roundtrip_query(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    from tripmart.tables import read_table
    from tripmart.workspace import new_dir

    return orc_roundtrip(spark, read_table(spark, tables, "trip_records"), location or new_dir(spark, "taxi-db"))


def dimension_tables_load_query(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    from tripmart.plans.common import code_tables
    from tripmart.workspace import new_dir

    return load_code_tables(spark, code_tables(spark, tables), location or new_dir(spark, "code-db"))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

TRIP_ORC_ROUNDTRIP_SQL = "SELECT * FROM trip_records"

DIMENSION_TABLES_LOAD_SQL = """
SELECT 'vendor' AS code_table, id, name FROM vendor_codes
UNION ALL SELECT 'rate', id, name FROM rate_codes
UNION ALL SELECT 'payment', id, name FROM payment_codes"""
