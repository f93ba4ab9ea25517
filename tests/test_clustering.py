"""Reading one zone of a large day from a clustered table. The trips are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.plans import warehouse
from tripmart.schemas import TRIP_FIELDS

ROWS, ZONES = 200_000, 250


def _rows_read(found):
    """Rows that the scan of an executed query gave out."""
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_one_zone_is_read_without_most_of_the_day(spark, tmp_path):
    known = {"pulocation_id": F.expr(f"CAST(id % {ZONES} AS INT)"),
             "tpep_pickup_datetime": F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 80000)")}
    trips = spark.range(ROWS).select(*[known.get(n, F.lit(None).cast(t)).alias(n) for n, t in TRIP_FIELDS])
    read = []
    for name, load in (("plain", warehouse.load_all_partitions), ("clustered", warehouse.load_clustered_partitions)):
        table = warehouse.declare_partitioned_trips(spark, str(tmp_path / name))
        load(table, trips)
        found = spark.table(table).filter("dt = DATE'2024-01-01' AND pulocation_id = 7").select("tpep_pickup_datetime")
        assert len(found.collect()) == ROWS // ZONES
        read.append(_rows_read(found))
    assert read[0] == ROWS and read[1] <= 20_000
