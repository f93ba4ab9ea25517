"""Loading a topic of trip messages into the day-partitioned trip table, every distinct payload once.

Messages are resent, sometimes long after the first copy, and a batch may run again after a crash or in a new job. So each
stored trip carries the SHA-256 of its payload. Equal payloads have the same pickup day, so a batch is compared with the
partitions of its own days only, and this index grows and ages with the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.json import decode_trips
from tripmart.operators.aggregates import pickup_day
from tripmart.operators.append import append_missing
from tripmart.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tripmart.sources.topic import Topic
from tripmart.streaming.live import RunOptions, foreach_batch, source_messages

# Stored beside the 18 trip columns: the payload's SHA-256 and the pickup day.
LOADED_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("payload_sha256", T.BinaryType()), T.StructField("dt", T.DateType())])

REJECTED_SCHEMA = "msg_offset bigint, value binary, topic_partition int"


def load_messages(messages: DataFrame, table: str, quarantine: str) -> None:
    """Load a finite set of messages; loading any of them again adds nothing.

    Trips go to the ORC table at ``table``, partitioned by pickup day ``dt``. Payloads that are no JSON object go to the
    Parquet table at ``quarantine`` with their partition and offset.
    """
    found = decode_trips(messages, keep=["partition", "offset", "value"], is_trip="is_trip")
    # Several steps read the cached rows. They need the hash of a trip's payload, and the payload itself only of the others.
    found = found.select(
        "partition", "offset", "is_trip", *TRIP_COLUMNS, F.when(F.col("is_trip"), F.unhex(F.sha2("value", 256))).alias("payload_sha256"),
        pickup_day().alias("dt"), F.when(~F.col("is_trip"), F.col("value")).alias("value")).persist()
    try:
        trips = found.filter("is_trip").select(*TRIP_COLUMNS, "payload_sha256", "dt")
        append_missing(trips, table, ["payload_sha256"], "dt")
        rejected = found.filter("NOT is_trip").select(
            F.col("offset").alias("msg_offset"), "value", F.col("partition").alias("topic_partition"))
        append_missing(rejected, quarantine, ["topic_partition", "msg_offset"], "topic_partition", "parquet")
    finally:
        found.unpersist()


def start_trip_load(spark: SparkSession, source: Topic, run: RunOptions, table: str, quarantine: str) -> StreamingQuery:
    """Load a topic as it arrives. One job at a time may write to a table."""
    return foreach_batch(source_messages(spark, source, run), run, lambda batch, _: load_messages(batch, table, quarantine), "trip_load")


def loaded_trips(spark: SparkSession, table: str) -> DataFrame:
    """The loaded trips: the 18 trip columns and ``dt``. Filters on ``dt`` choose the partitions to read."""
    return spark.read.schema(LOADED_SCHEMA).orc(table).select(*TRIP_COLUMNS, "dt")


def rejected_messages(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(REJECTED_SCHEMA).parquet(quarantine)
