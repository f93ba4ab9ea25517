"""Trip messages: decoding a topic, auditing its payloads, and publishing trips as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.json import decode_trips, encode_trip_message, is_json_object, payload_text
from tripmart.operators.aggregates import pickup_day
from tripmart.operators.joins import attach_payment
from tripmart.plans.landing import parse_trip_lines
from tripmart.schemas import TRIP_COLUMNS
from tripmart.sources.topic import Topic, header, header_value
from tripmart.tables import read_table
from tripmart.workspace import new_dir


def decode_messages(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The 18 typed trip columns of every message (all NULL for a NULL or junk payload)."""
    return decode_trips(messages, value, keep)


def audit_messages(messages: DataFrame, partition: str = "topic_partition", offset: str = "msg_offset",
                   value: str = "value") -> DataFrame:
    """Per topic partition: messages, NULL payloads, undecodable payloads and repeated payloads.

    A repeat is a payload equal, byte for byte, to the payload of a message with a smaller offset
    anywhere in the topic. Every non-NULL message is either the first copy of its payload or a
    repeat, so a partition's repeats are its non-NULL messages minus the payloads first seen in it.
    Finding each payload's first partition is one aggregation by payload that combines partially
    before the shuffle, so a payload resent a million times costs one row per task; no join on
    payloads is needed.
    """
    base = messages.select(partition, offset, value)
    per_partition = base.groupBy(partition).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col(value).isNull()).alias("n_null"),
        F.count_if(F.col(value).isNotNull() & ~is_json_object(payload_text(F.col(value)))).alias("n_undecodable"),
    )
    first_seen = (
        base.where(F.col(value).isNotNull())
        .groupBy(F.sha2(value, 256))
        .agg(F.min_by(partition, offset).alias(partition))
        .groupBy(partition)
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    return per_partition.join(first_seen, partition, "left").select(
        F.col(partition).cast("int").alias("topic_partition"),
        F.col("n_messages").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.col("n_undecodable").cast("bigint"),
        (F.col("n_messages") - F.col("n_null") - F.coalesce(F.col("n_first"), F.lit(0))).cast("bigint").alias("n_repeat"),
    )


def late_messages(messages: DataFrame, payments: DataFrame, arrival: str = "arrival_ts") -> DataFrame:
    """``(arrival_dt, name, n_late)``: messages per arrival day and payment name that were picked up on an earlier day.

    These are the messages that raise old days in the live report. Messages without a readable pickup are never late;
    missing and unknown payment codes drop out, and codes that share a name count together.
    """
    days = decode_messages(messages, keep=[arrival]).select(F.to_date(arrival).alias("arrival_dt"), pickup_day().alias("dt"), "payment_type")
    late = days.where("dt < arrival_dt").groupBy("arrival_dt", "payment_type").agg(F.count("*").alias("n"))
    return attach_payment(late, payments).groupBy("arrival_dt", F.col("payment_name").alias("name")).agg(F.sum("n").alias("n_late"))


def trip_messages_from_lines(lines: DataFrame) -> DataFrame:
    """One keyless JSON message per CSV record line, with its source file and line as headers."""
    parsed = parse_trip_lines(lines)
    return parsed.select(
        encode_trip_message([F.col(c) for c in TRIP_COLUMNS]).alias("value"),
        F.array(header("source_file", F.col("file_name")), header("source_line", F.col("line_no"))).alias("headers"),
    )


def publish_trip_lines(lines: DataFrame, topic: Topic) -> None:
    """Publish every CSV record line as a trip message on ``topic``."""
    topic.publish(trip_messages_from_lines(lines))


def published_trips(spark: SparkSession, topic: Topic) -> DataFrame:
    """``(source_file, source_line, value)`` of every message on ``topic``."""
    return topic.read(spark).select(
        header_value("headers", "source_file").alias("source_file"),
        header_value("headers", "source_line").cast("bigint").alias("source_line"),
        F.col("value"),
    )


# ---- queries over a folder of tables --------------------------------------------------------

def trip_message_decode_query(spark: SparkSession, tables: str) -> DataFrame:
    return decode_messages(read_table(spark, tables, "trip_messages"), keep=["msg_offset"])


def message_decode_audit_query(spark: SparkSession, tables: str) -> DataFrame:
    return audit_messages(read_table(spark, tables, "trip_messages"))


def late_message_report_query(spark: SparkSession, tables: str) -> DataFrame:
    return late_messages(read_table(spark, tables, "trip_messages"), read_table(spark, tables, "payment_codes"))


def publish_trip_messages_query(spark: SparkSession, tables: str, topic: Topic | None = None) -> DataFrame:
    topic = topic or Topic("trips", path=new_dir(spark, "topic-trips"), file_format="json")
    publish_trip_lines(read_table(spark, tables, "trip_csv_lines"), topic)
    return published_trips(spark, topic)


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ---------------------

MESSAGE_DECODE_AUDIT_SQL = """
WITH t AS (SELECT topic_partition, msg_offset, value, TRY(decode(value)) AS s FROM trip_messages),
m AS (
  SELECT topic_partition, msg_offset, value,
         CASE WHEN s IS NULL THEN FALSE
              WHEN NOT json_valid(s) THEN FALSE
              ELSE json_type(TRY_CAST(s AS JSON)) = 'OBJECT' END AS ok,
         ROW_NUMBER() OVER (PARTITION BY value ORDER BY msg_offset) AS nth
  FROM t)
SELECT topic_partition, COUNT(*) AS n_messages, COUNT(*) FILTER (WHERE value IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND NOT ok) AS n_undecodable,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND nth > 1) AS n_repeat
FROM m GROUP BY topic_partition"""


def _json_field_sql(name: str, dtype: str) -> str:
    path = f"'$.{name}'"
    text = f"json_extract_string(s, {path})"
    kind = f"json_type(s, {path})"
    if dtype == "string":
        return f"{text} AS {name}"
    if dtype == "int":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS INTEGER) END AS {name}"
    if dtype == "double":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END AS {name}"
    return f"TRY_CAST(replace(regexp_replace({text}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS {name}"


def decoded_messages_sql(source: str = "trip_messages", keep: str = "msg_offset") -> str:
    """DuckDB SQL of every message decoded into the 18 trip fields (all NULL for junk)."""
    from tripmart.schemas import TRIP_FIELDS

    cols = ",\n  ".join(_json_field_sql(n, t.simpleString()) for n, t in TRIP_FIELDS)
    return f"""
WITH t AS (SELECT {keep}, TRY(decode(value)) AS raw FROM {source}),
o AS (SELECT {keep}, CASE WHEN raw IS NOT NULL AND json_valid(raw)
                          AND json_type(TRY_CAST(raw AS JSON)) = 'OBJECT' THEN TRY_CAST(raw AS JSON) END AS s FROM t)
SELECT {keep},
  {cols}
FROM o"""


TRIP_MESSAGE_DECODE_SQL = decoded_messages_sql()

LATE_MESSAGE_REPORT_SQL = f"""
SELECT CAST(m.arrival_ts AS DATE) AS arrival_dt, p.name, COUNT(*) AS n_late
FROM ({decoded_messages_sql(keep="arrival_ts")}) m JOIN payment_codes p ON m.payment_type = p.id
WHERE CAST(m.tpep_pickup_datetime AS DATE) < CAST(m.arrival_ts AS DATE)
GROUP BY 1, 2"""
