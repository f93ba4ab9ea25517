"""Running reports over a stream of trip messages.

All reports keep their state in Spark's state store (one row per group: payment code and day,
or the mart's four keys), with offsets and state in a checkpoint folder, so a stopped job
resumes where it left off without losing or double-counting messages. No watermark is set:
groups never close, so a late trip still raises its old day. The state is bounded by the number
of codes times days, not by the number of messages.

Each micro-batch re-emits the whole current result (complete mode). The payment report goes to a
topic, one message per row and no key, from which :func:`start_report_consumer` keeps the newest
count of each group, so a batch published twice does no harm. Other results go to a folder with one
sub-folder per batch id, written with overwrite so a replayed batch replaces its own output instead of
adding to it. Pair each output folder with one checkpoint: a new checkpoint restarts batch ids at 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.json import decode_trips
from tripmart.functions.money import cents, dollars
from tripmart.operators import joins
from tripmart.operators.aggregates import pickup_day
from tripmart.plans.common import CodeTables
from tripmart.plans.mart import MART_COLUMNS
from tripmart.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tripmart.sources.topic import Topic
from tripmart.workspace import is_on_local_disk, unique_name

DEFAULT_TRIGGER = "10 seconds"

# How Spark writes checkpoint files. On a local disk without Hadoop's native library, its default starts a shell command for
# every look at a file, which takes longer than writing the few offsets and counts of a batch.
_CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
_BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_ARCHIVE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass
class RunOptions:
    """How a streaming job runs.

    ``checkpoint``: folder for offsets and state (reuse it to resume).
    ``until_caught_up``: process what is available, then stop (``availableNow``); otherwise run
    every ``trigger`` until stopped.
    ``state_partitions``: shards of the running state, fixed at the first start. The state has
    one row per group (codes times days), so a few shards serve any input rate; input is still
    read and pre-aggregated by as many tasks as the topic has partitions or files.
    ``starting_offsets``: "earliest", or "latest" to leave out what is on the topic when the job first starts. A
    restart always goes on from the checkpoint.
    """

    checkpoint: str
    until_caught_up: bool = True
    trigger: str = DEFAULT_TRIGGER
    max_messages_per_batch: int | None = None
    state_partitions: int | None = 4
    starting_offsets: str = "earliest"


# ---- plans ----------------------------------------------------------------------------------

def source_messages(spark: SparkSession, source: Topic, run: RunOptions) -> DataFrame:
    """The messages of a topic from where the job starts or goes on."""
    return source.read_stream(spark, run.max_messages_per_batch, run.starting_offsets, f"{run.checkpoint}/first-start")


def decoded_trips(messages: DataFrame) -> DataFrame:
    """Typed trips of a (streaming) DataFrame of messages."""
    return decode_trips(messages)


def running_counts(trips: DataFrame) -> DataFrame:
    """Trips per payment code and pickup day; NULL in either is its own group."""
    return trips.groupBy("payment_type", pickup_day().alias("dt")).agg(F.count(F.lit(1)).alias("cnt"))


def payment_report(counts: DataFrame, payments: DataFrame) -> DataFrame:
    """Counts labelled with payment names. The names are attached after aggregating, so the join
    sees one row per code and day; :func:`sorted_report` adds up codes that share a name."""
    return joins.attach_payment(counts, payments).select(F.col("payment_name").alias("name"), "cnt", "dt")


def sorted_report(batch: DataFrame) -> DataFrame:
    """A report snapshot as JSON ``value`` text, one per payment name and day and in that order. It is
    small, so it is sorted in a single task rather than with a sampled range shuffle."""
    totals = batch.repartition(1).groupBy("name", "dt").agg(F.expr("sum(cnt) AS cnt"))
    return totals.sortWithinPartitions("name", "dt").selectExpr("to_json(struct(name, cnt, dt)) AS value")


def running_mart_state(trips: DataFrame) -> DataFrame:
    """Running sums behind the daily mart: exact cents and tip counts per mart key."""
    return (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", "payment_type", "ratecode_id", pickup_day().alias("dt"))
        .agg(
            F.sum(cents(F.col("total_amount"))).alias("amount_cents"),
            F.sum(cents(F.col("tip_amount"))).alias("tip_cents"),
            F.count("tip_amount").alias("tip_n"),
        )
    )


def mart_from_state(state: DataFrame, codes: CodeTables) -> DataFrame:
    """The labelled daily mart from its running sums."""
    aggregate = state.select(
        "dt", "vendor_id", "payment_type", "ratecode_id",
        dollars(F.col("amount_cents")).alias("sum_amount"),
        (dollars(F.col("tip_cents")) / F.col("tip_n")).alias("avg_tips"),
    )
    return joins.attach_star(aggregate, codes.vendors, codes.rates, codes.payments).select(*MART_COLUMNS)


# ---- sinks ----------------------------------------------------------------------------------

def snapshot_writer(path: str, fmt: str = "parquet",
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    options: dict[str, str] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        writer = out.write.mode("overwrite")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def _start(df: DataFrame, run: RunOptions, mode: str, sink_fn=None, topic: Topic | None = None,
           name: str = "report") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint).queryName(
        unique_name(name)
    )
    writer = writer.trigger(availableNow=True) if run.until_caught_up else writer.trigger(processingTime=run.trigger)
    if topic is not None and topic.is_kafka:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers).option(
            "topic", topic.name
        )
        for k, v in topic.kafka_options.items():
            writer = writer.option(k, v)
    else:
        writer = writer.foreachBatch(sink_fn)
    return _start_with_settings(df.sparkSession, writer, run)


def _start_with_settings(spark: SparkSession, writer, run: RunOptions) -> StreamingQuery:
    """Start a query whose state has ``run.state_partitions`` shards (kept in the checkpoint for later runs).

    The state is one row per group, bounded by the key domain (codes times days), so a few shards
    suffice however many messages arrive. A checkpoint on a local disk is written through Hadoop's ``FileSystem``, unless the
    session names another way. The session's settings are restored right after the start.
    """
    settings = {} if run.state_partitions is None else {"spark.sql.shuffle.partitions": str(run.state_partitions)}
    if spark.conf.get(_CHECKPOINT_FILES, None) is None and is_on_local_disk(spark, run.checkpoint):
        settings[_CHECKPOINT_FILES] = _BY_FILE_SYSTEM
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def latest_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """The rows of the newest batch under a snapshot folder (partition pruning on batch_id)."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    all_batches = reader.load(path)
    last = all_batches.select(F.max("batch_id")).first()[0]
    return all_batches.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _run(query: StreamingQuery, run: RunOptions) -> StreamingQuery:
    if run.until_caught_up:
        query.awaitTermination()
    return query


def foreach_batch(messages: DataFrame, run: RunOptions, sink: Callable[[DataFrame, int], None], name: str) -> StreamingQuery:
    """Hand each batch of new messages to ``sink``, which must bear a batch that comes again."""
    return _run(_start(messages, run, "append", sink, None, name), run)


# ---- jobs -----------------------------------------------------------------------------------

def console_preview(batch: DataFrame, batch_id: int) -> None:
    """A ``foreachBatch`` function printing the whole snapshot, untruncated, for watching a job."""
    print(f"-- batch {batch_id}")
    batch.show(batch.count(), truncate=False)


def start_payment_report(spark: SparkSession, source: Topic, payments: DataFrame, run: RunOptions,
                         out: Topic | None) -> StreamingQuery:
    """Running trips per payment name and day, re-published as JSON after every batch.

    ``out`` is the report topic; ``None`` prints each sorted snapshot to the console instead. Offsets on a file topic rise
    with the batches and are the same when a batch is published again.
    """
    messages = source_messages(spark, source, run)
    report = payment_report(running_counts(decoded_trips(messages)), payments)
    if out is None:
        def sink(batch: DataFrame, batch_id: int) -> None:
            console_preview(sorted_report(batch), batch_id)
    else:
        def sink(batch: DataFrame, batch_id: int) -> None:
            # As decimals and next to a row number, both stay parameters of the generated code. As plain numbers they would
            # become part of it, and every batch would compile its own.
            first, now = (f"CAST({n} AS DECIMAL(20))" for n in (batch_id << 32, time_ns() // 1000))
            out.publish(sorted_report(batch).selectExpr(
                "value", f"CAST({first} + monotonically_increasing_id() AS BIGINT) AS offset",
                f"timestamp_micros(CAST({now} + 0 * monotonically_increasing_id() AS BIGINT)) AS timestamp"))
    return _run(_start(report, run, "complete", sink, None, "payment_report"), run)


def newest_report(messages: DataFrame) -> DataFrame:
    """``(name, dt, cnt, value)`` of the newest message per payment name and day of a (streaming) report topic.

    Counts are replaced, never added up, so messages may be repeated and old ones may have expired.
    """
    row = F.from_json(F.col("value").cast("string"), "name string, cnt bigint, dt date")
    newest = F.max_by(F.struct(row["cnt"].alias("cnt"), F.col("value").cast("string").alias("value")), F.struct("timestamp", "offset"))
    return messages.groupBy(row["name"].alias("name"), row["dt"].alias("dt")).agg(newest.alias("newest")).select(
        "name", "dt", "newest.*")


def start_report_consumer(spark: SparkSession, report: Topic, run: RunOptions, out_path: str) -> StreamingQuery:
    """Follow a report topic and write the current count per payment name and day after every batch."""
    counts = newest_report(source_messages(spark, report, run)).drop("value")
    return _run(_start(counts, run, "complete", snapshot_writer(out_path), None, "report_consumer"), run)


def start_running_counts(spark: SparkSession, source: Topic, run: RunOptions, out_path: str) -> StreamingQuery:
    """Running trips per payment code and day, whole result written after every batch."""
    counts = running_counts(decoded_trips(source_messages(spark, source, run)))
    return _run(_start(counts, run, "complete", snapshot_writer(out_path), None, "running_counts"), run)


def start_live_mart(spark: SparkSession, source: Topic, codes: CodeTables, run: RunOptions,
                    out_path: str) -> StreamingQuery:
    """The labelled daily mart kept current from the stream; labelled whole after every batch."""
    state = running_mart_state(decoded_trips(source_messages(spark, source, run)))
    sink = snapshot_writer(out_path, transform=lambda batch: mart_from_state(batch, codes))
    return _run(_start(state, run, "complete", sink, None, "live_mart"), run)


def start_trip_archive(spark: SparkSession, source: Topic, run: RunOptions, out_path: str) -> StreamingQuery:
    """Every decoded message appended as JSON, one folder per batch id (a replay overwrites it)."""
    trips = decoded_trips(source_messages(spark, source, run))
    sink = snapshot_writer(out_path, "json", options={"timestampNTZFormat": _ARCHIVE_TS_FORMAT,
                                                      "ignoreNullFields": "true"})
    return _run(_start(trips, run, "append", sink, None, "trip_archive"), run)


def read_trip_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived trips read back with the 18-column schema."""
    return (
        spark.read.schema(TRIP_SCHEMA)
        .option("timestampNTZFormat", _ARCHIVE_TS_FORMAT)
        .json(path)
        .select(*TRIP_COLUMNS)
    )
