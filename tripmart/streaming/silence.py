"""Warnings about pickup zones from which a live trip topic carries no more messages.

The clock is the time at which messages arrive, not that of the machine, so a topic gives the same warnings however it is cut
into batches and however often the job is restarted. The state is one row per zone: its last message, and whether its silence
was reported. A timer per zone rings when the clock has moved on far enough, also if nothing more is heard from the zone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripmart.functions.json import decode_trips
from tripmart.sources.topic import Topic
from tripmart.streaming.live import RunOptions, foreach_batch, snapshot_writer, source_messages

SILENCE = timedelta(minutes=30)

_NOTICE = "pulocation_id int, since bigint, resumed bigint"
_STORED = "pulocation_id int, quiet_since timestamp_ntz, resumed_at timestamp_ntz"


def silence_notices(messages: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """A streaming DataFrame ``(pulocation_id, quiet_since, resumed_at)`` of warnings and of their ends.

    A zone gets a warning, without ``resumed_at``, once the clock is ``silence`` past its last message. Its next message gives
    the same row with ``resumed_at``. A silence that begins and ends within one batch gives only that second row. Messages that
    are no trips or name no zone move the clock only.

    Batches should come in order of arrival. A message older than the newest one of its zone in an earlier batch is ignored,
    and one that turns up after the warning that it would have prevented ends that silence. The clock of warnings, not that
    of their ends, counts whole milliseconds.
    """
    # The watermark stays behind the clock by the silence. So it reaches a zone's last message just when a warning is due.
    timed = messages.select("value", "timestamp").withWatermark("timestamp", f"{_micros(silence)} microseconds")
    heard = decode_trips(timed, keep=["timestamp"]).select(
        "pulocation_id", "timestamp", F.unix_micros("timestamp").alias("micros")).dropna(subset=["pulocation_id"])
    notices = heard.groupBy("pulocation_id").applyInPandasWithState(
        _zone_follower(_micros(silence)), _NOTICE, "last bigint, warned boolean", "append",
        GroupStateTimeout.EventTimeTimeout)
    return notices.select("pulocation_id", *[
        F.timestamp_micros(moment).cast("timestamp_ntz").alias(name) for moment, name in (("since", "quiet_since"), ("resumed", "resumed_at"))])


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _zone_follower(silence: int) -> Callable:
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, warned = state.get if state.exists else (None, False)
        heard = [_borders(frame["micros"].to_numpy(), silence) for frame in frames if len(frame)]
        moments = np.unique(np.concatenate([np.array([] if last is None else [last], dtype="int64"), *heard]))
        moments = moments if last is None else moments[moments >= last]
        quiet = np.diff(moments) >= silence
        if warned and len(quiet):
            quiet[0] = True
        notices = [(key[0], since, resumed) for since, resumed in zip(moments[:-1][quiet], moments[1:][quiet])]
        warned, last = warned and not len(quiet), int(moments[-1])
        due = last // 1000
        if not warned and state.getCurrentWatermarkMs() >= due:
            notices.append((key[0], last, None))
            warned = True
        state.update((last, warned))
        if not warned:
            state.setTimeoutTimestamp(due - 1)  # rings once the watermark is past it
        yield pd.DataFrame(notices, columns=["pulocation_id", "since", "resumed"]).astype({"since": "Int64", "resumed": "Int64"})

    return follow


def _borders(moments: np.ndarray, silence: int) -> np.ndarray:
    """The first and last moment in each stretch as long as ``silence``. No other can begin or end one."""
    by_stretch = pd.Series(moments).groupby(moments // silence)
    return np.concatenate([by_stretch.min().to_numpy(), by_stretch.max().to_numpy()])


def start_silence_alerts(spark: SparkSession, source: Topic, run: RunOptions, out_path: str, silence: timedelta = SILENCE) -> StreamingQuery:
    """Follow a topic and write the notices of every batch to a folder of its own under ``out_path``."""
    notices = silence_notices(source_messages(spark, source, run), silence)
    return foreach_batch(notices, run, snapshot_writer(out_path), "silence_alerts")


def quiet_spells(spark: SparkSession, path: str) -> DataFrame:
    """``(pulocation_id, quiet_since, resumed_at)``, one row per silence reported so far; it lasts while ``resumed_at`` is NULL."""
    return spark.read.schema(_STORED).parquet(path).groupBy("pulocation_id", "quiet_since").agg(F.max("resumed_at").alias("resumed_at"))
