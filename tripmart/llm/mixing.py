"""Interleave the sources of a corpus so that every stretch of it holds them in target proportions.

Documents of a source are shuffled and cut into blocks, and every slot of the mixed order takes one block. If slots
could be shared, each would be split between the sources that still have blocks, by their target weights. A block may
not come before the slot in which its turn would begin then, and is due when it would end. Always taking the released
block with the earliest deadline keeps every source within one block of its target at every point
(proportionate-fair scheduling).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from heapq import heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import FILE, ROW, ROW_KEY, in_files, stored, with_row_key
from tripmart.operators.ordering import with_position
from tripmart.tables import read_table

BLOCK_ROWS = 100

# Slots planned at once, which bounds the memory of planning.
_STRETCH = 1 << 17

# Turns that begin or end this close to a slot's edge do so at the edge.
_ROUNDING = 1e-6


def mixing_slots(blocks: list[int], weights: list[float], stretch: int = _STRETCH) -> Iterator[tuple[int, list[int], list[int]]]:
    """For stretches of slots: the first slot, and the source and the block that each slot takes.

    ``blocks`` has the number of blocks of each source, at least one. When a source runs out, the others go on in the
    proportions of their weights.
    """
    sizes, shares = np.array(blocks, np.int64), np.array(weights, float) / sum(weights)
    # Were no source to run out, source i would end at time ends[i]; "filled" has the slots filled by then.
    ends = sizes / shares
    order = np.argsort(ends, kind="stable")
    going_on = np.append(np.cumsum(shares[order][::-1])[::-1][1:], 0.0)
    times = np.append(0.0, ends[order])
    filled = np.append(0.0, np.cumsum(sizes[order]) + ends[order] * going_on)
    total, slot, released = int(sizes.sum()), 0, np.zeros(len(sizes), np.int64)
    ready: list[tuple[int, int, int]] = []  # (deadline, source, block)
    while slot < total:
        until = min(slot + stretch, total)
        upto = sizes if until == total else np.minimum(sizes, np.ceil(shares * np.interp(until, filled, times)).astype(np.int64))
        new = np.maximum(upto - released, 0)
        source = np.repeat(np.arange(len(sizes)), new)
        block = np.arange(len(source)) - np.repeat(np.cumsum(new) - new - released, new)
        begin = np.floor(np.interp(block / shares[source], times, filled) + _ROUNDING).astype(np.int64)
        due = np.ceil(np.interp((block + 1) / shares[source], times, filled) - _ROUNDING).astype(np.int64)
        by_begin = np.argsort(begin, kind="stable")
        waiting = list(zip(begin[by_begin].tolist(), due[by_begin].tolist(), source[by_begin].tolist(), block[by_begin].tolist()))
        released, at, first, taken = released + new, 0, slot, []
        while slot < until and (ready or at < len(waiting)):
            while at < len(waiting) and (waiting[at][0] <= slot or not ready):
                heappush(ready, waiting[at][1:])
                at += 1
            taken.append(heappop(ready))
            slot += 1
        for block_waiting in waiting[at:]:
            heappush(ready, block_waiting[1:])
        yield first, [i for _, i, _ in taken], [j for _, _, j in taken]


def mixing_plan(spark: SparkSession, blocks: list[int], weights: list[float]) -> DataFrame:
    """``(lane, block, slot)`` for every block. One task plans all slots, since each depends on those before it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            for first, lanes, taken in mixing_slots(blocks, weights):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lanes, pa.int32()), pa.array(taken, pa.int64()), pa.array(range(first, first + len(taken)), pa.int64())],
                    ["lane", "block", "slot"])

    return stored(spark.range(0, 1, 1, 1).mapInArrow(run, "lane int, block bigint, slot bigint"), "mix-plan")


def mixing_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs (doc_id, source, ...)`` with its place in the mixed order; no row is dropped.

    ``weights`` gives target weights by source. Without it, a source weighs the square root of its number of rows,
    so that small sources come more often than their size gives. A null source is a source of its own; sources
    without a positive weight get the smallest given one. Rows of a source are ordered by a hash of doc_id, ties by
    place in the files. ``position`` rises over the mixed order, with gaps only where a source's last block is
    short. Other columns are ignored. An empty table gives no rows.
    """
    rows = stored(with_row_key(docs.select("doc_id", "source")), "mix-rows")
    spark = docs.sparkSession
    sizes = [(r.source, r.n) for r in rows.groupBy("source").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "source").collect()]
    counts = [n for _, n in sizes]
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    least = min(given.values(), default=1.0)
    wanted = [given.get(s, least) for s, _ in sizes] if weights else [n ** 0.5 for n in counts]
    plan = mixing_plan(spark, [-(-n // block_rows) for n in counts], wanted)

    starts = accumulate(counts, initial=0)
    lanes = spark.createDataFrame(
        [(s, i, start) for i, ((s, _), start) in enumerate(zip(sizes, starts))], "lane_source string, lane int, start bigint")
    laned = rows.join(F.broadcast(lanes), F.col("source").eqNullSafe(F.col("lane_source"))).drop("lane_source")
    ranked = with_position(laned, [F.col("lane"), F.xxhash64("doc_id"), F.col(FILE), F.col(ROW)], "place").withColumn(
        "rank", F.col("place") - 1 - F.col("start")).withColumn("block", F.expr(f"rank DIV {int(block_rows)}"))
    return ranked.join(plan, ["lane", "block"]).select(
        "doc_id", "source", "block", "slot",
        F.expr(f"slot * {int(block_rows)} + rank % {int(block_rows)}").alias("position"), *ROW_KEY)


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns of ``docs``, stored row by row in the mixed order."""
    docs = in_files(docs)
    order = mixing_order(docs, weights, block_rows).select(*ROW_KEY, F.col("position").alias("__position"))
    return with_row_key(docs).join(order, ROW_KEY).repartitionByRange("__position").sortWithinPartitions(
        "__position").drop("__position", *ROW_KEY)


def mixing_order_query(spark: SparkSession, tables: str) -> DataFrame:
    return mixing_order(read_table(spark, tables, "documents")).drop(*ROW_KEY)
