"""Exact duplicates of texts, found with a cuckoo-filter index over live digests.

The index is a table with one row per distinct text: its SHA-256 digest, how many live rows carry it and
the row that stays. :func:`update_index` merges new rows and deletions into it. Every task holds the filter of
its share of the digests: a digest that misses the filter is new; a hit is compared with the full digests stored
in the two buckets it may lie in. A filter that overflows is rebuilt at twice the size from its stored digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import FILE, ROW, attach_groups, in_files, stored, with_row_key, without_rows
from tripmart.tables import read_table

INDEX_SCHEMA = "digest binary, keep_id bigint, keep_file bigint, keep_row bigint, copies bigint"
_ARROW_SCHEMA = pa.schema([("digest", pa.binary())] + [
    (name, pa.int64()) for name in ("keep_id", "keep_file", "keep_row", "copies")])

# Digests a task gathers before it hands them on; bounds the memory of the step before the shuffle.
COMBINE_LIMIT = 200_000
_OUTPUT_ROWS = 20_000


class CuckooIndex:
    """A cuckoo filter whose slots also point at the full digest that each mark stands for."""

    SLOTS = 4
    MAX_MOVES = 100

    def __init__(self, buckets: int = 256):
        self.digests: dict[int, bytes] = {}  # stored keys by entry number
        self._next = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._marks = [0] * (buckets * self.SLOTS)  # 0 is an empty slot
        self._entries = [0] * (buckets * self.SLOTS)

    def _home(self, digest: bytes) -> tuple[int, int]:
        mark = int.from_bytes(digest[8:10], "big") or 1
        return int.from_bytes(digest[:8], "big") & (self.buckets - 1), mark

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def _slot(self, digest: bytes) -> int | None:
        bucket, mark = self._home(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self._marks[slot] == mark and self.digests[self._entries[slot]] == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> int | None:
        """The entry number of a live digest, or None."""
        slot = self._slot(digest)
        return None if slot is None else self._entries[slot]

    def insert(self, digest: bytes) -> int:
        """Add a digest that is not live yet; returns its entry number."""
        entry, self._next = self._next, self._next + 1
        self.digests[entry] = digest
        if not self._place(digest, entry):
            self._resize()
        return entry

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; False if it was not live."""
        slot = self._slot(digest)
        if slot is None:
            return False
        del self.digests[self._entries[slot]]
        self._marks[slot] = 0
        return True

    def _place(self, digest: bytes, entry: int) -> bool:
        bucket, mark = self._home(digest)
        for move in range(self.MAX_MOVES):
            for b in (bucket, self._other(bucket, mark)):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self._marks[slot]:
                        self._marks[slot], self._entries[slot] = mark, entry
                        return True
            # Both buckets are full: take a slot and find another place for its owner.
            slot = bucket * self.SLOTS + move % self.SLOTS
            self._marks[slot], mark = mark, self._marks[slot]
            self._entries[slot], entry = entry, self._entries[slot]
            bucket = self._other(bucket, mark)
        return False

    def _resize(self) -> None:
        placed = False
        while not placed:
            self._clear(self.buckets * 2)
            placed = all(self._place(digest, entry) for entry, digest in self.digests.items())


def _batches(index: CuckooIndex, state: dict[int, list]) -> Iterator[pa.RecordBatch]:
    entries = list(index.digests)
    for at in range(0, len(entries), _OUTPUT_ROWS):
        rows = [(index.digests[e], *(state[e][0] or (None, None, None)), state[e][1]) for e in entries[at:at + _OUTPUT_ROWS]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def _order(row: tuple) -> tuple:
    """Rows by doc_id; a row without one comes before all others, ties go by place in the files."""
    return (row[0] is not None, row[0] or 0, row[1], row[2])


def _merge(batches: Iterable[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Merge index rows by digest; without a ``limit`` all rows of a digest are here and dead digests go."""
    index, state = CuckooIndex(), {}
    for batch in batches:
        for digest, *row, copies in zip(*(column.to_pylist() for column in batch.columns)):
            entry = index.find(digest)
            if entry is None:
                entry = index.insert(digest)
                state[entry] = [None, 0]
            held = state[entry]
            held[1] += copies
            if copies > 0 and (held[0] is None or _order(row) > _order(held[0])):
                held[0] = row
        if limit and len(state) >= limit:
            yield from _batches(index, state)
            index, state = CuckooIndex(), {}
    if not limit:
        for digest in [index.digests[e] for e, (_, copies) in state.items() if copies <= 0]:
            index.delete(digest)
    yield from _batches(index, state)


def update_index(changes: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The index after ``changes``: rows of ``INDEX_SCHEMA``, with negative ``copies`` for deletions.

    A digest leaves the index with its last live copy. ``keep_*`` names the inserted row with the greatest id
    since the digest became live, even if that row is among the deleted: :func:`delete_rows` names a live one instead.
    Every task merges its own rows before the shuffle, so a text that a third of all rows share costs one row per task.
    """
    changes = changes.select("digest", "keep_id", "keep_file", "keep_row", "copies")
    merged = changes.mapInArrow(lambda batches: _merge(batches, COMBINE_LIMIT), INDEX_SCHEMA)
    if index is not None:
        merged = merged.unionByName(index)
    return merged.repartition("digest").mapInArrow(lambda batches: _merge(batches, None), INDEX_SCHEMA)


def delete_rows(index: DataFrame, gone: DataFrame, live: DataFrame) -> DataFrame:
    """``index`` without the rows ``gone``; ``live`` holds the rows that remain. Both are rows of :func:`as_changes`.

    Where the row that stood for its text is deleted, the live row of that text with the greatest id takes its place.
    """
    kept = ["digest", "keep_file", "keep_row"]
    left = stored(update_index(gone.withColumn("copies", -F.col("copies")), index), "digest-index")
    orphans = stored(left.join(gone.select(*kept), kept, "left_semi").select("digest", "copies"), "orphaned-digests")
    heirs = live.join(orphans, "digest", "left_semi").groupBy("digest").agg(
        F.max(F.struct("keep_id", "keep_file", "keep_row")).alias("keep"))
    return left.join(orphans, "digest", "left_anti").unionByName(
        heirs.join(orphans, "digest").select("digest", "keep.*", "copies"))


def as_changes(docs: DataFrame) -> DataFrame:
    """One insertion per row of ``docs``, for :func:`update_index`. A null text counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    return with_row_key(docs.select("doc_id", "text")).select(
        digest.alias("digest"), F.col("doc_id").cast("bigint").alias("keep_id"), F.col(FILE).alias("keep_file"),
        F.col(ROW).alias("keep_row"), F.lit(1).cast("bigint").alias("copies"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text, ...)``: its group of equal texts and whether it stays.

    Texts are equal when identical without any change; null counts as empty. Of equal texts the row with the
    greatest doc_id stays. A null doc_id loses against any other; of rows that share the id too, the one stored
    last stays. Other columns are ignored. An empty table gives no rows.
    """
    rows = stored(as_changes(docs), "digests")
    groups = stored(update_index(rows), "digest-index")
    repeated = groups.filter("copies > 1").select(
        "digest", F.struct("keep_id", "keep_file", "keep_row").alias("keep"), F.col("copies").alias("group_size"))
    own = F.struct("keep_id", "keep_file", "keep_row")
    return (
        attach_groups(rows.drop("copies"), repeated, "digest", "group_size")
        .withColumn("keep", F.coalesce("keep", own))
        .select(
            F.col("keep_id").alias("doc_id"),
            F.col("keep.keep_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            ((F.col("keep.keep_file") == F.col("keep_file")) & (F.col("keep.keep_row") == F.col("keep_row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            F.col("keep_file").alias(FILE),
            F.col("keep_row").alias(ROW),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = in_files(docs)
    return without_rows(docs, exact_duplicates(docs).filter("NOT kept"))


def exact_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    return exact_duplicates(read_table(spark, tables, "documents")).drop(FILE, ROW)
