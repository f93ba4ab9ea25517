"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from deletion variants: a fingerprint is cut into two segments, so that of two fingerprints with
at most two differing bits one segment differs by at most one. Every segment is indexed once per bit, with that bit
cleared; two segments that differ by at most one bit share such a variant. Equal variants meet and are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.components import connected_components
from tripmart.llm.frames import FILE, ROW, attach_groups, in_files, in_small_batches, stored, with_row_key, without_rows
from tripmart.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text over XXH64 hashes of its word shingles, as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII whitespace and repeated shingles count each time. A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column of :func:`fingerprint` values of a text column."""

    @F.arrow_udf("bigint")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(text.as_py(), words) for text in batch], pa.int64())

    return scan(text.cast("binary"))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` with at most ``max_bits`` differing bits.

    Variants that two fingerprints share give a candidate pair, which is verified. Where more share one, as in a
    large group of near copies, pairs would grow with the square of the group. Its members are instead linked
    through every value one bit away from them: two fingerprints differ by at most two bits exactly when they
    have such a value in common, and at most 65 fingerprints share one.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    segment = F.expr("IF(bit < 32, fp & 4294967295L, shiftrightunsigned(fp, 32))")
    variants = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fp", segment.alias("segment"), "bit").select(
        "fp", F.expr("(segment & ~shiftleft(1L, bit % 32)) | shiftleft(CAST(bit AS BIGINT), 32)").alias("variant"))
    same = Window.partitionBy("variant")
    shared = stored(
        variants.select("fp", F.count("*").over(same).alias("n"), F.min("fp").over(same).alias("low")).filter("n > 1"),
        "variants")
    pairs = shared.filter("n = 2 AND fp != low").filter(F.bit_count(F.expr("fp ^ low")) <= max_bits)
    crowd = shared.filter("n > 2").select("fp").distinct()
    return pairs.select(F.col("fp").alias("a"), F.col("low").alias("b")).unionByName(_crowd_links(crowd, max_bits)).distinct()


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    if max_bits == 2:  # itself and the 64 values one bit away
        steps = "transform(sequence(0, 64), bit -> IF(bit = 64, fp, fp ^ shiftleft(1L, bit)))"
        near = crowd.select("fp", F.lit(0).alias("bit"), F.explode(F.expr(steps)).alias("value"))
    else:  # the fingerprint with one bit cleared: only fingerprints that differ in this bit alone share it
        near = crowd.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).withColumn(
            "value", F.expr("fp & ~shiftleft(1L, bit)"))
    low = F.min("fp").over(Window.partitionBy("bit", "value"))
    return near.select(F.col("fp").alias("a"), low.alias("b")).filter("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs (doc_id, text, ...)``: its fingerprint and its component of near-duplicates.

    ``component_id`` is the smallest doc_id among all rows that can be reached over links of at most ``max_bits``
    differing bits, and ``kept`` marks one row of each component: that with this id, the first stored if several
    have it. Null texts and texts without words share fingerprint 0. A null doc_id is never the smallest unless
    the component has no other. Other columns are ignored. An empty table gives no rows.
    """
    in_small_batches(docs.sparkSession)
    rows = stored(
        with_row_key(docs.select("doc_id", "text")).select(
            F.col("doc_id").cast("bigint").alias("doc_id"), FILE, ROW, fingerprints(F.col("text"), shingle_words).alias("fp")),
        "fingerprints")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", FILE, ROW)
    prints = stored(rows.groupBy("fp").agg(F.min(first).alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    linked = connected_components(close_pairs(prints.select("fp"), max_bits))
    rooted = stored(
        prints.join(linked.select(F.col("node").alias("fp"), "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp")),
        "rooted-fingerprints")
    lowest = rooted.groupBy("root").agg(F.min("first").alias("low"), F.count("*").alias("members"))
    groups = attach_groups(rooted, lowest, "root", "members").select("fp", "n", "low")
    return attach_groups(rows, groups, "fp", "n").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("low.doc_id").alias("component_id"),
        ((F.col(f"low.{FILE}") == F.col(FILE)) & (F.col(f"low.{ROW}") == F.col(ROW))).alias("kept"),
        FILE, ROW,
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates, all columns unchanged."""
    docs = in_files(docs)
    return without_rows(docs, near_duplicates(docs, shingle_words, max_bits).filter("NOT kept"))


def near_duplicates_query(spark: SparkSession, tables: str) -> DataFrame:
    return near_duplicates(read_table(spark, tables, "documents")).drop(FILE, ROW)
