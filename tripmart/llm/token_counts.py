"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character. A forward pass keeps, per
character, the best total score and the number of pieces on that path. No path is traced back.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import in_small_batches
from tripmart.llm.pieces import Segments, Vocabulary, model_bytes
from tripmart.tables import read_table

# How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0

_NONE = float("-inf")


class TokenCounter:
    """Counts pieces the way a unigram tokenizer cuts a text.

    The path with the highest total score wins. On equal scores, the last piece that starts earlier wins, and a
    character without a piece of its own counts as one token per UTF-8 byte.
    """

    def __init__(self, model: bytes):
        vocabulary = Vocabulary(model)
        self._matches = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._matches.add_word(piece, (len(piece) - 1, score))
        self._matches.make_automaton()
        self._singles = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._segments = Segments(vocabulary, self._count)

    def _count(self, segment: str) -> int:
        best, pieces = [0.0] + [_NONE] * len(segment), [0] * (len(segment) + 1)
        known = len(segment) if self._singles.issuperset(segment) else 0  # characters up to here have a path
        for end, (before, score) in self._matches.iter(segment):
            # Matches come by end, longest first, so a later start must be strictly better to win.
            if end > known:
                self._bridge(segment, known, end, best, pieces)
                known = end
            total = best[end - before] + score
            if total > best[end + 1]:
                best[end + 1] = total
                pieces[end + 1] = pieces[end - before] + 1
        self._bridge(segment, known, len(segment), best, pieces)
        return pieces[-1]

    def _bridge(self, segment: str, known: int, end: int, best: list, pieces: list) -> None:
        """Let the characters in ``segment[known:end]`` that are no pieces of their own count as bytes."""
        for at in range(known, end):
            if segment[at] not in self._singles and (total := best[at] + self._unknown) > best[at + 1]:
                best[at + 1] = total
                pieces[at + 1] = pieces[at] + len(segment[at].encode())

    def count(self, text: str) -> int:
        return sum(self._segments.of(text))


def token_counts(text: Column, model: bytes) -> Column:
    """Number of tokens of each text: 0 for an empty text, null for null."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(model)
        for batch in batches:
            yield pa.array([None if t is None else counter.count(t) for t in batch.to_pylist()], pa.int64())

    return count(text)


def token_counts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every whole document."""
    in_small_batches(spark)
    docs = read_table(spark, tables, "documents")
    return docs.select("doc_id", token_counts(F.col("text"), model_bytes(spark)).alias("n_tokens"))
