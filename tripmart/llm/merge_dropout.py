"""SentencePiece encoding with seeded merge dropout, and decoding.

Merges are taken from an agenda, best score first, leftmost first among equals, and each candidate is skipped with a
given probability. The draws are a hash of the text, the place in it and the candidate. A word therefore gets varied
segmentations within a text and across texts. They are the same in every run and decode to exactly the text they came
from.

Texts bring ever new words, and skipped merges ever new ways to cut known ones. So nothing is remembered: the words of
many texts are merged side by side, one merge of each at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count
from math import log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.frames import in_small_batches
from tripmart.llm.pieces import Vocabulary, model_bytes
from tripmart.tables import read_table

DROPOUT = 0.1
SEED = 7

# Stretches longer than this are merged one by one with a heap, shorter ones all at once.
_LONG = 64

# Characters encoded at once.
_BLOCK = 1 << 18

# An agenda entry is one number: the rank of the merge, the place of its left part in the stretch, the symbol it makes.
_PLACE, _RANK = 28, 35
_NEVER = np.iinfo(np.int64).max

_WORD_START = re.compile("[^ ](?= )")


def _draws(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Random 64-bit numbers for places of texts (SplitMix64)."""
    x = places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + keys
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _parts(text: str) -> Iterator[str]:
    """A text with the space that starts its first word, cut at word starts into parts of about a block."""
    text, start = text and " " + text, 0
    while found := _WORD_START.search(text, start + _BLOCK):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in groups of up to a block; a larger text is alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > _BLOCK:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Encoder:
    """Encodes texts to piece ids; ``dropout`` 0 gives the model's own segmentation.

    Two neighbouring characters that occur together in no piece always part two tokens. The stretches between such
    places are independent, so each step takes the next candidate of every stretch of a block.
    """

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = SEED):
        vocabulary = Vocabulary(model)
        self._costs = {piece: -score for piece, score in vocabulary.scores.items()}
        self._dropout = dropout
        # Times the logarithm of a uniform number, this gives the number of candidates before the next skipped one.
        self._gap = 1 / log1p(-dropout) if 0 < dropout < 1 else 0.0
        self._seed = seed
        self._size, self._byte_ids = vocabulary.size, np.array(vocabulary.byte_ids)
        # Symbols are piece ids, then characters that only occur within pieces, then one for all other characters.
        inner = sorted(set(chain.from_iterable(vocabulary.ids)) - vocabulary.ids.keys())
        self._symbols = symbols = vocabulary.ids | {c: self._size + i for i, c in enumerate(inner)}
        self._other = self._size + len(inner)
        self._characters = np.full(sys.maxunicode + 1, self._other)
        for character in filter(lambda symbol: len(symbol) == 1, symbols):
            self._characters[ord(character)] = symbols[character]
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(self._costs.values())))}
        merges = {symbols[left] << 32 | symbols[right]: _NEVER for left, right in vocabulary.pairs}
        for piece, i in vocabulary.ids.items():
            entry = ranks[self._costs[piece]] << _RANK | i
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = entry
        self._pairs = pd.Index(np.fromiter(merges, np.int64, len(merges)))
        self._entries = np.array([*merges.values(), _NEVER])  # the last one is for pairs that are not found

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merges of neighbours are in the table; -1 for those that occur together in no piece."""
        return self._pairs.get_indexer(left << 32 | right)

    def _gaps(self, draws: np.ndarray) -> np.ndarray:
        return np.floor(np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) * self._gap)

    def _next_skips(self, skips: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the candidates to skip after ``skips``, and the draws for those after them."""
        draws = draws * np.uint64(0x5851F42D4C957F2D) + np.uint64(0x14057B7EF767814F)
        return skips + 1 + self._gaps(draws), draws

    def _merge(self, symbols: np.ndarray, agenda: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
               skips: np.ndarray, draws: np.ndarray) -> None:
        """Merge the ``symbols`` of all stretches given by start and size; those merged into their left one become -1.

        ``agenda`` has an entry for each symbol and its right neighbour, ``skips`` the first candidate to skip.
        """
        spans = np.ones(len(symbols), np.int64)  # characters of a symbol, kept at its first and its last one
        cells = np.cumsum(sizes) - sizes  # where the stretches start in the agenda
        place = np.arange(sizes.sum()) - np.repeat(cells, sizes)
        agenda = np.append(agenda[np.repeat(starts, sizes) + place] | place << _PLACE, _NEVER)
        for turn in count():
            if not len(starts):
                return
            best = np.minimum.reduceat(agenda, cells)
            going = np.flatnonzero(best != _NEVER)
            if len(going) < len(starts):  # leave out finished stretches, and their entries once they are the most
                best, starts, sizes, cells, skips, draws = (
                    a[going] for a in (best, starts, sizes, cells, skips, draws))
                if 2 * sizes.sum() < len(agenda):
                    moved = np.cumsum(sizes) - sizes
                    agenda = np.append(agenda[np.repeat(cells - moved, sizes) + np.arange(sizes.sum())], _NEVER)
                    cells = moved
            place = best >> _PLACE & (1 << _RANK - _PLACE) - 1
            at, cell = starts + place, cells + place
            agenda[cell] = _NEVER
            skipped = skips == turn
            if skipped.any():
                skips[skipped], draws[skipped] = self._next_skips(skips[skipped], draws[skipped])
                best, place, at, cell = (a[~skipped] for a in (best, place, at, cell))
            # Join each left symbol with the one after it, then enter the new symbol's merges with both neighbours.
            merged, left = best & (1 << _PLACE) - 1, spans[at]
            size = left + spans[at + left]
            agenda[cell + left] = _NEVER
            symbols[at], symbols[at + left] = merged, -1
            spans[at] = spans[at + size - 1] = size
            before = spans[at - 1]
            after = self._entries[self._find(merged, symbols[at + size])]
            agenda[cell] = after | place << _PLACE
            inside = np.flatnonzero(place)
            before, merged, at, cell, place = (a[inside] for a in (before, merged, at, cell, place))
            agenda[cell - before] = self._entries[self._find(symbols[at - before], merged)] | place - before << _PLACE

    def _merge_long(self, segment: str, skip: np.ndarray, draw: np.ndarray) -> list[str]:
        """The same for one stretch with a heap, so that a long run without spaces takes no quadratic time."""
        costs, symbols, size = self._costs, list(segment), len(segment)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(costs[pair], i, i + 1, 2) for i in range(size - 1) if (pair := segment[i:i + 2]) in costs]
        heapify(agenda)
        seen, skipped = 0, skip.item()
        while agenda:
            _, left, right, length = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue  # one of the two has been merged since
            seen += 1
            if seen - 1 == skipped:
                skip, draw = self._next_skips(skip, draw)
                skipped = skip.item()
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = follower = after[right]
            if follower < size:
                before[follower] = left
                if (cost := costs.get(symbols[left] + symbols[follower])) is not None:
                    heappush(agenda, (cost, left, follower, length + len(symbols[follower])))
            leader = before[left]
            if leader >= 0 and (cost := costs.get(symbols[leader] + symbols[left])) is not None:
                heappush(agenda, (cost, leader, left, length + len(symbols[leader])))
        return symbols

    def _encode(self, parts: list[str], keys: list[int], place: int = 0) -> tuple[list[np.ndarray], int]:
        """Ids of each part and the number of stretches in the last one; ``place`` is the number before the first."""
        # A character that joins no other stands before each part and at the end.
        codes = np.frombuffer("\0".join(["", *parts, ""]).encode("utf-32-le"), "<u4")
        heads = np.cumsum([0] + [len(part) + 1 for part in parts])
        symbols = self._characters[codes]
        symbols[heads] = self._other
        found = self._find(symbols[:-1], symbols[1:])
        starts = np.append(0, np.flatnonzero(found < 0) + 1)
        sizes, first = np.diff(starts, append=len(codes)), np.searchsorted(starts, heads)
        places = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first)) + place
        work = np.flatnonzero(sizes > 1)
        draws = _draws(np.repeat(np.array(keys, np.uint64), np.diff(first))[work], places[work])
        skips = self._gaps(draws) if self._dropout else np.full(len(work), np.inf)
        starts, sizes = starts[work], sizes[work]
        for i in np.flatnonzero(sizes > _LONG).tolist():
            stretch = slice(starts[i], starts[i] + sizes[i])
            merged = self._merge_long(codes[stretch].tobytes().decode("utf-32-le"), skips[i:i + 1], draws[i:i + 1])
            symbols[stretch] = [self._symbols.get(symbol, self._other) if symbol else -1 for symbol in merged]
        short = sizes <= _LONG
        self._merge(symbols, self._entries[found], starts[short], sizes[short], skips[short], draws[short])
        # Characters without a piece become their bytes.
        widths = (symbols >= 0).astype(np.int64)
        widths[heads] = 0
        unknown = np.flatnonzero((symbols >= self._size) & (widths > 0))
        widths[unknown] += (codes[unknown][:, None] >= [0x80, 0x800, 0x10000]).sum(axis=1)
        ids = np.repeat(symbols, widths).astype("<i4")
        spelled = codes[unknown].tobytes().decode("utf-32-le").encode()
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(spelled, np.uint8)]
        return np.split(ids, np.cumsum(np.add.reduceat(widths, heads))[:-2]), int(first[-1] - first[-2]) - 1

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, which depend on that text alone."""
        for group in _groups(texts):
            keys = [xxh64_intdigest(text.encode(), self._seed) for text in group]
            if len(group) > 1:
                yield from self._encode([text and " " + text for text in group], keys)[0]
                continue
            found, place = [], 0
            for part in _parts(group[0]):
                ids, stretches = self._encode([part], keys, place)
                found += ids
                place += stretches
            yield np.concatenate(found)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as packed 32-bit integers."""
        return next(self.encode_all([text])).tobytes()


def _id_lists(texts: pa.Array, ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    values = np.concatenate([np.empty(0, "<i4"), *ids])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()), mask=texts.is_null())


def _joined(pieces: list[bytes], ids: np.ndarray) -> str:
    """The text of some piece ids, without the space that starts the first word."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode(text: Column, model: bytes, dropout: float = DROPOUT, seed: int = SEED) -> Column:
    """Piece ids of each text as ``array<int>``: empty for an empty text, null for null."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model, dropout, seed)
        for batch in batches:
            yield _id_lists(batch, list(encoder.encode_all(text.as_py() or "" for text in batch)))

    return run(text)


def encode_and_check(text: Column, model: bytes, dropout: float = DROPOUT, seed: int = SEED) -> Column:
    """Struct of the ``ids`` that :func:`encode` gives and whether they are ``restored`` to exactly the text.

    Both happen in one Python worker per task, which takes half the memory of an encoding and a decoding column.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, pieces = Encoder(model, dropout, seed), Vocabulary(model).piece_bytes()
        for batch in batches:
            ids = list(encoder.encode_all(text.as_py() or "" for text in batch))
            restored = [_joined(pieces, found) == (text.as_py() or "") for found, text in zip(ids, batch)]
            yield pa.StructArray.from_arrays(
                [_id_lists(batch, ids), pa.array(restored, pa.bool_())], ["ids", "restored"])

    return run(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that :func:`encode` made the ids from; null for null."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Vocabulary(model).piece_bytes()
        for batch in batches:
            ends, values = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
            texts = [_joined(pieces, values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return run(ids)


def encode_documents(docs: DataFrame, model: bytes, *also: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, restored)`` for every row of ``docs (doc_id, text, ...)``.

    ``restored`` tells whether the ids decode to exactly the text. A null text has null ids and no tokens.
    The columns named in ``also`` follow unchanged; others are ignored.
    """
    in_small_batches(docs.sparkSession)
    return docs.select("doc_id", encode_and_check(F.col("text"), model).alias("found"), *also).select(
        "doc_id", "found.ids", F.coalesce(F.size("found.ids"), F.lit(0)).alias("n_tokens"), "found.restored", *also)


def encode_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    return encode_documents(read_table(spark, tables, "documents"), model_bytes(spark))
