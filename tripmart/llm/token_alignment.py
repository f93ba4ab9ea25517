"""Which tokens of two tokenizers stand for the same stretches of text, and how often they do so in a corpus.

Both tokenizers encode every text. Each token's first byte finds the token of the other side that covers it, by an ordered
join per document; the two directions together give every overlapping pair. Where tokens of both sides end at the same
byte, the text is cut into groups that translate into each other as wholes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripmart.llm.byte_bpe import SPLIT_PATTERN
from tripmart.llm.frames import ROW_KEY, attach_groups, in_small_batches, stored, with_row_key
from tripmart.llm.pieces import Vocabulary, model_bytes
from tripmart.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"

# Pairs that make up more than one in so many links are broadcast with their counts, so there are fewer of them than this.
FREQUENT_SHARE = 1_000_000

_ALIGNED = "n_a int, n_b int, n_groups int, n_links int, groups string, links array<struct<a: int, b: int, times: int>>"


def read_byte_bpe(path: str | None = None) -> str:
    """A byte-level BPE tokenizer file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[int, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves and the other bytes, in order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {0x100 + i: byte for i, byte in enumerate(others)}


def _fast_encoder(byte_bpe: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The tokenizer of a file as a tiktoken encoding, which gives the same ids in a fraction of the time, and its tokens' bytes.

    That takes a vocabulary numbered in the order of its merges, as byte-level BPE training leaves it.
    """
    as_bytes = _byte_characters()
    file = json.loads(byte_bpe)
    special = {token["content"] for token in file["added_tokens"]}
    ranks = {token.translate(as_bytes).encode("latin-1"): i for token, i in file["model"]["vocab"].items() if token not in special}
    merged = [ranks["".join(m if isinstance(m, list) else m.split(" ")).translate(as_bytes).encode("latin-1")] for m in file["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids must be in the order of the merges")
    tokens = [b""] * (max(file["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


class Aligner:
    """Aligns a byte-level BPE tokenizer (side A) with a SentencePiece model (side B)."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        self._a, self._bytes_a = _fast_encoder(byte_bpe)
        self._b, self._bytes_b = SentencePieceProcessor(model_proto=pieces), Vocabulary(pieces).piece_bytes()
        self._lengths_a, self._lengths_b = (np.array(list(map(len, side))) for side in (self._bytes_a, self._bytes_b))
        # How an id is written, by side and by whether it ends a group.
        self._written = [f"{i}{end}" for side, ends in ((self._bytes_a, ",|"), (self._bytes_b, ",;")) for i in range(len(side)) for end in ends]

    def _encoded(self, text: str | None) -> tuple[array, array]:
        """Ids of both sides; none for a text that is null, empty or not restored by both."""
        if text:
            a, b = self._a.encode_ordinary(" " + text), self._b.encode(text)
            restored_a = b"".join(map(self._bytes_a.__getitem__, a))
            if restored_a == b"".join(map(self._bytes_b.__getitem__, b)) == (" " + text).encode():
                return array("i", a), array("i", b)
        return array("i"), array("i")

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """One row of the type of :func:`aligned` per text."""
        ids_a, ids_b = zip(*map(self._encoded, texts))
        a, b = _tokens(ids_a, self._lengths_a), _tokens(ids_b, self._lengths_b)
        n_a, n_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
        pairs = _overlaps(a, b)
        ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
        n_groups = np.bincount(a["doc"].to_numpy()[np.isin(a["end"], ends)], minlength=len(texts))
        groups = self._groups(a, b, ends, n_a + n_b)
        doc = pairs["doc"].to_numpy()
        linked, times = np.unique(
            (doc * len(self._lengths_a) + pairs["id_a"].to_numpy()) * len(self._lengths_b) + pairs["id_b"].to_numpy(), return_counts=True)
        linked, id_b = np.divmod(linked, len(self._lengths_b))
        linked, id_a = np.divmod(linked, len(self._lengths_a))
        links = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in (id_a, id_b, times)], ["a", "b", "times"])
        starts = np.searchsorted(linked, np.arange(len(texts) + 1))
        counts = [n_a, n_b, n_groups, np.bincount(doc, minlength=len(texts))]
        return pa.StructArray.from_arrays(
            [*[pa.array(c, pa.int32()) for c in counts], pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links)],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _groups(self, a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, n_tokens: np.ndarray) -> list[str]:
        """The groups of each text: ids of side A and of side B, as in ``1,2|3;4|5,6``."""
        ends_a, ends_b = a["end"].to_numpy(), b["end"].to_numpy()
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        # Within a group, side A comes first: each token is preceded by the other side's tokens of earlier groups, or up to its own.
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
        written = np.empty(len(a) + len(b), np.int64)
        written[place_a] = 2 * a["id"].to_numpy() + np.isin(ends_a, ends)
        written[place_b] = 2 * (len(self._lengths_a) + b["id"].to_numpy()) + np.isin(ends_b, ends)
        cuts = np.cumsum([0, *n_tokens.tolist()]).tolist()
        return ["".join(map(self._written.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]


def _tokens(ids: Sequence[array], lengths: np.ndarray) -> pd.DataFrame:
    """``doc, id, start, end`` of every token; bytes are counted over the whole batch, so they rise throughout."""
    flat = np.concatenate([np.frombuffer(i, "i4") for i in ids]).astype(np.int64)
    end = np.cumsum(lengths[flat])
    return pd.DataFrame(
        {"doc": np.repeat(np.arange(len(ids)), list(map(len, ids))), "id": flat, "start": end - lengths[flat], "end": end})


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """``doc, id_a, id_b`` of every two tokens that share a byte."""
    a, b = a[["doc", "start", "id"]], b[["doc", "start", "id"]]
    covered = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    covering = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    both_start = np.isin(b["start"], a["start"], assume_unique=True)  # these pairs are in the first join
    return pd.concat([covered[["doc", "id_a", "id_b"]], covering.loc[~both_start, ["doc", "id_a", "id_b"]]])


def aligned(text: Column, byte_bpe: str, pieces: bytes) -> Column:
    """Struct of the numbers of tokens of both sides, of groups and of links, the ``groups`` as text (see
    :class:`Aligner`), and how many ``times`` each pair of ids is linked. All zero or empty for a text without tokens."""

    @F.arrow_udf(_ALIGNED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(byte_bpe, pieces)
        for batch in batches:
            yield aligner.align(batch.to_pylist())

    return run(text)


def align_documents(docs: DataFrame, byte_bpe: str, pieces: bytes) -> DataFrame:
    """How each text's tokens align, and how usual its links are in the whole corpus.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored and every row counts, repeated ones too. The result
    has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links to the partner that the token of side A has
    in most documents, ties included; ``count_sum``, over its links the number of documents that hold the same link; and
    ``groups_sha256``. A text that is null or empty, or that a tokenizer does not restore, has no tokens: all numbers are 0
    and the digest is empty.
    """
    in_small_batches(docs.sparkSession)
    found = docs.select("doc_id", aligned(F.col("text"), byte_bpe, pieces).alias("found")).select("doc_id", "found.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rows = with_row_key(stored(found.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    links = rows.select(*ROW_KEY, F.explode("links").alias("link")).select(*ROW_KEY, "link.*")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    highest = F.max("n_docs").over(Window.partitionBy("a"))
    counts = stored(counts.select("*", (F.col("n_docs") == highest).alias("best")), "links")
    scores = attach_groups(links, counts, ["a", "b"], "n_docs", FREQUENT_SHARE).groupBy(*ROW_KEY).agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return rows.drop("links").join(scores, ROW_KEY, "left").select(
        "doc_id", *[F.col(c).cast("bigint").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def align_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    return align_documents(read_table(spark, tables, "documents"), read_byte_bpe(), model_bytes(spark))
