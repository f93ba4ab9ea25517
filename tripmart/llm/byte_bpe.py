"""Byte-level BPE encoding and decoding with a SentencePiece model made from a table of ranks.

A rank table lists byte strings in the order in which they may be merged. Each of its bytes becomes one character, each
string a piece and each negative rank a score. SentencePiece then merges the best-scored neighbours first, which is the
order of the ranks, and changes nothing else in the text. Texts are cut by a split pattern and every match is encoded
on its own. Ids are packed as little-endian unsigned 32-bit integers, the form in which training jobs map them from disk.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripmart.llm.frames import in_small_batches
from tripmart.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Contractions, words, numbers and signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words that a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000

# New words that SentencePiece encodes in one call. A call costs more than a short word in it, and its memory grows with its text.
WORDS_PER_CALL = 64

# Bytes stand as the 256 characters from U+0100 on, none of which has a meaning to SentencePiece.
_FIRST_CHARACTER = 0x100
_CHARACTERS = {byte: _FIRST_CHARACTER + byte for byte in range(256)}
_BYTES = {character: byte for byte, character in _CHARACTERS.items()}

# Stands between words. It is in no piece, so nothing merges across it and it becomes the unknown piece.
_BREAK = "\n"


def _as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


def _as_bytes(characters: str) -> bytes:
    return characters.translate(_BYTES).encode("latin-1")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file, by default the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def as_sentencepiece(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece model whose piece ids are the ranks, followed by the unknown piece it must have."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must count from 0 without gaps")
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("every single byte needs a rank")
    model = ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes with a model of :func:`as_sentencepiece`."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall
        self._known = {"": b""}
        self._pieces = [_as_bytes(self._processor.id_to_piece(i)) for i in range(self._processor.get_piece_size() - 1)]

    def encode(self, text: str) -> bytes:
        """Packed ids of the whole text."""
        words = self._split(text)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {"": b""}
        for new in batched(set(words).difference(self._known), WORDS_PER_CALL):
            self._known.update(zip(new, self._encode_words(new)))
        return b"".join(map(self._known.__getitem__, words))

    def _encode_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Packed ids of each word; none may be empty."""
        ids = np.array(self._processor.encode(_BREAK.join([_as_characters(word.encode()) for word in words])), "<u4")
        breaks = np.flatnonzero(ids == self._processor.unk_id()).tolist()
        packed, size = ids.tobytes(), ids.itemsize
        return [packed[size * (before + 1):size * end] for before, end in pairwise([-1, *breaks, len(ids)])]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for; any ids will do, so they need not be valid UTF-8."""
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed ids of each text as binary: empty for an empty text, null for null."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(model, pattern)
        for batch in batches:
            yield pa.array([None if (text := value.as_py()) is None else bpe.encode(text) for value in batch], pa.binary())

    return run(text)


def decode(ids: Column, model: bytes) -> Column:
    """The UTF-8 bytes of the text that :func:`encode` made the ids from; null for null."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(model)
        for batch in batches:
            yield pa.array([None if (packed := value.as_py()) is None else bpe.decode(packed) for value in batch], pa.binary())

    return run(ids)


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``docs (doc_id, text, ...)``.

    The digests prove that two runs gave the same ids, and that the ids decode to the text. A null text counts as empty,
    repeated rows are encoded each, an empty table gives an empty one, and further columns are ignored.
    """
    in_small_batches(docs.sparkSession)
    encoded = docs.select("doc_id", encode(F.coalesce("text", F.lit("")), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def encoding_digests_query(spark: SparkSession, tables: str) -> DataFrame:
    return encoding_digests(read_table(spark, tables, "documents"), as_sentencepiece(read_ranks()))
