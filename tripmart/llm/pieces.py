"""The vocabulary of a SentencePiece model and texts cut into segments that tokenize independently."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"

# Results a task remembers; frequent words come early, so later new ones are mostly rare.
CACHE_LIMIT = 200_000

_SEGMENT = re.compile(" +[^ ]*")


def model_bytes(spark: SparkSession, path: str | None = None) -> bytes:
    """A model file (under a megabyte) read through Spark, by default the one in the folder TOKENIZER_DIR names."""
    if path is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class Vocabulary:
    """Pieces with their scores and ids. A piece's word-start mark is written as the space it stands for."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        special = [processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)
                   for i in range(size)]
        pieces = {i: processor.id_to_piece(i).replace("▁", " ") for i in range(size) if not special[i]}
        self.size = size
        self.ids = {piece: i for i, piece in pieces.items()}
        self.scores = {piece: processor.get_score(i) for i, piece in pieces.items()}
        self.pairs = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any(pair[1] == " " != pair[0] for pair in self.pairs):
            raise ValueError("pieces may not reach over a word start")
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(processor.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model needs a piece for every byte")

    def piece_bytes(self) -> list[bytes]:
        """What each id stands for; control pieces stand for nothing."""
        out = [b""] * self.size
        for piece, i in self.ids.items():
            out[i] = piece.encode()
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out


class Segments(dict):
    """Results of ``solve`` for the words of texts, remembered because words repeat.

    Two neighbouring characters that occur together in no piece always part two tokens, so a text tokenizes as the
    sequence of the stretches between such places: first words with the spaces before them, then, say, a word and
    the full stop after it. Keys are words without their first space; results are added up over their stretches.
    """

    def __init__(self, vocabulary: Vocabulary, solve: Callable):
        self._pairs, self._solve = vocabulary.pairs, solve
        self._stretches: dict[str, object] = {}

    def __missing__(self, key: str):
        word, pairs, known = " " + key, self._pairs, self._stretches
        value, start = None, 0
        for end in [i for i in range(1, len(word)) if word[i - 1:i + 1] not in pairs] + [len(word)]:
            stretch = word[start:end]
            result = known.get(stretch)
            if result is None:
                result = self._solve(stretch)
                if len(known) < CACHE_LIMIT:
                    known[stretch] = result
            value = result if value is None else value + result
            start = end
        if len(self) < CACHE_LIMIT:
            self[key] = value
        return value

    def of(self, text: str) -> Iterable:
        """Results of the segments of a whole text, in order."""
        if not text:
            return ()
        if text[0] == " " or text[-1] == " " or "  " in text:
            return (self[segment[1:]] for segment in _SEGMENT.findall(" " + text))
        return map(self.__getitem__, text.split(" "))
