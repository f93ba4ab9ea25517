"""Byte-level BPE against the tiktoken library. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tripmart.llm import byte_bpe

ODD_TEXTS = ["", " ", "  a  b \n\n c", "I'll say 'tis 1234 times!!!", "été ☃ 日本語 👩‍👩‍👧", "▁ <unk> <|endoftext|> \x00\x1c\x85 ",
             "x" * 5000, " " * 3000, "日本" * 2000, "\n" * 50 + "a"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def model(ranks):
    return byte_bpe.as_sentencepiece(ranks)


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_tiktoken(model, other, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 50)
    draw, bpe = random.Random(1), byte_bpe.ByteBpe(model)
    letters = "etaoin shrdlu  \n\t.,'s0123éèüß日本語我的한국어да नम́‍🙂"
    texts = ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randrange(400))) for _ in range(300)]
    for text in texts:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), text
        assert bpe.decode(ids) == text.encode()


def test_new_words_share_calls(model, other, monkeypatch):
    monkeypatch.setattr(byte_bpe, "WORDS_PER_CALL", 10)
    bpe, handed = byte_bpe.ByteBpe(model), []
    encode = bpe._processor.encode
    monkeypatch.setattr(bpe._processor, "encode", lambda text, **more: handed.extend([text] if isinstance(text, str) else text) or encode(text, **more))
    text = "\n".join(f"word{chr(97 + i)}\n\n né{chr(97 + i)}" for i in range(12))
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == other.encode_ordinary(text)
    assert len(handed) == 3  # 12 + 12 different words and a line break
    assert bpe.encode(text) and len(handed) == 3


def test_a_pattern_may_match_nothing(model):
    bpe = byte_bpe.ByteBpe(model, r"\w*")
    assert bpe.decode(bpe.encode("some, words")) == b"somewords"


def test_every_id_decodes_to_its_token(model, ranks):
    bpe = byte_bpe.ByteBpe(model)
    assert all(bpe.decode(np.array([rank], "<u4").tobytes()) == token for token, rank in ranks.items())


def test_digests_of_a_table(spark, model, other):
    long_text = "a long text of many words " * 20_000
    texts = [*ODD_TEXTS, None, long_text, long_text]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoding_digests(rows, model).collect()}
    for i, text in enumerate(texts):
        ids = other.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        assert got[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert byte_bpe.encoding_digests(rows.limit(0), model).count() == 0


def test_incomplete_ranks_are_refused(ranks):
    with pytest.raises(ValueError):
        byte_bpe.as_sentencepiece({token: rank for token, rank in ranks.items() if rank != 300})
    with pytest.raises(ValueError):
        byte_bpe.as_sentencepiece({b"a": 0, b"b": 1})
