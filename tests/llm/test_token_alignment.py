"""Token alignment against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm import token_alignment as alignment
from tripmart.llm.pieces import model_bytes

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "été ☃ 日本語 👩‍👩‍👧", "▁ is not restored", "<|endoftext|> <s> </s> <unk> <0x41>",
             "x" * 3000, "line\n\n next\tline\r\n", "\x00\x1c\x85", "the same text", "the same text", "﷽ ﬁ Å ½"]


@pytest.fixture(scope="module")
def pieces(spark):
    return model_bytes(spark)


def _spans(tokens):
    start = 0
    for token, data in tokens:
        yield token, start, start + len(data)
        start += len(data)


def _brute_force(texts, pieces):
    """Expected rows by place in ``texts``."""
    a_side, b_side = Tokenizer.from_str(alignment.read_byte_bpe()), SentencePieceProcessor(model_proto=pieces)
    a_side.encode_special_tokens = True
    everything = " " + "".join(filter(None, texts))
    mapped = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(everything)[0][0]
    characters = dict(zip(mapped, everything.encode()))
    links, shapes = [], []
    for text in texts:
        a = [(i, bytes(characters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        data = (" " + (text or "")).encode()
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == data:
            a, b = [], []
        a, b = list(_spans(a)), list(_spans(b))
        links.append(Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e))
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                          for start, end in zip([0, *ends], ends))
        shapes.append((len(a), len(b), len(ends), groups))
    n_docs = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in n_docs.items():
        highest[a] = max(highest[a], n)
    return [(n_a, n_b, n_groups, found.total(), sum(n for p, n in found.items() if n_docs[p] == highest[p[0]]),
             sum(n * n_docs[p] for p, n in found.items()), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for found, (n_a, n_b, n_groups, groups) in zip(links, shapes)]



def _texts():
    draw = random.Random(4)
    letters = "etaoin shrdlu  \n.,'0123éèüß日本語한국어नम🙂"
    return ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randrange(200))) for _ in range(80)]


@pytest.mark.parametrize("share", [1, 100, 10**6])
def test_alignment_equals_brute_force(spark, pieces, monkeypatch, share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
    texts = _texts()
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int, links string")
    found = alignment.align_documents(rows, alignment.read_byte_bpe(), pieces).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == _brute_force(texts, pieces)


def test_rows_without_id_and_no_rows(spark, pieces):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id bigint, text string")
    found = alignment.align_documents(rows, alignment.read_byte_bpe(), pieces)
    assert sorted((r.n_links, r.count_sum) for r in found.collect()) == [(0, 0), (2, 4), (2, 4)]
    assert alignment.align_documents(rows.limit(0), alignment.read_byte_bpe(), pieces).count() == 0
