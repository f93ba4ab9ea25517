"""Text operators against brute force, round trips, other tokenizers and held-out rows. Texts are made up for the tests."""

from __future__ import annotations

import dataclasses
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

import corpus_pipeline
from tripmart.llm import language_id, merge_dropout, mixing, quality, toxicity
from tripmart.llm.chat_format import canonical_chats, train as train_roles
from tripmart.llm.merge_dropout import Encoder, encode_documents
from tripmart.llm.pieces import model_bytes
from tripmart.llm.token_counts import TokenCounter, token_counts

ODD_TEXTS = ["", " ", "  a  b ", "line\n\n next\n", "\ttab", "été ☃ 日本語", "▁ literal mark", "x" * 5000, "Hello, world... (ok) #1"]


@pytest.fixture(scope="module")
def model(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder with the tokenizer files")
    return model_bytes(spark)


def test_encoding_without_dropout_is_the_models_own(model):
    encoder, other = Encoder(model, dropout=0), SentencePieceProcessor(model_proto=model)
    for text in ODD_TEXTS:
        if "▁" not in text:
            assert np.frombuffer(encoder.encode(text), "<i4").tolist() == other.encode(text)


def test_dropout_varies_and_restores_every_text(spark, model):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None])], "doc_id bigint, text string, ids string")
    got = encode_documents(rows, model).collect()
    assert len(got) == len(ODD_TEXTS) + 1 and all(r.restored for r in got)
    text = "the international organization considered several recommendations " * 5
    assert len({Encoder(model, 0.3, seed).encode(text) for seed in range(5)}) > 1
    assert Encoder(model, 0.3, 1).encode(text) == Encoder(model, 0.3, 1).encode(text)


def test_one_word_gets_many_segmentations(model):
    encoder, word = Encoder(model, 0.3), "internationalization"
    across = {encoder.encode(f"{word} {i}")[:-4 * len(str(i))] for i in range(300)}
    assert len(across) > 20
    cuts = Counter(np.frombuffer(encoder.encode(f"{word} " * 300), "<i4").tolist())
    assert len(cuts) > 20
    whole = Encoder(model, 0).encode("a")  # a single merge
    assert np.mean([encoder.encode(f"a {i}").startswith(whole) for i in range(4000)]) == pytest.approx(0.7, abs=0.03)


def test_stretches_merged_together_or_alone_get_the_same_ids(model, monkeypatch):
    draw, parts = random.Random(2), ["th", "e", "ing", "tion", " ", "  ", " the", "\n", "é", "日", "😀", "▁", "\0", "--"]
    texts = [*ODD_TEXTS, *("".join(draw.choices(parts, k=150)) for _ in range(50))]  # made up for the test
    together = [ids.tolist() for ids in Encoder(model, 0.3).encode_all(texts)]
    monkeypatch.setattr(merge_dropout, "_BLOCK", 40)
    assert [ids.tolist() for ids in Encoder(model, 0.3).encode_all(texts)] == together
    monkeypatch.setattr(merge_dropout, "_LONG", 1)
    assert [ids.tolist() for ids in Encoder(model, 0.3).encode_all(texts)] == together


def test_new_words_are_encoded_at_a_small_multiple_of_the_plain_encoding_time(model):
    draw, parts = random.Random(4), "th er on an in re ed nd ha en ti es or is st".split()
    texts = [" ".join("".join(draw.choices(parts, k=5)) for _ in range(3000)) for _ in range(50)]  # made-up words
    encoder, other = Encoder(model), SentencePieceProcessor(model_proto=model)
    times = [time.process_time()]
    for encode in (encoder.encode, other.encode):
        for text in texts:
            encode(text)
        times.append(time.process_time())
    assert times[1] - times[0] < 3 * (times[2] - times[1])


def test_token_counts_equal_a_unigram_tokenizer(spark, model):
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [(processor.id_to_piece(i), processor.get_score(i)) for i in range(processor.get_piece_size())]
    other = Tokenizer(models.Unigram(pieces, 0, True))
    counter = TokenCounter(model)
    for text in ODD_TEXTS[1:]:
        if "▁" not in text:
            assert counter.count(text) == len(other.encode("▁" + text.replace(" ", "▁")).ids), text
    rows = spark.createDataFrame([("",), (None,)], "text string")
    assert [r[0] for r in rows.select(token_counts(F.col("text"), model)).collect()] == [0, None]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(3)
    words = {"a1": "the and with from that thing".split(), "b2": "der und mit von dass ding".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=12)), lang) for i, lang in enumerate(["a1", "b2"] * 60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.detect(F.col("text"), spark, language_id.train(table.filter("doc_id < 80")))
    tested = table.filter("doc_id >= 80").select("lang", found.alias("f")).select("lang", "f.lang_pred", "f.score").collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in tested)
    odd = spark.createDataFrame([(1, None, "a1"), (2, "12 ...", "a1"), (3, "the and", None)], table.schema)
    assert [r.doc_id for r in language_id.keep_identified(table.union(odd)).filter("lang IS NULL OR doc_id = 2").collect()].count(3) == 1
    assert language_id.keep_identified(table.limit(0)).count() == 0


def test_texts_without_any_label_are_kept(spark):
    rows = [(1, "the and", None), (2, None, None), (3, "12 ...", None), (4, "", None), (5, "日本", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in language_id.keep_identified(table).collect()) == [1, 5]


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(i, "the and with from that", "a1") for i in range(3000)] + [(3000 + i, "der und mit von dass", "b2") for i in range(10)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), rows=20)
    assert model.languages == ["a1", "b2"] and np.exp(model.priors) == pytest.approx([3000 / 3010, 10 / 3010])
    assert [lang for lang, _ in model.score(["und von der", "from the"])] == ["b2", "a1"]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "a b c d e a b c d e", "#$ É1|\n#$ É1|\nx", "a " * 9]
    texts += ["".join(draw.choice(["a", "b ", "É", " \n", "# ", "c\t"]) for _ in range(200)) for _ in range(30)]
    table = spark.createDataFrame([(i, t, "en" if i % 3 else None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    for references in ([], quality.language_references(table)):
        for r in quality.quality(table, references).collect():
            expected = _counts(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
            assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0]) and not (r.base_failed and r.kept)


def _prose(draw, common, n=80):
    """Made-up text with a quarter of common words, if there are any."""
    return " ".join(draw.choice(common) if common and draw.random() < 0.25 else "".join(draw.choices("abcdefgh", k=7)) for _ in range(n))


@pytest.mark.parametrize("parts", [1, 5, 1024])
def test_rare_words_are_not_regrouped(spark, monkeypatch, parts):
    """The texts are made up: words in several spellings, ties, a language with few words, nulls and a row that comes twice."""
    monkeypatch.setattr(quality, "WORD_PARTS", parts)
    draw, sizes, stored = random.Random(5), [], quality.stored

    def noted(df, name):
        sizes.append((out := stored(df, name)).count())
        return out

    monkeypatch.setattr(quality, "stored", noted)
    usual = [f"w{chr(97 + i)}" for i in range(15)]
    texts = [" ".join(draw.choice([str, str.upper, str.title])(draw.choice(usual)) if draw.random() < 0.6 else f"r{draw.randrange(10**6)}"
                      for _ in range(200)) for _ in range(30)]
    rows = [*((t, "aa") for t in texts), (texts[0], "aa"), ("One two ONE", "bb"), ("中文 a中", "cc"), (None, "aa"), ("lost", None), ("", "bb")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, lang string")
    got = {r["lang"]: dict(zip(r["words"], r["shares"])) for r in quality.language_references(table)}
    counts = Counter(" ".join([*texts, texts[0]]).lower().split())
    most = sorted(counts, key=lambda word: (-counts[word], word))[:quality.COMMON_WORDS]
    assert got == {"aa": {word: counts[word] / counts.total() for word in most}, "bb": {"one": 2 / 3, "two": 1 / 3},
                   "cc": {"中": 2 / 4, "文": 1 / 4, "a": 1 / 4}}
    assert len(sizes) == 2 and sizes[1] <= 3 * parts


def test_quality_drops_texts_without_common_words(spark):
    draw = random.Random(5)
    common = "the of and to in is it that was for on with".split()
    rows = [(i, _prose(draw, common), "en") for i in range(100)] + [(i, _prose(draw, []), None) for i in range(100, 105)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in quality.quality(table, quality.language_references(table)).filter("kept").collect()}
    assert kept == set(range(100))


@pytest.mark.parametrize("others", [0, 60])
def test_quality_keeps_texts_of_every_language(spark, others):
    draw = random.Random(8)
    common = {"a1": "the of and to in is".split(), "b2": "der und mit von dass ein".split(), "c3": "les des une est que pour".split()}
    labels = {"a1": "b2"}  # some texts have the label of another language
    rows = [(i, _prose(draw, common[lang]), [lang, None, labels.get(lang, lang)][i % 3]) for i, lang in enumerate(["a1", "a1", "b2", "c3"] * 20)]
    rows += [(100, _prose(draw, []), "c3"), (101, _prose(draw, []), None)]
    rows += [(1000 + i, _prose(draw, [f"x{i}", f"y{i}", f"z{i}"]), f"other{i}") for i in range(others)]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in quality.quality(table, quality.language_references(table)).filter("kept").collect()}
    assert kept == {*range(80), *range(1000, 1000 + others)}


def test_quality_of_languages_without_spaces_or_with_long_words(spark):
    draw = random.Random(9)
    rare = [chr(c) for c in range(0x5000, 0x5800)]

    def phrases(particles, n=60):  # made-up phrases of two rare characters and maybe a particle
        return " ".join("".join(draw.choice(rare) + draw.choice(rare) + draw.choice(particles or rare) for _ in range(3)) for _ in range(n))

    def long_words(n=60):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=12)) for _ in range(n))

    english = "the of and to in is".split()
    rows = [(i, _prose(draw, english), "en") for i in range(30)] + [(100 + i, phrases("のにはをたが"), "ja") for i in range(30)]
    rows += [(200 + i, long_words(), "long") for i in range(30)] + [(300, phrases(""), "ja"), (301, phrases(""), None)]
    rows += [(302, _prose(draw, []), "en")]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r.doc_id for r in quality.quality(table, quality.language_references(table)).filter("kept").collect()}
    assert kept == {*range(30), *range(100, 130), *range(200, 230)}
    assert quality.quality(table.limit(0), quality.language_references(table.limit(0))).count() == 0


@pytest.mark.parametrize("weights, blocks", [
    ([5.0, 3.0, 1.0, 1.0], [400, 300, 90, 120]),
    ([0.5] + [0.5 / 19] * 19, [10_000] + [600] * 19),
    ([n ** 0.5 for n in range(1, 300)], [9 * n for n in range(1, 300)]),
])
def test_mixing_stays_within_one_block_of_the_targets(weights, blocks):
    slots = [place for first, *taken in mixing.mixing_slots(blocks, weights, 1000) for place in zip(*taken)]
    assert sorted(slots) == [(i, j) for i, n in enumerate(blocks) for j in range(n)]
    done, left, due = np.zeros(len(blocks)), np.array(blocks, float), np.zeros(len(blocks))
    for source, _ in slots:
        done[source] += 1
        slot = 1.0
        while slot > 1e-9:  # shared between the sources that still have blocks
            shares = np.where(left > 1e-7, weights, 0)
            if not shares.any():
                break
            shares = shares / shares.sum()
            part = min(slot, (left[shares > 0] / shares[shares > 0]).min())
            left, due, slot = left - part * shares, due + part * shares, slot - part
        assert np.abs(done - due).max() < 1 + 1e-5


def test_mixing_keeps_every_row(spark):
    rows = [(i % 50, "a" if i % 3 else None, i) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, slot bigint")
    order = mixing.mixing_order(table, block_rows=7)
    assert order.count() == order.select("position").distinct().count() == 300
    mixed = mixing.mix_sources(table, {"a": 2.0, None: 1.0}, block_rows=7)
    assert mixed.columns == table.columns and sorted(r.slot for r in mixed.collect()) == list(range(300))
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_mixing_gives_small_sources_their_own_weight(spark):
    rows = [(i, f"s{i % 150}") for i in range(3000)] + [(i, "small") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string")
    weights = {f"s{i}": 1.0 for i in range(150)} | {"small": 150.0}
    slots = sorted(r.slot for r in mixing.mixing_order(table, weights, block_rows=1).filter("source = 'small'").collect())
    assert len(slots) == 10 and all(2 * i - 1 <= slot <= 2 * i + 2 for i, slot in enumerate(slots))


def test_tokenized_documents_keep_the_stored_order(spark, model, tmp_path):
    rows = [(i, "word " * (1 + i % 7 * 40)) for i in range(400)]
    path = str(tmp_path / "mixed")
    spark.createDataFrame(rows, "doc_id bigint, text string").repartitionByRange(9, F.expr("doc_id * doc_id")).sortWithinPartitions(
        "doc_id").write.parquet(path)
    got = corpus_pipeline.tokenize(spark, spark.read.parquet(path), "").orderBy("position").collect()
    assert [(r.position, r.doc_id) for r in got] == [(i, i) for i in range(400)]


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(1)
    network = toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, labels = draw.normal(size=(5, 6, 4)), np.array([0, 1, 1, 0, 1.0])

    def loss():
        p = network.score(x)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in network.gradients(x, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        network.weights[name][at] += 1e-3
        up = loss()
        network.weights[name][at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.02, abs=1e-5)
        network.weights[name][at] += 1e-3


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(6)
    clean = [f"plain{i}" for i in range(40)]
    rows = []
    for i in range(400):
        words = draw.choices(clean, k=draw.randrange(5, 90))
        if i % 4 == 0:
            words[draw.randrange(len(words))] = "vilething"  # stands for an insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 300").select("doc_id", "toxic"))
    got = table.filter("doc_id >= 300").select("toxic", toxicity.toxicity(F.col("text"), spark, model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got]) > 0.95
    assert model.score([None, "", " "], toxicity.Words(model.evidence)).tolist() == [0, 0, 0]
    nothing = toxicity.train(table.select("doc_id", "text"), table.limit(0).select("doc_id", "toxic"))
    assert nothing.score(["vilething"], toxicity.Words(nothing.evidence)).tolist() == [0]


def test_chat_roles_are_recovered_where_marks_are_missing(spark):
    def line(text, role, begins):
        return {"line": text, "role": role, "begins": begins}

    known = [([line("User: hi", "user", True), line("more", "user", False), line("", "user", False),
               line("Assistant: hello", "assistant", True),
               line("more", "assistant", False), line("", "assistant", False), line("well", "user", True), line("", "user", False),
               line("so", "assistant", True), line("", "assistant", False)],)] * 30
    model = train_roles(spark.createDataFrame(known, "lines array<struct<line string, role string, begins boolean>>"))
    unmarked = dataclasses.replace(model, first=[0.0 if s == 0 else -99.0 for s in range(len(model.first))])
    start = "Answer: 42 was my guess"
    role, text = unmarked.turns(start)[0]
    assert text == ("42 was my guess" if role == "assistant" else start)
    chats = spark.createDataFrame([(1, "User: a\nb\n\nc <|end|>\n\nHuman: d"), (2, None), (3, "")], "conv_id int, transcript string")
    got = {r.conv_id: r for r in canonical_chats(chats, model).collect()}
    assert got[1].roles == ["user", "assistant", "user"] and got[2].chat is None and len(got[3].roles) == 1
    assert got[1].chat.startswith("<|user|>\na\nb\n<|end|>\n<|assistant|>\nc < |end|>\n<|end|>\n")
