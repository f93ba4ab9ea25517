"""Duplicate removal against brute force, with null, empty and repeated rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm import frames
from tripmart.llm.components import connected_components
from tripmart.llm.exact_dedup import CuckooIndex, as_changes, delete_rows, drop_exact_duplicates, exact_duplicates, update_index
from tripmart.llm.frames import stored
from tripmart.llm.line_dedup import drop_repeated_lines
from tripmart.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id bigint, text string, kept string, fp string"  # the last two clash with names the operators use


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_cuckoo_index_inserts_deletes_and_grows():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    index = CuckooIndex(buckets=4)
    entries = [index.insert(d) for d in digests]
    assert [index.find(d) for d in digests] == entries and index.buckets > 4
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]


def test_exact_duplicates(spark):
    rows = docs(spark, [(1, "a"), (3, "a"), (2, "a"), (4, "A"), (5, None), (6, ""), (None, "b"), (7, "b"), (8, "c"), (8, "c")])
    got = {(r.doc_id, r.kept): (r.keep_id, r.group_size, r.text_sha256) for r in exact_duplicates(rows).collect()}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("a", "A", "", "b", "c")}
    assert got == {
        (1, False): (3, 3, sha["a"]), (2, False): (3, 3, sha["a"]), (3, True): (3, 3, sha["a"]), (4, True): (4, 1, sha["A"]),
        (5, False): (6, 2, sha[""]), (6, True): (6, 2, sha[""]), (None, False): (7, 2, sha["b"]), (7, True): (7, 2, sha["b"]),
        (8, False): (8, 2, sha["c"]), (8, True): (8, 2, sha["c"])}
    left = drop_exact_duplicates(rows)
    assert left.columns == rows.columns and sorted(r.doc_id for r in left.collect()) == [3, 4, 6, 7, 8]
    assert exact_duplicates(docs(spark, [])).count() == 0


def test_index_forgets_deleted_texts(spark):
    index = update_index(as_changes(docs(spark, [(1, "a"), (2, "a"), (3, "b")])))
    gone = as_changes(docs(spark, [(1, "a"), (3, "b")])).withColumn("copies", F.lit(-1).cast("bigint"))
    assert [(r.keep_id, r.copies) for r in update_index(gone, index).collect()] == [(2, 1)]


def test_index_names_a_live_row_after_the_kept_one_is_deleted(spark):
    rows = stored(as_changes(docs(spark, [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "c"), (None, "d"), (6, "d")])), "rows")
    left = delete_rows(update_index(rows), rows.filter("keep_id IN (3, 4, 6)"), rows.filter("keep_id IS NULL OR keep_id IN (1, 2, 5)"))
    assert {(r.keep_id, r.copies) for r in left.collect()} == {(2, 2), (5, 1), (None, 1)}


def test_repeated_lines_go_after_their_first_occurrence(spark):
    rows = docs(spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "b\nc\nd"), (4, "a\nb"), (5, None), (6, "z\nz\nz\nz\nz"), (7, "\n\n\n")])
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(rows).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("", 3), 4: ("a\nb", 0), 5: (None, 0), 6: ("z", 4), 7: ("\n\n\n", 0)}


def _without_repeats(texts):
    """Brute force over texts in order: a window seen before covers its three lines."""
    seen, left = set(), []
    for text in texts:
        lines, covered = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if "".join(window).strip():
                covered |= {i, i + 1, i + 2} if window in seen else set()
                seen.add(window)
        left.append("\n".join(line for i, line in enumerate(lines) if i not in covered))
    return left


@pytest.mark.parametrize("max_bitmaps", [frames.MAX_BITMAPS, 0])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, max_bitmaps):
    monkeypatch.setattr(frames, "MAX_BITMAPS", max_bitmaps)
    draw = random.Random(3)
    texts = ["\n".join(draw.choice(["a", "b", "", f"only {i}", f"own {i}"]) for _ in range(draw.randrange(1, 12))) for i in range(300)]
    texts += ["head\nx\ny\nz"] * 200  # one very common passage
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs(spark, enumerate(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == _without_repeats(texts)
    assert drop_repeated_lines(docs(spark, [])).count() == 0


def _roots(prints, max_bits):
    """Brute force: the smallest reachable member of each fingerprint."""
    roots = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(roots[b] for b in prints if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits)
            changed |= low != roots[a]
            roots[a] = low
    return roots


@pytest.mark.parametrize("max_bits", [1, 2])
def test_close_pairs_connect_what_brute_force_connects(spark, max_bits):
    draw = random.Random(5)
    prints = set()
    for _ in range(6):  # crowds of near copies around a few centres
        centre = draw.getrandbits(64) - 2 ** 63
        for _ in range(25):
            near = centre
            for bit in draw.sample(range(63), draw.randrange(5)):
                near ^= 1 << bit
            prints.add(near)
    table = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    found = {r.node: r.root for r in connected_components(close_pairs(table, max_bits)).collect()}
    assert {p: found.get(p, p) for p in prints} == _roots(sorted(prints), max_bits)


def test_near_duplicates(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = docs(spark, [(5, text), (4, text.upper()), (9, None), (8, " \n"), (7, "one two"), (None, text), (6, "ONE\ttwo")])
    found = near_duplicates(rows)
    got = {r.doc_id: (r.component_id, r.kept) for r in found.collect()}
    assert got == {5: (4, False), 4: (4, True), None: (4, False), 9: (8, False), 8: (8, True), 7: (6, False), 6: (6, True)}
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert prints[9] == "0" * 16 and prints[7] == f"{fingerprint(b'one two') & (2 ** 64 - 1):016x}"
    hashed = spark.sql("SELECT xxhash64('one two')").first()[0]  # one shingle is its own fingerprint
    assert fingerprint(b"one two") == hashed
    assert sorted(r.doc_id for r in drop_near_duplicates(rows).collect()) == [4, 6, 8]
    assert near_duplicates(docs(spark, [])).count() == 0
