"""Removal of repeated passages and lines, and groups of near copies, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from rally.llm import lines, passages
from rally.llm.lines import remove_repeated_lines
from rally.llm.near_duplicates import at_anchors, near_duplicate_groups, simhash, split_hot_anchors
from rally.llm.passages import merged, remove_repeated_passages
from rally.llm.tables import small_side

BLANK = " \t\n\r\v\f"


@pytest.mark.parametrize("size", [50, 12, 3])
def test_passages_match_brute_force(docs, corpus, size):
    first: dict[tuple, int] = {}
    want = {}
    for doc, text in corpus:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i : i + size]), doc) < doc:
                gone[i : i + size] = True
        want[doc] = (b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), int(gone.sum()))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, size, layout=False).collect()}
    assert got == want
    assert sum(n for _, _, n in want.values()) > 500


def test_passages_keep_the_layout_of_what_stays(spark):
    same = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"a\n\n b {same}\nend "), (2, f"x\t y\n{same}\n  z"), (3, "  untouched \n text ")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "x\t y\n  z", 3: rows[2][1]}


def test_touching_ranges_are_merged(spark):
    rows = [(1, [(7, 9), (0, 3), (4, 4), (20, 30), (22, 25), (11, 12)]), (2, []), (3, [(5, 5)])]
    table = spark.createDataFrame(rows, "doc_id long, spans array<struct<low:int,high:int>>")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in table.withColumn("spans", merged("spans")).collect()}
    assert got == {1: [(0, 4), (7, 9), (11, 12), (20, 30)], 2: [], 3: [(5, 5)]}


def test_only_small_tables_are_marked_for_broadcast(spark):
    table = spark.createDataFrame([(1, [1] * 100), (2, None)], "doc_id long, starts array<int>")

    def marked(most):
        return "broadcast" in small_side(table, most)._jdf.queryExecution().logical().toString()

    assert marked(10_000) and not marked(3_000)
    assert small_side(table.limit(0)).isEmpty()


@pytest.mark.parametrize("run", [1, 3])
def test_lines_match_brute_force(docs, corpus, run):
    first: dict[tuple, tuple] = {}
    want = {}
    for doc, text in corpus:
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(BLANK)]
        gone = set()
        for i in range(len(full) - run + 1):
            places = full[i : i + run]
            known, at = first.setdefault(tuple(lines[p].strip(BLANK) for p in places), (doc, i))
            if (known, at) < (doc, i):
                gone |= set(places) - (set(full[at : at + run]) if known == doc else set())
        want[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(full), len(gone))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(docs, run).collect()}
    assert got == want
    assert sum(n for _, _, n in want.values()) > 20


@pytest.mark.parametrize(("limits", "run", "words"), [((), 3, 8), ((None, 12), 99, 12), ((4, 40), 4, 40)])
def test_runs_count_by_lines_or_words(docs, corpus, limits, run, words):
    first: dict[tuple, tuple] = {}
    want = {}
    for doc, text in corpus:
        lines = [x.strip(BLANK) for x in (text or "").split("\n") if x.strip(BLANK)]
        gone = set()
        for low in range(len(lines)):
            for high in range(low + 1, len(lines) + 1):
                part = tuple(lines[low:high])
                if high - low >= run or len(" ".join(part).split()) >= words:
                    known, at = first.setdefault(part, (doc, low))
                    if (known, at) < (doc, low):
                        gone |= {*range(low, high)} - {*range(at, at + high - low if known == doc else at)}
        want[doc] = (len(lines), len(gone))
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in remove_repeated_lines(docs, *limits).collect()} == want


def test_long_lines_and_short_copies_are_removed(spark):
    long = "this one line has quite a few words in it"
    rows = [(1, f"a\n{long}\nyes"), (2, f"yes\nb\n {long}"), (3, "two rather short lines\nwith eight words together"), (4, "two rather short lines\n\nwith eight words together\nyes")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "yes\nb", 3: rows[2][1], 4: "\nyes"}


def test_a_line_that_comes_five_times_keeps_its_first_run(spark):
    rows = [(1, "x\nx\nx\nx\nx"), (2, "a\nb\na\nb\na\nb\nend"), (3, "x\nx\nx\nlast")]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("x\nx\nx", 2), 2: ("a\nb\na\nend", 3), 3: ("last", 3)}


def test_fingerprint_follows_its_definition():
    text = "One TWO three four five ÉÉ"
    shingles = ["one two three four", "two three four five", "three four five ÉÉ"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert int.from_bytes(simhash(text.encode(), 4), "big") == want
    assert simhash(b" \n", 4) == bytes(8)


@pytest.mark.parametrize("max_bits", [2, 4, 6])
def test_close_fingerprints_meet_at_an_anchor(max_bits):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**64, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False)) for _ in prints]
    close = prints ^ np.array(flips, np.uint64)
    homes, copies = (at_anchors(p, max_bits) for p in (prints, close))
    at_home = set(zip(homes[0][homes[2]].tolist(), homes[1][homes[2]].tolist()))
    met = {i for i, a in zip(copies[0].tolist(), copies[1].tolist()) if (i, a) in at_home}
    assert met == set(range(300))


def test_groups_match_brute_force(docs, corpus):
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    want = {d: int.from_bytes(simhash((t or "").encode(), 4), "big") for d, t in corpus}
    assert {d: f for d, (f, _) in got.items()} == want
    group = {d: d for d in want}
    for _ in want:
        new = {a: min(group[b] for b in want if (want[a] ^ want[b]).bit_count() <= 4) for a in want}
        if new == group:
            break
        group = new
    assert {d: g for d, (_, g) in got.items()} == group
    assert group[200] == 7 and group[206] == group[207] == group[208]


def test_hot_anchor_is_split_and_every_pair_still_meets(spark):
    rows = [(5, i, i, i % 2 == 0) for i in range(100)] + [(6, 1, 1, True)]
    copies = spark.createDataFrame(rows, "anchor long, fingerprint long, rep long, home boolean")
    got = split_hot_anchors(copies, homes=10).collect()
    parts = {r.part for r in got if r.anchor == 5}
    assert len(parts) == 5 and len(got) == 501
    assert sum(r.home for r in got if r.anchor == 5) == 50


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_lines, near_duplicate_groups])
def test_odd_tables(operator, no_docs, odd_docs):
    assert operator(no_docs).count() == 0
    got = [r.doc_id for r in operator(odd_docs).collect()]
    assert sorted(got, key=str) == ([1, 1] if operator is near_duplicate_groups else [1, 1, None])


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_lines])
def test_same_rows_without_broadcast(docs, operator, monkeypatch):
    want = sorted(map(tuple, operator(docs).collect()), key=str)
    for module in (lines, passages):
        monkeypatch.setattr(module, "small_side", lambda table: table)
    assert sorted(map(tuple, operator(docs).collect()), key=str) == want
