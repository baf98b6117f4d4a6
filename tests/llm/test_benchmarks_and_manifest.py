"""Benchmark passages, lexical ranking and the Merkle manifest, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import pytest

from rally.llm.contamination import ItemAutomaton, remove_benchmark_passages
from rally.llm.manifest import build_manifest, fold
from rally.llm.ranking import rank_documents
from rally.llm.text import terms
from tests.llm.conftest import sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text: str | None) -> list[str]:
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def items(corpus):
    """Test items, some of which stand in the corpus whole or in part."""
    rng = random.Random(11)
    rows = [(i, sentence(rng, rng.randint(10, 40))) for i in range(20)]
    rows += [(100 + k, " ".join(corpus[k][1].split()[4:40]).upper()) for k in range(0, 60, 7)]
    rows += [(300, "One!"), (301, "día -- 日本"), (302, ""), (303, None), (304, "time time"), (300, "naïve"), (None, "person way year"), (305, "Time, person")]
    return rows


def hits_by_hand(words: list[str], items: list[tuple], size: int) -> tuple[set[int], set[str]]:
    hit, found = set(), set()
    for item, text in items:
        own = plain_terms(text)
        width = min(size, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(item)
    return hit, {str(i) for i in found if i is not None}


def test_terms_follow_their_definition(corpus):
    texts = [t for _, t in corpus] + ["AÉ-b_1[Z]{x}~ß\x7f\x80İ", "".join(map(chr, range(300)))]
    for text in texts:
        assert [t.decode() for t in terms((text or "").encode())] == plain_terms(text)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_automaton_marks_what_brute_force_marks(size):
    rng = random.Random(size)
    for _ in range(300):
        letters = "ab" if rng.random() < 0.5 else "abcd"
        parts = [(str(i), [rng.choice(letters).encode() for _ in range(rng.randint(0, 9))]) for i in range(rng.randint(0, 5))]
        words = [rng.choice("abcde").encode() for _ in range(30)]
        hit = bytearray(len(words))
        found = ItemAutomaton(parts, size).mark(words, hit)
        want = hits_by_hand([w.decode() for w in words], [(i, b" ".join(p).decode()) for i, p in parts], size)
        assert ({i for i, h in enumerate(hit) if h}, found) == want


@pytest.mark.parametrize(("size", "block_terms"), [(10, 200_000), (10, 90), (4, 25)])
def test_benchmark_passages_match_brute_force(spark, docs, corpus, items, size, block_terms):
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in remove_benchmark_passages(docs, table, size, cut_from=2, block_terms=block_terms).collect()}
    assert len(got) == len(corpus)
    hits = 0
    for doc, text in corpus:
        words = plain_terms(text)
        hit, found = hits_by_hand(words, items, size)
        r = got[doc]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
        assert plain_terms(r.text) == [w for i, w in enumerate(words) if i not in hit]
        assert hit or r.text == text
        hits += len(hit)
    assert hits > 300


def test_texts_made_of_benchmark_items_are_emptied(spark, no_docs, odd_docs):
    item = "Which of these ten words is the first one of all?"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = spark.createDataFrame([(1, f"Q: {item} (b)"), (2, f"Before it, there are more words than in the question itself. '{item}' And after.")], "doc_id long, text string")
    assert [r.text for r in remove_benchmark_passages(texts, items).orderBy("doc_id").collect()] == [
        "", "Before it, there are more words than in the question itself. '?' And after."
    ]
    assert remove_benchmark_passages(no_docs, items).count() == 0
    assert [r.n_hit for r in remove_benchmark_passages(odd_docs, items.limit(0)).collect()] == [0, 0, 0]


@pytest.mark.parametrize("block_cells", [4_000_000, 4_000])
def test_ranking_matches_brute_force(spark, docs, corpus, items, block_cells):
    rows = [*corpus, *[(1000 + i, "time person way") for i in range(9)]]  # ties
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows[len(corpus):], "doc_id long, text string"))
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 7, block_cells).collect()}
    counts = {d: Counter(plain_terms(t)) for d, t in rows}
    full = sum(1 for c in counts.values() if c)
    total = sum(map(Counter.total, counts.values()))
    held = Counter(t for c in counts.values() for t in c)
    queries: dict[int, set[str]] = {}
    for item, text in items:
        if item is not None:
            queries.setdefault(item, set()).update(plain_terms(text))
    want = {}
    for item, own in queries.items():
        scores = []
        for doc, c in counts.items():
            size = 50 + 50 * c.total() * full // total
            scores.append((-sum(floor(1000 * log((2 * full + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t in own), doc))
        want |= {(item, k): (doc, -score) for k, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:7], 1)}
    assert got == want and len(want) > 100


def test_ranking_of_odd_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "twice"), (2, "")], "item_id long, text string")
    assert rank_documents(no_docs, items).count() == 0 and rank_documents(odd_docs, items.limit(0)).count() == 0
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in rank_documents(odd_docs, items).collect()) == [(1, 1, 1), (1, 2, 1)]


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for each node, the other nodes on its way up, run by run."""
    proofs, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            low = place - place % 16
            proofs[leaf].append("".join(nodes[low:place] + nodes[place + 1 : low + 16]))
            at[leaf] = place // 16
        nodes = [hashed("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_manifest_matches_brute_force(spark):
    rng = random.Random(3)
    sizes = {"big": 700, "É": 257, "a": 256, "one": 1, None: 17, "": 3}
    rows = [(source, f"tëxt {i}" if rng.random() < 0.9 else None) for source, n in sizes.items() for i in range(n)]
    rows += [(f"s{i:03d}", "x") for i in range(300)]
    rng.shuffle(rows)
    rows = [(2**60 + i, source, text, text if i % 3 else "other", "more") for i, (source, text) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, now string, node string").repartition(7)
    got = {r.doc_id: r for r in build_manifest(table, ["doc_id", "source", "text"], later={"text": "now"}).collect()}

    def leaf(*values):
        return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups: dict[str | None, list] = {}
    for doc, source, text, now, _ in rows:
        groups.setdefault(source, []).append((doc, leaf(doc, source, text), leaf(doc, source, now)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([node for _, node, _ in groups[s]]) for s in order}
    root, upper = climb([trees[s][0] for s in order])
    assert len(got) == len(rows)
    for place, source in enumerate(order):
        for (doc, node, now), proof in zip(groups[source], trees[source][1]):
            r = got[doc]
            assert (r.leaf, r.group_root, r.root, r.others) == (node, trees[source][0], root, proof + upper[place])
            assert r.verified == (r.folded_root == root) == (now == node)
            assert fold(now, r.places, r.others) == r.folded_root


def test_manifest_of_odd_tables(no_docs, odd_docs):
    columns = ["doc_id", "text"]
    assert build_manifest(no_docs, columns, group="host").count() == 0
    got = build_manifest(odd_docs, columns, group="host").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None"] and all(r.verified for r in got)
    (alone,) = build_manifest(odd_docs.where("doc_id is null"), columns, group="host").collect()
    assert alone.leaf == alone.group_root == alone.root and alone.others == []
