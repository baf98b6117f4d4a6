"""Toxicity scores, quality verdicts, vector search and page texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rally.llm import pages as pages_module
from rally.llm.pages import extract_pages
from rally.llm.quality import document_stats, fit_trees, judge_quality
from rally.llm.search import top_products
from rally.llm.toxicity import character_model, decoder, fit_toxicity, restored, score_toxicity
from tests.llm.conftest import sentence

INSULTS = ["scoundrel", "nitwit", "blockhead"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made up: texts of which every fourth holds a mild insult, and their labels."""
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40) + (f" you {rng.choice(INSULTS)} " if i % 4 == 0 else " ") + sentence(rng, 9), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_disguised_words_are_restored(labelled):
    import pyarrow as pa

    decode = decoder(character_model(labelled[0]))
    # Made up: the insults above in disguise, and a text without any.
    texts = ["you b10ckhead", "a n i t w i t here", "scooooundrel", "plain words 12 stay", None]
    got = [*restored(pa.array(texts), decode)]
    assert [x for x in ("blockhead", "nitwit", "scoundrel") if not any(x in t for t in got)] == []
    assert got[3:] == ["plain words 12 stay", ""]


# Made up: mild insults in disguise.
@pytest.mark.parametrize(
    ("text", "word"),
    [("a n 1 t w 1 t here", "nitwit"), ("you b.1.0.c.k.h.e.4.d", "blockhead"), ("what a nitwi7", "nitwit"), ("nniittwwiitt", "nitwit"), ("sc00undrel", "scoundrel"), ("a nitwit!", "nitwit")],
)
def test_mixed_disguises_are_restored(labelled, text, word):
    import pyarrow as pa

    (got,) = restored(pa.array([text]), decoder(character_model(labelled[0])))
    assert word in got
    assert [*restored(pa.array(["1 0 4 5 7 here"]), decoder(character_model(labelled[0])))] == ["1 0 4 5 7 here"]


def test_toxicity_on_unseen_texts(spark, labelled, docs, no_docs):
    texts, labels = labelled
    model = fit_toxicity(texts, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in score_toxicity(texts.where("doc_id >= 300"), model).collect()}
    assert all((s >= 0.7) == (d % 4 == 0) for d, s in scores.items())
    clean = [r.score for r in score_toxicity(docs, model).collect()]
    assert len(clean) == docs.count() and 0 <= min(clean) and max(clean) < 0.7
    # Made up: a disguised insult.
    assert score_toxicity(spark.createDataFrame([(1, "what a b1ockhead he is")], "doc_id long, text string"), model).first().score > 0.7
    assert score_toxicity(no_docs, fit_toxicity(no_docs, labels)).count() == 0


def test_document_counts(docs, corpus):
    got = {r.doc_id: r for r in document_stats(docs).collect()}
    for doc, text in corpus:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_quality_verdicts(spark, docs, no_docs):
    # Made up: clean texts, and others with symbols after their words.
    rng = random.Random(4)
    rows = [(i, sentence(rng, 50).replace(" ", "$$ " if i % 3 == 0 else " "), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()
    got = judge_quality(table, table.select("doc_id", "quality").where("doc_id < 400")).where("doc_id >= 400").collect()
    assert all(r.kept == (r.doc_id % 3 > 0) for r in got) and len(got) == 200
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in judge_quality(docs, table.limit(0)).collect())
    unlabelled = {r.doc_id: r.kept for r in judge_quality(docs, table.limit(0)).collect()}
    assert unlabelled[1] and not unlabelled[202] and not unlabelled[207]
    assert judge_quality(no_docs, table).count() == 0
    ids = spark.createDataFrame([(2**60 + 1, "some text"), (None, "more"), (2**60 + 1, None)], "doc_id long, text string").coalesce(1)
    assert sorted(str(r.doc_id) for r in judge_quality(ids, table).collect()) == [str(2**60 + 1)] * 2 + ["None"]


def test_trees_respect_their_directions():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (rng.random(3000) < 1 / (1 + np.exp(-(6 * x[:, 0] * (x[:, 0] < 0.7) - 4 * x[:, 1] + np.sin(9 * x[:, 2]))))).astype(float)
    trees = fit_trees(x, y, [1, -1, 0])
    assert ((trees.margin(x) > 0) == (y > 0.5)).mean() > 0.65
    for column, direction in ((0, 1), (1, -1)):
        grid = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
        grid[:, :, column] = np.linspace(0, 1, 40)
        steps = np.diff(trees.margin(grid.reshape(-1, 3)).reshape(50, 40), axis=1)
        assert (direction * steps >= -1e-9).all()


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (6000, 12)) * (rng.random((6000, 12)) < 0.6)
    vectors[5000:5010] = vectors[3]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[9]], "vec_id long, terms array<int>, score int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(table.where("vec_id % 500 = 3"), table, 5).collect()}
    want = {}
    for q in range(3, 6000, 500):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(6000), -score)) if i != q][:5]
        want |= {(q, k + 1): (i, score[i]) for k, i in enumerate(best)}
    assert got == want
    assert top_products(table.where("vec_id < 2"), table.where("vec_id < 2"), 5).count() == 2
    assert top_products(table.limit(0), table, 5).count() == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_page_texts(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(pages_module, "small_side", lambda table: table)
    shared = "<p>This site keeps small files on your device for you</p>"
    rows = [
        (1, "http://a.example/1", "<nav>Menu</nav><article><h1>T &amp; U</h1><p>One <b>two</b><br>three\n four<p>five</article><div class='ad'>Buy</div><footer>x</footer>"),
        (2, "http://b.example/1", f"<body>{shared}<p>First page says this</p></body>"),
        (3, "http://b.example/2", f"<body>{shared}<p>Second page says that</p><script>var t='</p>';</script></body>"),
        (4, "http://c.example/2", f"<body>{shared}</body>"),
        (5, None, None), (6, "no address", ""), (7, "http://a.example/7", "<article><p>Open <div class='comments'>me too</div></article"),
        (2, "http://b.example/1", f"<body>{shared}<p>First page says this</p></body>"),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = extract_pages(pages).collect()
    assert len(got) == 8
    assert {r.page_id: r.text for r in got} == {
        1: "T & U\n\nOne two three four\n\nfive", 2: "First page says this", 3: "Second page says that",
        4: "This site keeps small files on your device for you", 5: "", 6: "", 7: "Open",
    }
    assert extract_pages(pages.limit(0)).count() == 0


def test_notice_of_the_site_inside_articles(spark):
    """A block that most different articles hold goes; one that some hold, and articles that are copies, stay."""
    notice, quote = "We keep small files on your device for you", "It was the best of times he said again"

    def page(*blocks):
        return "<article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article>"

    rows = [(i, "http://a.example/x", page(f"Story {i} begins", *[quote] * (i % 2), notice)) for i in range(12)]
    rows += [(100 + i, "http://b.example/x", page("The same long story stands on every page here", notice)) for i in range(12)]
    rows += [(200 + i, "http://c.example/x", page(f"Story {i} begins", notice)) for i in range(9)]
    got = {r.page_id: (r.text, r.n_repeated) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: ("\n\n".join([f"Story {i} begins", *[quote] * (i % 2)]), 1) for i in range(12)}
    want |= {100 + i: (f"The same long story stands on every page here\n\n{notice}", 0) for i in range(12)}
    want |= {200 + i: (f"Story {i} begins\n\n{notice}", 0) for i in range(9)}
    assert got == want


def test_repeated_stretches_match_brute_force(spark):
    """On pages without an article, a block goes if stretches of six words that other pages of the host hold cover it."""
    rng = random.Random(12)
    pool = [sentence(rng, rng.randint(3, 14)) for _ in range(12)]
    pages = {i: [rng.choice(pool) if rng.random() < 0.5 else sentence(rng, rng.randint(1, 12)) for _ in range(6)] for i in range(40)}
    rows = [(i, f"http://h{i % 3}.example/", "".join(f"<p>{b}</p>" for b in blocks)) for i, blocks in pages.items()]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}

    def stretches(i):
        words = " ".join(pages[i]).split()
        return [tuple(words[k : k + 6]) for k in range(len(words) - 5)]

    for i, blocks in pages.items():
        others = {s for j in pages if j != i and j % 3 == i % 3 for s in stretches(j)}
        again = {k + d for k, s in enumerate(stretches(i)) if s in others for d in range(6)}
        kept, at = [], 0
        for block in blocks:
            n = len(block.split())
            if not again.issuperset(range(at, at + n)):
                kept.append(block)
            at += n
        assert got[i] == "\n\n".join(kept)
    assert any(len(text.split("\n\n")) < 6 for text in got.values())
