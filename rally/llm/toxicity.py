"""Toxicity scores of texts whose insults may be disguised.

Writers hide words by look-alike characters (``m0r0n``), by spacing letters out (``i d i o t``) or by repeating
them (``stuuupid``).  Each suspicious stretch is read as a noisy channel's output: every character may stand for
itself, for a letter that it resembles, or for nothing, and a Viterbi search finds the most likely reading under a
character model of the corpus.  The restored text is then scored by a logistic model over words and word
beginnings that was learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rally.llm.text import slices, text_bytes
from rally.llm.tables import documents_of
from rally.session import checkpoint_root

# Letters that a character may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# What a reading costs, in nats, beside the character model.
COST = {"resembles": 1.0, "stays": 1.0, "held key": 3.0, "spaced out": 1.0}

CLASSES = 28  # no letter, a to z, any other letter
BYTE_CLASS = np.zeros(256, np.int64)
BYTE_CLASS[ord("a") : ord("z") + 1] = BYTE_CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
BYTE_CLASS[0x80:] = 27

LETTER, SIGN = r"[^\W\d_]", "[" + "".join(LOOKS_LIKE) + "]"
SPACED_OUT = re.compile(rf"(?<![^\W_])(?:{LETTER}|{SIGN})(?:[ ._*-](?:{LETTER}|{SIGN})){{3,}}(?![^\W_])")
DISGUISED = re.compile(rf"{SIGN}{LETTER}|{LETTER}{SIGN}|({LETTER})\1")
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BEGINNINGS = range(4, 9)
# How much evidence a feature may have to have, and the folds of labelled documents that decide between these.
EVIDENCE, FOLDS = (6.0, 9.0, 13.0, 20.0), 3


def letter_class(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27 if c.isalpha() else 0


def character_model(docs: DataFrame) -> list[float]:
    """Log probability of each character class after any two others, counted over all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            c = BYTE_CLASS[data]
            code = (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
            across = np.r_[offsets[1:-1] - 1, offsets[1:-1] - 2]
            code[across[(across >= 0) & (across < len(code))]] = 0  # two documents meet there
            total += np.bincount(code, minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    rows = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    counts = np.full(CLASSES**3, 0.1)
    for r in rows:  # at most CLASSES ** 3
        counts[r["code"]] += r["n"]
    table = counts.reshape(-1, CLASSES)
    return np.log(table / table.sum(axis=1, keepdims=True)).ravel().tolist()


def decoder(log_p: list[float]) -> Callable[[str], str]:
    """A function that gives the most likely reading of a disguised lower-case word."""

    @lru_cache(100_000)
    def decode(word: str) -> str:
        best = {(0, 0): (0.0, None)}  # by the last two classes: score and the reading as a linked list
        last = ""
        for c in word:
            own = letter_class(c)
            readings = [(c, own, 0.0 if own or c not in LOOKS_LIKE else COST["stays"])]
            readings += [(x, letter_class(x), COST["resembles"]) for x in LOOKS_LIKE.get(c, "")]
            if c == last and (own or c in LOOKS_LIKE):
                readings.append(("", -1, COST["held key"]))
            if c in " ._*-":
                readings.append(("", -1, COST["spaced out"]))
            following: dict = {}
            for (a, b), (score, so_far) in best.items():
                for out, k, cost in readings:
                    key, value = ((a, b), score - cost) if k < 0 else ((b, k), score - cost + log_p[(a * CLASSES + b) * CLASSES + k])
                    if key not in following or value > following[key][0]:
                        following[key] = (value, (so_far, out) if out else so_far)
            best, last = following, c
        _, reading = max(((s + log_p[(a * CLASSES + b) * CLASSES], r) for (a, b), (s, r) in best.items()), key=lambda x: x[0])
        letters = []
        while reading:
            reading, out = reading
            letters.append(out)
        return "".join(reversed(letters))

    return decode


def restored(texts: pa.Array, decode: Callable[[str], str]) -> Iterator[str]:
    """Lower-case texts in which the most likely reading follows each word that may be disguised, if it differs.

    Words whose letters stand apart are replaced by their reading.
    """

    def joined(found: re.Match) -> str:
        return decode(found[0]) if any(map(str.isalpha, found[0])) else found[0]

    for text in texts.to_pylist():
        words = SPACED_OUT.sub(joined, (text or "").lower()).split()
        yield " ".join([w if not DISGUISED.search(w) or (reading := decode(w)) == w else f"{w} {reading}" for w in words])


def matches(text: str, wanted: dict[int, set[bytes]] | None = None) -> set[bytes]:
    """The distinct words of a text and, with a star, their beginnings; only those in ``wanted`` if it is given."""
    words = set(text.encode().translate(TO_WORDS).split())
    if wanted is None:
        return words | {w[:k] + b"*" for k in BEGINNINGS for w in words if len(w) > k}
    found = words & wanted[0]
    for k in BEGINNINGS:
        if wanted[k]:
            found |= {b + b"*" for b in {w[:k] for w in words if len(w) > k} & wanted[k]}
    return found


def by_length(features: Iterable[bytes]) -> dict[int, set[bytes]]:
    """Features as ``matches`` looks them up: whole words under 0, beginnings under their length."""
    out: dict[int, set[bytes]] = {k: set() for k in (0, *BEGINNINGS)}
    for f in features:
        if f.endswith(b"*"):
            out[len(f) - 1].add(f[:-1])
        else:
            out[0].add(f)
    return out


def fit_logistic(doc: np.ndarray, feature: np.ndarray, y: np.ndarray, n: int, penalty: float = 0.02, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model on presence features, with an L2 penalty (accelerated gradient steps).

    ``feature[i]`` is present in document ``doc[i]``; ``y`` holds the label of each document, ``n`` counts the features.
    """
    w, b, vw, vb = np.zeros(n), math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)), np.zeros(n), 0.0
    scale = 4.0 / (1 + np.bincount(feature, minlength=n))  # a step of about Newton's size for each weight
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(doc, w[feature], len(y)), -30, 30)))
        gap = y - p
        vw = 0.9 * vw + 0.1 * scale * (np.bincount(feature, gap[doc], n) - penalty * w)
        vb = 0.9 * vb + 0.1 * 4 * gap.mean()
        w, b = w + vw, b + vb
    return w, b


def best_evidence(doc: np.ndarray, feature: np.ndarray, y: np.ndarray, fold: np.ndarray, ratios: np.ndarray, candidates: Sequence[float]) -> tuple[float, float]:
    """The candidate whose features predict left-out folds best, by log loss, and the log odds that tell them apart best, by F1.

    ``ratios[k]`` holds each feature's evidence outside fold ``k``.
    """
    losses, odds = [], []
    for evidence in candidates:
        loss, left_out = 0.0, np.zeros(len(y))
        for k, own in enumerate(ratios):
            use, rest = own[feature] >= evidence, fold != k
            place = np.cumsum(rest) - 1
            fitted = use & rest[doc]
            w, b = fit_logistic(place[doc[fitted]], feature[fitted], y[rest], ratios.shape[1], steps=200)
            z = b + np.bincount(doc[use], w[feature[use]], len(y))[~rest]
            loss += np.logaddexp(0, np.where(y[~rest] == 1, -z, z)).sum()
            left_out[~rest] = z
        losses.append(loss)
        odds.append(left_out)
    best = int(np.argmin(losses))
    order = np.argsort(-odds[best], kind="stable")
    z, hits = odds[best][order], np.cumsum(y[order])
    f1 = np.where(np.r_[z[1:] < z[:-1], True], 2 * hits / (np.arange(1, len(y) + 1) + y.sum()), 0)
    last = int(np.argmax(f1))
    return candidates[best], float(z[last : last + 2].mean())


@dataclass
class ToxicityModel:
    log_p: list[float]
    weights: dict[bytes, float]
    intercept: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000, max_features: int = 2_000, evidence: Sequence[float] = EVIDENCE, cut: float = 0.7) -> ToxicityModel:
    """Learn the character model from all of ``docs`` and the word weights from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id.  A word or beginning becomes
    a feature if it is more frequent in toxic documents by a log-likelihood ratio of at least one of ``evidence``, whichever
    predicts left-out labelled documents best; beyond ``max_features`` the weakest are left out.  The intercept is set so that scores from ``cut`` on tell
    left-out toxic documents from clean ones best.  Without toxic labels, every
    score is the same low value.
    """
    checkpoint_root(docs.sparkSession)
    docs = documents_of(docs)
    log_p = character_model(docs)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    sample = (
        labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), fold.alias("fold"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).checkpoint()
    )
    labelled = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic", "fold")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, counts = decoder(log_p), defaultdict(lambda: [0] * (2 * FOLDS))
        for batch in slices(batches, "text"):
            group = (batch.column("toxic").to_numpy() * FOLDS + batch.column("fold").to_numpy()).tolist()
            for text, g in zip(restored(batch.column("text"), decode), group):
                for f in matches(text):
                    counts[f][g] += 1
        keys = [*counts]
        for low in range(0, len(keys), 50_000):
            part = keys[low : low + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*map(counts.__getitem__, part)))], names=names)

    names = ["feature", *(f"{kind}{k}" for kind in "ba" for k in range(FOLDS))]  # clean and toxic documents of each fold
    share = (toxic + 0.5) / (toxic + clean + 1)

    def ratio(left_out: int | None) -> Column:
        a, b = (sum((F.col(f"{kind}{k}") for k in range(FOLDS) if k != left_out), F.lit(0)) for kind in "ab")
        found = 2 * (a * F.log(F.greatest(a / (a + b), F.lit(1e-9)) / share) + b * F.log(F.greatest(b / (a + b), F.lit(1e-9)) / (1 - share)))
        return F.when((a > 2) & (a / F.greatest(a + b, F.lit(1)) > share), found).otherwise(0.0)

    ratios = [f"ratio{k}" for k in range(FOLDS)]
    chosen = (
        labelled.mapInArrow(count, ", ".join(f"{c} {'long' if i else 'binary'}" for i, c in enumerate(names)))
        .groupBy("feature").agg(*[F.sum(c).alias(c) for c in names[1:]])
        .select("feature", ratio(None).alias("ratio"), *[ratio(k).alias(c) for k, c in enumerate(ratios)]).where(F.greatest("ratio", *ratios) >= min(evidence))
        .orderBy(F.desc("ratio"), "feature").limit(max_features).collect()
    )
    number = {bytes(r["feature"]): i for i, r in enumerate(chosen)}

    def hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, wanted = decoder(log_p), by_length(number)
        for batch in slices(batches, "text"):
            found = [sorted(number[f] for f in matches(t, wanted)) for t in restored(batch.column("text"), decode)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("fold"), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "fold", "found"])

    rows = labelled.mapInArrow(hits, "toxic int, fold int, found array<int>").orderBy("toxic", "fold", "found").toArrow().combine_chunks() if number else None
    if not rows:
        return ToxicityModel(log_p, {}, -4.0)
    y, folds = (rows.column(c).to_numpy() for c in ("toxic", "fold"))
    found = rows.column("found").combine_chunks()
    doc, feature = np.repeat(np.arange(len(y)), pc.list_value_length(found)), found.flatten().to_numpy()
    least, border = best_evidence(doc, feature, y, folds, np.array([[r[c] for r in chosen] for c in ratios]), evidence)
    strong = np.array([r["ratio"] for r in chosen]) >= least
    w, intercept = fit_logistic(doc[strong[feature]], feature[strong[feature]], y, len(number))
    return ToxicityModel(log_p, {f: float(w[i]) for f, i in number.items() if strong[i]}, float(intercept) - border + math.log(cut / (1 - cut)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher if more likely toxic) of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts get the score of a
    text without any telling word.  Rows come back as often as they came, also with a null ``doc_id``.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, weights = decoder(model.log_p), model.weights
        wanted = by_length(weights)
        for batch in slices(batches, "text"):
            z = [model.intercept + sum(sorted(weights[f] for f in matches(t, wanted))) for t in restored(batch.column("text"), decode)]
            p = 1 / (1 + np.exp(-np.clip(np.array(z), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    return documents_of(docs).mapInArrow(score, "doc_id long, score double")
