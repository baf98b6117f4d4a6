"""Quality rules: a boosted-tree verdict over statistics of each document.

The statistics are exact counts over the whole text.  The trees are grown on histograms with monotonic constraints,
so that, say, more repeated words can never raise a document's quality, and are kept as flat numpy arrays of nodes
that score many rows at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.llm.tables import documents_of
from rally.llm.text import SPACE, SpanHasher, Words, covered, mix, slices
from rally.session import checkpoint_root

WINDOW = 8
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARK = np.isin(np.arange(256), list(b"!?;:"))
UPPER = np.isin(np.arange(256), list(range(65, 91)))
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]

# Model inputs with the direction in which they may move the quality: -1 down only, 0 either.
INPUTS = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "marks_per_word": -1,
    "capital_share": 0, "duplicate_lines": -1, "repeated_words": -1,
}


def repeated_words(words: Words) -> np.ndarray:
    """Which words lie in a run of ``WINDOW`` words that occurs more than once in its row."""
    start = words.windows(WINDOW)
    row = words.rows()[start].astype(np.uint64)
    key = SpanHasher(words.hashes())(start, start + WINDOW) ^ mix(row + np.uint64(1))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(key) + 1, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return covered(start[twice[:-1]], WINDOW, len(words.starts))


def lines_of(text: bytes) -> tuple[int, int]:
    """Number of lines that hold a word, and of those that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def document_stats(docs: DataFrame) -> DataFrame:
    """Exact counts over each whole text: ``doc_id`` and the columns named in ``STATS``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            data, offsets = words.data, words.offsets

            def per_row(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(flags)][at])

            lines = [lines_of(t or b"") for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            counts = [
                np.diff(words.first), per_row(~SPACE[data] & (data & 0xC0 != 0x80)), per_row(SYMBOL[data]),
                np.array([x[1] for x in lines]), per_row(repeated_words(words), words.first),
                np.array([x[0] for x in lines]), per_row(MARK[data]), per_row(UPPER[data]),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts)], names=["doc_id", *STATS])

    return documents_of(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in STATS))


def inputs(stats: pd.DataFrame) -> np.ndarray:
    """The model's inputs from the counts, in the order of ``INPUTS``."""
    words = np.maximum(stats["n_words"], 1)
    return np.stack([
        np.log1p(stats["n_words"]), stats["word_chars"] / words, stats["n_symbols"] / words, stats["n_marks"] / words,
        stats["n_capitals"] / np.maximum(stats["word_chars"], 1), stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
        stats["n_repeat_words"] / words,
    ], axis=1).astype(float)


@dataclass
class Trees:
    """All trees in one set of arrays; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row of ``x``."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[row, self.feature[node]] > self.threshold[node], self.high[node], self.low[node])
        return self.base + self.value[node].sum(axis=1)


def fit_trees(
    x: np.ndarray, y: np.ndarray, direction: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, smooth: float = 5.0
) -> Trees:
    """Boost trees for the log odds of ``y``; ``direction`` holds -1, 0 or 1 for each column of ``x``.

    A split that would order its two sides against the direction is not taken, and the mean of the two sides bounds
    everything below them, which keeps the whole tree monotonic.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    code = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, low, high, value
    f = np.full(len(y), base)

    def grow(rows: np.ndarray, level: int, floor: float, ceiling: float) -> int:
        def weight(gradient, hessian):
            return np.clip(gradient / (hessian + smooth), floor, ceiling)

        def gain(gradient, hessian):
            w = weight(gradient, hessian)
            return gradient * w - (hessian + smooth) * w * w / 2

        g, h = grad[rows].sum(), hess[rows].sum()
        at = len(nodes)
        nodes.append([0, np.inf, at, at, rate * float(weight(g, h))])
        best = (1e-6 + gain(g, h), 0, 0)
        for k, cut in enumerate(cuts if level < depth and len(rows) > 1 else []):
            gl = np.cumsum(np.bincount(code[rows, k], grad[rows], len(cut) + 1))[:-1]
            hl = np.cumsum(np.bincount(code[rows, k], hess[rows], len(cut) + 1))[:-1]
            total = gain(gl, hl) + gain(g - gl, h - hl)
            total[direction[k] * (weight(g - gl, h - hl) - weight(gl, hl)) < 0] = -np.inf
            if total.max() > best[0]:
                best = (total.max(), k, int(total.argmax()) + 1)
        if best[2]:
            _, k, bin_ = best
            right = code[rows, k] >= bin_
            wl, wr = (weight(grad[r].sum(), hess[r].sum()) for r in (rows[~right], rows[right]))
            middle = (wl + wr) / 2
            below, above = (floor, middle), (middle, ceiling)
            left_range, right_range = {1: (below, above), -1: (above, below), 0: ((floor, ceiling),) * 2}[direction[k]]
            nodes[at][:4] = [k, cuts[k][bin_ - 1], grow(rows[~right], level + 1, *left_range), grow(rows[right], level + 1, *right_range)]
        return at

    roots = []
    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-f))
        grad, hess = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
        a = np.array(nodes[roots[-1] :])
        own = Trees(a[:, 0].astype(int), a[:, 1], a[:, 2].astype(int) - roots[-1], a[:, 3].astype(int) - roots[-1], a[:, 4], np.array([0]), depth, 0.0)
        f = f + own.margin(x)
    a = np.array(nodes).reshape(-1, 5)
    return Trees(a[:, 0].astype(int), a[:, 1], a[:, 2].astype(int), a[:, 3].astype(int), a[:, 4], np.array(roots, int), depth, base)


def fit_quality(stats: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Trees:
    """Grow the trees on labelled documents (``doc_id``, ``quality`` 0 or 1), at most ``max_labelled``, chosen by a hash of their id."""
    sample = (
        labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    rows = stats.join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", *STATS])
    return fit_trees(inputs(rows), rows["quality"].to_numpy(float), [*INPUTS.values()])


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeated: int = 30, keep_from: float = 0.5, max_labelled: int = 20_000) -> DataFrame:
    """Say for every document whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, the counts in ``STATS``,
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeated`` percent of them repeated),
    ``quality`` (the trees' probability of a good document) and ``kept``.  A null text counts as empty and fails;
    repeated rows come back as often as they came.  Without labels only the base rule decides.
    """
    checkpoint_root(docs.sparkSession)
    stats = document_stats(docs).checkpoint()
    trees = fit_quality(stats, labels, max_labelled)
    if not len(trees.roots):
        trees.base = 10.0

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = {c: batch.column(c).to_numpy() for c in STATS}
            yield batch.append_column("quality", pa.array(1 / (1 + np.exp(-trees.margin(inputs(stats))))))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATS) + ", quality double"
    return stats.mapInArrow(score, schema).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)
    )
