"""Removal of benchmark passages from training texts with a suffix automaton.

The terms of all test items form one generalised suffix automaton: every run of terms of any item leads from its root to
a state.  A training text is read term by term while the automaton keeps the longest run that ends here and stands in some
item.  Once that run is long enough, or is a whole short item, its terms are marked, and the state tells which items hold it.

Items are taken in blocks of bounded size, each with an automaton of its own, so that what every worker holds does not
grow with the benchmark.  Each block is one pass over the texts, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.llm.tables import documents_of
from rally.llm.text import TERM_BYTES, slices, terms
from rally.session import checkpoint_root

BLOCK_TERMS = 200_000
BLOCKS_TOGETHER = 4
Part = tuple[str | None, list[bytes]]


class ItemAutomaton:
    """All runs of terms of some items, with the items that hold a run of ``size`` terms or are shorter than that.

    ``steps[s]`` leads on from state ``s`` by a term, ``longest[s]`` is the length of its longest run, and ``link[s]`` the
    state of the longest end of its runs that stands at more places.
    """

    def __init__(self, parts: Iterable[Part], size: int):
        self.size = size
        self.steps: list[dict[bytes, int]] = [{}]
        self.longest, self.link = [0], [-1]
        parts = list(parts)
        for _, words in parts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # the state on the way from s to the root whose runs include those of ``size`` terms
        self.window = [0] * len(self.steps)
        for s in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            if self.longest[s] >= size:
                self.window[s] = self.window[self.link[s]] or s
        self.holders: dict[int, set[str | None]] = defaultdict(set)  # by window state
        self.short: dict[int, dict[int, set[str | None]]] = defaultdict(lambda: defaultdict(set))  # by state and length
        for item, words in parts:
            s = 0
            for word in words:
                s = self.steps[s][word]
                if self.window[s]:
                    self.holders[self.window[s]].add(item)
            if 0 < len(words) < size:
                self.short[s][len(words)].add(item)
        self.short = {s: dict(own) for s, own in self.short.items()}
        # the nearest state on the way to the root, s included, that is a whole short item
        self.marked = [0] * len(self.steps)
        for s in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            self.marked[s] = s if s in self.short else self.marked[self.link[s]]
        self.telling = bytearray(bool(w or m) for w, m in zip(self.window, self.marked))

    def _add(self, longest: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.steps) - 1

    def _split(self, s: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``s``, split off if it also has longer runs."""
        old, length = self.steps[s][word], self.longest[s] + 1
        if self.longest[old] == length:
            return old
        new = self._add(length, dict(self.steps[old]), self.link[old])
        self.link[old] = new
        while s >= 0 and self.steps[s].get(word) == old:
            self.steps[s][word] = new
            s = self.link[s]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._add(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def mark(self, words: list[bytes], hit: bytearray) -> set[str | None]:
        """Set ``hit`` for each of ``words`` that lies in a passage of an item; gives the items."""
        steps, link, longest, telling, size = self.steps, self.link, self.longest, self.telling, self.size
        state = length = 0
        found: list[tuple[int, int, int]] = []
        for end, word in enumerate(words, 1):
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = steps[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            if telling[state]:
                found.append((end, state, length))
        items: set[str | None] = set()
        windows = set()
        for end, state, length in found:
            if length >= size:
                hit[end - size : end] = b"\1" * size
                windows.add(self.window[state])
            state = self.marked[state]
            while state:
                for n, own in self.short[state].items():
                    if n <= length:
                        hit[end - n : end] = b"\1" * n
                        items |= own
                state = self.marked[link[state]]
        return items.union(*map(self.holders.__getitem__, windows))


def item_blocks(items: DataFrame, size: int, most: int) -> Iterator[list[Part]]:
    """The items' terms in blocks of about ``most``; longer items are cut so that no run of ``size`` terms is lost."""
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = terms((row.text or "").encode())
        for low in range(0, max(1, len(words) - size + 1) if words else 0, most):
            part = words[low : low + most + size - 1]
            if block and held + len(part) > most:
                yield block
                block, held = [], 0
            block.append((row.item_id, part))
            held += len(part)
    yield block


def without_marked(text: bytes, hit: bytearray) -> bytes:
    """The text without its marked terms and what stands between two of them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(TERM_BYTES))]
    kept, at = [], 0
    for run in re.finditer(b"\1+", hit):
        kept.append(text[at : places[run.start()][0]])
        at = places[run.end() - 1][1]
    return b"".join([*kept, text[at:]])


def _scan(rows: DataFrame, block: list[Part], size: int, cut_from: float | None) -> DataFrame:
    """Mark the passages of one block of items; with ``cut_from``, the last block, also remove all marked ones."""
    automaton = ItemAutomaton(block, size)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, hits, counts, marked, items = [], [], [], [], []
            columns = (batch.column("text").cast(pa.large_binary()), batch.column("hit"), batch.column("items"))
            for text, before, known in zip(*(c.to_pylist() for c in columns)):
                words = terms(text)
                hit = bytearray(before or len(words))
                own = automaton.mark(words, hit)
                n = hit.count(1)
                if n and cut_from is not None:
                    text = b"" if n >= cut_from * len(words) else without_marked(text, hit)
                texts.append(text)
                hits.append(bytes(hit) if n else None)
                counts.append(len(words))
                marked.append(n)
                items.append(sorted({*(known or ()), *own} - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(hits, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(marked, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text", "hit", "n_words", "n_hit", "items"],
            )

    return rows.mapInArrow(run, "doc_id long, text string, hit binary, n_words long, n_hit long, items array<string>")


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 10, cut_from: float = 0.5, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Remove passages of test items from training texts.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored.  A passage is a
    run of ``size`` terms of an item, or a whole item that has fewer; case, punctuation and spacing don't matter.  A text loses
    the passages it holds, and all of its words if passages make up at least the share ``cut_from`` of it.

    Returns ``doc_id``, ``text`` (what is left), ``n_words`` (terms of the whole text), ``n_hit`` (those within passages) and
    ``items`` (ids of the items concerned as strings, ascending).  A null text has no terms and stays null; repeated rows
    come back as often as they came; rows without ``doc_id`` are treated like any other.  Items that share an id are listed
    once, and an item without an id marks its passages but is not listed.  Without items every text stays.
    """
    checkpoint_root(docs.sparkSession)
    rows = documents_of(docs).select("doc_id", "text", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    blocks = item_blocks(items, size, block_terms)
    block, number = next(blocks), 0
    for following in blocks:
        rows, number = _scan(rows, block, size, None), number + 1
        if number % BLOCKS_TOGETHER == 0:
            rows = rows.checkpoint()  # bounds how many automata a machine holds at once
        block = following
    return _scan(rows, block, size, cut_from).select("doc_id", "text", "n_words", "n_hit", "items")
