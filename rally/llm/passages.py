"""Removal of long passages that an earlier document already holds, found by recompression.

A passage of ``size`` consecutive words counts as repeated if the same words also stand in a document with a
smaller ``doc_id``.  Comparing every such window of a corpus would move far more data than the corpus has, so
texts are first rewritten into phrases that are the same wherever the same words stand:

1. In each round, runs of one symbol and then pairs of neighbouring symbols get a name of their own.  A name
   is a hash of what it stands for, so all tasks give equal runs and pairs the same name without exchanging a
   dictionary.  Whether two neighbours pair up depends on their names alone; hence two equal windows are
   rewritten alike but for a few words at either end (``margin``).
2. From the phrases in the inner part of each window one is chosen by its name, the longest first.  Equal
   windows choose the same phrase.  One choice serves many neighbouring windows, which are handled together.
3. Choices are joined over the corpus on the words around the phrase.  Where a whole stretch of windows
   equals one of an earlier document, all of it is repeated.  Only where stretches share a phrase but differ
   further out are single windows compared, by 128-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rally.llm.tables import documents_of, small_side
from rally.llm.text import SpanHasher, Words, covered, mix, slices, spread
from rally.session import checkpoint_root


def rounds(size: int) -> tuple[list[int], int]:
    """Longest phrase, in words, that each round may make, and the margin after the last of them.

    A round can disturb at most one run and one symbol at each end of a window.  Rounds go on while the
    inner part of a window is sure to hold the beginning of a whole phrase.
    """
    caps: list[int] = []
    margin, cap = 0, 2
    while size - 2 * (margin + 2 * cap - 1) - cap + 1 >= cap:
        caps.append(cap)
        margin += 2 * cap - 1
        cap *= 2
    return caps, margin


def phrases(words: np.ndarray, row: np.ndarray, caps: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and length of each phrase of a sequence of word hashes, in order."""
    name, start, length = words, np.arange(len(words)), np.ones(len(words), np.int64)
    for number, cap in enumerate(caps):
        at = row[start]
        new = np.ones(len(name), bool)
        new[1:] = (name[1:] != name[:-1]) | (at[1:] != at[:-1])
        first = np.flatnonzero(new)
        times = np.diff(np.r_[first, len(name)])
        joined = (times > 1) & (times * length[first] <= cap)
        keep = new | np.repeat(~joined, times)
        name, length = name.copy(), length.copy()
        run = first[joined]
        name[run] = mix(name[run] + times[joined].astype(np.uint64))
        length[run] *= times[joined]
        name, start, length, at = name[keep], start[keep], length[keep], at[keep]

        opens = (name >> np.uint64(number)) & np.uint64(1) == 1
        pair = np.flatnonzero(opens[:-1] & ~opens[1:] & (at[1:] == at[:-1]) & (length[1:] + length[:-1] <= cap))
        name[pair] = mix(name[pair] * np.uint64(3) + name[pair + 1])
        length[pair] += length[pair + 1]
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, start, length = name[keep], start[keep], length[keep]
    return name, start, length


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among each value and the ``width - 1`` after it."""
    best, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        here, there = best[:-step], best[step:]
        best = np.where(values[there] < values[here], there, here)
        done += step
    return best


def stretches(column: pa.Array, size: int) -> dict[str, np.ndarray]:
    """Windows that chose the same phrase: row, first and last window, hash of the words around the phrase and of all."""
    caps, margin = rounds(size)
    longest = caps[-1] if caps else 1
    words = Words(column)
    window = words.windows(size)
    if not len(window):
        return {k: np.zeros(0, np.int64) for k in ("row", "low", "high", "around", "whole")}
    hashes, row = words.hashes(), words.rows()
    name, start, length = phrases(hashes, row, caps)
    order = np.full(len(hashes), np.uint64(2**64 - 1))
    order[start] = (np.uint64(longest) - length.astype(np.uint64)) << np.uint64(58) | name >> np.uint64(6)
    chosen = least(order, size - 2 * margin - longest + 1)[window + margin]
    new = np.ones(len(window), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    low, high, at = window[first], window[np.r_[first[1:], len(window)] - 1], chosen[first]
    span = SpanHasher(hashes)
    base = words.first[row[low]]
    return {
        "row": row[low], "low": low - base, "high": high - base,
        "around": span(at - margin, at + margin + longest).view(np.int64), "whole": span(low, high + size).view(np.int64),
    }


def _stretch_table(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            s = stretches(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(s["around"]), pa.array(s["whole"]), batch.column("doc_id").take(pa.array(s["row"])),
                 pa.array(s["low"].astype(np.int32)), pa.array(s["high"].astype(np.int32))],
                names=["around", "whole", "doc_id", "low", "high"],
            )

    return docs.mapInArrow(run, "around long, whole long, doc_id long, low int, high int")


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """A 128-bit hash of each window that lies in one of the document's ``spans``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            spans = batch.column("spans")
            per_row = np.diff(spans.offsets.to_numpy())
            low, high = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in ("low", "high"))
            row = np.repeat(np.arange(len(per_row)), per_row)
            count = high - low + 1
            start, row = spread(low, count), np.repeat(row, count)
            at = start + words.first[row]
            hashes = words.hashes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(SpanHasher(hashes)(at, at + size).view(np.int64)),
                 pa.array(SpanHasher(mix(hashes))(at, at + size).view(np.int64)),
                 batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32))],
                names=["h1", "h2", "doc_id", "low"],
            )

    return docs.mapInArrow(run, "h1 long, h2 long, doc_id long, low int")


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``spans``, the ranges (``low`` to ``high``, by first word) of windows that an earlier document holds."""
    checkpoint_root(docs.sparkSession)
    docs = documents_of(docs).where("doc_id is not null")
    table = _stretch_table(docs, size)
    # keys are written out before they are joined: only then can Spark split the rows of a very frequent one
    shared = (
        table.groupBy("around").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("around").checkpoint()
    )
    found = table.join(shared, "around", "left_semi").checkpoint()
    kinds = found.groupBy("around", "whole").agg(F.min("doc_id").alias("earliest")).checkpoint()
    several = kinds.groupBy("around").count().where("count > 1").select("around").checkpoint()
    known = found.join(kinds, ["around", "whole"])
    whole = known.where("doc_id > earliest").select("doc_id", "low", "high")

    open_ = known.where("doc_id = earliest").join(several, "around", "left_semi")
    spans = open_.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    spans = spans.withColumn("spans", merged("spans")).checkpoint()
    single = _windows(docs.join(small_side(spans), "doc_id"), size).checkpoint()
    earliest = single.groupBy("h1", "h2").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("b"))
    part = (
        single.join(earliest.where("earliest < b").drop("b"), ["h1", "h2"])
        .where("doc_id > earliest").select("doc_id", "low", F.col("low").alias("high"))
    )
    spans = whole.unionByName(part).groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return spans.withColumn("spans", merged("spans"))


def merged(spans: str) -> Column:
    """The ranges of a column with those joined that touch or overlap; a passage of many windows becomes one range."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["low"].alias("low"), F.greatest(last["high"], span["high"]).alias("high"))
        joins = F.coalesce(span["low"] <= last["high"] + 1, F.lit(False))
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<low:int,high:int>>"), add)


def without(text: bytes, low: np.ndarray, high: np.ndarray, size: int, layout: bool) -> tuple[bytes, int, int]:
    """The text without the windows' words, the number of words, and how many went."""
    words = Words(pa.array([text.decode()]))
    n = len(words.starts)
    gone = covered(spread(low, high - low + 1), size, n)
    keep = np.flatnonzero(~gone)
    starts, ends = words.starts[keep].tolist(), words.ends[keep].tolist()
    if layout:  # a kept word brings the white space before it
        before = [0, *words.ends.tolist()]
        parts = b"".join(text[before[k] : e] for k, e in zip(keep.tolist(), ends)).lstrip()
    else:
        parts = b" ".join(text[a:b] for a, b in zip(starts, ends))
    return parts, n, int(gone.sum())


def remove_repeated_passages(docs: DataFrame, size: int = 50, layout: bool = True) -> DataFrame:
    """Remove every word that lies in a passage of ``size`` words which a document with a smaller ``doc_id`` also holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``text`` (what is
    left), ``n_words`` and ``n_removed``.  With ``layout`` the kept words keep the white space before them and
    untouched texts come back unchanged; without it kept words are joined by single spaces.  Passages are judged
    on the input, not on what is left.  A null text counts as empty; a row with a null ``doc_id`` is neither
    changed nor compared; repeats inside one document stay.
    """
    spans = small_side(repeated_windows(docs, size).checkpoint())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, counts, removed = [], [], []
            spans = batch.column("spans").to_pylist() if batch.column("spans").null_count < batch.num_rows else [None] * batch.num_rows
            for text, own in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), spans):
                text, gone = text or b"", 0
                if own:
                    low, high = (np.array([s[k] for s in own], np.int64) for k in ("low", "high"))
                    text, n, gone = without(text, low, high, size, layout)
                else:
                    words = text.split()
                    n = len(words)
                    text = text if layout else b" ".join(words)
                texts.append(text)
                counts.append(n)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return documents_of(docs).join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, text string, n_words long, n_removed long"
    )
