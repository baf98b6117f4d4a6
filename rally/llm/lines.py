"""Removal of runs of lines that already occurred, found by winnowing.

The lines of a document are hashed and blank lines left aside.  A run counts once it has enough lines or enough words,
so that a long line counts alone while a very short one may recur by chance.  From every shortest run that counts, the
line with the smallest hash is selected, so any two equal runs select the same line.  Runs whose selected line occurs
more than once in the corpus are compared as a whole, and overlapping ones together extend a match both ways.  Each run keeps
its first occurrence, by ``doc_id`` and then by place; later ones are deleted, but for lines that the first one shares with them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.llm.tables import documents_of, small_side
from rally.llm.text import slices
from rally.session import checkpoint_root


# A run counts from so many lines or words on, unless the caller says otherwise.
LINES, WORDS = 3, 8


def shortest_runs(sizes: list[int], run: int | None, words: int | None) -> list[tuple[int, int]]:
    """First line and end of the shortest runs that count, from each line on and back from each line.

    ``sizes`` are the words of each line.  Together these runs cover every line of any longer run, inside that run.
    """
    n, total = len(sizes), [0, *accumulate(sizes)]

    def counts(low: int, high: int) -> bool:
        return (run is not None and high - low >= run) or (words is not None and total[high] - total[low] >= words)

    found, high = set(), 1
    for low in range(n):
        high = max(high, low + 1)
        while high < n and not counts(low, high):
            high += 1
        if not counts(low, high):
            break
        found.add((low, high))
    low = 0
    for high in range(1, n + 1):
        while low + 1 < high and counts(low + 1, high):
            low += 1
        if counts(low, high):
            found.add((low, high))
    return sorted(found)


def _selected_lines(docs: DataFrame, run: int | None, words: int | None) -> DataFrame:
    """Every selected line with the shortest runs that selected it."""
    kinds = {"line": pa.int64(), "doc_id": pa.int64(), "runs": pa.list_(pa.struct({"lines": pa.int64(), "low": pa.int32(), "size": pa.int32()}))}

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                full = [x for x in map(bytes.strip, (text or b"").split(b"\n")) if x]
                digests = b"".join(map(xxhash.xxh3_128_digest, full))
                hashes = np.frombuffer(digests, "<i8")[::2].tolist()
                found = defaultdict(list)
                for low, high in shortest_runs([len(x.split()) for x in full], run, words):
                    lines = xxhash.xxh3_64_intdigest(digests[16 * low : 16 * high]) - 2**63
                    found[min(range(low, high), key=hashes.__getitem__)].append((lines, low, high - low))
                rows += [(hashes[at], doc, own) for at, own in found.items()]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=[*kinds])

    return docs.mapInArrow(find, "line long, doc_id long, runs array<struct<lines:long,low:int,size:int>>")


def repeated_lines(docs: DataFrame, run: int | None, words: int | None) -> DataFrame:
    """``doc_id`` and ``runs`` that occurred before: their first lines (counted without blank ones) and sizes."""
    table = _selected_lines(documents_of(docs).where("doc_id is not null"), run, words).checkpoint()
    shared = table.groupBy("line").count().where("count > 1").select("line").checkpoint()
    runs = (
        table.join(shared, "line", "left_semi").select("line", "doc_id", F.inline("runs"))
        .select("line", "lines", "size", F.struct("doc_id", "low").alias("place"))
    )
    first = runs.groupBy("line", "lines").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(first, ["line", "lines"]).where("place > first")
    # where a run overlaps its own first occurrence, as in a line that comes five times, only what lies beyond that goes
    kept = F.when(F.col("first.doc_id") == F.col("place.doc_id"), F.col("first.low") + F.col("size") - F.col("place.low")).otherwise(0)
    beyond = later.withColumn("kept", F.greatest(kept, F.lit(0))).select(
        "place.doc_id", F.struct((F.col("place.low") + F.col("kept")).alias("low"), (F.col("size") - F.col("kept")).alias("size")).alias("run")
    )
    return beyond.groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


def remove_repeated_lines(docs: DataFrame, run: int | None = None, words: int | None = None) -> DataFrame:
    """Delete each run of lines that occurred before, in an earlier document or earlier in the same one.

    A line goes if it lies in a run that occurred before, unless the first occurrence of that run holds it too.

    A run counts if it has at least ``run`` lines or at least ``words`` words; a limit that is left out does not apply,
    and without both, runs of 3 lines or 8 words count.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``text``, ``n_lines`` and ``n_removed``, counting lines that are not blank.  Lines are
    compared without surrounding white space.  A null text counts as empty, and a row with a null ``doc_id`` is neither
    changed nor compared.  Of rows that share a ``doc_id``, all lose the same lines.
    """
    if run is None and words is None:
        run, words = LINES, WORDS
    checkpoint_root(docs.sparkSession)
    repeated = small_side(repeated_lines(docs, run, words).checkpoint())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, counts, removed = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                text = text or ""
                lines = text.split("\n")
                full = [i for i, line in enumerate(lines) if line.strip(" \t\n\r\v\f")]
                gone = {full[k] for r in own or () for k in range(r["low"], r["low"] + r["size"]) if k < len(full)}
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
                counts.append(len(full))
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_removed"],
            )

    return documents_of(docs).join(repeated, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_lines long, n_removed long"
    )
