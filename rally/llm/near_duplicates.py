"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

Each document gets a 64-bit fingerprint of its word shingles.  Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and linked documents form a group.

To find the links, the 64 bits are cut into ``max_bits // 2 + 1`` bands, so that a linked pair differs
in at most one bit of some band.  The anchors of a band are the words of a covering code: a
Hamming(15, 11) code on its first 15 bits and every value on the others, which leaves each band value
within one bit of its nearest anchor, its home.  A fingerprint is copied to every anchor that is the home
of a value within one bit of its own, that is, to the anchors within covering radius plus threshold that
can matter.  At each anchor the fingerprints at home are compared with all that were copied there.

Equal fingerprints are merged first, so thousands of copies cost one comparison, and an anchor passes on
a spanning forest of its links instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.llm.text import slices
from rally.operators.components import component_stars
from rally.session import checkpoint_root

PAIRS_AT_ONCE = 1 << 21
HOMES_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle: int) -> bytes:
    """The eight fingerprint bytes of a text, most significant first; no words give zero."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[shingle:])] or [digest(joined, 42)]
    bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            raw = b"".join(simhash(t or b"", shingle) for t in texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.frombuffer(raw, ">i8").astype(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def bands(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each band."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def home(values: np.ndarray) -> np.ndarray:
    """Nearest anchor of each band value: the low 15 bits are corrected to a Hamming code word."""
    syndrome = np.zeros_like(values)
    for place in range(15):
        syndrome ^= ((values >> np.uint64(place)) & np.uint64(1)) * np.uint64(place + 1)
    wrong = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, np.uint64(1)) - np.uint64(1)), np.uint64(0))
    return values ^ wrong


def at_anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the fingerprint, anchor, and whether it is at home there, for each copy."""
    index, anchors, homes = [], [], []
    for band, (low, width) in enumerate(bands(max_bits)):
        value = (prints >> np.uint64(low)) & np.uint64(2**width - 1)
        own = home(value)
        near = np.stack([own, *(home(value ^ np.uint64(1 << j)) for j in range(width))], axis=1)
        near.sort(axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        index.append(row)
        anchors.append(near[row, column] | np.uint64(band << 58))
        homes.append(near[row, column] == own[row])
    return np.concatenate(index), np.concatenate(anchors), np.concatenate(homes)


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member number of each member's group, for links between member numbers."""
    label = np.arange(n)
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, step := label[label]):
            label = step
    return label


def links_at_anchors(anchor: np.ndarray, fp: np.ndarray, is_home: np.ndarray, max_bits: int) -> np.ndarray:
    """Group labels of rows sorted by anchor: rows get one label if links at their anchor join them."""
    begins = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[begins, len(anchor)])
    begin_of, size_of = np.repeat(begins, size), np.repeat(size, size)
    homes = np.flatnonzero(is_home & (size_of > 1))
    label = np.arange(len(fp))
    total = np.cumsum(size_of[homes])
    low = 0
    while low < len(homes):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
        part = homes[low:high]
        count = size_of[part]
        left = np.repeat(part, count)
        right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin_of[part], count)
        close = np.bitwise_count(fp[left] ^ fp[right]) <= max_bits
        close &= left != right
        linked = np.flatnonzero(label != np.arange(len(label)))
        label = forest(len(fp), np.r_[linked, left[close]], np.r_[label[linked], right[close]])
        low = high
    return label


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src``, ``dst`` that join all ``rep`` whose fingerprints are within ``max_bits`` of each other.

    ``prints`` holds distinct ``fingerprint`` values, each with a ``rep`` that stands for it.
    """

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1 << 14):
                part = batch.slice(low, 1 << 14)
                fp = part.column("fingerprint").to_numpy().view(np.uint64)
                index, anchor, is_home = at_anchors(fp, max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(fp[index].view(np.int64)),
                     part.column("rep").take(pa.array(index)), pa.array(is_home)],
                    names=["anchor", "fingerprint", "rep", "home"],
                )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def done(table: pa.Table) -> pa.RecordBatch:
            rep = table["rep"].to_numpy()
            fp = table["fingerprint"].to_numpy().view(np.uint64)
            key = table["anchor"].to_numpy() * np.int64(31) + table["part"].to_numpy()
            label = links_at_anchors(key, fp, table["home"].to_numpy(), max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(rep[moved]), pa.array(rep[label[moved]])], names=["src", "dst"])

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < 1 << 17:
                continue
            table = pa.Table.from_batches(held)
            anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
            last = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last anchor may go on in the next batch
            if cut:
                yield done(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                rows = table.num_rows - cut
        if rows:
            yield done(pa.Table.from_batches(held))

    copies = prints.select("fingerprint", "rep").mapInArrow(copy, "anchor long, fingerprint long, rep long, home boolean")
    return split_hot_anchors(copies).repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        compare, "src long, dst long"
    )


def split_hot_anchors(copies: DataFrame, homes: int = HOMES_AT_ONCE) -> DataFrame:
    """Add ``part``: an anchor with more than ``homes`` fingerprints at home is dealt out to several parts.

    Each home goes to one part and every copy to all, so that each pair still meets once.
    """
    hot = (
        copies.where("home").groupBy("anchor").count().where(F.col("count") > homes)
        .select("anchor", F.ceil(F.col("count") / homes).cast("int").alias("parts")).checkpoint()
    )
    if hot.isEmpty():
        return copies.withColumn("part", F.lit(0))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = copies.join(hot, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "home", F.col("home") & (F.col("part") == own)
    ).drop("parts")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` of the group.  Null and empty texts
    have fingerprint zero and are linked like any other; rows with a null ``doc_id`` are left out; repeated
    rows come back as often as they came.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.where("doc_id is not null"), shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    stars = component_stars(fingerprint_links(distinct, max_bits))
    groups = distinct.join(stars, F.col("rep") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
