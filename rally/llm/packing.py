"""Packing of token sequences into training sequences of fixed length, shortest pack first.

Texts are encoded, ended with an end id and cut into pieces of at most ``length`` tokens.  Packing works on the
histogram of piece lengths alone, which has at most ``length`` entries however large the corpus is: lengths are
placed longest first, each into the packs that are shortest so far; new packs are opened only for the tokens that
are still to come.  Packs with the same contents are one pattern with a count.  Patterns are then joined back to the
pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rally.llm.tables import documents_of
from rally.llm.text import slices
from rally.session import checkpoint_root

# How the vocabulary's texts are split before merging, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern knows it.  The pattern looks back over a run of it, so very long runs are cut out first.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANK = re.compile(f"(?<!{BLANK}){BLANK}{{10000,}}")
WORDS_KEPT = 400_000
RANKED_TOGETHER = 100_000


def byte_pair_encoder(ranks_file: bytes) -> Callable[[str], bytes]:
    """A function that gives the ids of a text as little-endian unsigned 32-bit numbers.

    A split never joins a space to the characters before it, so a text whose white space stands singly can be
    encoded word by word, and the ids of words seen before are looked up.
    """
    import tiktoken

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines())}
    encode, encode_unsplit = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for p in (SPLIT, r"(?s).+"))
    double_space = re.compile(r"\s\s|\s\Z").search
    known: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        if double_space(text):
            found, at = array("I"), 0
            for run in LONG_BLANK.finditer(text):
                end = run.end() - (run.end() < len(text))  # the last one belongs to what follows
                found.extend(encode(text[at : run.start()]))
                found.extend(encode_unsplit(text[run.start() : end]))
                at = end
            found.extend(encode(text[at:]))
            return found.tobytes()
        words = text.split(" ")
        found = [*map(known.get, words[1:])]
        for i, x in enumerate(found):
            if x is None:
                word = words[i + 1]
                found[i] = x = known.get(word) or array("I", encode(" " + word)).tobytes()
                if len(known) < WORDS_KEPT:
                    known[word] = x
        return array("I", encode(words[0])).tobytes() + b"".join(found)

    return ids


def token_pieces(docs: DataFrame, ranks_file: bytes, length: int, end_id: int) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id, start, length, ids_crc32, doc_tokens``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_pair_encoder(ranks_file), array("I", [end_id]).tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                n = len(ids) // 4
                for a in range(0, n, length):
                    part = ids[4 * a : 4 * (a + length)]
                    rows.append((doc, a, len(part) // 4, zlib.crc32(part), n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    return docs.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_lengths(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from how many there are of each length.

    Returns rows of piece length, first rank, number of pieces, first sequence and offset: the pieces from that
    rank on go to consecutive sequences, at that offset.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free tokens: contents and count
    unplaced = sum(size * n for size, n in histogram.items())
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            free = max((f for f, p in packs.items() if p), default=0)  # the shortest packs
            if free < size:  # open as many as the tokens to come will fill, but enough for this size
                room = sum(f * count for f, p in packs.items() for _, count in p)
                packs[length].append(((), max(-(-left // (length // size)), min(left, (unplaced - room) // length))))
                continue
            contents, count = packs[free].pop()
            used = min(left, count)
            if count > used:
                packs[free].append((contents, count - used))
            packs[free - size].append(((*contents, size), used))
            left -= used
            unplaced -= used * size
    rows, sequence, rank = [], 0, defaultdict(int)
    for free in sorted(packs):
        for contents, count in packs[free]:
            offset = 0
            for size in contents:
                rows.append((size, rank[size], count, sequence, offset))
                rank[size] += count
                offset += size
            sequence += count
    return rows


def ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """Number the pieces of each length from 0 in column ``rank``; a frequent length is numbered in several groups."""
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(rows // RANKED_TOGETHER + 1)))
    sizes = pieces.groupBy("length", "group").count()
    before = sizes.select("length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32"))
    return pieces.withColumn("own", own).join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("own") - 1).drop("own", "before", "group")


def pack_documents(docs: DataFrame, ranks_file: bytes, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Encode all texts and pack them into sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks_file`` holds a byte-pair vocabulary
    as lines of base64 piece and rank.  Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Null and empty texts consist of the end id alone; repeated rows are packed as
    often as they come.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(documents_of(docs), ranks_file, length, end_id).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    places = np.array(pack_lengths(histogram, length), np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    rows = sum(histogram.values())
    key = places[:, 0] * (rows + 1) + places[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            _, first, _, sequence, offset = places[np.searchsorted(key, size * (rows + 1) + rank, side="right") - 1].T
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(sequence + rank - first), pa.array(np.ascontiguousarray(offset))],
                names=[*names, "sequence_id", "offset"],
            )

    return ranked(pieces, rows).mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
