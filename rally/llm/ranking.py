"""Exact lexical ranking of documents for text queries, by dense matrix products.

The terms of a block of queries are numbered, and so become the columns of two matrices: query weights and document impacts.
Documents are read in tiles; each tile's scores are one product of the two, taken over a bounded number of terms at a time.
Weights and impacts are whole numbers, and every partial sum stays below 2**53, so products in double precision are exact and
equal scores really are ties.  Each task keeps its best documents of each query, and Spark merges them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rally.llm.tables import documents_of
from rally.llm.text import slices, terms

# A weight is at most 1000 * ln(2**63) and an impact less than SCALE / 1000, so TILE_TERMS products sum to less than 2**53.
TILE_ROWS, TILE_TERMS = 512, 4096
BLOCK_CELLS = 4_000_000  # of a block's matrix of weights: queries times distinct terms
MERGE_GROUPS = 64
SCALE = 1_000_000_000
Query = tuple[int, list[bytes]]


def query_blocks(queries: DataFrame, most: int) -> Iterator[tuple[list[Query], dict[bytes, int]]]:
    """Queries with their distinct terms, and the numbers of these terms, in blocks of bounded size."""
    block: list[Query] = []
    number: dict[bytes, int] = {}
    texts = queries.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set(F.col("text").cast("string")).alias("texts"))
    for row in texts.toLocalIterator():
        own = [*dict.fromkeys(terms(" ".join(row.texts).encode()))]
        if block and (len(block) + 1) * max(2000, len(number.keys() | own)) > most:
            yield block, number
            block, number = [], {}
        block.append((row.item_id, own))
        for term in own:
            number.setdefault(term, len(number))
    if number:
        yield block, number


def _holders(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each numbered term."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[int | None] = Counter()
        full = total = 0
        for batch in slices(batches, "text"):
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                words = terms(text)
                full += bool(words)
                total += len(words)
                held.update(set(map(number.get, words)))
        held.pop(None, None)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held], pa.int32()), pa.array([full, total, *held.values()], pa.int64())], names=["term", "n"])

    found = {r.term: r.n for r in docs.mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}  # a row for each query term
    return found.pop(-2, 0), found.pop(-1, 0), found


def weight(full: int, held: int) -> int:
    """Weight of a term that ``held`` of ``full`` documents hold."""
    return floor(1000 * log((2 * full + 2) / (2 * held + 1)))


def impacts(texts: list[bytes | None], number: dict[bytes, int], full: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and impact of each numbered term of each text, by row and number."""
    row, term, length = [], [], np.zeros(len(texts), np.int64)
    for r, text in enumerate(texts):
        words = terms(text)
        length[r] = len(words)
        own = [t for t in map(number.get, words) if t is not None]
        term += own
        row.append(len(own))
    key, times = np.unique(np.repeat(np.arange(len(texts)), row) * len(number) + np.array(term, np.int64), return_counts=True)
    row, term = np.divmod(key, len(number))
    size = 50 + 50 * length * full // max(total, 1)
    return row, term, SCALE * times // (1000 * times + 20 * size[row])


def best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, by query, falling score and document."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return query[place < k], doc[order], score[order]


def _search(docs: DataFrame, block: list[Query], number: dict[bytes, int], k: int) -> DataFrame:
    full, total, held = _holders(docs, number)
    weights = np.zeros((len(number), len(block)))
    for q, (_, own) in enumerate(block):
        for term in map(number.__getitem__, own):
            weights[term, q] = weight(full, held.get(term, 0))
    ids = np.array([item for item, _ in block], np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        worst = np.ones(len(block), np.int64)  # the least score that can still enter
        for batch in slices(batches, "text"):
            docs, texts = batch.column("doc_id").to_numpy(), batch.column("text").cast(pa.large_binary())
            for low in range(0, len(docs), TILE_ROWS):
                own = texts.slice(low, TILE_ROWS).to_pylist()
                row, term, impact = impacts(own, number, full, total)
                scores = np.zeros((len(own), len(block)), np.int64)
                for first in range(0, len(number), TILE_TERMS):
                    inside = (term >= first) & (term < first + TILE_TERMS)
                    tile = np.zeros((len(own), min(TILE_TERMS, len(number) - first)))
                    tile[row[inside], term[inside] - first] = impact[inside]
                    scores += (tile @ weights[first : first + TILE_TERMS]).astype(np.int64)
                at, query = np.nonzero(scores >= worst)
                found = best(*map(np.concatenate, zip(found, (query, docs[low + at], scores[at, query]))), k)
                full_queries = np.flatnonzero(np.bincount(found[0], minlength=len(block)) == k)
                worst[full_queries] = found[2][np.searchsorted(found[0], full_queries, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found[0]]), pa.array(found[1]), pa.array(found[2])], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """The ``k`` highest-scoring documents of each query.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``; other columns are ignored.  Texts
    consist of runs of letters and digits without regard to the case of A-Z.  A term counts the more the fewer documents hold
    it and the more often it stands in a document, less so in long ones; repeats within a query don't matter.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` for scores above 0; ties go to the smaller ``doc_id``.
    Rows without an id take no part.  Null and empty texts match nothing.  Repeated rows of ``docs`` are ranked one after
    the other; queries that share an id are one query with the terms of all their texts.  Each block of queries reads the documents
    twice: once for counts, once for scores.
    """
    docs = documents_of(docs).where("doc_id is not null")
    parts = [_search(docs, block, number, k) for block, number in query_blocks(queries, block_cells)]
    found = reduce(DataFrame.unionByName, parts or [docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")])
    # merged in two steps, so that no task receives a query's candidates from every part of the corpus
    for keys in (["item_id", "group"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
