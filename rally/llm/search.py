"""Exact search for the vectors with the highest inner product, by MaxScore.

Each vector is a document whose terms are its dimensions.  Within a shard every term has a bound on what it can add to a
query's score.  Terms whose bounds together cannot lift a document into the result are non-essential: only the postings of
the others are traversed, and the rest is looked up just for documents that can still compete.  The results of the shards
are merged.  Nothing is approximated: a document is left out only if its bound lies below the worst score in the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
BLOCK = 2_048


def max_score(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of ``vectors`` but ``own``, ties to the smaller id; ``ids`` must ascend.

    ``low`` and ``high`` are the least and greatest value of each term.
    """
    bound = np.maximum(query * low, query * high)
    terms = np.argsort(bound, kind="stable")  # least promising first
    reach = np.cumsum(bound[terms])
    best_id, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for begin in range(0, len(ids), BLOCK):
        block = vectors[begin : begin + BLOCK]
        row = np.flatnonzero(ids[begin : begin + BLOCK] != own)
        worst = best[-1] if len(best) == k else None
        optional = 0 if worst is None else int(np.searchsorted(np.maximum.accumulate(reach), worst))
        needed = terms[optional:]
        row = row[(block[row][:, needed] != 0).any(axis=1)] if optional else row
        score = block[row][:, needed] @ query[needed]
        while optional and len(row):
            keep = score + reach[optional - 1] >= worst
            row, score = row[keep], score[keep]
            part = terms[max(0, optional - 8) : optional]
            score = score + block[row][:, part] @ query[part]
            optional = max(0, optional - 8)
        all_ids, all_scores = np.r_[best_id, ids[begin + row]], np.r_[best, score]
        order = np.lexsort((all_ids, -all_scores))[:k]
        best_id, best = all_ids[order], all_scores[order]
    return best_id, best


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables hold ``vec_id`` and ``terms``, an array of whole numbers of one length without nulls; other columns are
    ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    has fewer rows only if there are fewer vectors.  Rows that share a ``vec_id`` are one vector if they are equal.

    Vectors are dealt into shards and queries into blocks, both of bounded size, and each pair of them is one task's work.
    """
    queries, vectors = (t.select("vec_id", "terms").where("vec_id is not null").distinct() for t in (queries, vectors))
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1

    def search(key: tuple, own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if own.empty or others.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
        others = others.sort_values("vec_id")
        ids, matrix = others["vec_id"].to_numpy(), np.stack(others["terms"]).astype(np.int64)
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        found = []
        for query_id, terms in zip(own["vec_id"], own["terms"]):
            best_id, best = max_score(np.asarray(terms, np.int64), matrix, low, high, ids, query_id, k)
            found.append(np.stack([np.full(len(best), query_id), best_id, best], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=columns)

    dealt_queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )
    dealt_vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    keys = ["block", "shard"]
    found = dealt_queries.groupBy(*keys).cogroup(dealt_vectors.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
