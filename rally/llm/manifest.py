"""A Merkle manifest of a dataset: one root hash, and for every row the proof that leads to it.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of a last tree.  A node is the hash of
up to ``FAN`` nodes below it.  Two levels are built at a time: nodes are brought together in blocks of ``FAN ** 2``, whose
tops are the leaves of a much smaller tree, and so on up to the root.  On the way back each block is cogrouped with the one
row that leads from its top to the root; local levels, proof and check are then worked out within the block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rally.llm.tables import small_side
from rally.operators.relational import numbered
from rally.session import checkpoint_root

FAN = 16
BLOCK = FAN**2
DIGITS = 64  # of a hash
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
OUTER = "tree long, place long, node string, group_root string, places array<int>, others array<string>"
CHECKED = "key string, leaf string, group_root string, root string, places array<int>, others array<string>, folded_root string, verified boolean"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of a block and the levels above them, up to its top; ``total`` counts the nodes of the whole tree."""
    found = [nodes]
    while total > 1 and len(found) < 3:
        below = found[-1]
        found.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        total = -(-total // FAN)
    return found


def paths(found: list[list[str]]) -> Iterator[tuple[list[int], list[str]]]:
    """For each node of a block, its place among the nodes hashed with it and the others of them, on every level."""
    runs = [["".join(level[i : i + FAN]) for i in range(0, len(level), FAN)] for level in found[:-1]]
    for node in range(len(found[0])):
        places, others = [], []
        for run in runs:
            node, place = divmod(node, FAN)
            places.append(place)
            others.append(run[node][: DIGITS * place] + run[node][DIGITS * (place + 1) :])
        yield places, others


def fold(node: str, places: Sequence[int], others: Sequence[str]) -> str:
    """The root that a node and its proof lead to."""
    for place, rest in zip(places, others):
        node = digest(rest[: DIGITS * place] + node + rest[DIGITS * place :])
    return node


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block, as a node of the next smaller tree."""

    def top(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        total = int(own["total"].iloc[0])
        node = levels([*own.sort_values("place")["node"]], total)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total // BLOCK)], "node": [node]})

    return nodes.select("tree", "place", "total", "node").groupBy("tree", _block()).applyInPandas(top, "tree long, place long, total long, node string").checkpoint()


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _cogrouped(nodes: DataFrame, outer: DataFrame):
    """Blocks of nodes, each with the row that holds its top's path to the root."""
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "place"))


def _with_paths(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The path of each node to the root, from the paths of its blocks' tops."""

    def join(own: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        own, top = own.sort_values("place"), top.iloc[0]
        found = [*paths(levels([*own["node"]], int(own["total"].iloc[0])))]
        return own[["tree", "place", "node"]].assign(
            group_root=top["group_root"], places=[[*p, *top["places"]] for p, _ in found], others=[[*o, *top["others"]] for _, o in found]
        )

    return _cogrouped(nodes, outer).applyInPandas(join, OUTER)


def _checked(leaves: DataFrame, outer: DataFrame, root: str) -> DataFrame:
    """Finish the blocks of leaves: their paths, and the root that each row leads to as it is now."""

    def check(own: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        own, top = own.sort_values("place"), top.iloc[0]
        found = [([*p, *top["places"]], [*o, *top["others"]]) for p, o in paths(levels([*own["node"]], int(own["total"].iloc[0])))]
        folded = [fold(changed or node, *path) for node, changed, path in zip(own["node"], own["changed"], found)]
        return pd.DataFrame({
            "key": own["key"], "leaf": own["node"], "group_root": top["group_root"] or own["node"], "root": root,
            "places": [p for p, _ in found], "others": [o for _, o in found], "folded_root": folded, "verified": [f == root for f in folded],
        })

    return _cogrouped(leaves, outer).applyInPandas(check, CHECKED)


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "source", order: str = "doc_id", later: Mapping[str, str] | None = None) -> DataFrame:
    """Hash every row into one root, and check each row against it.

    ``columns`` of ``docs`` are hashed; others are ignored.  Rows are leaves of their ``group``'s tree by rising ``order``,
    groups follow each other by name, null first.  ``later`` names, for columns that were read again, the column with the
    new values; rows are then checked as they are now.

    Returns, for each row, ``order``, ``leaf``, ``group_root``, ``root``, ``places`` and ``others`` (its place in each run of
    hashes on the way up, and the others of that run end to end), ``folded_root`` (what the row as it is now leads to) and
    ``verified``.  Nulls in any column are values of their own, rows that share an ``order`` follow each other by hash,
    repeated rows are leaves of their own, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    leaves = numbered(_leaves(docs, columns, group, order, later or {}).checkpoint(), ["group", "key", "node"], "at")
    groups = numbered(leaves.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("total")), ["group"], "tree").checkpoint()
    side = small_side(groups.withColumnRenamed("group", "name"))
    leaves = leaves.join(side, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "total", "node", F.col("key").cast("string").alias("key"), "changed"
    ).checkpoint()

    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("total"), F.lit(0))).first()
    trees, last = _up(leaves, largest)  # trees[0] holds the tops of the leaves' blocks
    as_leaves = last.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("long").alias("total"), "node")
    upper, top = _up(as_leaves, n_groups)
    root = (top.first() or {"node": ""})["node"]

    outer = spark.createDataFrame([(0, 0, root, None, [], [])] if n_groups else [], OUTER)
    for nodes in [*reversed(upper[:-1]), as_leaves]:
        outer = _with_paths(nodes, outer)
    outer = outer.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "node", F.col("node").alias("group_root"), "places", "others")
    for nodes in reversed(trees[:-1]):
        outer = _with_paths(nodes, outer)
    return _checked(leaves, outer, root).withColumn("key", F.col("key").cast(docs.schema[order].dataType)).withColumnRenamed("key", order)


def _up(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The tops of the nodes' blocks, the tops of theirs and so on, until every tree has one; also gives the last of them."""
    found = [_tops(nodes)]
    while largest > BLOCK:
        found.append(_tops(found[-1]))
        largest = -(-largest // BLOCK)
    return found, found[-1]


def _leaves(docs: DataFrame, columns: Sequence[str], group: str, order: str, later: Mapping[str, str]) -> DataFrame:
    """``group``, ``key`` and ``node`` of each row, and ``changed``, its hash as it is now if that is another."""
    new = [F.col(later.get(c, c)) for c in columns]
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(n)) for c, n in later.items()], F.lit(True))
    return docs.select(
        F.col(group).alias("group"), F.col(order).alias("key"), leaf_hash([F.col(c) for c in columns]).alias("node"),
        F.when(~same, leaf_hash(new)).alias("changed"),
    )
