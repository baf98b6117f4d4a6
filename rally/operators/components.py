"""Weakly connected components by alternating large-star and small-star rounds.

The algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond", 2014) rewires the undirected
edge set until every component is a star whose centre is its smallest vertex;
it needs O(log^2 n) rounds, independent of the graph's diameter.  Each round
is a few aggregations and joins on the edge list, checkpointed so lineage
never grows.

Edges are kept as ``(u, v)`` with ``u > v``.  A round starts by aggregating
each vertex's neighbours (min, max, count); that same aggregate both drives the
large-star step and tells when to stop: the graph is a forest of min-centred
stars exactly when no vertex has a smaller neighbour together with a larger
one or a second smaller one.

Ids may be longs or strings (strings compare as binary).  ``keys`` splits the
tables into independent graphs that are solved together in the same rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.session import checkpoint_root


class NotConverged(RuntimeError):
    """Raised when the round limit is reached before the stars settle."""


def component_stars(
    edges: DataFrame, keys: Sequence[str] = (), max_rounds: int = 200, out_col: str = "component"
) -> DataFrame:
    """Smallest vertex of the component of every vertex that is not itself the smallest.

    ``edges`` holds ``(*keys, src, dst)`` without nulls; direction, repeats and loops do not
    matter.  Returns ``(*keys, id, <out_col>)``, checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    k = list(keys)
    cur = (
        edges.where(F.col("src") != F.col("dst"))
        .select(*k, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds + 1):
        both = cur.select(*k, F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            cur.select(*k, F.col("v").alias("x"), F.col("u").alias("y"))
        )
        nb = (
            both.groupBy(*k, "x")
            .agg(F.min("y").alias("mn"), F.max("y").alias("mx"), F.count(F.lit(1)).alias("deg"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        unsettled = (F.col("mn") < F.col("x")) & ((F.col("mx") > F.col("x")) | (F.col("deg") > 1))
        if nb.where(unsettled).isEmpty():
            nb.unpersist()
            return cur.select(*k, F.col("u").alias("id"), F.col("v").alias(out_col))
        # large star: every larger neighbour y of x is linked to m(x) = min(x, neighbours)
        m1 = nb.select(*k, "x", F.least(F.col("mn"), F.col("x")).alias("m"))
        large = (
            both.where(F.col("y") > F.col("x"))
            .join(m1, [*k, "x"])
            .select(*k, F.col("y").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        # small star: u and its smaller neighbours are all linked to their minimum
        m2 = large.groupBy(*k, "u").agg(F.min("v").alias("m"))
        leaves = (
            large.join(m2, [*k, "u"])
            .where(F.col("v") != F.col("m"))
            .select(*k, F.col("v").alias("u"), F.col("m").alias("v"))
        )
        cur = leaves.unionByName(m2.select(*k, "u", F.col("m").alias("v"))).distinct().checkpoint()
        nb.unpersist()
    raise NotConverged(f"components not settled after {max_rounds} rounds")


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    max_rounds: int = 200,
    edges_known: bool = False,
    out_col: str = "component",
) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` holds distinct ``(*keys, id)``; ``edges`` holds ``(*keys, src, dst)``
    and direction is ignored.  Edges with a null end, or an end that is not a
    vertex of the same graph, are ignored (``edges_known=True`` skips that check).
    An isolated vertex is its own component.
    """
    checkpoint_root(vertices.sparkSession)
    k = list(keys)
    verts = vertices.select(*k, "id").checkpoint()
    e = edges.select(*k, "src", "dst").where("src is not null and dst is not null")
    if not edges_known:
        e = e.join(verts.withColumnRenamed("id", "src"), [*k, "src"], "left_semi")
        e = e.join(verts.withColumnRenamed("id", "dst"), [*k, "dst"], "left_semi")
    stars = component_stars(e, k, max_rounds, "centre")
    return verts.join(stars, [*k, "id"], "left").select(*k, "id", F.coalesce("centre", "id").alias(out_col))
