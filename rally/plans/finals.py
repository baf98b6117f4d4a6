"""Season-finale analyses over a player table and a winner-to-loser match graph.

Inputs are the finale vertices ``(id, name, country)`` and edges
``(event_id, src, dst, match_type, points, head2head_count)``: one edge per
match, from winner to loser; ``match_type`` is ``G1``/``G2`` for the two
round-robin groups, ``S`` for semi-finals and ``F`` for the final.  Every
analysis is per event (``event_id``) unless it says otherwise, so one run
covers any number of finales.  Ties are broken by the smaller id everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.operators.components import connected_components
from rally.operators.graph import endpoints
from rally.operators.pagerank import pagerank
from rally.operators.relational import top_n_per_group

GROUP_STAGES = ("G1", "G2")
KNOCKOUT_STAGES = ("S", "F")


def names(players: DataFrame) -> DataFrame:
    return players.select("id", "name")


def known_edges(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose winner and loser are both known players."""
    ids = players.select("id")
    return edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )


def event_players(players: DataFrame, edges: DataFrame) -> DataFrame:
    """``(event_id, id)`` for every known player that is an end of one of the event's edges."""
    return endpoints(edges, ["event_id"]).join(players.select("id"), "id", "left_semi")


def match_list(edges: DataFrame) -> DataFrame:
    """Every match with its attributes."""
    return edges.select("event_id", "src", "dst", "match_type", "points", "head2head_count")


def match_descriptions(players: DataFrame, edges: DataFrame) -> DataFrame:
    """'<winner> beat <loser> in <stage>' for every edge whose two ends are known players."""
    w = players.select(F.col("id").alias("src"), F.col("name").alias("winner"))
    l = players.select(F.col("id").alias("dst"), F.col("name").alias("loser"))
    return (
        edges.join(w, "src")
        .join(l, "dst")
        .select(
            "event_id",
            "src",
            "dst",
            "match_type",
            F.concat(F.col("winner"), F.lit(" beat "), F.col("loser"), F.lit(" in "), F.col("match_type")).alias(
                "description"
            ),
        )
    )


def stage_points(players: DataFrame, edges: DataFrame, stages: Sequence[str] = GROUP_STAGES) -> DataFrame:
    """Points per known winner in each listed stage; players without a win there are absent."""
    won = (
        edges.where(F.col("match_type").isin(list(stages)))
        .groupBy("event_id", "match_type", F.col("src").alias("id"))
        .agg(F.sum("points").cast("long").alias("points"))
    )
    return won.join(names(players), "id").select("event_id", "match_type", "id", "name", "points")


def stage_winners(players: DataFrame, edges: DataFrame, stages: Sequence[str] = KNOCKOUT_STAGES) -> DataFrame:
    """Winner and points of every match in the listed stages (no aggregation)."""
    return (
        edges.where(F.col("match_type").isin(list(stages)))
        .join(names(players).withColumnRenamed("id", "src"), "src")
        .select("event_id", "match_type", F.col("src").alias("id"), "name", "points")
    )


def record(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Wins, losses and points won per event and known player of the event.

    An edge counts for its known end even when the other end is unknown.
    """
    sides = edges.select(
        "event_id",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("w"), F.lit(0).alias("l"), F.col("points").alias("p")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("w"), F.lit(1).alias("l"), F.lit(0).alias("p")),
            )
        ).alias("s"),
    ).select("event_id", "s.*")
    agg = sides.groupBy("event_id", "id").agg(
        F.sum("w").cast("long").alias("wins"),
        F.sum("l").cast("long").alias("losses"),
        F.sum("p").cast("long").alias("total_points"),
    )
    return agg.join(names(players), "id").select("event_id", "id", "name", "wins", "losses", "total_points")


def total_points(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Points won by every known player of every event, 0 for players without a win."""
    return record(players, edges).select("event_id", "id", "name", "total_points")


def champion(points: DataFrame) -> DataFrame:
    """Per event, the player with most total points (smaller id on a tie).

    A plain aggregation (minimum of ``(-points, id)``), so it combines map-side
    and a large event costs one row per task.
    """
    best = points.groupBy("event_id").agg(
        F.min(F.struct((-F.col("total_points")).alias("neg"), F.col("id"), F.col("name"))).alias("b")
    )
    return best.select(
        "event_id", F.col("b.id").alias("id"), F.col("b.name").alias("name"), (-F.col("b.neg")).alias("total_points")
    )


def repeat_pairings(edges: DataFrame) -> DataFrame:
    """Directed winner-loser pairs with more than one edge in an event."""
    return (
        edges.groupBy("event_id", "src", "dst")
        .agg(F.count(F.lit(1)).alias("meetings"))
        .where(F.col("meetings") > 1)
    )


def repeat_pairings_undirected(edges: DataFrame) -> DataFrame:
    """Unordered pairs that met more than once in an event, whoever won."""
    return (
        edges.groupBy(
            "event_id", F.least("src", "dst").alias("player_a"), F.greatest("src", "dst").alias("player_b")
        )
        .agg(F.count(F.lit(1)).alias("meetings"))
        .where(F.col("meetings") > 1)
    )


def win_loss_sets(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Membership of every player in the won-any, lost-any, both, zero-wins and zero-losses sets."""
    sides = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(True).alias("w"), F.lit(False).alias("l")),
                F.struct(F.col("dst").alias("id"), F.lit(False).alias("w"), F.lit(True).alias("l")),
            )
        ).alias("s")
    ).select("s.*")
    flags = sides.groupBy("id").agg(F.bool_or("w").alias("won_any"), F.bool_or("l").alias("lost_any"))
    out = players.select("id").join(flags, "id", "left").fillna(False, ["won_any", "lost_any"])
    return out.select(
        "id",
        "won_any",
        "lost_any",
        (F.col("won_any") & F.col("lost_any")).alias("won_and_lost"),
        (~F.col("won_any")).alias("zero_wins"),
        (~F.col("lost_any")).alias("zero_losses"),
    )


def reversed_known(players: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Known edges turned loser-to-winner, so that rank flows to winners."""
    return known_edges(players, edges).select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))


def event_pagerank(players: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15) -> DataFrame:
    """PageRank of each event's known players on its reversed graph (rank flows to winners)."""
    verts = event_players(players, edges)
    return pagerank(verts, reversed_known(players, edges, ["event_id"]), keys=["event_id"], reset=reset, tol=tol)


def top_influence(players: DataFrame, edges: DataFrame, k: int = 3, tol: float = 0.001) -> DataFrame:
    """Top ``k`` players of each event by PageRank on the reversed graph.

    Rank flows from losers to winners here, unlike :func:`rally.plans.season.top_pagerank`.
    Ranks are rounded to 9 decimals before ordering so float noise cannot reorder ties.
    """
    pr = event_pagerank(players, edges, tol=tol)
    top = top_n_per_group(pr, ["event_id"], [F.round("pagerank", 9).desc(), F.col("id").asc()], k)
    return top.join(names(players), "id").select("event_id", "rank", "id", "name", "pagerank")


def finals_pagerank(players: DataFrame, edges: DataFrame, tol: float = 1e-7) -> DataFrame:
    """PageRank over all events as one graph, every player a vertex, rank flowing to winners."""
    return pagerank(players.select("id"), reversed_known(players, edges, []), tol=tol, exact=True)


def finals_components(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components of the whole finale graph, labelled by their smallest id."""
    return connected_components(players.select("id"), known_edges(players, edges).select("src", "dst"), edges_known=True)


def group_edges(players: DataFrame, edges: DataFrame) -> DataFrame:
    return known_edges(players, edges.where(F.col("match_type").isin(list(GROUP_STAGES))))


def group_components(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Per event, components of the group-stage graph: the recovered groups."""
    g = group_edges(players, edges)
    verts = endpoints(g, ["event_id"])
    return connected_components(verts, g.select("event_id", "src", "dst"), keys=["event_id"], edges_known=True)


def group_qualifiers(players: DataFrame, edges: DataFrame, n: int = 2, components: DataFrame | None = None) -> DataFrame:
    """Top ``n`` of each recovered group by group-stage wins (players without a win are eligible)."""
    comps = components if components is not None else group_components(players, edges)
    wins = (
        edges.where(F.col("match_type").isin(list(GROUP_STAGES)))
        .groupBy("event_id", F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    members = comps.join(wins, ["event_id", "id"], "left").fillna(0, ["wins"])
    top = top_n_per_group(members, ["event_id", "component"], [F.col("wins").desc(), F.col("id").asc()], n)
    return top.join(names(players), "id").select(
        "event_id", "component", F.col("rank").cast("int").alias("rank"), "id", "name", F.col("wins").cast("long").alias("wins")
    )


def standings(players: DataFrame, edges: DataFrame, tol: float = 0.001) -> DataFrame:
    """One row per event and player: wins, losses, points, reversed PageRank and the champion flag."""
    rec = record(players, edges)
    pr = event_pagerank(players, edges, tol=tol)
    champ = champion(rec).select("event_id", "id", F.lit(True).alias("champion"))
    return (
        rec.join(pr, ["event_id", "id"], "left")
        .join(champ, ["event_id", "id"], "left")
        .select(
            "event_id", "id", "name", "wins", "losses", "total_points", "pagerank",
            F.coalesce(F.col("champion"), F.lit(False)).alias("champion"),
        )
    )
