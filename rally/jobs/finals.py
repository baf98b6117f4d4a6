"""Season-finale jobs: each reads the finale tables from ``data_dir`` and returns one result.

``data_dir`` holds ``finals_players.parquet`` and ``finals_matches.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rally.operators.relational import top_n_per_group
from rally.plans import finals as plan
from rally.sinks import write_table
from rally.sources.raw import load

FINALE_TOL = 0.001


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "finals_players"), load(spark, data_dir, "finals_matches")


def match_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of every finale with its attributes."""
    return plan.match_list(_inputs(spark, data_dir)[1])


def match_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<winner> beat <loser> in <stage>' for every match between known players."""
    return plan.match_descriptions(*_inputs(spark, data_dir))


def stage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each winner in each round-robin group of each finale."""
    return plan.stage_points(*_inputs(spark, data_dir))


def stage_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner and points of every semi-final and final."""
    return plan.stage_winners(*_inputs(spark, data_dir))


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points of every player of every finale, zeros included."""
    return plan.total_points(*_inputs(spark, data_dir))


def champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player with most points in each finale."""
    return plan.champion(plan.total_points(*_inputs(spark, data_dir)))


def repeat_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner-loser pairs that occur more than once within a finale."""
    return plan.repeat_pairings(_inputs(spark, data_dir)[1])


def repeat_pairings_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that met more than once within a finale, whoever won."""
    return plan.repeat_pairings_undirected(_inputs(spark, data_dir)[1])


def win_loss_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of every player in the five win/loss sets."""
    return plan.win_loss_sets(*_inputs(spark, data_dir))


def top_influence(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` of each finale by PageRank on the reversed graph."""
    return plan.top_influence(*_inputs(spark, data_dir), k=k, tol=FINALE_TOL)


def finals_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over all finales as one graph, rank flowing to winners."""
    return plan.finals_pagerank(*_inputs(spark, data_dir))


def finals_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the whole finale graph."""
    return plan.finals_components(*_inputs(spark, data_dir))


def finals_group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two groups of every finale, recovered as components of its group-stage edges."""
    return plan.group_components(*_inputs(spark, data_dir)).select("event_id", "id", "component")


def finals_group_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two players of each finale group by group-stage wins."""
    return plan.group_qualifiers(*_inputs(spark, data_dir), n=2)


def finals_tour_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole finale job: side reports written, and the standings table returned.

    Writes match descriptions, group points, knockout winners, repeat pairings,
    win/loss sets and the top 3 by reversed PageRank per event, then the
    standings (wins, losses, points, PageRank, champion) of every event and player.
    """
    players, edges = _inputs(spark, data_dir)
    players = players.select("id", "name", "country")
    write_table(plan.match_descriptions(players, edges), "finals_match_descriptions", out_root)
    write_table(plan.stage_points(players, edges), "finals_group_points", out_root)
    write_table(plan.stage_winners(players, edges), "finals_knockout_winners", out_root)
    write_table(plan.repeat_pairings(edges), "finals_repeat_pairings", out_root)
    write_table(plan.repeat_pairings_undirected(edges), "finals_repeat_pairings_undirected", out_root)
    write_table(plan.win_loss_sets(players, edges), "finals_win_loss_sets", out_root)
    table = write_table(plan.standings(players, edges, tol=FINALE_TOL), "finals_standings", out_root)
    top = top_n_per_group(
        table, ["event_id"], [F.round("pagerank", 9).desc(), F.col("id").asc()], 3
    ).select("event_id", "rank", "id", "name", "pagerank")
    write_table(top, "finals_top_influence", out_root)
    return table
