"""Season jobs over raw players, tournaments and match scores read from ``data_dir``.

``data_dir`` holds ``player_overviews.parquet``, ``tournaments.parquet`` and
``match_scores.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rally.plans import season as plan
from rally.session import checkpoint_root
from rally.sinks import write_table
from rally.sources.raw import load

DEFAULT_TOURNAMENT = "Nations Team Cup"
DEFAULT_YEAR = 2020


def _players(spark, data_dir):
    return load(spark, data_dir, "player_overviews")


def _tournaments(spark, data_dir):
    return load(spark, data_dir, "tournaments")


def _matches(spark, data_dir):
    return load(spark, data_dir, "match_scores")


def _edges(spark, data_dir, *cols):
    return plan.enrich_matches(_matches(spark, data_dir), _tournaments(spark, data_dir), *cols)


def load_players(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean player table (full names, parsed birth dates, one row per player), written and read back."""
    return write_table(plan.prepare_players(_players(spark, data_dir)), "players", out_root)


def load_tournaments(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Tournament editions, renamed and typed, written and read back."""
    return write_table(plan.prepare_tournaments(_tournaments(spark, data_dir)), "tournaments", out_root)


def validate_match_scores(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """First problem of every distinct match (null when clean).

    Writes the clean matches to one table and the others, with their problem,
    to a quarantine table.
    """
    raw = _matches(spark, data_dir)
    checked = plan.with_problem(plan.distinct_matches(raw), _players(spark, data_dir), _tournaments(spark, data_dir))
    checked = write_table(checked, "match_checks", out_root)
    write_table(checked.where(F.col("problem").isNull()).drop("problem"), "clean_matches", out_root)
    write_table(checked.where(F.col("problem").isNotNull()), "match_quarantine", out_root)
    return checked.select("match_id", "problem")


def enrich_matches(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The winner-to-loser edge table, joined to editions by event and season; written and read back."""
    return write_table(_edges(spark, data_dir).select(*plan.EDGE_COLUMNS), "match_edges", out_root)


def enrich_matches_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table joined on event id alone (one copy per season of the event)."""
    return plan.enrich_matches_by_id(_matches(spark, data_dir), _tournaments(spark, data_dir)).select(*plan.EDGE_COLUMNS)


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the full match graph."""
    return plan.graph_size(_players(spark, data_dir), _matches(spark, data_dir))


def season_tournaments(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Names of the tournaments with at least one match in ``year``."""
    return plan.season_tournaments(_matches(spark, data_dir), _tournaments(spark, data_dir), year)


def _load_players(spark, data_dir):
    return plan.prepare_players(_players(spark, data_dir))


def tournament_results(
    spark: SparkSession, data_dir: str, tournament: str = DEFAULT_TOURNAMENT, year: int = DEFAULT_YEAR
) -> DataFrame:
    """All matches of one edition with winner and loser names, by round."""
    # rows sharing a match id are copies, so the season filter may run before de-duplication
    matches = _matches(spark, data_dir).where(F.col("tourn_year") == year)
    edges = plan.enrich_matches(matches, _tournaments(spark, data_dir))
    return plan.tournament_results(edges, _load_players(spark, data_dir), tournament, year)


def named_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match between known players, with edition and names."""
    return plan.named_results(_matches(spark, data_dir), _tournaments(spark, data_dir), _load_players(spark, data_dir))


def _stage(spark, data_dir):
    """Group-stage matches, materialized once (read by several steps of each caller)."""
    checkpoint_root(spark)
    tournaments = _tournaments(spark, data_dir)
    return plan.group_stage(plan.finale_matches(_matches(spark, data_dir), tournaments), tournaments).checkpoint()


def group_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-stage matches of every season finale."""
    return _stage(spark, data_dir)


def group_stage_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and matches of each finale's group stage."""
    return plan.group_stage_size(_stage(spark, data_dir), _load_players(spark, data_dir))


def detect_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-robin groups of every finale, as connected components."""
    return plan.detect_groups(_stage(spark, data_dir), _load_players(spark, data_dir))


def group_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two of each finale group by group-stage wins."""
    return plan.group_qualifiers(_stage(spark, data_dir), _load_players(spark, data_dir))


def major_subgraph(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Matches of tournaments whose name marks a major in ``year``, any season, matched by name."""
    return plan.major_subgraph(_edges(spark, data_dir, *plan.BARE), _tournaments(spark, data_dir), year)


def major_subgraph_by_type(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Matches of ``year``'s Grand Slam, Masters 1000 and Tour 500 editions."""
    return plan.major_subgraph_by_type(_edges(spark, data_dir, *plan.BARE), _tournaments(spark, data_dir), year)


def major_subgraph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and matches of the name-matched major subgraph."""
    return plan.subgraph_size(major_subgraph(spark, data_dir), _load_players(spark, data_dir))


def top_winners(spark: SparkSession, data_dir: str, k: int = 10, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ``k`` players with most wins in the name-matched major subgraph."""
    return plan.top_winners(major_subgraph(spark, data_dir, year), _load_players(spark, data_dir), k)


def top_pagerank(spark: SparkSession, data_dir: str, k: int = 10, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ``k`` highest PageRanks in the major subgraph, winner-to-loser edges."""
    checkpoint_root(spark)
    players = _load_players(spark, data_dir).checkpoint()
    return plan.top_pagerank(major_subgraph(spark, data_dir, year).checkpoint(), players, k)


def world_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every player over all matches, rank flowing to winners."""
    return plan.world_pagerank(_matches(spark, data_dir), _players(spark, data_dir))


def season_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank within each season's match graph, rank flowing to winners."""
    return plan.season_pagerank(_matches(spark, data_dir), _players(spark, data_dir))


def world_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the full match graph."""
    return plan.world_components(_matches(spark, data_dir), _players(spark, data_dir))


def win_loss_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and matches of every known player."""
    return plan.win_loss_record(_matches(spark, data_dir), _players(spark, data_dir))


def rematch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that met more than once, with each side's wins."""
    return plan.rematch_pairs(_matches(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins and losses per season and player."""
    return plan.season_standings(_matches(spark, data_dir))


def surface_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and win rate per player and surface."""
    return plan.surface_win_rates(_edges(spark, data_dir, *plan.BARE))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings and wins of each side for every pair of players on every surface."""
    return plan.head_to_head(_matches(spark, data_dir), _tournaments(spark, data_dir))


def finale_round_robin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who beat whom, and how often, in every round-robin group of every season finale."""
    stage = _stage(spark, data_dir)
    groups = plan.detect_groups(stage, _load_players(spark, data_dir)).checkpoint()
    return plan.round_robin_table(stage, groups)


def edition_winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion of every edition by its final, checked against the recorded winner."""
    return plan.winner_audit(_tournaments(spark, data_dir), _matches(spark, data_dir))


def pressure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's record when it matters: tie-breaks, deciding sets, comebacks and lost leads."""
    return plan.pressure_records(_matches(spark, data_dir))


def parse_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score text of every match as sets, games and tie-breaks, with how the match ended."""
    return plan.parsed_scores(_matches(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per season."""
    return plan.approx_active_players(_matches(spark, data_dir))


def world_tour_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole season job; writes every report and returns an index of them.

    Loads players, tournaments and matches; writes the player table and the
    enriched edge table once and reads the rest from those copies; then writes
    graph size, season tournaments, one edition's results, finale groups and
    qualifiers, and the major-event rankings.  Returns ``(report, rows)``.
    """
    players = write_table(plan.prepare_players(_players(spark, data_dir)), "players", out_root)
    edges = write_table(_edges(spark, data_dir), "match_edges", out_root)
    raw_t = _tournaments(spark, data_dir)
    reports: dict[str, DataFrame] = {
        "graph_size": plan.graph_size(_players(spark, data_dir), _matches(spark, data_dir)),
        "season_tournaments": plan.season_tournaments(_matches(spark, data_dir), raw_t, DEFAULT_YEAR),
        "tournament_results": plan.tournament_results(edges, players, DEFAULT_TOURNAMENT, DEFAULT_YEAR),
    }
    stage = write_table(plan.group_stage(edges, raw_t), "group_stage", out_root)
    groups = plan.detect_groups(stage, players)
    reports["group_stage_size"] = plan.group_stage_size(stage, players)
    reports["finale_groups"] = groups
    reports["finale_qualifiers"] = plan.group_qualifiers(stage, players, groups=groups)
    major = write_table(plan.major_subgraph(edges, raw_t, DEFAULT_YEAR), "major_subgraph", out_root)
    reports["major_subgraph_size"] = plan.subgraph_size(major, players)
    reports["major_top_winners"] = plan.top_winners(major, players)
    reports["major_top_pagerank"] = plan.top_pagerank(major, players)
    rows = []
    for name, df in reports.items():
        written = write_table(df, name, out_root)
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "report string, rows bigint")
