"""Season analyses over raw players, tournaments and match scores.

The raw tables are prepared into a player table, a tournament-edition table
and a winner-to-loser edge table (one edge per distinct match).  Repeated raw
rows are exact copies, so de-duplication is by key.  Ids compare exactly (case
and blanks included); string ids order as binary strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rally.functions.columns import concat_strict, contains_any, dotted_date, is_group_stage_round
from rally.operators.components import connected_components
from rally.operators.graph import endpoints
from rally.operators.pagerank import pagerank
from rally.operators.relational import top_k, top_n_per_group
from rally.session import checkpoint_root

EDGE_COLUMNS = ["match_id", "src", "dst", "tournament", "year", "round", "round_order", "score", "tourn_ground", "start_date"]
FINALE_TYPE = "Tour Finals"
# Largest change at which ranks count as settled: they are then right to about five digits.
FIXED_POINT = 1e-7
# Name fragments that mark a major event when majors are chosen by name (case-sensitive).
MAJOR_NAME_FRAGMENTS = ("Grand Slam", "Masters", "500")
# Tournament types of the major events.
MAJOR_TYPES = ("Grand Slam", "Masters 1000", "Tour 500")
# Matches among which one task looks for copies.
TASK_MATCHES = 250_000


# -- preparation ---------------------------------------------------------------
def prepare_players(raw: DataFrame) -> DataFrame:
    """One row per player: id, full name (null if a part is null), parsed birth date, birthplace, hand.

    Rows sharing a player id are exact copies, so a projected ``distinct`` (a
    hash aggregation over only the needed columns) removes them.
    """
    cols = ["player_id", "first_name", "last_name", "birthdate", "birthplace", "handedness"]
    return raw.select(*cols).distinct().select(
        F.col("player_id").alias("id"),
        concat_strict(["first_name", "last_name"], " ").alias("name"),
        dotted_date("birthdate").alias("birthdate"),
        "birthplace",
        "handedness",
    )


def player_ids(raw_players: DataFrame) -> DataFrame:
    """Distinct player ids."""
    return raw_players.select(F.col("player_id").alias("id")).distinct()


def prepare_tournaments(raw: DataFrame) -> DataFrame:
    """One row per edition: renamed and typed, with a typed null ``start_date``."""
    return raw.select(
        "tourn_id",
        F.col("tourn_name").alias("tournament"),
        F.col("tourn_start_year").alias("year"),
        "tourn_type",
        "tourn_ground",
        F.lit(None).cast("date").alias("start_date"),
    )


def match_tasks(raw: DataFrame) -> int:
    """How many tasks raw matches need, so that none holds many more than ``TASK_MATCHES``."""
    return raw.count() // TASK_MATCHES + 1


def distinct_matches(raw: DataFrame, *cols: str, by: Sequence[str] = ("match_id",), tasks: int | None = None) -> DataFrame:
    """One row per match id, keeping ``cols`` (all columns when none are named).

    Repeated rows are exact copies, so ``distinct`` over the projected columns
    equals de-duplication by id, and filters on any column may be applied before it.
    Copies are rare: rows are dealt out first, so that no task holds all matches of a large part of a
    file in a hash table.  They may be dealt ``by`` any columns, such as those that the next step needs together.
    Rows are counted for this, unless the number of ``tasks`` is given; if there are cores for all tasks, Spark may choose their number.
    """
    tasks = tasks or match_tasks(raw)
    number = [tasks] if tasks > raw.sparkSession.sparkContext.defaultParallelism else []
    return (raw.select("match_id", *cols) if cols else raw).repartition(*number, *by).distinct()


# Columns of the edge table and where they come from; callers may leave some of the raw ones out.
EDGE_SOURCES = {
    "match_id": "match_id", "src": "winner_id", "dst": "loser_id", "tournament": "tournament", "year": "year", "round": "tourn_round",
    "round_order": "tourn_round_order", "score": "match_score", "tourn_ground": "tourn_ground",
}


def edge_columns(m: DataFrame, year_col: str = "tourn_year") -> DataFrame:
    """Matches that know their edition, under the names of the edge table."""
    sources = EDGE_SOURCES | {"year": year_col}
    found = [F.col(source).alias(name) for name, source in sources.items() if source in m.columns]
    return m.select(*found, F.lit(None).cast("date").alias("start_date"), "tourn_id")


# The raw columns that edges without round and score need.
BARE = ("tourn_id", "tourn_year", "winner_id", "loser_id")


def enrich_matches(raw_matches: DataFrame, raw_tournaments: DataFrame, *cols: str) -> DataFrame:
    """The edge table: each distinct match joined to its edition by event id and season.

    No match is dropped; tournament and ground are null without an edition.
    Keeps ``tourn_id`` after the ten edge columns for edition-level analyses.  If ``cols``
    names raw match columns (``BARE`` at least), only these are read and shuffled.
    """
    return edges_from(distinct_matches(raw_matches, *cols), raw_tournaments)


def enrich_matches_by_id(raw_matches: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """The edge table as first built: matches joined to tournaments on event id alone.

    Each match repeats once per season its event was held, and ``year`` is that
    edition's season, not the match's.
    """
    t = raw_tournaments.select(
        "tourn_id",
        F.col("tourn_start_year").alias("edition_year"),
        F.col("tourn_name").alias("tournament"),
        "tourn_ground",
    )
    m = distinct_matches(raw_matches).join(t, "tourn_id", "left")
    return edge_columns(m, "edition_year")


def with_problem(matches: DataFrame, raw_players: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """Add ``problem``: the first failing rule of each match, or null when the match is clean.

    Rules in order: a null player, winner equal to loser, a null event or
    season, a player id absent from the players, no edition for event and
    season.  Works on batch and streaming match tables alike (the players and
    tournaments are static lookups).
    """
    ids = player_ids(raw_players)
    editions = raw_tournaments.select(
        "tourn_id", F.col("tourn_start_year").alias("tourn_year"), F.lit(True).alias("has_edition")
    ).dropDuplicates(["tourn_id", "tourn_year"])
    flagged = (
        matches.join(ids.select(F.col("id").alias("winner_id"), F.lit(True).alias("w_known")), "winner_id", "left")
        .join(ids.select(F.col("id").alias("loser_id"), F.lit(True).alias("l_known")), "loser_id", "left")
        .join(editions, ["tourn_id", "tourn_year"], "left")
    )
    problem = (
        F.when(F.col("winner_id").isNull() | F.col("loser_id").isNull(), F.lit("missing_player"))
        .when(F.col("winner_id") == F.col("loser_id"), F.lit("self_match"))
        .when(F.col("tourn_id").isNull() | F.col("tourn_year").isNull(), F.lit("missing_edition"))
        .when(F.col("w_known").isNull() | F.col("l_known").isNull(), F.lit("unknown_player"))
        .when(F.col("has_edition").isNull(), F.lit("unknown_edition"))
    )
    return flagged.withColumn("problem", problem).drop("w_known", "l_known", "has_edition")


def validate_matches(raw_matches: DataFrame, raw_players: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """First failing rule per distinct match (see :func:`with_problem`)."""
    m = distinct_matches(raw_matches, "tourn_id", "tourn_year", "winner_id", "loser_id")
    return with_problem(m, raw_players, raw_tournaments).select("match_id", "problem")


def with_edition(matches: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """Add the tournament's name and ground, joined by event and season."""
    t = raw_tournaments.select(
        "tourn_id",
        F.col("tourn_start_year").alias("tourn_year"),
        F.col("tourn_name").alias("tournament"),
        "tourn_ground",
    )
    return matches.join(t, ["tourn_id", "tourn_year"], "left")


def edges_from(matches: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """Edge rows for already de-duplicated matches, joined to editions by event and season."""
    return edge_columns(with_edition(matches, raw_tournaments))


# -- graph-wide figures ----------------------------------------------------------
def graph_size(raw_players: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Distinct players and distinct matches (dangling matches included), one row."""
    vertices = raw_players.agg(F.countDistinct("player_id").alias("vertices"))
    return vertices.crossJoin(raw_matches.agg(F.countDistinct("match_id").alias("edges")))  # one row each


def _sides(matches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per match end: ``(*keys, match_id, player_id, w, l)``."""
    return matches.select(
        *keys,
        "match_id",
        F.explode(
            F.array(
                F.struct(F.col("winner_id").alias("player_id"), F.lit(1).alias("w"), F.lit(0).alias("l")),
                F.struct(F.col("loser_id").alias("player_id"), F.lit(0).alias("w"), F.lit(1).alias("l")),
            )
        ).alias("s"),
    ).select(*keys, "match_id", "s.*")


def win_loss_record(raw_matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Wins, losses and matches of every known player over all distinct matches, zeros included."""
    sides = _sides(distinct_matches(raw_matches, "winner_id", "loser_id")).where(F.col("player_id").isNotNull())
    agg = sides.groupBy(F.col("player_id").alias("id")).agg(
        F.sum("w").cast("long").alias("wins"), F.sum("l").cast("long").alias("losses")
    )
    out = player_ids(raw_players).join(agg, "id", "left").fillna(0, ["wins", "losses"])
    return out.select("id", "wins", "losses", (F.col("wins") + F.col("losses")).alias("matches"))


def season_standings(raw_matches: DataFrame) -> DataFrame:
    """Wins and losses per season and player (unknown ids count, null ids do not)."""
    m = distinct_matches(raw_matches.where(F.col("tourn_year").isNotNull()), "tourn_year", "winner_id", "loser_id")
    sides = _sides(m, ["tourn_year"]).where(F.col("player_id").isNotNull())
    return sides.groupBy(F.col("tourn_year").alias("year"), "player_id").agg(
        F.sum("w").cast("long").alias("wins"), F.sum("l").cast("long").alias("losses")
    )


def rematch_pairs(raw_matches: DataFrame) -> DataFrame:
    """Unordered pairs that met at least twice, with each side's wins."""
    a = F.least("winner_id", "loser_id")
    m = raw_matches.where("winner_id != loser_id").select(
        "match_id", a.alias("player_a"), F.greatest("winner_id", "loser_id").alias("player_b"), (F.col("winner_id") == a).alias("a_won")
    )
    pair = ["player_a", "player_b"]
    pairs = distinct_matches(m, *pair, "a_won", by=pair).groupBy(*pair).agg(F.count("*").alias("meetings"), F.count_if("a_won").alias("wins_a"))
    return pairs.where("meetings >= 2").withColumn("wins_b", F.col("meetings") - F.col("wins_a"))


def head_to_head(raw_matches: DataFrame, raw_tournaments: DataFrame) -> DataFrame:
    """Meetings and wins of each side for every pair of players on every surface.

    Copies get their surface too, so that they are removed and counted where the matches of a pair meet.
    """
    a, pair = F.least("winner_id", "loser_id"), ["player_a", "player_b"]
    m = raw_matches.where("winner_id != loser_id").select(
        "match_id", "tourn_id", "tourn_year", a.alias("player_a"), F.greatest("winner_id", "loser_id").alias("player_b"), (F.col("winner_id") == a).alias("a_won")
    )
    played = with_edition(m, raw_tournaments).withColumnRenamed("tourn_ground", "surface")
    matches = distinct_matches(played, *pair, "surface", "a_won", by=pair, tasks=match_tasks(raw_matches))
    pairs = matches.groupBy(*pair, "surface").agg(F.count("*").alias("meetings"), F.count_if("a_won").alias("wins_a"))
    return pairs.withColumn("wins_b", F.col("meetings") - F.col("wins_a"))


def surface_win_rates(edges: DataFrame) -> DataFrame:
    """Wins, losses and win rate per player and court surface over matches with a known edition."""
    e = edges.where(F.col("tourn_ground").isNotNull())
    sides = e.select(
        "tourn_ground",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("player_id"), F.lit(1).alias("w"), F.lit(0).alias("l")),
                F.struct(F.col("dst").alias("player_id"), F.lit(0).alias("w"), F.lit(1).alias("l")),
            )
        ).alias("s"),
    ).select("tourn_ground", "s.*").where(F.col("player_id").isNotNull())
    agg = sides.groupBy("player_id", "tourn_ground").agg(
        F.sum("w").cast("long").alias("wins"), F.sum("l").cast("long").alias("losses")
    )
    return agg.withColumn("win_rate", F.col("wins") / (F.col("wins") + F.col("losses")))


def approx_active_players(raw_matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per season (HyperLogLog++, relative deviation ``rsd``)."""
    m = raw_matches.where(F.col("tourn_year").isNotNull())
    ids = m.select(
        F.col("tourn_year").alias("year"), F.explode(F.array("winner_id", "loser_id")).alias("pid")
    ).where(F.col("pid").isNotNull())
    return ids.groupBy("year").agg(F.approx_count_distinct("pid", rsd).cast("double").alias("active_players"))


def _known_distinct_pairs(raw_matches: DataFrame, raw_players: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    ids = player_ids(raw_players)
    m = distinct_matches(raw_matches.where(F.col("winner_id") != F.col("loser_id")), "tourn_year", "winner_id", "loser_id")
    m = m.join(ids.withColumnRenamed("id", "winner_id"), "winner_id", "left_semi")
    m = m.join(ids.withColumnRenamed("id", "loser_id"), "loser_id", "left_semi")
    return m


def world_pagerank(raw_matches: DataFrame, raw_players: DataFrame, tol: float = FIXED_POINT) -> DataFrame:
    """PageRank of every player over all distinct matches, loser to winner (rank flows to winners)."""
    m = distinct_matches(raw_matches.where("winner_id != loser_id"), "winner_id", "loser_id")
    e = m.select(F.col("loser_id").alias("src"), F.col("winner_id").alias("dst"))
    return pagerank(player_ids(raw_players), e, tol=tol, exact=True)


def season_pagerank(raw_matches: DataFrame, raw_players: DataFrame, tol: float = FIXED_POINT) -> DataFrame:
    """PageRank within each season's graph of known, distinct players, loser to winner."""
    m = _known_distinct_pairs(raw_matches, raw_players).where(F.col("tourn_year").isNotNull())
    checkpoint_root(m.sparkSession)
    e = m.select(F.col("tourn_year").alias("year"), F.col("loser_id").alias("src"), F.col("winner_id").alias("dst")).checkpoint()
    verts = endpoints(e, ["year"])
    return pagerank(verts, e, keys=["year"], tol=tol, exact=True).select("year", "id", "pagerank")


def world_components(raw_matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Components of the full match graph; every player is a vertex, isolated ones included."""
    ids = player_ids(raw_players)
    m = distinct_matches(raw_matches, "winner_id", "loser_id").select(
        F.col("winner_id").alias("src"), F.col("loser_id").alias("dst")
    )
    return connected_components(ids, m)


# -- editions --------------------------------------------------------------------
def season_tournaments(raw_matches: DataFrame, raw_tournaments: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct names of the season's editions that have at least one match."""
    t = raw_tournaments.where(F.col("tourn_start_year") == year)
    played = raw_matches.where(F.col("tourn_year") == year).select(
        "tourn_id", F.col("tourn_year").alias("tourn_start_year")
    )
    return t.join(played, ["tourn_id", "tourn_start_year"], "left_semi").select(
        F.col("tourn_name").alias("tournament")
    ).distinct()


def _with_names(edges: DataFrame, players: DataFrame) -> DataFrame:
    w = players.select(F.col("id").alias("src"), F.col("name").alias("winner"))
    l = players.select(F.col("id").alias("dst"), F.col("name").alias("loser"))
    return edges.join(w, "src").join(l, "dst")


def named_results(raw_matches: DataFrame, raw_tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Every match whose two players are known, with their names.

    Copies are removed where a winner's matches meet the winner's name, and the edition comes last, so that
    matches are shuffled as seldom and as narrow as possible.
    """
    m = distinct_matches(raw_matches.where("winner_id is not null and loser_id is not null"), by=["winner_id"])
    named = _with_names(m.withColumnsRenamed({"winner_id": "src", "loser_id": "dst"}), players).drop("src", "dst")
    return with_edition(named, raw_tournaments).select(
        "match_id", "tournament", F.col("tourn_year").alias("year"), F.col("tourn_round").alias("round"), F.col("tourn_round_order").alias("round_order"),
        "winner", "loser", F.col("match_score").alias("score"),
    )


def tournament_results(edges: DataFrame, players: DataFrame, tournament: str, year: int) -> DataFrame:
    """Matches of one edition with winner and loser names, by round order."""
    e = edges.where((F.col("tournament") == tournament) & (F.col("year") == year))
    return (
        _with_names(e, players)
        .select("match_id", "year", "round", "round_order", "winner", "loser", "score")
        .orderBy("round_order", "match_id")
    )


def finale_matches(raw_matches: DataFrame, raw_tournaments: DataFrame, finale_type: str = FINALE_TYPE) -> DataFrame:
    """Edges of the finale editions alone, picked before copies are removed, with their rounds."""
    editions = raw_tournaments.where(F.col("tourn_type") == finale_type).select(
        "tourn_id", F.col("tourn_start_year").alias("tourn_year")
    )
    return enrich_matches(raw_matches.join(editions, ["tourn_id", "tourn_year"], "left_semi"), raw_tournaments, *BARE, "tourn_round")


def group_stage(edges: DataFrame, raw_tournaments: DataFrame, finale_type: str = FINALE_TYPE) -> DataFrame:
    """Group-stage matches of every finale edition, or all its matches if no round looks like one.

    The fallback flag is an aggregate per edition joined back, not a window, so
    a large edition is never buffered in one task.
    """
    editions = raw_tournaments.where(F.col("tourn_type") == finale_type).select(
        "tourn_id", F.col("tourn_start_year").alias("year")
    ).distinct()
    m = edges.join(editions, ["tourn_id", "year"]).withColumn("gs", is_group_stage_round("round"))
    has_gs = m.groupBy("tourn_id", "year").agg(F.bool_or("gs").alias("has_gs"))
    kept = m.join(has_gs, ["tourn_id", "year"]).where(F.col("gs") | ~F.col("has_gs"))
    return kept.select("tourn_id", "year", "match_id", "src", "dst", "round")


EDITION = ["tourn_id", "year"]


def group_stage_players(stage: DataFrame, players: DataFrame) -> DataFrame:
    """Known players that are an end of a kept group-stage match, per edition."""
    return endpoints(stage, EDITION).join(players.select("id"), "id", "left_semi")


def group_stage_size(stage: DataFrame, players: DataFrame) -> DataFrame:
    """Known players and kept matches per finale edition."""
    matches = stage.groupBy(*EDITION).agg(F.count(F.lit(1)).alias("matches"))
    ps = group_stage_players(stage, players).groupBy(*EDITION).agg(F.count(F.lit(1)).alias("players"))
    return matches.join(ps, EDITION, "left").fillna(0, ["players"]).select(*EDITION, "players", "matches")


def detect_groups(stage: DataFrame, players: DataFrame) -> DataFrame:
    """Round-robin groups of each edition as components of its group-stage graph."""
    verts = group_stage_players(stage, players)
    comps = connected_components(verts, stage.select(*EDITION, "src", "dst"), keys=EDITION)
    return comps.join(players.select("id", "name"), "id").select(*EDITION, "id", "name", "component")


def group_qualifiers(stage: DataFrame, players: DataFrame, n: int = 2, groups: DataFrame | None = None) -> DataFrame:
    """Top ``n`` per edition and group by group-stage wins; players without a win are eligible."""
    g = groups if groups is not None else detect_groups(stage, players)
    wins = stage.groupBy(*EDITION, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("wins"))
    members = g.join(wins, [*EDITION, "id"], "left").fillna(0, ["wins"])
    top = top_n_per_group(members, [*EDITION, "component"], [F.col("wins").desc(), F.col("id").asc()], n)
    return top.select(
        *EDITION, "component", F.col("rank").cast("int").alias("rank"), "id", "name",
        F.col("wins").cast("long").alias("wins"),
    )


def round_robin_table(stage: DataFrame, groups: DataFrame) -> DataFrame:
    """Wins of each member of a finale group over each other member, 0 if none."""
    a = groups.select(*EDITION, "component", F.col("id").alias("player_id"), F.col("name").alias("player"))
    b = groups.select(*EDITION, "component", F.col("id").alias("opponent_id"), F.col("name").alias("opponent"))
    wins = stage.groupBy(*EDITION, F.col("src").alias("player_id"), F.col("dst").alias("opponent_id")).agg(F.countDistinct("match_id").alias("wins"))
    table = a.join(b, [*EDITION, "component"]).where("player_id != opponent_id")
    return table.join(wins, [*EDITION, "player_id", "opponent_id"], "left").fillna(0, ["wins"]).select(
        *EDITION, "component", "player_id", "player", "opponent_id", "opponent", "wins"
    )


def winner_audit(raw_tournaments: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Champion and runner-up of every edition by its final, beside the winner that the tournament table records."""
    finals = distinct_matches(raw_matches.where("tourn_round_order = 1"), *BARE).groupBy("tourn_id", F.col("tourn_year").alias("year")).agg(
        F.count("*").alias("finals"), F.max("winner_id").alias("champion"), F.max("loser_id").alias("runner_up")
    )
    t = raw_tournaments.select(
        "tourn_id", F.col("tourn_start_year").alias("year"), F.col("tourn_name").alias("tournament"), F.col("winner_id").alias("recorded_winner")
    )
    single = F.col("finals") == 1
    status = (
        F.when(F.col("finals") == 0, "no_final").when(F.col("finals") > 1, "several_finals")
        .when(F.col("champion").isNull() | F.col("recorded_winner").isNull(), "unknown")
        .when(F.col("champion") == F.col("recorded_winner"), "confirmed").otherwise("contradicted")
    )
    joined = t.join(finals, ["tourn_id", "year"], "left").fillna(0, ["finals"])
    return joined.select(
        "tourn_id", "year", "tournament", "finals", F.when(single, F.col("champion")).alias("champion"),
        F.when(single, F.col("runner_up")).alias("runner_up"), "recorded_winner", status.alias("status"),
    )


# One set: games of both sides with one or two digits each, then perhaps the tie-break in brackets.
SET_TEXT = r"([0-9]{2}|[0-9]{4})(\([0-9]{1,3}\))?"


def parsed_scores(raw_matches: DataFrame, *more: str) -> DataFrame:
    """How each match ended, and its sets as numbers, with any ``more`` of the raw columns."""
    m = distinct_matches(raw_matches, "match_score", *more).select("match_id", *more, F.upper(F.trim("match_score")).alias("text"))
    text = F.col("text")
    outcome = (
        F.when(text.isNull() | (text == ""), "missing").when(text == "W/O", "walkover")
        .when(text.rlike(rf"^{SET_TEXT}( +{SET_TEXT})*\z"), "completed").when(text.rlike(rf"^{SET_TEXT}( +{SET_TEXT})* +RET\z"), "retired")
        .otherwise("unreadable")
    )

    def one_set(x):
        games = F.regexp_extract(x, "^[0-9]+", 0)
        half = (F.length(games) / 2).cast("int")
        return F.struct(
            games.substr(F.lit(1), half).try_cast("int").alias("won"), games.substr(half + 1, half).try_cast("int").alias("lost"),
            F.regexp_extract(x, r"\(([0-9]+)\)", 1).try_cast("int").alias("tiebreak"),
        )

    words = F.filter(F.split("text", " +"), lambda x: ~x.isin("RET", "W/O"))
    sets = F.when(F.col("outcome").isin("completed", "retired", "walkover"), F.transform(words, one_set))
    return m.withColumn("outcome", outcome).select("match_id", *more, "outcome", sets.alias("sets"))


def pressure_records(raw_matches: DataFrame) -> DataFrame:
    """Each player's tie-breaks, deciding sets, comebacks and lost leads.

    A set goes to the side with more games.  Tie-breaks count in all matches that were played, the rest only in completed
    ones.  A decider is a last set before which both sides had taken equally many, at least one each.
    """
    played = parsed_scores(raw_matches.where("winner_id != loser_id"), "winner_id", "loser_id").where("outcome in ('completed', 'retired')")

    def taken(sets, by: str, other: str):
        return F.filter(sets, lambda x: x[by] > x[other])

    def tiebreaks(by: str, other: str):
        return F.size(F.filter(taken("sets", by, other), lambda x: x["tiebreak"].isNotNull()))

    earlier = F.slice("sets", F.lit(1), F.size("sets") - 1)
    completed = F.col("outcome") == "completed"
    level = F.size(taken(earlier, "won", "lost"))
    decider = completed & (level > 0) & (level == F.size(taken(earlier, "lost", "won")))
    turned = completed & (F.col("sets")[0]["lost"] > F.col("sets")[0]["won"])
    none = F.lit(0)
    counts = {  # for the winner and the loser of a match
        "tiebreaks_won": (tiebreaks("won", "lost"), tiebreaks("lost", "won")), "tiebreaks_lost": (tiebreaks("lost", "won"), tiebreaks("won", "lost")),
        "deciders_won": (decider.cast("int"), none), "deciders_lost": (none, decider.cast("int")),
        "comebacks": (turned.cast("int"), none), "leads_lost": (none, turned.cast("int")),
    }
    sides = [F.struct(F.col(who).alias("player_id"), *[pair[side].alias(c) for c, pair in counts.items()]) for side, who in enumerate(("winner_id", "loser_id"))]
    return played.select(F.explode(F.array(*sides)).alias("side")).select("side.*").groupBy("player_id").agg(*[F.sum(c).alias(c) for c in counts])


# -- major events ---------------------------------------------------------------
def major_names(raw_tournaments: DataFrame, year: int = 2020, fragments: Sequence[str] = MAJOR_NAME_FRAGMENTS) -> DataFrame:
    """Distinct names of the season's tournaments whose name contains a fragment."""
    return (
        raw_tournaments.where((F.col("tourn_start_year") == year) & contains_any("tourn_name", fragments))
        .select(F.col("tourn_name").alias("tournament"))
        .distinct()
    )


def major_subgraph(edges: DataFrame, raw_tournaments: DataFrame, year: int = 2020) -> DataFrame:
    """Matches of tournaments named like majors in ``year``, in any season (matched by name)."""
    return edges.join(major_names(raw_tournaments, year), "tournament", "left_semi").select(
        "match_id", "src", "dst", "tournament", "year"
    )


def major_subgraph_by_type(
    edges: DataFrame, raw_tournaments: DataFrame, year: int = 2020, types: Sequence[str] = MAJOR_TYPES
) -> DataFrame:
    """Matches of the season's Grand Slam, Masters 1000 and Tour 500 editions (by type and season)."""
    editions = raw_tournaments.where(
        (F.col("tourn_start_year") == year) & F.col("tourn_type").isin(list(types))
    ).select("tourn_id", F.col("tourn_start_year").alias("year"))
    return edges.join(editions, ["tourn_id", "year"], "left_semi").select(
        "match_id", "src", "dst", "tournament", "year"
    )


def subgraph_size(sub: DataFrame, players: DataFrame) -> DataFrame:
    """Known players and all matches of an edge subset, one row."""
    known = endpoints(sub).join(players.select("id"), "id", "left_semi")
    return known.agg(F.count("*").alias("players")).crossJoin(sub.agg(F.count("*").alias("matches")))  # one row each


def top_winners(sub: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known players with most wins in an edge subset."""
    wins = sub.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("wins"))
    named = wins.join(players.select("id", "name"), "id")
    top = top_k(named, [F.col("wins").desc(), F.col("id").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "id", "name", F.col("wins").cast("long").alias("wins"))


def top_pagerank(sub: DataFrame, players: DataFrame, k: int = 10, tol: float = FIXED_POINT) -> DataFrame:
    """The ``k`` highest PageRanks in an edge subset, edges winner to loser as stored.

    In this direction rank flows to losers (the by-name major ranking); see
    :func:`world_pagerank` for the winner-ward ranking.
    """
    verts = endpoints(sub).join(players.select("id"), "id", "left_semi")
    pr = pagerank(verts, sub.select("src", "dst"), tol=tol, exact=True)
    named = pr.join(players.select("id", "name"), "id")
    top = top_k(named, [F.round("pagerank", 9).desc(), F.col("id").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "id", "name", "pagerank")
