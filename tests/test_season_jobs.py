"""Season jobs without reference SQL: pressure records, rankings and the whole report."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from rally.jobs import season
from rally.plans import season as plan
from rally.sources.raw import MATCH_SCORES, PLAYER_OVERVIEWS, TOURNAMENTS, load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(data_root, request):
    return f"{data_root}/{request.param}"


def test_pressure_records(spark, data_dir):
    want: dict[str, Counter] = {}
    for m in load(spark, data_dir, "match_scores").distinct().collect():
        text = (m.match_score or "").strip(" ").upper()
        if m.winner_id is None or m.loser_id is None or m.winner_id == m.loser_id:
            continue
        if not re.fullmatch(r"(\d\d|\d{4})(\(\d{1,3}\))?( +(\d\d|\d{4})(\(\d{1,3}\))?)*( +RET)?", text, re.ASCII):
            continue
        winner, loser = (want.setdefault(p, Counter()) for p in (m.winner_id, m.loser_id))
        taken = []
        for games, tiebreak in re.findall(r"(\d+)(\(\d+\))?", re.sub(r"\((\d+)\)", r"(\1)", text)):
            half = len(games) // 2
            side = (int(games[:half]) > int(games[half:])) - (int(games[:half]) < int(games[half:]))
            taken.append(side)
            if tiebreak and side:
                (winner, loser)[side < 0]["tiebreaks_won"] += 1
                (winner, loser)[side > 0]["tiebreaks_lost"] += 1
        if not text.endswith("RET"):
            if taken[:-1].count(1) == taken[:-1].count(-1) > 0:
                winner["deciders_won"] += 1
                loser["deciders_lost"] += 1
            if taken[0] < 0:
                winner["comebacks"] += 1
                loser["leads_lost"] += 1
    got = {r.player_id: Counter({c: r[c] for c in r.asDict() if c != "player_id" and r[c]}) for r in season.pressure_records(spark, data_dir).collect()}
    assert got == want and sum(c["comebacks"] for c in got.values()) > 0


def solved(edges: list[tuple[str, str]], vertices: set[str]) -> dict[str, float]:
    """Ranks from the linear equations themselves."""
    ids = sorted(vertices)
    place = {v: i for i, v in enumerate(ids)}
    out = Counter(s for s, _ in edges)
    a = np.eye(len(ids))
    for s, d in edges:
        a[place[d], place[s]] -= 0.85 / out[s]
    rank = np.linalg.solve(a, np.full(len(ids), 0.15))
    return dict(zip(ids, rank * len(ids) / rank.sum()))


def test_season_pagerank_solves_the_equation(spark, data_dir):
    known = {r.player_id for r in load(spark, data_dir, "player_overviews").collect()}
    seasons: dict[int, list] = {}
    for m in load(spark, data_dir, "match_scores").distinct().collect():
        if m.tourn_year is not None and m.winner_id != m.loser_id and {m.winner_id, m.loser_id} <= known:
            seasons.setdefault(m.tourn_year, []).append((m.loser_id, m.winner_id))
    want = {(year, v): r for year, edges in seasons.items() for v, r in solved(edges, {v for e in edges for v in e}).items()}
    got = {(r.year, r.id): r.pagerank for r in season.season_pagerank(spark, data_dir).collect()}
    assert got == pytest.approx(want, rel=1e-5)


def test_top_pagerank_solves_the_equation(spark, data_dir):
    known = {r.id for r in season.load_players(spark, data_dir).collect()}
    edges = [(r.src, r.dst) for r in season.major_subgraph(spark, data_dir).collect() if {r.src, r.dst} <= known]
    ends = {v for r in season.major_subgraph(spark, data_dir).collect() for v in (r.src, r.dst)} & known
    want = sorted(solved(edges, ends).values(), reverse=True)[:10]
    assert [r.pagerank for r in season.top_pagerank(spark, data_dir).orderBy("rank").collect()] == pytest.approx(want, rel=1e-5)


def test_world_tour_report_writes_every_table(spark, data_dir):
    report = {r.report: r["rows"] for r in season.world_tour_report(spark, data_dir).collect()}
    assert report["major_top_pagerank"] == report["major_top_winners"] == 10 and all(n > 0 for n in report.values())


def test_matches_are_dealt_out_before_copies_are_removed(spark, data_root):
    """Otherwise one task keeps all matches of a large part of a file in a hash table."""
    for query in (season.season_standings, season.rematch_pairs, season.head_to_head, season.named_results):
        plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_COL" in plan


def test_rematches_and_names_with_copies(spark, tmp_path):
    rows = [(1, 1, 2020, "a", "b", "Final", 1, "61 61"), (2, 1, 2020, "b", "a", "Final", 1, None), (3, 9, 2020, "b", "c", "Final", 1, "60 60"), (4, 1, 2020, None, "a", None, None, None)]
    spark.createDataFrame(rows + rows[:2], MATCH_SCORES).write.parquet(f"{tmp_path}/match_scores.parquet")
    spark.createDataFrame([("a", "A", "One"), ("b", "B", None)], "player_id string, first_name string, last_name string").selectExpr(
        "*", *[f"cast(null as {kind}) as {name}" for name, kind in (c.split() for c in PLAYER_OVERVIEWS.split(", ")[3:])]
    ).write.parquet(f"{tmp_path}/player_overviews.parquet")
    spark.createDataFrame([(None, "Cup", 1, "X", 2020, "Clay", None, None, None)], TOURNAMENTS).write.parquet(f"{tmp_path}/tournaments.parquet")
    assert [tuple(r) for r in season.rematch_pairs(spark, str(tmp_path)).collect()] == [("a", "b", 2, 1, 1)]
    named = season.named_results(spark, str(tmp_path)).orderBy("match_id").collect()
    assert [tuple(r) for r in named] == [(1, "Cup", 2020, "Final", 1, "A One", None, "61 61"), (2, "Cup", 2020, "Final", 1, None, "A One", None)]


def test_more_matches_are_dealt_over_more_tasks(spark, monkeypatch):
    raw = spark.range(3000).selectExpr("id % 2500 as match_id", "string(id % 2500 % 7) as winner_id")
    monkeypatch.setattr(plan, "TASK_MATCHES", 100)
    matches = plan.distinct_matches(raw, "winner_id")
    assert matches.rdd.getNumPartitions() == 31 and matches.count() == 2500
