"""A single known finale: eight players, fifteen matches, hand-checked answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rally.plans import finals

# The finale's players: (id, name, country).
PLAYERS = [
    (1, "Novak Djokovic", "SRB"), (3, "Roger Federer", "SUI"), (5, "Tomas Berdych", "CZE"),
    (7, "Kei Nishikori", "JPN"), (11, "Andy Murray", "GBR"), (15, "Stan Wawrinka", "SUI"),
    (17, "Rafael Nadal", "ESP"), (19, "David Ferrer", "ESP"),
]
# Its matches, winner first: (src, dst, stage, points).
MATCHES = [
    (1, 5, "G1", 1), (1, 7, "G1", 1), (3, 1, "G1", 1), (3, 5, "G1", 1), (3, 7, "G1", 1), (7, 5, "G1", 1),
    (11, 19, "G2", 1), (15, 11, "G2", 1), (15, 19, "G2", 1), (17, 11, "G2", 1), (17, 15, "G2", 1),
    (17, 19, "G2", 1), (3, 15, "S", 5), (1, 17, "S", 5), (1, 3, "F", 11),
]
# Known ranks on the reversed graph (reset 0.15, tolerance 0.001).
RANKS = {1: 3.382399, 3: 3.265667, 5: 0.150192, 7: 0.192746, 11: 0.192746, 15: 0.274663, 17: 0.391395, 19: 0.150192}


@pytest.fixture(scope="module")
def graph(spark):
    players = spark.createDataFrame(PLAYERS, "id bigint, name string, country string")
    edges = spark.createDataFrame(
        [(7, s, d, t, p, 1) for s, d, t, p in MATCHES],
        "event_id bigint, src bigint, dst bigint, match_type string, points int, head2head_count int",
    )
    return players, edges


def test_stage_points(graph):
    got = {(r.match_type, r.id): r.points for r in finals.stage_points(*graph).collect()}
    assert got == {("G1", 3): 3, ("G1", 1): 2, ("G1", 7): 1, ("G2", 17): 3, ("G2", 15): 2, ("G2", 11): 1}


def test_stage_winners(graph):
    got = sorted((r.match_type, r.id, r.points) for r in finals.stage_winners(*graph).collect())
    assert got == [("F", 1, 11), ("S", 1, 5), ("S", 3, 5)]


def test_total_points_and_champion(graph):
    pts = finals.total_points(*graph)
    got = {r.id: r.total_points for r in pts.collect()}
    assert got == {1: 18, 3: 8, 5: 0, 7: 1, 11: 1, 15: 2, 17: 3, 19: 0}
    champ = finals.champion(pts).collect()
    assert [(r.id, r.name, r.total_points) for r in champ] == [(1, "Novak Djokovic", 18)]


def test_repeat_pairings(graph):
    assert finals.repeat_pairings(graph[1]).count() == 0
    und = [(r.player_a, r.player_b, r.meetings) for r in finals.repeat_pairings_undirected(graph[1]).collect()]
    assert und == [(1, 3, 2)]


def test_win_loss_sets(graph):
    rows = {r.id: r for r in finals.win_loss_sets(*graph).collect()}
    assert {i for i, r in rows.items() if r.won_any} == {1, 3, 7, 11, 15, 17}
    assert {i for i, r in rows.items() if r.lost_any} == {1, 3, 5, 7, 11, 15, 17, 19}
    assert {i for i, r in rows.items() if r.zero_wins} == {5, 19}
    assert not any(r.zero_losses for r in rows.values())


def test_top_influence(graph):
    top = finals.top_influence(*graph, k=3).orderBy("rank").collect()
    assert [r.id for r in top] == [1, 3, 17]
    assert top[0].pagerank == pytest.approx(3.382399, abs=1e-6)


def test_groups_and_qualifiers(graph):
    comps = {r.id: r.component for r in finals.group_components(*graph).collect()}
    assert comps == {1: 1, 3: 1, 5: 1, 7: 1, 11: 11, 15: 11, 17: 11, 19: 11}
    q = sorted((r.component, r.rank, r.id, r.wins) for r in finals.group_qualifiers(*graph).collect())
    assert q == [(1, 1, 3, 3), (1, 2, 1, 2), (11, 1, 17, 3), (11, 2, 15, 2)]


def test_standings_laws(graph):
    rows = finals.standings(*graph).collect()
    assert sum(r.pagerank for r in rows) == pytest.approx(8.0)
    assert [r.id for r in rows if r.champion] == [1]
