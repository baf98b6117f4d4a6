"""Laws of queries whose exact output is not fixed: approximations within bounds, cross-query identities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rally.jobs import finals, listings, season


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/odd"


def test_active_players_within_five_percent(spark, sf):
    approx = {r.year: r.active_players for r in season.approx_active_players(spark, sf).collect()}
    raw = spark.read.parquet(f"{sf}/match_scores.parquet").where(F.col("tourn_year").isNotNull())
    ids = raw.select("tourn_year", F.explode(F.array("winner_id", "loser_id")).alias("p")).where("p IS NOT NULL")
    exact = {r.tourn_year: r.n for r in ids.groupBy("tourn_year").agg(F.countDistinct("p").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n


def test_price_quantiles_within_rank_error(spark, sf):
    got = listings.approx_price_quantiles(spark, sf).collect()
    pop = listings.parse_prices(spark, sf).join(
        spark.read.parquet(f"{sf}/listings.parquet").where("neighbourhood IS NOT NULL AND room_type IS NOT NULL")
        .select(F.col("id").alias("listing_id")).distinct(), "listing_id", "left_semi"
    ).where("price IS NOT NULL")
    prices = sorted(r.price for r in pop.collect())
    n = len(prices)
    assert [r.p for r in got] == [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    for r in got:
        assert r.price in set(prices)
        rank = sum(1 for x in prices if x <= r.price)
        assert abs(rank - r.p * n) <= 0.01 * n


def test_kept_listings_are_exactly_clean_rows(spark, sf):
    kept = listings.validate_listings(spark, sf).where("problem IS NULL").select("listing_id")
    clean = listings.clean_listings(spark, sf).select("listing_id")
    assert kept.exceptAll(clean).count() == 0 and clean.exceptAll(kept).count() == 0


def test_enrich_by_id_row_law(spark, sf):
    rows = season.enrich_matches_by_id(spark, sf).count()
    m = spark.read.parquet(f"{sf}/match_scores.parquet").select("match_id", "tourn_id").distinct()
    seasons = spark.read.parquet(f"{sf}/tournaments.parquet").groupBy("tourn_id").agg(F.count(F.lit(1)).alias("k"))
    want = m.join(seasons, "tourn_id", "left").agg(F.sum(F.coalesce(F.col("k"), F.lit(1)))).first()[0]
    assert rows == want


def test_finals_report_laws(spark, sf):
    t = finals.finals_tour_report(spark, sf)
    per_event = t.groupBy("event_id").agg(
        F.sum("pagerank").alias("s"), F.count(F.lit(1)).alias("n"), F.sum(F.col("champion").cast("int")).alias("c")
    ).collect()
    for r in per_event:
        assert r.s == pytest.approx(r.n)
        assert r.c == 1


def test_world_ranks_and_components(spark, sf):
    pr = season.world_pagerank(spark, sf)
    n = spark.read.parquet(f"{sf}/player_overviews.parquet").select("player_id").distinct().count()
    assert pr.count() == n
    assert pr.agg(F.sum("pagerank")).first()[0] == pytest.approx(n)
    comps = season.world_components(spark, sf)
    e = spark.read.parquet(f"{sf}/match_scores.parquet").select("winner_id", "loser_id")
    c = comps.select(F.col("id").alias("winner_id"), F.col("component").alias("cw"))
    d = comps.select(F.col("id").alias("loser_id"), F.col("component").alias("cl"))
    assert e.join(c, "winner_id").join(d, "loser_id").where("cw <> cl").count() == 0
