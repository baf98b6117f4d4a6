"""Streaming ingest and win counts: many batches, repeats across files, and a restart mid-way."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rally.plans import season
from rally.sources.raw import load
from rally.streaming.matches import current_counts, ingested_edges, quarantined_matches, start_ingest, start_win_counts


def _split_into_files(spark, data_root, folder, which=range(4)):
    """Cut the match table into four files, each repeating some rows of the one before (made up for the test)."""
    src = load(spark, f"{data_root}/sf0.001", "match_scores")
    parts = src.randomSplit([1.0] * 4, seed=7)
    for i in which:
        extra = parts[i - 1].limit(20) if i else parts[i].limit(0)
        parts[i].unionByName(extra).coalesce(1).write.parquet(f"{folder}/match_scores_part{i}.parquet")
    return src


def test_ingest_survives_restart(spark, data_root):
    stream_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _split_into_files(spark, data_root, stream_dir, which=[0, 1])
    players = load(spark, f"{data_root}/sf0.001", "player_overviews")
    tourns = load(spark, f"{data_root}/sf0.001", "tournaments")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest = lambda: start_ingest(spark, stream_dir, players, tourns, f"{out}/matches", f"{out}/ckpt", max_files_per_trigger=1)
    # the job stops after the first two files; two more arrive; it resumes from its checkpoint
    ingest().awaitTermination()
    first = ingested_edges(spark, f"{out}/matches").count()
    _split_into_files(spark, data_root, stream_dir, which=[2, 3])
    ingest().awaitTermination()
    got = ingested_edges(spark, f"{out}/matches")
    problems = season.validate_matches(raw, players, tourns)
    want = season.enrich_matches(raw, tourns).join(problems.where(F.col("problem").isNull()), "match_id", "left_semi")
    assert 0 < first < got.count()
    assert got.count() == got.select("match_id").distinct().count()
    assert got.select("match_id").subtract(want.select("match_id")).count() == 0
    assert want.select("match_id").subtract(got.select("match_id")).count() == 0
    bad = quarantined_matches(spark, f"{out}/matches")
    assert bad.count() == problems.where(F.col("problem").isNotNull()).count()


def test_ingest_resumes_after_a_failure_inside_a_batch(spark, data_root):
    stream_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(spark, data_root, stream_dir)
    players = load(spark, f"{data_root}/sf0.001", "player_overviews")
    tourns = load(spark, f"{data_root}/sf0.001", "tournaments")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fails = F.raise_error(F.lit("stopped by the test")).cast("string")
    # made up for the test: a lookup that breaks as soon as a batch reads it
    broken = tourns.withColumn("tourn_name", F.when(F.col("tourn_id") > 0, fails))
    with pytest.raises(StreamingQueryException):
        start_ingest(spark, stream_dir, players, broken, f"{out}/matches", f"{out}/ckpt", max_files_per_trigger=2).awaitTermination()
    start_ingest(spark, stream_dir, players, tourns, f"{out}/matches", f"{out}/ckpt", max_files_per_trigger=2).awaitTermination()
    got = ingested_edges(spark, f"{out}/matches")
    problems = season.validate_matches(load(spark, f"{data_root}/sf0.001", "match_scores"), players, tourns)
    want = problems.where("problem is null").select("match_id")
    assert got.select("match_id").exceptAll(want).isEmpty() and want.exceptAll(got.select("match_id")).isEmpty()


def test_win_counts_match_batch(spark, data_root):
    stream_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _split_into_files(spark, data_root, stream_dir, which=[0, 1, 2])
    players = load(spark, f"{data_root}/sf0.001", "player_overviews")
    tourns = load(spark, f"{data_root}/sf0.001", "tournaments")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = start_win_counts(spark, stream_dir, players, tourns, f"{out}/updates", f"{out}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    # the last file arrives after a stop; the restarted counter adds it once
    _split_into_files(spark, data_root, stream_dir, which=[3])
    q = start_win_counts(spark, stream_dir, players, tourns, f"{out}/updates", f"{out}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = {r.player_id: (r.wins, r.losses) for r in current_counts(spark, f"{out}/updates").collect()}
    clean = season.distinct_matches(raw).join(
        season.validate_matches(raw, players, tourns).where(F.col("problem").isNull()), "match_id", "left_semi"
    )
    want = {}
    for r in clean.select("winner_id", "loser_id").collect():
        w = want.setdefault(r.winner_id, [0, 0])
        w[0] += 1
        lo = want.setdefault(r.loser_id, [0, 0])
        lo[1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}
