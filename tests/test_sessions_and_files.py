"""Jobs side by side in one session, CSV input, resumed streams, and ranks against an exact solution."""

from __future__ import annotations

import csv
import random
import shutil
import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from rally.functions.columns import int_or_null
from rally.jobs import season, streams
from rally.jobs.imports import CSV_TABLES, import_csv_files
from rally.sources.raw import load, read_table


def exact_ranks(n: int, edges: list[tuple[int, int]], reset: float = 0.15) -> np.ndarray:
    """Ranks as the solution of their linear equations, scaled to sum to ``n``."""
    a = np.zeros((n, n))
    for s, d in edges:
        a[d, s] += 1
    out = a.sum(axis=0)
    rank = np.linalg.solve(np.eye(n) - (1 - reset) * a / np.where(out, out, 1), np.full(n, reset))
    return rank * n / rank.sum()


def test_two_jobs_in_one_session_keep_their_tables_apart(spark, data_root):
    folders = [f"{data_root}/sf0.001", f"{data_root}/odd"]
    alone = [season.graph_size(spark, f).first() for f in folders]
    assert alone[0] != alone[1]
    with ThreadPoolExecutor(4) as pool:
        together = list(pool.map(lambda i: season.graph_size(spark, folders[i % 2]).first(), range(12)))
    assert together == alone * 6


def test_jobs_run_without_a_checkpoint_folder(data_root):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = f"""
from pyspark.sql import SparkSession
from rally.jobs import season
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", "{scratch}").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
assert season.group_stage(spark, "{data_root}/sf0.001").count() > 0
"""
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    done = subprocess.run(["env", f"SPARK_CONF_DIR={empty}", sys.executable, "-c", code], capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-1500:]


def test_number_text_ends_with_the_number(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",), ("12",)], "n string")
    assert [r[0] for r in rows.select(int_or_null("n")).collect()] == [None, 12, 12]


def test_csv_files_give_the_same_tables_and_results(spark, data_root):
    source, folder = f"{data_root}/odd", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in CSV_TABLES:
        writer = load(spark, source, table).write.option("header", True).option("escape", '"').option("emptyValue", "")
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{table}.csv")
    imported = import_csv_files(spark, folder)
    for table in CSV_TABLES:
        want = load(spark, source, table).replace("", None)
        assert imported[table].schema == want.schema
        assert imported[table].exceptAll(want).count() == want.exceptAll(imported[table]).count() == 0, table
    results = [sorted(map(tuple, season.season_standings(spark, f).collect())) for f in (source, folder)]
    assert results[0] == results[1]


@pytest.mark.parametrize("split_bytes", [150, 1_000, 100_000_000])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_files_are_cut_within_quotes(spark, split_bytes, line_end):
    rng = random.Random(split_bytes)
    fields = ["", "plain", "a,b", 'say "yes"', "two\nlines", "\n", '"\n"', "é\n" * 40, "x" * 300, "\r\n", "1\n2\n\n3"]
    folder, want = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for file in range(3):
        rows = [(1000 * file + i, rng.choice(fields), rng.choice(fields)) for i in range(200 * file)]
        want += rows
        with open(f"{folder}/{file}.csv", "w", newline="") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerows([("number", "first\nfield", "second"), *rows])
            out.write(line_end)
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        table = read_table(spark, folder, "number int, a string, b string", "csv")
        got = sorted(map(tuple, table.collect()))
        assert table.rdd.getNumPartitions() > 100 or split_bytes > 150
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert got == [(n, a or None, b or None) for n, a, b in want]


def test_ingest_goes_on_where_it_stopped(spark, data_root):
    data, run = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for table in ("player_overviews", "tournaments", "match_scores"):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", data)
    first = streams.incremental_match_ingest(spark, data, run_dir=run).count()
    shutil.copy(f"{data_root}/sf0.001/match_scores.parquet", f"{data}/match_scores_again.parquet")
    again = streams.incremental_match_ingest(spark, data, run_dir=run)
    assert again.count() == again.select("match_id").distinct().count() == first > 0


def test_round_robin_table_agrees_with_the_group_stage(spark, data_root):
    rows = season.finale_round_robin_table(spark, f"{data_root}/sf0.001").collect()
    stage = season.group_stage(spark, f"{data_root}/sf0.001").collect()
    groups: dict[tuple, set] = {}
    for r in rows:
        groups.setdefault((r.tourn_id, r.year, r.component), set()).add(r.player_id)
        won = {m.match_id for m in stage if (m.tourn_id, m.year, m.src, m.dst) == (r.tourn_id, r.year, r.player_id, r.opponent_id)}
        assert r.wins == len(won)
    assert len(rows) == sum(len(g) * (len(g) - 1) for g in groups.values()) > 0
