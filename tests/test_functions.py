"""Column parsers, caps, patterns, quantiles and feature encoders on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rally.functions.columns import clip_upper, dotted_date, int_or_null, is_group_stage_round, md5_bucket, parse_money
from rally.operators.quantiles import exact_quantile


def _one_col(spark, values, t="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {t}")


def test_parse_money(spark):
    df = _one_col(spark, ["$1,200", "$0", "n/a", "€606,350", None, " $120 ", "$95.00", ""])
    assert [r[0] for r in df.select(parse_money("x")).collect()] == [1200.0, 0.0, None, None, None, 120.0, 95.0, None]


def test_int_or_null(spark):
    df = _one_col(spark, ["2.5", "12.0", " 7", "N/A", "", "none", None, "-2.5"])
    assert [r[0] for r in df.select(int_or_null("x")).collect()] == [2, 12, 7, None, None, None, None, -2]


def test_dotted_date(spark):
    df = _one_col(spark, ["1987.05.22", "1987.5.2", "x", "", "0000.00.00", "1990-04-12", "1987.02.30"])
    assert [r[0] for r in df.select(dotted_date("x")).collect()] == [dt.date(1987, 5, 22)] + [None] * 6


def test_clip_keeps_null(spark):
    df = _one_col(spark, [365, 1000, None], "int")
    assert [r[0] for r in df.select(clip_upper("x", 365)).collect()] == [365, 365, None]


def test_group_stage_pattern(spark):
    df = _one_col(spark, ["Round Robin", "RR", "Warriors Cup", "Finals", None, "Group Stage"])
    assert [r[0] for r in df.select(is_group_stage_round("x")).collect()] == [True, True, True, False, False, True]


def test_md5_bucket_is_stable(spark):
    df = spark.createDataFrame([(123,)], "k bigint")
    # the first 8 hex digits of md5('123') are 202cb962 = 539801954
    assert df.select(md5_bucket("k", 10)).first()[0] == 539801954 % 10


@pytest.mark.parametrize("n,want", [(20, 19.0), (10, 10.0), (1, 1.0)])
def test_exact_quantile_nearest_rank(spark, n, want):
    df = spark.createDataFrame([(float(i),) for i in range(1, n + 1)] + [(None,)], "v double")
    assert exact_quantile(df, "v", 0.95).first()[0] == want
    # a tiny sketch forces the fallback path for a missed bracket to be exercised too
    assert exact_quantile(df, "v", 0.95, accuracy=1).first()[0] == want


def test_grouped_exact_median(spark):
    rows = [("a", float(v)) for v in [5, 1, 3, 3]] + [("b", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.quantile for r in exact_quantile(df, "v", 0.5, group_cols=["g"]).collect()}
    assert got == {"a": 3.0, "b": 7.0}


def test_exact_quantile_of_many_distinct_values(spark):
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") % 2).alias("g"), F.sqrt("id").alias("v"))
    for accuracy in (10_000, 10):  # a fine and a coarse first bracket
        assert exact_quantile(rows, "v", 0.95, accuracy=accuracy).first()[0] == math.sqrt(0.95 * n - 1)
    got = {r.g: r.quantile for r in exact_quantile(rows, "v", 0.5, group_cols=["g"]).collect()}
    assert got == {g: math.sqrt(n // 2 - 2 + g) for g in (0, 1)}


def test_empty_quantile(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_quantile(df, "v", 0.95).count() == 0
