"""Exact and approximate quantiles that stay distributed.

An exact quantile is the smallest value ``v`` such that at least a fraction
``p`` of the (non-null) population is ``<= v``: with ``n`` values that is the
value of rank ``ceil(p * n)``.

Collecting every value (or every distinct value) into one task does not scale,
so the exact answer is closed in on:

1. an approximate quantile sketch per group brackets the answer from both sides
   (its rank error is at most ``n / accuracy``);
2. one pass counts, per group, the values below the bracket and each
   distinct value inside it;
3. rounds of 16 cuts each narrow the bracket, until the answer is one of the cuts.  A round
   sums the counts on either side of every cut and leaves about a sixteenth of the values.

Every step is an aggregation with partial sums, so no task ever orders the values of a group.  A group whose
bracket misses the answer (which the sketch's guarantee rules out) enters the rounds with all its values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rally.session import checkpoint_root

_ALL = "__all__"
CUTS = 16


def _rank_needed(n: Column, p: float) -> Column:
    """``ceil(p * n)`` in exact integer arithmetic, and at least 1."""
    frac = Fraction(str(p))
    a, b = frac.numerator, frac.denominator
    return F.greatest(F.call_function("div", n * a + (b - 1), F.lit(b).cast("long")), F.lit(1).cast("long"))


def _narrowed(counts: DataFrame, keys: list[str], out_col: str) -> DataFrame:
    """The value of rank ``k`` of each group, from how often (``c``) it has each value ``v``."""
    cuts = [F.col("cuts")[i] for i in range(CUTS + 1)]
    found = None
    while True:
        placed = counts.join(counts.groupBy(*keys).agg(F.percentile_approx("v", [i / CUTS for i in range(CUTS + 1)], 1000).alias("cuts")), keys)
        sums = placed.groupBy(*keys).agg(
            F.first("k").alias("k"), F.first("cuts").alias("cuts"),
            F.array(*[F.sum(F.when(F.col("v") < x, F.col("c")).otherwise(0)) for x in cuts]).alias("below"),
            F.array(*[F.sum(F.when(F.col("v") <= x, F.col("c")).otherwise(0)) for x in cuts]).alias("upto"),
        )
        at = F.array_position(F.transform("upto", lambda n: n >= F.col("k")), True).cast("int")  # from 1; the last cut is the greatest value
        sums = sums.withColumn("at", at).withColumn("hit", F.element_at("below", F.col("at")) < F.col("k")).checkpoint()
        hits = sums.where("hit").select(*keys, F.element_at("cuts", F.col("at")).alias(out_col))
        found = hits if found is None else found.unionByName(hits)
        between = sums.where("not hit").select(
            *keys, (F.col("k") - F.element_at("upto", F.col("at") - 1)).alias("k"), F.element_at("cuts", F.col("at") - 1).alias("low"), F.element_at("cuts", F.col("at")).alias("high")
        )
        if between.isEmpty():
            return found
        counts = counts.drop("k").join(between, keys).where("v > low and v < high").drop("low", "high").checkpoint()


def exact_quantile(
    df: DataFrame,
    value: str,
    p: float,
    group_cols: Sequence[str] = (),
    out_col: str = "quantile",
    accuracy: int = 10000,
) -> DataFrame:
    """Exact ``p``-quantile of ``value`` per group (nearest rank, no interpolation).

    Returns one row per group that has at least one non-null value; with no
    ``group_cols``, one row or none.  Runs a few Spark jobs and returns a
    lazily-read result.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    keys = list(group_cols)
    pop = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    if not keys:
        pop = pop.withColumn(_ALL, F.lit(0))
        keys = [_ALL]

    margin = 3.0 / accuracy
    lo_p, hi_p = max(0.0, p - margin), min(1.0, p + margin)
    stats = pop.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [lo_p, hi_p], accuracy).alias("br"),
    )
    stats = stats.select(
        *keys,
        _rank_needed(F.col("n"), p).alias("k"),
        F.col("br")[0].alias("lo"),
        F.col("br")[1].alias("hi"),
    )
    if keys == [_ALL]:
        # a global aggregate is exactly one row: safe to broadcast
        stats = F.broadcast(stats)

    tagged = pop.join(stats, keys).select(
        *keys,
        "k",
        F.when(F.col("v") < F.col("lo"), F.lit(-1))
        .when(F.col("v") > F.col("hi"), F.lit(1))
        .otherwise(F.lit(0))
        .alias("side"),
        F.when((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")), F.col("v")).alias("v"),
    )
    counted = tagged.groupBy(*keys, "k", "side", "v").agg(F.count(F.lit(1)).alias("c"))
    # small (two rows per group plus the bracket's distinct values) and read three times
    checkpoint_root(df.sparkSession)
    counted = counted.checkpoint(eager=True)
    per_group = counted.groupBy(*keys, "k").agg(
        F.sum(F.when(F.col("side") == -1, F.col("c")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("side") == 0, F.col("c")).otherwise(0)).alias("inside"),
    )
    ok = per_group.where((F.col("below") < F.col("k")) & (F.col("k") <= F.col("below") + F.col("inside")))

    inside = counted.where("side = 0").drop("k").join(ok.select(*keys, (F.col("k") - F.col("below")).alias("k")), keys).select(*keys, "k", "v", "c")
    missed = per_group.join(ok.select(*keys), keys, "left_anti")
    if not missed.isEmpty():
        full = pop.join(missed.select(*keys, "k"), keys).groupBy(*keys, "k", "v").agg(F.count(F.lit(1)).alias("c"))
        inside = inside.unionByName(full)
    picked = _narrowed(inside, keys, out_col)

    if keys == [_ALL]:
        picked = picked.drop(_ALL)
    return picked


def exact_quantile_value(df: DataFrame, value: str, p: float, accuracy: int = 10000) -> float | None:
    """The global exact quantile as a Python number (None for an empty population)."""
    rows = exact_quantile(df, value, p, accuracy=accuracy).collect()
    return rows[0][0] if rows else None


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], max_rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles, one row per ``p``, each within ``max_rank_error * n`` ranks."""
    accuracy = max(1, int(round(1.0 / max_rank_error)) * 10)
    one = df.agg(F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("price"))
    return one.select(F.explode(rows).alias("r")).select(
        F.col("r.p").alias("p"), F.col("r.price").alias("quantile")
    )
