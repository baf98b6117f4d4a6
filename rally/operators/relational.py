"""Small relational operators with semantics worth naming.

Plain projections, filters and joins are written inline with the DataFrame API
where they are used; the helpers here exist where a call has a rule attached
(tie order, keyed top-n).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each partition by ``order``, numbered from 1.

    Ties are cut, not kept, so ``order`` should end in a unique key.  Spark
    applies the limit per partition before the shuffle (a window group limit),
    so a hot group never ships more than ``n`` rows per input partition.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a global order, numbered from 1 (a top-k, not a full sort)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Number all rows from 0 in the given order, without bringing them together.

    Rows are sorted into ranges and numbered within each; the numbers of rows before each range are
    added, which takes one figure for each partition.  The result is checkpointed, so numbers stay.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    dealt = dealt.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)  # the partition; the lower bits count its rows
    before, offsets = 0, []
    for number, n in sorted(map(tuple, dealt.groupBy(part.alias("_part")).count().collect())):
        offsets.append((number, before - (number << 33)))
        before += n
    table = spark.createDataFrame(offsets, "_part long, _before long")
    return dealt.join(F.broadcast(table), part == F.col("_part")).withColumn(name, F.col("_at") + F.col("_before")).drop("_at", "_part", "_before")


def describe_profile(df: DataFrame, cols: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Non-null count, mean, sample deviation, minimum and maximum per column, one row per column.

    One pass over ``df``: a single aggregate, unpivoted with ``stack``.  Columns
    are read as doubles; a column without values gives zeros and nulls.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    parts = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    return one.selectExpr(
        f"stack({len(cols)}, {parts}) as ({name_col}, non_null, mean, stddev, min, max)"
    )
