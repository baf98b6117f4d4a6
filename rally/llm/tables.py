"""Small helpers on DataFrames that several operators here share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

BROADCAST_BYTES = 128 << 20
# Upper estimates of what a row of numbers, and each entry of its arrays, takes in memory.
ROW_BYTES, ENTRY_BYTES = 64, 32


def small_side(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a materialised join side of numbers, strings and arrays of numbers for broadcast if it takes at most ``most`` bytes.

    A larger side is left as it is and is joined by a shuffle.
    """
    entries = [F.coalesce(F.size(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, ArrayType)]
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    taken = df.agg(F.sum(sum(entries, F.lit(0)) * ENTRY_BYTES + sum(texts, F.lit(ROW_BYTES)))).first()[0] or 0
    return F.broadcast(df) if taken <= most else df


def documents_of(docs: DataFrame) -> DataFrame:
    """The two columns that the operators read, in fixed types."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
