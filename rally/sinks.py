"""Writing kept tables: every write goes to a fresh folder and is read back from there.

Reading the written copy back cuts the lineage of long jobs, and a fresh
folder per run means no write ever replaces or deletes existing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rally.session import new_table_path, output_root


def write_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``<root>/<name>/<run id>`` and return the written table."""
    spark = df.sparkSession
    path = new_table_path(root or output_root(spark), name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_location(name: str, spark, root: str | None = None) -> str:
    return new_table_path(root or output_root(spark), name)
