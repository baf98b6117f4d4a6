"""Import of raw CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rally.sinks import write_table
from rally.sources.raw import SCHEMAS, read_table

CSV_TABLES = ("player_overviews", "tournaments", "match_scores", "listings")


def import_csv_files(spark: SparkSession, csv_dir: str, out_root: str | None = None) -> dict[str, DataFrame]:
    """Read ``<table>.csv`` of each raw table in ``csv_dir``, write it as a typed table, and return the written tables."""
    return {t: write_table(read_table(spark, f"{csv_dir}/{t}.csv", SCHEMAS[t], "csv"), f"imported_{t}", out_root) for t in CSV_TABLES}
