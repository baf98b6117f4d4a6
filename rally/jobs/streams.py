"""Streaming jobs run to completion over the match files in ``data_dir``.

Each call runs the stream until every file present has been processed, and
returns the sink read back as a table.  Given a ``run_dir``, it goes on from where
the last call with that folder stopped, without losing or repeating a match;
otherwise it uses fresh folders under the output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rally.session import new_table_path, output_root
from rally.sources.raw import load
from rally.streaming.matches import current_counts, ingested_edges, start_ingest, start_win_counts


def incremental_match_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Stream match files into the enriched edge table, de-duplicated and validated."""
    base = run_dir or new_table_path(out_root or output_root(spark), "match_ingest")
    start_ingest(
        spark, data_dir, load(spark, data_dir, "player_overviews"), load(spark, data_dir, "tournaments"),
        f"{base}/matches", f"{base}/_checkpoint",
    ).awaitTermination()
    return ingested_edges(spark, f"{base}/matches")


def streaming_win_counts(spark: SparkSession, data_dir: str, out_root: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Running wins and losses per player from the match stream."""
    base = run_dir or new_table_path(out_root or output_root(spark), "win_counts")
    q = start_win_counts(
        spark, data_dir, load(spark, data_dir, "player_overviews"), load(spark, data_dir, "tournaments"),
        f"{base}/updates", f"{base}/_checkpoint",
    )
    q.awaitTermination()
    return current_counts(spark, f"{base}/updates")
