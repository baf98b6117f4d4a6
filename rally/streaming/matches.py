"""Structured Streaming jobs over match files as they arrive.

Both jobs read every ``match_scores*.parquet`` file of a folder as a file
stream with a fixed schema, de-duplicate by ``match_id`` across all
micro-batches (the ids seen so far live in the state store, which is versioned
with the checkpoint), validate each new match against static player and
tournament tables, and write through sinks that survive restarts:

* :func:`start_ingest` appends every match, with its edition and its problem if it
  has one, to one Parquet folder; :func:`ingested_edges` and
  :func:`quarantined_matches` read them back.  The file sink records committed files
  in its metadata log, so a restarted query neither loses nor repeats rows.
* :func:`start_win_counts` keeps running wins and losses per player in state
  and, after each micro-batch, appends the updated counts tagged with the batch
  id.  A replayed batch rewrites identical rows, so :func:`current_counts`
  (latest batch per player) never double-counts.

No watermark is used: a match that arrives late is still counted.  The ids seen so
far therefore only grow; they are kept in RocksDB, on the executors' disks and not in
their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rally.plans.season import EDGE_COLUMNS, edge_columns, with_edition, with_problem
from rally.sources.raw import stream_table


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _deduplicated(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, source_dir, "match_scores", max_files_per_trigger).dropDuplicates(["match_id"])


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream with its state in RocksDB; the session's own setting is left as it was."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    raw_players: DataFrame,
    raw_tournaments: DataFrame,
    checked_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that checks and enriches matches; the files are read once for valid and bad rows alike."""
    checked = with_problem(_deduplicated(spark, source_dir, max_files_per_trigger), raw_players, raw_tournaments)
    writer = with_edition(checked, raw_tournaments).writeStream.format("parquet").option("path", checked_path).outputMode("append")
    return _start(spark, writer, checkpoint, available_now)


def ingested_edges(spark: SparkSession, checked_path: str) -> DataFrame:
    """The edge table of all valid matches that have been ingested."""
    return edge_columns(spark.read.parquet(checked_path).where("problem is null")).select(*EDGE_COLUMNS)


def quarantined_matches(spark: SparkSession, checked_path: str) -> DataFrame:
    """The raw rows of all matches with a problem, and the problem."""
    return spark.read.parquet(checked_path).where("problem is not null").drop("tournament", "tourn_ground")


def start_win_counts(
    spark: SparkSession,
    source_dir: str,
    raw_players: DataFrame,
    raw_tournaments: DataFrame,
    updates_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running win/loss counter; each batch appends its updated counts to ``updates_path``."""
    checked = with_problem(_deduplicated(spark, source_dir, max_files_per_trigger), raw_players, raw_tournaments)
    sides = checked.where(F.col("problem").isNull()).select(
        F.explode(
            F.array(
                F.struct(F.col("winner_id").alias("player_id"), F.lit(1).alias("w"), F.lit(0).alias("l")),
                F.struct(F.col("loser_id").alias("player_id"), F.lit(0).alias("w"), F.lit(1).alias("l")),
            )
        ).alias("s")
    ).select("s.*")
    counts = sides.groupBy("player_id").agg(
        F.sum("w").cast("long").alias("wins"), F.sum("l").cast("long").alias("losses")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(updates_path)

    return _start(spark, counts.writeStream.outputMode("update").foreachBatch(write_updates), checkpoint, available_now)


def current_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest counts per player from the appended updates (a replayed batch is harmless)."""
    u = spark.read.parquet(updates_path)
    best = u.groupBy("player_id").agg(F.max_by(F.struct("wins", "losses"), "batch_id").alias("c"))
    return best.select("player_id", F.col("c.wins").alias("wins"), F.col("c.losses").alias("losses"))
