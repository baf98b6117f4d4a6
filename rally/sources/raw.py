"""Fixed schemas and readers for the raw input tables.

Every reader takes an explicit schema so that a scan never infers types and
never reads more columns than a job selects: with Parquet input Catalyst prunes
columns and pushes filters into the scan.  CSV input is accepted with the same
schemas (header row, quoted fields, empty fields read as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rally.session import path_exists
from rally.sources.csv_records import csv_records

# Column names and types of the raw files, in file order.
PLAYER_OVERVIEWS = (
    "player_id string, first_name string, last_name string, birthdate string, "
    "birthplace string, handedness string, flag_code string, turned_pro int"
)
TOURNAMENTS = (
    "tourn_type string, tourn_name string, tourn_id bigint, tourn_location string, "
    "tourn_start_year int, tourn_ground string, tourn_value string, tourn_winner string, "
    "winner_id string"
)
MATCH_SCORES = (
    "match_id bigint, tourn_id bigint, tourn_year int, winner_id string, loser_id string, "
    "tourn_round string, tourn_round_order int, match_score string"
)
FINALS_PLAYERS = "id bigint, name string, country string"
FINALS_MATCHES = (
    "event_id bigint, src bigint, dst bigint, match_type string, points int, "
    "head2head_count int"
)
LISTINGS = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, "
    "neighbourhood string, latitude double, longitude double, room_type string, "
    "price string, minimum_nights string, number_of_reviews string, last_review string, "
    "reviews_per_month double, calculated_host_listings_count string, availability_365 int"
)

SCHEMAS = {
    "player_overviews": PLAYER_OVERVIEWS,
    "tournaments": TOURNAMENTS,
    "match_scores": MATCH_SCORES,
    "finals_players": FINALS_PLAYERS,
    "finals_matches": FINALS_MATCHES,
    "listings": LISTINGS,
}


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with a fixed schema.

    ``fmt`` is ``parquet`` (the default) or ``csv``; CSV files must carry a
    header row, may have line breaks within quotes, and read empty fields as null; a large
    file is read by many tasks.  Values that do not fit the declared type fail the read for
    Parquet; for CSV they become null, as the lenient parsers downstream expect.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        table = csv_records(spark, path).select(F.from_csv("record", schema, {"escape": '"'}).alias("row")).select("row.*")
        text = [c for c, kind in table.dtypes if kind == "string"]
        return table.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    raise ValueError(f"unsupported format: {fmt}")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of ``<name>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named raw table from ``data_dir`` with its fixed schema: its Parquet file, or else its CSV file."""
    path = table_path(data_dir, name)
    csv = path.removesuffix("parquet") + "csv"
    if not path_exists(spark, path) and path_exists(spark, csv):
        return read_table(spark, csv, SCHEMAS[name], "csv")
    return read_table(spark, path, SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the named table as a file stream.

    Every file matching ``<name>*.parquet`` in ``data_dir`` is a stream input;
    new files dropped into the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
