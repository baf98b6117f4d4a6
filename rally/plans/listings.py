"""Cleaning, validation and profiling of raw rental listings.

Raw listings carry numbers as text.  Every analysis starts from one row per
listing id (repeated rows are copies) and reads the text leniently: junk
becomes null instead of failing the job.  The cleaned modelling table keeps
listings with both categories and a price in ``(0, p95]``, where ``p95`` is the
exact 95th percentile of the parsed prices that survive the category check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rally.functions.columns import clip_upper, concat_strict, decimal_or_null, int_or_null, parse_money
from rally.operators.quantiles import approx_quantiles, exact_quantile
from rally.operators.relational import describe_profile

CATEGORICAL = ("neighbourhood", "room_type")
# Numeric features, in model order.
NUMERIC = (
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
    "minimum_nights",
    "calculated_host_listings_count",
    "latitude",
    "longitude",
)
INT_NUMERIC = ("number_of_reviews", "availability_365", "minimum_nights")
NIGHTS_CAP = 365
HOST_LISTINGS_CAP = 100
OUTLIER_QUANTILE = 0.95


def distinct_listings(raw: DataFrame, *cols: str) -> DataFrame:
    """One row per listing id (repeated rows are exact copies), keeping ``cols`` or every column."""
    return (raw.select("id", *cols) if cols else raw).distinct()


def parsed(raw: DataFrame) -> DataFrame:
    """Typed view of raw rows (not de-duplicated): price and the integer-text columns read leniently.

    Only the columns present are converted, so callers may project first.
    """
    readers = {
        "price": parse_money,
        "minimum_nights": int_or_null,
        "number_of_reviews": int_or_null,
        "calculated_host_listings_count": decimal_or_null,
    }
    conv = {"listing_id": F.col("id")}
    if "price" in raw.columns:
        conv["price_text"] = F.col("price")
    conv.update({c: fn(c) for c, fn in readers.items() if c in raw.columns})
    return raw.withColumns(conv)


def parse_prices(raw: DataFrame) -> DataFrame:
    """Price text and its parsed value, one row per listing."""
    return parsed(distinct_listings(raw, "price")).select("listing_id", "price_text", "price")


def cast_numerics(raw: DataFrame) -> DataFrame:
    """The integer-text columns read leniently, one row per listing."""
    cols = ("minimum_nights", "number_of_reviews", "calculated_host_listings_count")
    return parsed(distinct_listings(raw, "price", *cols)).select("listing_id", *cols)


def describe_listings(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of price and the numeric features over raw rows."""
    cols = ["price", "number_of_reviews", "reviews_per_month", "availability_365", "minimum_nights",
            "calculated_host_listings_count", "latitude", "longitude"]
    return describe_profile(parsed(raw), cols)


def categorised(raw: DataFrame, *cols: str) -> DataFrame:
    """Distinct, typed listings with both categories present; with ``cols``, only these and the categories are read."""
    return parsed(distinct_listings(raw, *(CATEGORICAL + cols if cols else ()))).where(
        F.col("neighbourhood").isNotNull() & F.col("room_type").isNotNull()
    )


def price_threshold(raw: DataFrame, p: float = OUTLIER_QUANTILE) -> DataFrame:
    """Exact ``p`` quantile of parsed prices of categorised listings, one row (null when there are none)."""
    return exact_quantile(categorised(raw, "price"), "price", p, out_col="p95").agg(F.max("p95").alias("p95"))


def threshold_value(raw: DataFrame, p: float = OUTLIER_QUANTILE) -> float | None:
    return price_threshold(raw, p).first()[0]


def clean_listings(raw: DataFrame, p95: float | None, nights_cap: int = NIGHTS_CAP, host_cap: int = HOST_LISTINGS_CAP) -> DataFrame:
    """The modelling table: categorised listings with ``0 < price <= p95``, two fields capped, log price added."""
    c = categorised(raw)
    kept = c.where((F.col("price") > 0) & (F.col("price") <= F.lit(p95))) if p95 is not None else c.where(F.lit(False))
    return modelling_columns(kept, nights_cap=nights_cap, host_cap=host_cap)


def modelling_columns(c: DataFrame, *more: str, nights_cap: int = NIGHTS_CAP, host_cap: int = HOST_LISTINGS_CAP) -> DataFrame:
    """The columns of the modelling table from typed listings, and any ``more`` of theirs."""
    return c.select(
        "listing_id",
        concat_strict([F.col("host_id").cast("string"), F.col("id").cast("string")], "_").alias("id"),
        "name",
        "host_name",
        "neighbourhood",
        "latitude",
        "longitude",
        "room_type",
        "price",
        clip_upper("minimum_nights", nights_cap).cast("int").alias("minimum_nights"),
        "number_of_reviews",
        "last_review",
        "reviews_per_month",
        clip_upper("calculated_host_listings_count", host_cap).cast("double").alias("calculated_host_listings_count"),
        "availability_365",
        F.log(F.col("price")).alias("log_price"),
        *more,
    )


def validate_listings(raw: DataFrame, p95: float | None) -> DataFrame:
    """First reason each listing is left out of the modelling table, or null when it is kept."""
    checked = distinct_listings(raw, "neighbourhood", "room_type", "price")
    return checked.select(F.col("id").alias("listing_id"), listing_problem(p95).alias("problem"))


def listing_problem(p95: float | None) -> Column:
    """The reason why a raw listing is left out, or null."""
    price = parse_money("price")
    over = F.lit(True) if p95 is None else (price > F.lit(p95))
    return (
        F.when(F.col("neighbourhood").isNull() | F.col("room_type").isNull(), F.lit("no_category"))
        .when(price.isNull(), F.lit("bad_price"))
        .when(price <= 0, F.lit("nonpositive_price"))
        .when(over, F.lit("price_outlier"))
    )


def unpriced_listings(raw: DataFrame) -> DataFrame:
    """Listings with both categories but no usable price, with the model's columns and the price as stated."""
    return modelling_columns(categorised(raw).where("price is null or price <= 0"), "price_text")


def approx_price_quantiles(raw: DataFrame, probs=(0.25, 0.5, 0.75, 0.9, 0.95, 0.99), max_rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles of the categorised prices, each within ``max_rank_error * n`` ranks."""
    pop = categorised(raw, "price").where(F.col("price").isNotNull())
    return approx_quantiles(pop, "price", probs, max_rank_error).withColumnRenamed("quantile", "price")


def neighbourhood_price_stats(clean: DataFrame) -> DataFrame:
    """Listings, mean and exact lower median price per neighbourhood and room type."""
    keys = ["neighbourhood", "room_type"]
    basic = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"))
    med = exact_quantile(clean, "price", 0.5, group_cols=keys, out_col="median_price")
    return basic.join(med, keys, "left").select(*keys, "listings", "mean_price", "median_price")


def host_portfolio(raw: DataFrame) -> DataFrame:
    """Per host: listings, distinct neighbourhoods and the largest stated listing count."""
    d = parsed(
        distinct_listings(raw.where(F.col("host_id").isNotNull()), "host_id", "neighbourhood", "calculated_host_listings_count")
    )
    return d.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("neighbourhood").alias("neighbourhoods"),
        F.max("calculated_host_listings_count").alias("stated_max"),
    )
