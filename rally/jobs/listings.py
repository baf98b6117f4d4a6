"""Listing jobs: cleaning, validation, profiling and the price model, reading ``listings.parquet`` from ``data_dir``."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rally.plans import listings as plan
from rally.plans import price_model as pm
from rally.session import _hadoop_path, checkpoint_root, output_root, path_exists
from rally.sinks import table_location, write_table
from rally.sources.raw import load, table_path

KEPT_MARKER = "_KEPT"


def _raw(spark, data_dir):
    return load(spark, data_dir, "listings")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text and its parsed value per listing."""
    return plan.parse_prices(_raw(spark, data_dir))


def cast_listing_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-text listing columns read leniently."""
    return plan.cast_numerics(_raw(spark, data_dir))


def describe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of price and the numeric features over the raw file."""
    return plan.describe_listings(_raw(spark, data_dir))


def price_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of listing price (the outlier threshold)."""
    return plan.price_threshold(_raw(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quantiles within 1% rank error."""
    return plan.approx_price_quantiles(_raw(spark, data_dir))


def _clean(spark, data_dir, *cols: str) -> DataFrame:
    """The cleaned table, or only ``cols`` of it."""
    raw = _raw(spark, data_dir)
    clean = plan.clean_listings(raw, plan.threshold_value(raw))
    return clean.select(*cols) if cols else clean


def _kept(df: DataFrame) -> DataFrame:
    """Materialize a table that its caller reads several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def clean_listings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The cleaned modelling table, written and read back; logs the threshold and rows kept."""
    raw = _raw(spark, data_dir)
    p95 = plan.threshold_value(raw)
    table = write_table(plan.clean_listings(raw, p95), "clean_listings", out_root)
    print(f"clean_listings: price threshold {p95}, rows kept {table.count()}")
    return table


def validate_listings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Reason each listing is left out (null when kept); problem rows are written to a quarantine table."""
    raw = _raw(spark, data_dir)
    p95 = plan.threshold_value(raw)
    checked = plan.validate_listings(raw, p95)
    rows = raw.distinct().withColumn("problem", plan.listing_problem(p95))
    write_table(rows.where("problem is not null"), "listing_quarantine", out_root)
    return checked


def neighbourhood_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and median price per neighbourhood and room type of cleaned listings."""
    return plan.neighbourhood_price_stats(_kept(_clean(spark, data_dir, "neighbourhood", "room_type", "price")))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and neighbourhoods per host beside the stated count."""
    return plan.host_portfolio(_raw(spark, data_dir))


def _split(spark, data_dir, *cols: str) -> DataFrame:
    """Cleaned listings with their fold; with ``cols``, only the id and these."""
    return pm.split(_clean(spark, data_dir, *(("listing_id", *cols) if cols else ())))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the cleaned listings by listing id."""
    return _split(spark, data_dir, "price").select("listing_id", pm.FOLD)


def _train(s: DataFrame) -> DataFrame:
    return s.where(F.col(pm.FOLD) == "train")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-frequency indexes of neighbourhood and room-type labels."""
    return pm.index_categories(_kept(_train(_split(spark, data_dir, *plan.CATEGORICAL))))


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training means used to fill missing numeric features."""
    return pm.impute_values(_kept(_train(_split(spark, data_dir, *plan.NUMERIC))))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot of each listing's neighbourhood and room type."""
    s = _kept(_split(spark, data_dir, *plan.CATEGORICAL))
    return pm.one_hot_slots(s, pm.index_categories(_train(s)))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vector of every cleaned listing."""
    s = _kept(_split(spark, data_dir, *plan.CATEGORICAL, *plan.NUMERIC))
    return pm.listing_features(s, _train(s))


def baseline_price_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the per-neighbourhood mean predictor on the test listings."""
    return pm.baseline_error(_kept(_split(spark, data_dir, "neighbourhood", "price", pm.LABEL)))


def gbt_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (20 trees, depth 5, step 0.1) fitted on training rows; test predictions."""
    s = write_table(_split(spark, data_dir), "listing_split")
    model = pm.price_pipeline(pm.gbt(20, 5, 0.1)).fit(pm.feature_model_input(_train(s)))
    test = s.where(F.col(pm.FOLD) == "test")
    return pm.predict(model, test).select("listing_id", pm.LABEL, "prediction")


def _model_home(spark: SparkSession, data_dir: str, out_root: str | None) -> str:
    """Where tuning runs are kept: keyed by the input's path, size and modification time, and by all settings of the model."""
    src = table_path(data_dir, "listings")
    hpath, fs = _hadoop_path(spark, src)
    summary = fs.getContentSummary(hpath)
    stamp = max(int(st.getModificationTime()) for st in fs.listStatus(hpath))
    settings = (pm.GRID, pm.BoostedTrees.__name__, pm.FOLDS, plan.CATEGORICAL, plan.NUMERIC, plan.NIGHTS_CAP, plan.HOST_LISTINGS_CAP, plan.OUTLIER_QUANTILE)
    key = hashlib.sha1(f"{src}|{summary.getLength()}|{stamp}|{settings}".encode()).hexdigest()[:16]
    return f"{(out_root or output_root(spark)).rstrip('/')}/price_model/{key}"


def _keep(spark: SparkSession, result: pm.TuningResult, test_rmse: float | None, home: str) -> str:
    path = table_location("run", spark, home)
    result.model.write().save(f"{path}/model")
    write_table(pm.grid_table(spark, result), "cv_grid", path)
    g = result.grid[result.best_index]
    spark.createDataFrame(
        [(int(g["maxIter"]), int(g["maxDepth"]), float(g["stepSize"]), float(result.mean_rmse[result.best_index]),
          None if test_rmse is None else float(test_rmse))],
        "max_iter int, max_depth int, step_size double, cv_rmse double, test_rmse double",
    ).write.parquet(f"{path}/best")
    spark.createDataFrame([("kept",)], "status string").write.parquet(f"{path}/{KEPT_MARKER}")
    return path


def _tune(spark: SparkSession, data_dir: str, out_root: str | None = None, reuse: bool = True, rows: DataFrame | None = None) -> str:
    """Tune, refit and keep the best model for this input; reuse a kept run of the same input.

    ``rows`` are its cleaned listings with their fold, if the caller has them.
    """
    if reuse:
        kept = _latest_kept(spark, data_dir, out_root)
        if kept is not None:
            return kept
    s = write_table(_split(spark, data_dir) if rows is None else rows, "listing_split", out_root)
    result = pm.cross_validate(_train(s))
    test = s.where(F.col(pm.FOLD) == "test")
    test_rmse = pm.rmse(pm.predict(result.model, test), pm.LABEL, "prediction").first()[0]
    return _keep(spark, result, test_rmse, _model_home(spark, data_dir, out_root))


def _latest_kept(spark: SparkSession, data_dir: str, out_root: str | None) -> str | None:
    home = _model_home(spark, data_dir, out_root) + "/run"
    if not path_exists(spark, home):
        return None
    hpath, fs = _hadoop_path(spark, home)
    runs = sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))
    for name in reversed(runs):
        if path_exists(spark, f"{home}/{name}/{KEPT_MARKER}"):
            return f"{home}/{name}"
    return None


def cross_validate_grid(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """Mean 3-fold log-price RMSE of each grid point; a kept run with the same input and settings is used unless ``reuse`` is off."""
    path = _tune(spark, data_dir, reuse=reuse)
    return spark.read.parquet(_only_child(spark, f"{path}/cv_grid"))


def best_model(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """The best grid point refitted on all training rows, with its test RMSE; the model is kept."""
    return spark.read.parquet(f"{_tune(spark, data_dir, reuse=reuse)}/best")


def _only_child(spark: SparkSession, folder: str) -> str:
    hpath, fs = _hadoop_path(spark, folder)
    return str(sorted(str(st.getPath()) for st in fs.listStatus(hpath))[-1])


def score_listings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Price every cleaned listing with the kept best model (tuning one first if none is kept)."""
    rows = _split(spark, data_dir)
    model = PipelineModel.load(f"{model_path or _tune(spark, data_dir, rows=rows)}/model")
    scored = pm.predict(model, rows)
    out = scored.select(
        "listing_id", F.col("prediction").alias("predicted_log_price"), F.exp("prediction").alias("predicted_price")
    )
    return write_table(out, "listing_scores")


def suggest_prices(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Suggest a nightly price for every listing that states no usable one, with the kept best model."""
    model = PipelineModel.load(f"{model_path or _tune(spark, data_dir)}/model")
    priced = pm.predict(model, plan.unpriced_listings(_raw(spark, data_dir)))
    return write_table(priced.select("listing_id", "price_text", F.exp("prediction").alias("suggested_price")), "suggested_prices")


def listing_price_model(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole price job: profile, clean, split, tune, refit, keep the model and price held-out listings.

    Writes the profile, the cleaned table, the split, the grid, the model, the
    test predictions and a metrics table (cross-validated log RMSE, test RMSE
    and MAE in price units); returns the test predictions.
    """
    raw = _raw(spark, data_dir)
    write_table(plan.describe_listings(raw), "listing_profile", out_root)
    p95 = plan.threshold_value(raw)
    clean = write_table(plan.clean_listings(raw, p95), "clean_listings", out_root)
    s = write_table(pm.split(clean), "listing_split", out_root)
    result = pm.cross_validate(_train(s))
    test = s.where(F.col(pm.FOLD) == "test")
    preds = write_table(
        pm.predict(result.model, test).select(
            "listing_id", "price", F.exp("prediction").alias("predicted_price"), pm.LABEL, "prediction"
        ),
        "listing_test_predictions",
        out_root,
    )
    metrics = preds.agg(
        F.lit(float(result.mean_rmse[result.best_index])).alias("cv_rmse_log"),
        F.sqrt(F.avg(F.pow(F.col(pm.LABEL) - F.col("prediction"), 2))).alias("test_rmse_log"),
        F.sqrt(F.avg(F.pow(F.col("price") - F.col("predicted_price"), 2))).alias("test_rmse_price"),
        F.avg(F.abs(F.col("price") - F.col("predicted_price"))).alias("test_mae_price"),
    )
    write_table(metrics, "listing_model_metrics", out_root)
    _keep(spark, result, metrics.first()["test_rmse_log"], _model_home(spark, data_dir, out_root))
    return preds.select("listing_id", "price", "predicted_price")
