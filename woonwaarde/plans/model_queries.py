"""Model results as functions of (spark, data_dir).

Training is the expensive step, so one run per data folder and session is
fitted, saved under the shared folder and then loaded by run id for every
model-based result (metrics, importances, factors, valuations).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woonwaarde.operators import explain, metrics, model, valuation
from woonwaarde.operators.boosting import BoostedTrees
from woonwaarde.plans import serving
from woonwaarde.plans.layers import FeatureLayers
from woonwaarde.sources.tables import cut_lineage, new_run_dir


MODEL_TABLES = ["bag_adressen", "woz_waarden", "ep_online_labels", "cbs_wijk_data", "cbs_postcode_codes"]


@dataclass
class TrainedRun:
    root: str
    run_id: str
    model: BoostedTrees
    prepared: DataFrame
    scored: DataFrame
    importance: DataFrame
    frequency: DataFrame
    postcode_counts: DataFrame


_RUNS: dict[tuple, TrainedRun] = {}


def _files(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of each file of the tables that the model learns from."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in MODEL_TABLES]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return tuple(sorted(tuple(row) for row in files.collect()))


def trained_run(spark: SparkSession, data_dir: str, params: model.GbtParams = model.GbtParams()) -> TrainedRun:
    """Fit, save and reload the price model; once per session, as long as the tables' files stay the same."""
    key = (spark.sparkContext.applicationId, _files(spark, data_dir), model.params_json(params))
    if key in _RUNS:
        return _RUNS[key]
    scan = cut_lineage(_scan(spark, data_dir))
    prepared = cut_lineage(model.prepared_training_rows(scan))
    fitted, scored = model.train_gbt(prepared, params)
    scored = cut_lineage(scored)
    importance = model.feature_importance(fitted)
    fit_rows = scan.join(prepared.where(~F.col("is_test")), "bag_id", "left_semi")
    lookups = {
        "frequency": model.prefix_frequencies(fit_rows),
        "postcode_counts": fit_rows.where("postcode_4digit is not null").groupBy("postcode_4digit").agg(
            F.max("n_properties_in_postcode").alias("n_properties_in_postcode")),
    }
    root = new_run_dir(spark, "model-runs")
    record = model.save_run(root, fitted, model.FEATURES, params, model.held_out_metrics(scored),
                            importance, lookups).first()
    loaded, parts = model.load_run(spark, root, record["run_id"])
    run = TrainedRun(root, record["run_id"], loaded, prepared, scored, parts["importance"],
                     parts["frequency"], parts["postcode_counts"])
    _RUNS[key] = run
    return run


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.training_scan(FeatureLayers(spark, data_dir).mart_features)


def training_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.train_test_split(_scan(spark, data_dir))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    scan = _scan(spark, data_dir)
    fit = scan.join(model.train_test_split(scan).where(~F.col("is_test")), "bag_id", "left_semi")
    return model.frequency_encode(fit, scan)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.prepared_training_rows(FeatureLayers(spark, data_dir).mart_features)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_run(spark, data_dir).scored


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_run(spark, data_dir).importance


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.held_out_metrics(trained_run(spark, data_dir).scored)


def top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.top_factors(trained_run(spark, data_dir).importance)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_run(spark, data_dir)
    return spark.read.parquet(f"{run.root}/{run.run_id}/run")


def model_responses(run: TrainedRun, tables, valued_at=None) -> DataFrame:
    """Model-based responses for every served request of `tables` (a ServingTables)."""
    served = tables.served_requests()
    feats = valuation.request_features(served, run.frequency, run.postcode_counts, model.FEATURES)
    pred = model.predict(run.model, feats).select(
        "request_id", F.exp("prediction_log").cast("long").alias("raw_estimate"))
    valued = served.select("request_id", "oppervlakte_m2").join(pred, "request_id").select(
        "request_id", *valuation.band(F.col("raw_estimate"), F.col("oppervlakte_m2")))
    factors = model.factors_column(model.top_factors(run.importance))
    return valuation.responses(served, valued, factors, model_version=run.run_id, valued_at=valued_at)


def model_valuer(run: TrainedRun) -> Callable[[DataFrame], DataFrame]:
    """Adds `estimated_value`, the rounded estimate of a trained run, to rows with the fields of a request."""

    def value(rows: DataFrame) -> DataFrame:
        # The whole row takes the place of the request's id, so equal rows need no number and no join.
        named = rows.withColumn("request_id", F.struct(*rows.columns))
        features = valuation.request_features(named, run.frequency, run.postcode_counts, model.FEATURES)
        estimate = valuation.band(F.exp("prediction_log").cast("long"), F.col("oppervlakte_m2"))[0]
        return model.predict(run.model, features).select("request_id.*", estimate)

    return value


#: Sales on which valuations are known to err most, beside all of them.
SEGMENTS = {"all": "true", "luxury": "sale_price > 1000000", "historic": "bouwjaar < 1920"}


def validate_on_market(spark: SparkSession, data_dir: str, sales_files: list[str]) -> DataFrame:
    """Accuracy of the rule and of the trained model on recorded sales, by valuer and segment.

    The sales are CSV files as `serving.backtest_files` reads them. Every sale with both valuations is
    written to the shared folder first.
    """
    path, out = new_run_dir(spark, "market-validation"), []
    for valuer, valued_by in (("rule", None), ("model", model_valuer(trained_run(spark, data_dir)))):
        serving.backtest_files(spark, sales_files, valued_by).write.parquet(f"{path}/valuer={valuer}")
        rows = spark.read.parquet(f"{path}/valuer={valuer}")
        out += [metrics.regression_metrics(rows.where(rule), "sale_price", "avm_prediction").select(
            F.lit(valuer).alias("valuer"), F.lit(segment).alias("segment"), "*") for segment, rule in SEGMENTS.items()]
    return reduce(DataFrame.unionByName, out)


def valuate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_responses(trained_run(spark, data_dir), serving.serving_tables(spark, data_dir, valued=True))


def _shap(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_run(spark, data_dir)
    background = explain.background_rows(run.prepared.where(~F.col("is_test")))
    return explain.shapley_values(run.model, run.prepared.where(F.col("is_test")), background)


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shap(spark, data_dir)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.attribution_summary(_shap(spark, data_dir), model.FEATURES)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold R-squared of the default setting over the training rows (test rows held out)."""
    prepared = cut_lineage(model.prepared_training_rows(FeatureLayers(spark, data_dir).mart_features))
    return model.cross_validate(prepared.where(~F.col("is_test")))


_SEARCHES: dict[tuple, str] = {}


def searched_settings(spark: SparkSession, data_dir: str, trials: int = 50, folds: int = 5, settings: list[dict] | None = None) -> DataFrame:
    """Every trial of the parameter search over the training rows; searched once per session, as long as the tables' files stay the same."""
    key = (spark.sparkContext.applicationId, _files(spark, data_dir), trials, folds, repr(settings))
    if key not in _SEARCHES:
        rows = model.prepared_training_rows(FeatureLayers(spark, data_dir).mart_features).where(~F.col("is_test"))
        path = new_run_dir(spark, "parameter-search")
        model.tune_gbt(rows, trials, model.SEED, folds, settings=settings).write.parquet(path)
        _SEARCHES[key] = path
    return spark.read.parquet(_SEARCHES[key])


def tune_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty seeded settings with their five-fold R-squared over the training rows."""
    return searched_settings(spark, data_dir)


R2_LOG_TARGET = 0.82

RUN_RESULT = "run_id string, r2_log double, n_test bigint, passed boolean, cv_r2 double"


def tuned_run(spark: SparkSession, data_dir: str, trials: int = 50, folds: int = 5, settings: list[dict] | None = None) -> tuple[TrainedRun, DataFrame]:
    """Search the settings, fit the best one to all training rows, save the run and load it again.

    The search sees only the training rows (is_test false). Its trials are saved with the run and returned beside it.
    """
    tuning = searched_settings(spark, data_dir, trials, folds, settings)
    run = trained_run(spark, data_dir, model.best_params(tuning)[0])
    tuning.write.mode("overwrite").parquet(f"{run.root}/{run.run_id}/trials")
    return run, tuning


def training_run(spark: SparkSession, data_dir: str, trials: int = 50, folds: int = 5,
                 settings: list[dict] | None = None) -> DataFrame:
    """The whole training job as one row: the saved run, its accuracy on held-out rows and that of the search.

    r2_log is computed from the model as loaded, so it is that of the saved
    model. `passed` tells whether it reaches R2_LOG_TARGET.
    """
    run, tuning = tuned_run(spark, data_dir, trials, folds, settings)
    rescored = model.predict(run.model, run.prepared).select("bag_id", "is_test", model.LABEL, "prediction_log")
    m = model.held_out_metrics(rescored).first()
    r2_log = m["r2_log"]
    passed = r2_log is not None and r2_log >= R2_LOG_TARGET
    return spark.createDataFrame([(run.run_id, r2_log, int(m["n_test"]), passed, model.best_params(tuning)[1])], RUN_RESULT)


def held_out_predictions(spark: SparkSession, data_dir: str, settings: list[dict] | None = None) -> DataFrame:
    """Log price of every held-out row as the tuned, saved and reloaded model predicts it."""
    run, _ = tuned_run(spark, data_dir, settings=settings)
    scored = model.predict(run.model, run.prepared.where(F.col("is_test")))
    return scored.select(F.lit(run.run_id).alias("run_id"), "bag_id", model.LABEL, "prediction_log")
