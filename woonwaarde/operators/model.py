"""Price model: training rows, split, prefix encoding, feature matrix, boosted
trees, importances, accuracy, parameter search and saved runs.

Everything runs as Spark jobs. The split and fold assignment are key hashes,
so they do not depend on partitioning. Trees are fitted by `boosting`, which
aggregates all training rows once, whatever the number of settings and folds.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde.config import DEFAULT
from woonwaarde.functions import columns as C
from woonwaarde.operators import boosting, metrics
from woonwaarde.operators.boosting import BoostedTrees, GbtParams

FEATURES = [
    "oppervlakte_m2", "oppervlakte_log", "energielabel_score", "is_wonen", "is_kantoor", "is_winkel",
    "postcode_4digit_encoded", "n_properties_in_postcode",
]
LABEL = "target_price_log"
SEED = 42
TEST_SHARE_PCT = 20

# Values given to feature columns the input lacks, and to their nulls except those of the postcode count.
FEATURE_DEFAULTS = {
    "n_properties_in_postcode": 100, "dist_centrum_m": 2500.0, "dist_station_m": 800.0,
    "n_shops_500m": 10, "n_schools_1km": 3, "wijk_gemiddeld_inkomen": 35000.0,
    "wijk_gemiddelde_waarde": 350000.0, "wijk_pct_eigenaar": 45.0, "wijk_bevolkingsdichtheid": 3500.0,
}
USE_FLAG_DEFAULTS = {"is_wonen": 1, "is_kantoor": 0, "is_winkel": 0}

TRAINING_COLUMNS = [
    "bag_id", "straatnaam", "huisnummer", "postcode", "postcode_4digit", "stad", "gemeente", "target_price",
    "target_price_log", "woz_peildatum", "oppervlakte_m2", "oppervlakte_log", "bouwjaar", "leeftijd_jaar",
    "gebruiksdoel", "is_wonen", "is_kantoor", "is_winkel", "energielabel", "energielabel_score",
    "energieindex", "gebouwtype", "wijk_gemiddeld_inkomen", "wijk_gemiddelde_waarde", "wijk_pct_eigenaar",
    "wijk_bevolkingsdichtheid", "n_properties_in_postcode", "median_woz_in_postcode", "dist_centrum_m",
    "dist_station_m", "dist_water_m", "n_shops_500m", "n_schools_1km", "is_woz_missing", "is_ep_missing",
    "is_cbs_missing", "feature_created_at",
]


def training_scan(mart: DataFrame) -> DataFrame:
    """Feature-table rows usable for training: target, area and label score present."""
    rows = mart.where(F.col("target_price").isNotNull() & F.col("oppervlakte_m2").isNotNull()
                      & F.col("energielabel_score").isNotNull())
    types = {"n_shops_500m": "int", "n_schools_1km": "int"}
    return rows.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c.lower())
                         for c in TRAINING_COLUMNS])


def key_bucket(key: str, seed: int, buckets: int) -> F.Column:
    """Bucket of a key: first 8 hex digits of md5(seed + key) as an unsigned integer, mod `buckets`."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(str(seed)), F.col(key))), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets))


def train_test_split(rows: DataFrame, seed: int = SEED, test_pct: int = TEST_SHARE_PCT) -> DataFrame:
    """bag_id and is_test by key hash: the same key always lands on the same side."""
    return rows.select("bag_id", (key_bucket("bag_id", seed, 100) < test_pct).alias("is_test"))


def prefix_frequencies(fit_rows: DataFrame) -> DataFrame:
    """postcode_4digit -> number of fit rows carrying it (repeated rows each count)."""
    return fit_rows.where(F.col("postcode_4digit").isNotNull()).groupBy("postcode_4digit").agg(
        F.count(F.lit(1)).alias("postcode_4digit_encoded"))


def frequency_encode(fit_rows: DataFrame, apply_rows: DataFrame) -> DataFrame:
    """bag_id, postcode_4digit and its count among the fit rows (0 when unseen or null)."""
    freq = prefix_frequencies(fit_rows)
    return apply_rows.select("bag_id", "postcode_4digit").join(freq, "postcode_4digit", "left").select(
        "bag_id", "postcode_4digit",
        F.coalesce(F.col("postcode_4digit_encoded"), F.lit(0)).cast("bigint").alias("postcode_4digit_encoded"))


def _feature_column(name: str, present: set[str]):
    if name == "oppervlakte_log":
        return F.log(F.greatest(F.col("oppervlakte_m2").cast("double"), F.lit(1.0)))
    if name == "leeftijd_jaar" and name not in present and "bouwjaar" in present:
        return C.building_age(C.clamp("bouwjaar", DEFAULT.year_min, DEFAULT.as_of.year), DEFAULT.as_of.year)
    if name in USE_FLAG_DEFAULTS and name not in present:
        # is_wonen marks the use "wonen", and so on.
        known = "gebruiksdoel" in present
        return C.one_hot("gebruiksdoel", name.removeprefix("is_")) if known else F.lit(USE_FLAG_DEFAULTS[name])
    if name in FEATURE_DEFAULTS:
        fill = F.lit(FEATURE_DEFAULTS[name])
        if name not in present:
            return fill
        return F.col(name) if name == "n_properties_in_postcode" else F.coalesce(F.col(name), fill)
    return F.col(name)


FEATURE_TYPES = {"is_wonen": "int", "is_kantoor": "int", "is_winkel": "int",
                 "postcode_4digit_encoded": "bigint", "n_properties_in_postcode": "bigint"}


def training_features(scan: DataFrame, split: DataFrame, encoded: DataFrame,
                      features: Sequence[str] = FEATURES) -> DataFrame:
    """The feature matrix and label with is_test; rows with a null or NaN value are dropped."""
    joined = scan.join(split, "bag_id").join(encoded.select("bag_id", "postcode_4digit_encoded"), "bag_id", "left")
    present = set(joined.columns)
    cols = [F.col("bag_id")]
    for f in features:
        cols.append(_feature_column(f, present).cast(FEATURE_TYPES.get(f, "double")).alias(f))
    out = joined.select(*cols, F.col(LABEL).cast("double").alias(LABEL), "is_test")
    ok = F.lit(True)
    for c in list(features) + [LABEL]:
        v = F.col(c)
        ok = ok & v.isNotNull() & ~F.isnan(v.cast("double"))
    return out.where(ok)


def prepared_training_rows(mart: DataFrame, seed: int = SEED, test_pct: int = TEST_SHARE_PCT,
                           features: Sequence[str] = FEATURES) -> DataFrame:
    """training_scan -> split -> prefix encoding fitted on training rows -> feature matrix."""
    scan = training_scan(mart)
    split = train_test_split(scan, seed, test_pct)
    fit = scan.join(split.where(~F.col("is_test")), "bag_id", "left_semi")
    return training_features(scan, split, frequency_encode(fit, scan), features)


def fit_gbt(train_rows: DataFrame, features: Sequence[str] = FEATURES, params: GbtParams = GbtParams(),
            seed: int = SEED) -> BoostedTrees:
    """Fit boosted regression trees to log price on the given rows (squared loss)."""
    return boosting.fit(boosting.count_cells(train_rows, features, LABEL), params, seed)


def predict(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """The rows with their predicted log price, `prediction_log`."""
    return model.predict(rows, "prediction_log")


def train_gbt(prepared: DataFrame, params: GbtParams = GbtParams(), seed: int = SEED,
              features: Sequence[str] = FEATURES) -> tuple[BoostedTrees, DataFrame]:
    """Fit on is_test = false rows only and predict every row."""
    train = prepared.where(~F.col("is_test"))
    model = fit_gbt(train, features, params, seed)
    scored = predict(model, prepared).select("bag_id", "is_test", LABEL, "prediction_log")
    return model, scored


def held_out_metrics(scored: DataFrame) -> DataFrame:
    """regression_metrics on test rows, in euros: a = exp(label), p = exp(prediction)."""
    test = scored.where(F.col("is_test")).select(
        F.exp(LABEL).alias("actual"), F.exp("prediction_log").alias("predicted"))
    return metrics.regression_metrics(test, "actual", "predicted")


def feature_importance(model: BoostedTrees, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature: importance (sums to 1), rank (ties in list order), position."""
    raw = model.gains.tolist()
    total = sum(raw)
    imp = [v / total if total > 0 else 1.0 / len(features) for v in raw]
    order = sorted(range(len(features)), key=lambda i: (-imp[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    spark = SparkSession.getActiveSession()
    rows = [(f, i + 1, float(imp[i]), ranks[i]) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, position int, importance double, rank int")


FACTOR_TYPE = "array<struct<feature:string,importance:double,direction:string>>"


def top_factors(importance: DataFrame, k: int = 5) -> DataFrame:
    """The k most important features (ties in list order), importance rounded to 4 decimals."""
    return importance.orderBy("rank").limit(k).select(
        F.col("rank").cast("int").alias("rank"), "feature",
        F.round("importance", 4).alias("importance"), F.lit("positive").alias("direction"))


def factors_column(top: DataFrame):
    """The top factors as one array literal (at most k small structs) for every valuation."""
    rows = top.orderBy("rank").collect()
    items = [F.struct(F.lit(r["feature"]).alias("feature"), F.lit(float(r["importance"])).alias("importance"),
                      F.lit(r["direction"]).alias("direction")) for r in rows]
    return F.array(*items).cast(FACTOR_TYPE) if items else F.array().cast(FACTOR_TYPE)


def fold_of(key: str, seed: int, folds: int) -> F.Column:
    """Seeded shuffle of keys into folds: a seeded 64-bit hash of the key, mod folds."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(folds)).cast("int")


def fold_cells(train_rows: DataFrame, folds: int, seed: int, features: Sequence[str]) -> boosting.Cells:
    """The training rows counted by their bins and by their fold."""
    return boosting.count_cells(train_rows, features, LABEL, fold_of("bag_id", seed, folds), folds)


def mean_score(scores: np.ndarray) -> float | None:
    """Mean of the folds that have a score."""
    known = scores[~np.isnan(scores)]
    return float(known.mean()) if len(known) else None


def cross_validate(train_rows: DataFrame, params: GbtParams = GbtParams(), folds: int = 5,
                   seed: int = SEED, features: Sequence[str] = FEATURES) -> DataFrame:
    """R-squared on log price per fold (model fitted on the other folds), plus the mean row."""
    spark = train_rows.sparkSession
    cells = fold_cells(train_rows, folds, seed, features)
    scores = boosting.fold_scores(spark, cells, [params], seed)[0]
    sizes = cells.rows.sum(axis=1).astype(int).tolist()
    out = [(k, n, None if math.isnan(r2) else float(r2)) for k, (n, r2) in enumerate(zip(sizes, scores, strict=True))]
    return spark.createDataFrame([*out, (None, sum(sizes), mean_score(scores))], "fold int, n_rows bigint, r2 double")


def draw_trials(trials: int = 50, seed: int = SEED) -> list[dict]:
    """Seeded random settings within the search ranges (log scale where noted)."""
    rnd = random.Random(seed)

    def log_uniform(lo: float, hi: float) -> float:
        return math.exp(rnd.uniform(math.log(lo), math.log(hi)))

    out = []
    for t in range(trials):
        out.append({
            "trial": t, "n_estimators": rnd.randint(200, 1000), "max_depth": rnd.randint(3, 8),
            "learning_rate": log_uniform(0.01, 0.2), "subsample": rnd.uniform(0.6, 1.0),
            "colsample_bytree": rnd.uniform(0.6, 1.0), "min_child_weight": rnd.randint(1, 7),
            "reg_alpha": log_uniform(1e-8, 1.0), "reg_lambda": log_uniform(1e-8, 10.0),
        })
    return out


def trial_params(trial: dict) -> GbtParams:
    return GbtParams(**{k: v for k, v in trial.items() if k in GbtParams.__dataclass_fields__})


def tune_gbt(train_rows: DataFrame, trials: int = 50, seed: int = SEED, folds: int = 5,
             features: Sequence[str] = FEATURES, settings: list[dict] | None = None) -> DataFrame:
    """Score seeded settings by cross-validated R-squared; every trial plus is_best.

    `settings` replaces the seeded draw with given trials (same keys as
    draw_trials). The rows are aggregated once for all trials, whose fits
    then run as one task per trial and fold.
    """
    spark = train_rows.sparkSession
    chosen = settings if settings is not None else draw_trials(trials, seed)
    scores = boosting.fold_scores(spark, fold_cells(train_rows, folds, seed, features), [trial_params(t) for t in chosen], seed)
    means = [mean_score(row) for row in scores]
    best = max(zip(means, chosen, strict=True), key=lambda found: (-math.inf if found[0] is None else found[0], -found[1]["trial"]))
    names = ["trial", "n_estimators", "max_depth", "learning_rate", "subsample", "colsample_bytree", "min_child_weight", "reg_alpha", "reg_lambda"]
    schema = ("trial int, n_estimators int, max_depth int, learning_rate double, subsample double, "
              "colsample_bytree double, min_child_weight int, reg_alpha double, reg_lambda double, "
              "cv_r2 double, is_best boolean")
    return spark.createDataFrame([(*(t[name] for name in names), r2, t is best[1]) for t, r2 in zip(chosen, means, strict=True)], schema)


RUN_RECORD = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("r2_log", T.DoubleType()),
    T.StructField("n_test", T.LongType()),
])


def save_run(root: str, model: BoostedTrees, features: Sequence[str], params: GbtParams,
             held_out: DataFrame, importance: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Write model, run record, importances and lookups under `<root>/<run_id>/`."""
    import datetime as _dt

    spark = importance.sparkSession
    run_id = f"run_{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:8]}"
    base = f"{root.rstrip('/')}/{run_id}"
    model.save(spark, f"{base}/model")
    m = held_out.first()
    record = spark.createDataFrame(
        [(run_id, _dt.datetime.now(_dt.timezone.utc), list(features), params.as_text(),
          m["r2_log"], int(m["n_test"]))], RUN_RECORD)
    record.write.parquet(f"{base}/run")
    held_out.write.parquet(f"{base}/metrics")
    importance.write.parquet(f"{base}/importance")
    for name, df in lookups.items():
        df.write.parquet(f"{base}/lookups/{name}")
    return spark.read.parquet(f"{base}/run")


def load_run(spark: SparkSession, root: str, run_id: str) -> tuple[BoostedTrees, dict]:
    """The saved model and its record, importances and lookups."""
    base = f"{root.rstrip('/')}/{run_id}"
    record = spark.read.parquet(f"{base}/run").first().asDict()
    parts = {"record": record, "importance": spark.read.parquet(f"{base}/importance")}
    for name in ("frequency", "postcode_counts"):
        parts[name] = spark.read.parquet(f"{base}/lookups/{name}")
    return BoostedTrees.load(spark, f"{base}/model"), parts


def best_params(tuning: DataFrame) -> tuple[GbtParams, float | None]:
    """The setting of the trial marked is_best and its cross-validated R-squared."""
    b = tuning.where(F.col("is_best")).first()
    return trial_params(b.asDict()), b["cv_r2"]


def params_json(params: GbtParams) -> str:
    return json.dumps(params.__dict__, sort_keys=True)
