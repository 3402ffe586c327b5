import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from woonwaarde.config import DEFAULT
from woonwaarde.operators import explain, model
from woonwaarde.plans import sql
from woonwaarde.plans.layers import FeatureLayers

FEW_TREES = model.GbtParams(n_estimators=15, max_depth=4)


@pytest.fixture(scope="module")
def scan(spark, sf001):
    return model.training_scan(FeatureLayers(spark, sf001).mart_features)


@pytest.fixture(scope="module")
def con(scan):
    c = duckdb.connect()
    c.register("training_rows", scan.select("bag_id", "postcode_4digit").toPandas())
    return c


def test_split_matches_reference_sql(scan, con):
    assert_same(model.train_test_split(scan), con, sql.load("train_test_split"))


def test_frequency_encode_matches_reference_sql(scan, con):
    fit = scan.join(model.train_test_split(scan).where(~F.col("is_test")), "bag_id", "left_semi")
    assert_same(model.frequency_encode(fit, scan), con, sql.load("frequency_encode"))


def test_split_ignores_partitioning(scan):
    a = sorted(model.train_test_split(scan).collect())
    b = sorted(model.train_test_split(scan.repartition(5)).collect())
    assert a == b
    share = sum(r["is_test"] for r in a) / len(a)
    assert 0.1 < share < 0.3


def test_training_features_defaults_and_complete_cases(spark):
    # Made-up scan rows: one complete, one with a NaN area, one without a label.
    rows = spark.createDataFrame(
        [("a", 80.0, 6.0, "wonen", 1, 0, 0, 12.5), ("b", float("nan"), 6.0, "wonen", 1, 0, 0, 12.0),
         ("c", 50.0, 5.0, "kantoor", 0, 1, 0, None), ("d", 0.5, 5.0, "winkel", 0, 0, 1, 11.0)],
        "bag_id string, oppervlakte_m2 double, energielabel_score double, gebruiksdoel string, "
        "is_wonen int, is_kantoor int, is_winkel int, target_price_log double")
    split = rows.select("bag_id", F.lit(False).alias("is_test"))
    enc = rows.select("bag_id", F.lit(3).cast("bigint").alias("postcode_4digit_encoded"))
    out = {r["bag_id"]: r for r in model.training_features(rows, split, enc).collect()}
    assert set(out) == {"a", "d"}
    assert out["a"]["n_properties_in_postcode"] == 100
    assert out["a"]["oppervlakte_log"] == pytest.approx(math.log(80.0))
    assert out["d"]["oppervlakte_log"] == 0.0


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    prepared = model.prepared_training_rows(FeatureLayers(spark, sf001).mart_features).cache()
    m, scored = model.train_gbt(prepared, FEW_TREES)
    return prepared, m, scored.cache()


def test_gbt_beats_the_mean_on_held_out_rows(fitted):
    prepared, m, scored = fitted
    pdf = scored.toPandas()
    assert np.isfinite(pdf["prediction_log"]).all()
    test = pdf[pdf["is_test"]]
    train_mean = pdf[~pdf["is_test"]]["target_price_log"].mean()
    sse = ((test["target_price_log"] - test["prediction_log"]) ** 2).sum()
    sse_mean = ((test["target_price_log"] - train_mean) ** 2).sum()
    assert sse < sse_mean


def test_metrics_follow_their_formulas(fitted):
    _, _, scored = fitted
    got = model.held_out_metrics(scored).first()
    t = scored.where("is_test").toPandas()
    a, p = np.exp(t["target_price_log"]), np.exp(t["prediction_log"])
    la, lp = np.log(a), np.log(p)
    assert got["n_test"] == len(t)
    assert got["r2_log"] == pytest.approx(1 - np.mean((la - lp) ** 2) / np.var(la), rel=1e-9)
    assert got["r2_original"] == pytest.approx(1 - np.mean((a - p) ** 2) / np.var(a), rel=1e-9)
    assert got["mae_eur"] == pytest.approx(np.mean(np.abs(a - p)), rel=1e-9)
    assert got["median_ae_eur"] == pytest.approx(np.median(np.abs(a - p)), rel=1e-9)
    assert got["pct_within_10"] == pytest.approx(100 * np.mean(np.abs(a - p) / a < 0.1), rel=1e-9)
    assert got["rmse_eur"] >= got["mae_eur"] and got["pct_within_10"] <= got["pct_within_20"]


def test_importance_and_top_factors(fitted):
    _, m, _ = fitted
    imp = model.feature_importance(m).collect()
    assert [r["feature"] for r in sorted(imp, key=lambda r: r["position"])] == model.FEATURES
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r["rank"] for r in imp) == list(range(1, 9))
    top = model.top_factors(model.feature_importance(m)).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert all(r["direction"] == "positive" for r in top)


def test_saved_run_scores_identically(spark, fitted, tmp_path):
    prepared, m, scored = fitted
    lookups = {"frequency": prepared.select("bag_id"), "postcode_counts": prepared.select("bag_id")}
    rec = model.save_run(str(tmp_path), m, model.FEATURES, FEW_TREES, model.held_out_metrics(scored),
                         model.feature_importance(m), lookups).first()
    loaded, parts = model.load_run(spark, str(tmp_path), rec["run_id"])
    again = model.predict(loaded, prepared).select("bag_id", F.col("prediction_log").alias("p2"))
    diff = scored.join(again, "bag_id").where(F.col("prediction_log") != F.col("p2")).count()
    assert diff == 0 and parts["record"]["features"] == model.FEATURES


def test_cross_validation_folds_partition_training_rows(fitted):
    prepared, _, _ = fitted
    train = prepared.where(~F.col("is_test"))
    cv = model.cross_validate(train, model.GbtParams(n_estimators=3, max_depth=3), folds=3).collect()
    folds = [r for r in cv if r["fold"] is not None]
    assert len(folds) == 3 and sum(r["n_rows"] for r in folds) == train.count()
    mean = [r for r in cv if r["fold"] is None][0]
    assert mean["n_rows"] == train.count()
    assert mean["r2"] == pytest.approx(sum(r["r2"] for r in folds) / 3)


def test_trials_are_seeded_and_in_range():
    a, b = model.draw_trials(50, 42), model.draw_trials(50, 42)
    assert a == b and len(a) == 50
    for t in a:
        assert 200 <= t["n_estimators"] <= 1000 and 3 <= t["max_depth"] <= 8
        assert 0.01 <= t["learning_rate"] <= 0.2 and 0.6 <= t["subsample"] <= 1.0
        assert 1 <= t["min_child_weight"] <= 7 and 1e-8 <= t["reg_alpha"] <= 1 and 1e-8 <= t["reg_lambda"] <= 10


def coalition_values(m, row, background):
    """Mean prediction with the features of each subset taken from `row`, scored one by one."""
    n = len(m.features)
    hybrids = np.array([[row[k] if mask >> k & 1 else b[k] for k in range(n)] for mask in range(2 ** n) for b in background])
    return m.predict_rows(hybrids).reshape(2 ** n, -1).mean(axis=1)


def shapley_by_definition(values, n):
    phi = np.zeros(n)
    for mask in range(2 ** n):
        for k in range(n):
            if not mask >> k & 1:
                size = bin(mask).count("1")
                phi[k] += math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n) * (values[mask | 1 << k] - values[mask])
    return phi


def test_attribution_summary_of_the_fitted_model(fitted):
    prepared, m, _ = fitted
    shap = explain.shapley_values(m, prepared.where("is_test"), explain.background_rows(prepared.where(~F.col("is_test")), n=20)).cache()
    total = shap.groupBy("bag_id").agg((F.first("base_value") + F.sum("phi") - F.first("prediction_log")).alias("rest")).toPandas()
    assert len(total) and total["rest"].abs().max() < 1e-6
    unused = [f for f, gain in zip(m.features, m.gains, strict=True) if gain == 0]
    assert shap.where(F.col("feature").isin(unused) & (F.abs("phi") > 1e-12)).count() == 0
    summary = explain.attribution_summary(shap, model.FEATURES).collect()
    assert sorted(r["rank"] for r in summary) == list(range(1, 9))
    best = min(summary, key=lambda r: r["rank"])
    assert best["mean_abs_shap"] == max(r["mean_abs_shap"] for r in summary)


def _tiny_settings():
    base = {"subsample": 1.0, "colsample_bytree": 1.0, "min_child_weight": 1, "reg_alpha": 1e-8,
            "reg_lambda": 1e-8}
    return [dict(base, trial=0, n_estimators=4, max_depth=3, learning_rate=0.1),
            dict(base, trial=1, n_estimators=8, max_depth=4, learning_rate=0.2)]


def test_training_run_reports_the_saved_model(spark, sf0001):
    from woonwaarde.plans import model_queries

    out = model_queries.training_run(spark, sf0001, folds=2, settings=_tiny_settings()).collect()
    assert len(out) == 1
    rec = out[0]
    prepared = model.prepared_training_rows(FeatureLayers(spark, sf0001).mart_features)
    assert rec["n_test"] == prepared.where(F.col("is_test")).count()
    assert rec["passed"] == (rec["r2_log"] >= model_queries.R2_LOG_TARGET)
    run = next(r for r in model_queries._RUNS.values() if r.run_id == rec["run_id"])
    loaded, parts = model.load_run(spark, run.root, rec["run_id"])
    again = model.held_out_metrics(
        model.predict(loaded, prepared).select("bag_id", "is_test", model.LABEL, "prediction_log")).first()
    assert again["r2_log"] == pytest.approx(rec["r2_log"], abs=1e-12)
    assert parts["record"]["r2_log"] == pytest.approx(rec["r2_log"], abs=1e-12)
    trials = spark.read.parquet(f"{run.root}/{rec['run_id']}/trials").collect()
    best = [t for t in trials if t["is_best"]]
    assert len(best) == 1 and best[0]["cv_r2"] == rec["cv_r2"]
    assert best[0]["cv_r2"] == max(t["cv_r2"] for t in trials)


def test_tuning_does_not_depend_on_partitioning(spark, sf0001):
    prepared = model.prepared_training_rows(FeatureLayers(spark, sf0001).mart_features)
    train = prepared.where(~F.col("is_test")).checkpoint(eager=True)
    one = model.tune_gbt(train.coalesce(1), folds=2, settings=_tiny_settings()).orderBy("trial").collect()
    two = model.tune_gbt(train.repartition(7), folds=2, settings=_tiny_settings()).orderBy("trial").collect()
    assert one == two
    assert sum(r["is_best"] for r in two) == 1


def test_a_missing_use_counts_as_no_use(spark):
    # Made-up rows without use flags; the flags follow from the use, also where it is absent.
    rows = spark.createDataFrame([("a", 80.0, 6.0, None, 12.5), ("b", 60.0, 5.0, "winkel", 12.0)],
                                 "bag_id string, oppervlakte_m2 double, energielabel_score double, gebruiksdoel string, target_price_log double")
    split = rows.select("bag_id", F.lit(False).alias("is_test"))
    enc = rows.select("bag_id", F.lit(3).cast("bigint").alias("postcode_4digit_encoded"))
    found = {r["bag_id"]: (r["is_wonen"], r["is_kantoor"], r["is_winkel"]) for r in model.training_features(rows, split, enc).collect()}
    assert found == {"a": (0, 0, 0), "b": (0, 0, 1)}


def test_model_valuations_and_market_validation(spark, sf0001, tmp_path):
    from woonwaarde.plans import model_queries, serving

    # Sales made up for the test: one in each segment, a repeated row and one without a usable price.
    (tmp_path / "sales.csv").write_text("postcode,huisnummer,oppervlakte_m2,energielabel,bouwjaar,sale_price,sale_date\n" + "".join(
        f"{row},2024-02-01 00:00:00\n" for row in ["3011AA,4,85.0,B,1990,300000", "3011AA,4,85.0,B,1990,300000", '3012AB,5,200.0,"",1900,1500000', "3011AA,6,60.0,,,250000", "3011AA,6,60.0,A,,0"]))
    files, run = [str(tmp_path / "sales.csv")], model_queries.trained_run(spark, sf0001)
    sales = serving.backtest_files(spark, files, model_queries.model_valuer(run)).collect()
    assert sorted((r["huisnummer"], r["energielabel"]) for r in sales) == [(4, "B"), (4, "B"), (5, ""), (6, None)]
    assert all(r["avm_prediction"] > 0 and r["absolute_error"] == abs(r["sale_price"] - r["avm_prediction"]) for r in sales)
    report = {(r["valuer"], r["segment"]): r for r in model_queries.validate_on_market(spark, sf0001, files).collect()}
    assert {k: r["n_test"] for k, r in report.items()} == {(v, s): n for v in ("rule", "model") for s, n in (("all", 4), ("luxury", 1), ("historic", 1))}
    assert report["model", "all"]["mae_eur"] == pytest.approx(sum(r["absolute_error"] for r in sales) / 4)
    valued = model_queries.valuate_model(spark, sf0001)
    bad = valued.where("estimated_value <= 0 OR estimated_value < confidence_low OR estimated_value > confidence_high OR model_version = 'demo_v0' OR size(top_factors) <> 5")
    assert valued.count() == serving.valuate_rule_based(spark, sf0001).count() > 0 and bad.count() == 0


def test_age_follows_from_a_limited_year_where_it_is_absent(spark):
    # Made-up years: one before any that counts, one in the future, one unknown.
    rows = spark.createDataFrame([("a", 1500), ("b", 2030), ("c", 1990), ("d", None)], "bag_id string, bouwjaar int")
    found = {r["bag_id"]: r["age"] for r in rows.select("bag_id", model._feature_column("leeftijd_jaar", set(rows.columns)).alias("age")).collect()}
    last = DEFAULT.as_of.year
    assert found == {"a": last - DEFAULT.year_min, "b": 0, "c": last - 1990, "d": None}
