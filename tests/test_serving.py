import pytest
from pyspark.sql import functions as F
from woonwaarde.operators import valuation
from woonwaarde.plans import serving

WITH_SQL = [
    "validate_requests", "resolve_plans", "rate_limit_audit", "admit_requests",
    "monthly_quota_audit", "monthly_usage", "usage_billing_report", "request_features",
    "valuate_rule_based", "scaled_comparables", "backtest", "backtest_metrics",
]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quota_never_exceeded(spark, sf001):
    audit = serving.monthly_quota_audit(spark, sf001)
    assert audit.where(F.col("n_served") > F.col("monthly_limit")).count() == 0


def test_billing_counts_add_up(spark, sf001):
    rep = serving.usage_billing_report(spark, sf001)
    bad = rep.where(
        F.col("n_served") + F.col("n_invalid") + F.col("n_rate_limited") + F.col("n_over_quota")
        + F.col("n_unauthorised") != F.col("n_requests")
    )
    assert bad.count() == 0


# Worked valuations: area, label, plan -> estimate, low, high, per m2, comparables.
WORKED = [
    (85.0, "B", 323000, 284000, 362000, 3800, (78.2, 307000, 3923), (91.8, 339000, 3694)),
    (85.0, None, 269000, 237000, 301000, 3164, (78.2, 256000, 3267), (91.8, 282000, 3076)),
    (120.0, "A+++", 760000, 669000, 851000, 6333, (110.4, 722000, 6539), (129.6, 798000, 6157)),
    (50.0, "G", 32000, 28000, 36000, 640, (46.0, 30000, 660), (54.0, 34000, 622)),
    (67.5, "B", 256000, 225000, 287000, 3792, (62.1, 243000, 3916), (72.9, 269000, 3687)),
]


def test_worked_valuations(spark):
    rows = [(i, "3011AA", a, lbl, "pro") for i, (a, lbl, *_rest) in enumerate(WORKED)]
    df = spark.createDataFrame(rows, "request_id long, postcode string, oppervlakte_m2 double, "
                                     "energielabel string, plan string")
    valued = valuation.with_rule_based_value(df).withColumn(
        "comp", valuation.scaled_comparables(F.col("estimated_value"), F.col("oppervlakte_m2"),
                                             F.col("postcode"), F.col("energielabel"), F.col("plan")))
    got = {r.request_id: r for r in valued.collect()}
    for i, (_a, _l, est, lo, hi, ppm, small, large) in enumerate(WORKED):
        r = got[i]
        assert (r.estimated_value, r.confidence_low, r.confidence_high, r.price_per_m2) == (est, lo, hi, ppm)
        assert (r.comp[0].oppervlakte_m2, r.comp[0].estimated_price, r.comp[0].price_per_m2) == small
        assert (r.comp[1].oppervlakte_m2, r.comp[1].estimated_price, r.comp[1].price_per_m2) == large
        assert r.comp[0].energielabel == "C"
        assert r.comp[1].energielabel == (_l or "B")


def test_free_plan_gets_no_comparables(spark):
    df = spark.createDataFrame([(1, "3011AA", 85.0, "B", "free"), (2, "3011AA", 85.0, "B", "Pro")],
                               "request_id long, postcode string, oppervlakte_m2 double, "
                               "energielabel string, plan string")
    v = valuation.with_rule_based_value(df).select(
        valuation.scaled_comparables(F.col("estimated_value"), F.col("oppervlakte_m2"), F.col("postcode"),
                                     F.col("energielabel"), F.col("plan")).alias("c"))
    assert [len(r.c) for r in v.collect()] == [0, 0]


def test_numbering_matches_plain_window(spark):
    from pyspark.sql import Window
    from woonwaarde.operators.ranking import number_within_groups
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", i * 7 % 50) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    got = number_within_groups(df, ["g"], ["t", "id"], (F.col("t") / 10).cast("long"))
    want = df.withColumn("n_in_group", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_backtest_reads_csv_files_without_the_year(spark, tmp_path):
    from woonwaarde.plans import serving
    (tmp_path / "sales.csv").write_text("postcode,huisnummer,oppervlakte_m2,energielabel,sale_price,sale_date\n"
                                        "3011AA,4,85.0,B,300000,2024-02-01 00:00:00\n3011AA,0,85.0,B,300000,2024-02-01 00:00:00\n")
    row, = serving.backtest_files(spark, [str(tmp_path / "sales.csv")]).collect()
    assert (row.huisnummer, row.bouwjaar, row.absolute_error) == (4, None, abs(300000 - row.avm_prediction))
