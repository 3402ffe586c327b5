"""Requests admitted in micro-batches against the whole log at once, with counters carried from batch to batch."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from woonwaarde import schemas
from woonwaarde.operators import ranking
from woonwaarde.plans.serving import ServingTables
from woonwaarde.streaming import requests

KEYS = "key_hash string, plan string, email string, created_at timestamp"


@pytest.fixture(scope="module")
def log(spark):
    # Made-up calls over the turn of a month: one address sends bursts, one caller exceeds the free plan's quota.
    rng, start, rows = random.Random(6), dt.datetime(2024, 1, 31, 23, 54, tzinfo=dt.timezone.utc), []
    for k in range(900):
        at = start + dt.timedelta(seconds=k * 0.8)
        rows.append((k, rng.choice(["free-key", "free-key", "pro-key", "demo_x", "unknown", None]), rng.choice(["10.0.0.1"] * 9 + ["10.0.0.2"]), "3011AA",
                     rng.choice([1, 5, 0]), 80.0, None, "B", 1990, at))
    keys = [(hashlib.sha256(k.encode()).hexdigest(), plan, None, start) for k, plan in (("free-key", "free"), ("pro-key", "pro"))]
    return spark.createDataFrame(rows, schemas.VALUATION_REQUESTS), spark.createDataFrame(keys, KEYS)


def outcomes(df):
    return {r["request_id"]: (r["status"], r["reason"]) for r in df.collect()}


def test_batches_equal_the_whole_log(spark, log, tmp_path, monkeypatch):
    calls, keys = log
    monkeypatch.setattr(requests, "SNAPSHOT_EVERY", 3)
    source, out = tmp_path / "source", str(tmp_path / "out")
    for k in range(8):
        calls.where((F.col("request_id") >= k * 113) & (F.col("request_id") < (k + 1) * 113 + 9 * (k == 7))).coalesce(1).write.mode("append").parquet(str(source))
    for _ in range(2):  # the second start finds nothing new
        requests.valuate_request_stream(requests.read_request_stream(spark, str(source), schemas.VALUATION_REQUESTS), keys, out).awaitTermination()
    whole = ServingTables(calls, keys, valued=True)
    expected = outcomes(whole.admitted)
    refused = outcomes(spark.read.parquet(f"{out}/refusals"))
    served = [r["request_id"] for r in spark.read.parquet(f"{out}/responses").select("request_id").collect()]
    assert refused == {k: v for k, v in expected.items() if v[0] != 200}
    assert sorted(served) == sorted(k for k, v in expected.items() if v[0] == 200)
    assert {"rate", "quota", "invalid", "unauthorised"} == {reason for _, reason in refused.values()}


def test_a_batch_writes_changed_counters_and_snapshots_forget_past_months(spark):
    before = spark.createDataFrame([("a", "202401", 5), ("b", "202401", 2), ("a", "202402", 1)], requests.QUOTA_STATE)
    counts = spark.createDataFrame([("a", "202402", 3), ("c", "202402", 4)], requests.QUOTA_STATE)
    changed = requests.changed_counters(counts, before)
    assert sorted(map(tuple, changed.collect())) == [("a", "202402", 4), ("c", "202402", 4)]
    assert sorted(map(tuple, requests.all_counters(changed, before, "month", "202402").collect())) == [("a", "202402", 4), ("c", "202402", 4)]
    assert sorted(map(tuple, requests.all_counters(changed, before, "month", "202401").collect())) == [
        ("a", "202401", 5), ("a", "202402", 4), ("b", "202401", 2), ("c", "202402", 4)]


def test_numbers_lie_on_the_true_side_of_the_limit_and_quiet_groups_are_not_numbered(spark):
    # Made-up groups of 3, 5 and 9 rows with a limit of 6: 4 rows of "a" and 7 of "b" came earlier.
    rows = spark.createDataFrame([(g, k) for g, n in (("a", 3), ("b", 5), ("c", 9), ("d", 6), (None, 2)) for k in range(n)], "g string, k int")
    before = spark.createDataFrame([("a", 4), ("b", 7), ("e", 1)], "g string, seen bigint")
    past = ranking.groups_past_limit(ranking.count_groups(rows, ["g"], F.lit(6)), ["g"], before)
    assert {(r["g"], r["_before"], r["_some"]) for r in past.collect() if r["g"]} == {("a", 4, True), ("b", 7, False), ("c", 0, True)}
    found = ranking.number_past_limit(rows, past, ["g"], ["k"], F.col("k") / 4, "n").collect()
    earlier = {"a": 4, "b": 7}
    assert len(found) == 23
    assert all((r["n"] > 6) == (earlier.get(r["g"], 0) + r["k"] + 1 > 6) for r in found)
