import pytest


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_latest_keeps_greatest_tie(spark):
    from woonwaarde.operators.latest import latest_per_key
    rows = [("k", 1, None), ("k", 1, "b"), ("k", 1, "a"), ("j", None, "z"), ("j", 2, None)]
    df = spark.createDataFrame(rows, "key string, ts int, v string")
    got = {r.key: (r.ts, r.v) for r in latest_per_key(df, ["key"], ["ts"]).collect()}
    assert got == {"k": (1, "b"), "j": (2, None)}
