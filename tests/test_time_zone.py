"""UTC months and times stay the same in a session with another time zone."""

import datetime as dt

import pytest

from woonwaarde.functions import columns as C


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "America/New_York"])
def test_month_and_text_are_utc(spark, zone):
    times = [dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc), dt.datetime(2024, 10, 27, 0, 30, 1, 250, tzinfo=dt.timezone.utc),
             dt.datetime(2024, 3, 31, 2, 30, tzinfo=dt.timezone.utc), dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc), None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(times)], "k int, t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows.orderBy("k").select(C.month_key("t"), C.iso_utc_text(C.utc_wall_clock("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [(t and t.strftime("%Y%m"), t and t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")) for t in times]
