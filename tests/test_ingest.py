import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from woonwaarde.plans import ingest_queries, sql
from woonwaarde.sources import landed, landing, payloads

WITH_SQL = [
    "address_register_extract", "energy_label_extract", "district_stats_extract",
    "load_valuations_mapped", "load_labels_mapped", "append_batches",
]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, data_dir, name):
    con = duck(data_dir)
    assert_same(getattr(ingest_queries, name)(spark, data_dir), con, sql.load(name))


def _payload_rows(spark, rows):
    """Build an api_payloads frame from (source, request_key, http_status, body) tuples."""
    full = [(i, src, "Teststad", key, status, None, body) for i, (src, key, status, body) in enumerate(rows)]
    df = spark.createDataFrame(
        full, "payload_id bigint, source string, gemeente string, request_key string, "
              "http_status int, fetched_at timestamp_ntz, body string")
    return df.withColumn("fetched_at", F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")))


def test_unit_details_absent_versus_null(spark):
    # Made-up address page and unit-detail payloads covering absent, null and empty cases.
    page = json.dumps({"_embedded": {"adressen": [
        {"adresseerbaarObjectIdentificatie": x, "huisnummer": 1, "postcode": " 1234 ab"}
        for x in ["A", "B", "C", "D", "", None]]}})
    rows = [
        ("bag_adressen_page", "1", 200, page),
        ("bag_adressen_page", "2", 200, json.dumps({"_links": {}})),
        ("bag_verblijfsobject", "A", 200, json.dumps({"_embedded": {"verblijfsobjecten": [
            {"oppervlakte": 80.0, "status": {"omschrijving": "in gebruik"}, "oorspronkelijkBouwjaar": 1990},
            {"oppervlakte": 10.0}]}})),
        ("bag_verblijfsobject", "B", 200, json.dumps({"_embedded": {"verblijfsobjecten": [
            {"gebruiksdoelen": None, "status": None}]}})),
        ("bag_verblijfsobject", "C", 200, json.dumps({"_embedded": {"verblijfsobjecten": []}})),
        ("bag_verblijfsobject", "D", 404, json.dumps({"status": 404})),
    ]
    out = {r["bag_id"]: r for r in payloads.address_register_extract(_payload_rows(spark, rows)).collect()}
    assert len(out) == 6
    assert out["A"]["oppervlakte"] == 80.0 and out["A"]["gebruiksdoelen"] == []
    assert out["A"]["status"] == "in gebruik" and out["A"]["bouwjaar"] == 1990
    assert out["A"]["postcode"] == " 1234 ab"
    assert out["B"]["gebruiksdoelen"] is None and out["B"]["status"] is None
    for key in ["C", "D", "", None]:
        assert out[key]["oppervlakte"] is None and out[key]["gebruiksdoelen"] is None


def test_energy_label_rejects_name_their_reason(spark):
    # Made-up label responses: found, not found, a failed call, an error page sent as success, and no status.
    found = json.dumps({"energielabel": "A", "postcode": "3011AA", "huisnummer": 1})
    rows = [("ep_online", "3011AA|1", 200, found), ("ep_online", "3011AA|2", 404, "{}"), ("ep_online", "3011AA|3", 429, found),
            ("ep_online", "3011AA|4", 200, "<html>"), ("ep_online", "3011AA|5", None, found), ("pdok_percelen", "0", 500, "{}")]
    df = _payload_rows(spark, rows)
    rejects = {r["request_key"]: r["reason"] for r in payloads.energy_label_rejects(df).collect()}
    assert rejects == {"3011AA|3": "failed_call", "3011AA|4": "unreadable_body", "3011AA|5": "missing_status"}
    assert payloads.energy_label_extract(df).count() == 2


def test_mapped_districts_defaults_and_names(spark):
    # Made-up landed records: all fields, none but the code, and a truncated body.
    rows = [("landed_cbs", "raw/cbs/x.jsonl", None, json.dumps({"wijk_code": "WK0001", "wijk_naam": "Noord", "gemeente": "Delft", "inwoners": 1200})),
            ("landed_cbs", "raw/cbs/x.jsonl", None, json.dumps({"wijk_code": "WK0002"})), ("landed_cbs", "raw/cbs/x.jsonl", None, '{"wijk_code": ')]
    out = {r["wijk_code"]: r for r in landed.load_districts_mapped(_payload_rows(spark, rows)).collect()}
    assert set(out) == {"WK0001", "WK0002"}
    assert (out["WK0001"]["wijk_naam"], out["WK0001"]["inwoners"]) == ("Noord", 1200)
    assert (out["WK0002"]["wijk_naam"], out["WK0002"]["inwoners"], out["WK0002"]["gemiddeld_inkomen"]) == ("", 0, 0.0)


def test_mapped_addresses_defaults_and_nulls(spark):
    # Made-up landed records: absent keys, explicit nulls, a NaN area and a non-object body.
    rows = [
        ("landed_bag", "raw/bag/x.jsonl", None, json.dumps({"adresseerbaarObjectIdentificatie": "X1"})),
        ("landed_bag", "raw/bag/x.jsonl", None, json.dumps({"postcode": None, "gebruiksdoelen": None,
                                                             "bouwjaar": None, "Gemeente": "Delft"})),
        ("landed_bag", "raw/bag/x.jsonl", None, '{"oppervlakte": NaN, "huisnummer": 4}'),
        ("landed_bag", "raw/bag/x.jsonl", None, '{"truncated": '),
    ]
    out = landed.load_addresses_mapped(_payload_rows(spark, rows)).collect()
    assert len(out) == 3
    first, second, third = out
    assert first["bag_id"] == "X1" and first["straatnaam"] == "" and first["huisnummer"] == 0
    assert first["oppervlakte"] == 0.0 and first["bouwjaar"] == 1970 and first["gebruiksdoelen"] == []
    assert second["postcode"] is None and second["gebruiksdoelen"] is None and second["bouwjaar"] is None
    assert second["gemeente"] == ""
    assert third["oppervlakte"] is None and third["huisnummer"] == 4
    assert first["s3_key"] == "raw/bag/x.jsonl"


def test_landing_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="landing-test-")
    batches = ingest_queries.landing_batches(spark, sf001)
    files = landing.landing_write(spark, batches, root, stamp="20240105T061500Z")
    result = files.collect()
    for source, df, by_gemeente in batches:
        mine = [r for r in result if r["source"] == source]
        assert sum(r["n_records"] for r in mine) == df.count()
        for r in mine:
            name = os.path.basename(r["path"])
            assert name == f"{source}_20240105T061500Z.jsonl"
            assert ("gemeente=" in r["path"]) == by_gemeente
        back = spark.read.schema(df.schema).json([r["path"] for r in mine])
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(FileExistsError):
        landing.landing_write(spark, batches[2:], root, stamp="20240105T061500Z")


def test_landed_lines_keep_nulls_and_letters(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    # Made-up district rows with a null field and non-ASCII letters.
    df = spark.createDataFrame([("WK0001", "Reünie", None)], "wijk_code string, gemeente string, inwoners int")
    rows = landing.land_batch(df, root, "cbs", by_gemeente=False, stamp="20240101T000000Z").collect()
    with open(rows[0][2].replace("file:", ""), encoding="utf-8") as fh:
        line = fh.read().strip()
    assert line == '{"wijk_code":"WK0001","gemeente":"Reünie","inwoners":null}'


def test_parcels_keep_number_text_and_geometry(spark):
    # Made-up parcel collection with a numeric property and a missing feature list.
    body = json.dumps({"type": "FeatureCollection", "features": [
        {"id": "p.1", "properties": {"a": 12, "b": "x"}, "geometry": {"type": "Point", "coordinates": [4.5, 52.0]}}]})
    rows = [("pdok_percelen", "0", 200, body), ("pdok_percelen", "1", 200, "{}"),
            ("pdok_percelen", "2", 500, body)]
    out = payloads.parcel_features_flatten(_payload_rows(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["properties"] == {"a": "12", "b": "x"}
    assert json.loads(out[0]["geometry"]) == {"type": "Point", "coordinates": [4.5, 52.0]}
