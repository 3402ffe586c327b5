"""Decode landed source responses (`api_payloads`) into typed record batches.

Every body is parsed on the executors with `from_json` under a declared
schema, so the work is a narrow map over the payload table plus, for address
details, one aggregation by address id. Bodies that are not JSON objects are
recognised with `json_object_keys`, which is null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde.functions.columns import normalize_postcode

ADDRESS_PAGE = "bag_adressen_page"
UNIT_DETAILS = "bag_verblijfsobject"
ENERGY_LABEL = "ep_online"
PARCELS = "pdok_percelen"
DISTRICT_FIGURES = "cbs_kerncijfers"

_ADDRESS_PAGE_SCHEMA = T.StructType([
    T.StructField("_embedded", T.StructType([
        T.StructField("adressen", T.ArrayType(T.StructType([
            T.StructField("adresseerbaarObjectIdentificatie", T.StringType()),
            T.StructField("openbareruimtenaam", T.StringType()),
            T.StructField("huisnummer", T.IntegerType()),
            T.StructField("postcode", T.StringType()),
            T.StructField("woonplaatsnaam", T.StringType()),
            T.StructField("gemeente", T.StringType()),
        ]))),
    ])),
])

_UNIT_SCHEMA = T.StructType([
    T.StructField("oppervlakte", T.DoubleType()),
    T.StructField("gebruiksdoelen", T.ArrayType(T.StringType())),
    T.StructField("status", T.StructType([T.StructField("omschrijving", T.StringType())])),
    T.StructField("oorspronkelijkBouwjaar", T.IntegerType()),
])

_LABEL_SCHEMA = T.StructType([
    T.StructField("Energieklasse", T.StringType()),
    T.StructField("Energieindex", T.DoubleType()),
    T.StructField("Peilmaand", T.StringType()),
    T.StructField("Gebouwtype", T.StringType()),
])

# District statistics: source field to project column, with the column type.
DISTRICT_FIELDS = [
    ("GemiddeldeWoningwaarde_17", "gemiddelde_woningwaarde", T.DoubleType()),
    ("GemiddeldInkomenPerInwoner_66", "gemiddeld_inkomen", T.DoubleType()),
    ("PercentageEigenaarBewoner_22", "pct_eigenaar", T.DoubleType()),
    ("BevolkingsDichtheid_33", "bevolkingsdichtheid", T.DoubleType()),
    ("AantalInwoners_5", "inwoners", T.IntegerType()),
    ("OppervlakteTotaal_107", "oppervlakte_km2", T.DoubleType()),
]

_DISTRICT_PAGE_SCHEMA = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType(
        [T.StructField("WijkenEnBuurten", T.StringType()),
         T.StructField("Gemeentenaam_1", T.StringType())]
        + [T.StructField(src, typ) for src, _, typ in DISTRICT_FIELDS]
    ))),
])

# A string field keeps nested JSON (objects, arrays, numbers) as its text.
_PARCEL_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StringType()),
    ]))),
])


def is_json_object(body: Column) -> Column:
    """True when the text is a valid JSON object."""
    return F.json_object_keys(body).isNotNull()


def _of_source(payloads: DataFrame, source: str) -> DataFrame:
    return payloads.where(F.col("source") == source)


def latest_unit_details(payloads: DataFrame) -> DataFrame:
    """The newest successful unit-details payload per address id.

    Newest is latest `fetched_at`, then highest `payload_id`. One partial
    aggregation per address id: the shuffle carries one row per id and task.
    """
    details = _of_source(payloads, UNIT_DETAILS).where(F.col("http_status") == 200)
    newest = details.groupBy(F.col("request_key").alias("bag_id")).agg(
        F.max(F.struct("fetched_at", "payload_id", "body")).alias("latest")
    )
    first_unit = F.get_json_object(F.col("latest.body"), "$._embedded.verblijfsobjecten[0]")
    unit = F.from_json(first_unit, _UNIT_SCHEMA)
    unit_keys = F.json_object_keys(first_unit)
    has_unit = unit_keys.isNotNull()
    uses = F.when(
        F.array_contains(unit_keys, F.lit("gebruiksdoelen")), unit["gebruiksdoelen"]
    ).otherwise(F.array().cast("array<string>"))
    return newest.select(
        "bag_id",
        F.when(has_unit, unit["oppervlakte"]).alias("oppervlakte"),
        F.when(has_unit, uses).alias("gebruiksdoelen"),
        F.when(has_unit, unit["status"]["omschrijving"]).alias("status"),
        F.when(has_unit, unit["oorspronkelijkBouwjaar"]).alias("bouwjaar"),
    )


def address_register_extract(payloads: DataFrame) -> DataFrame:
    """One row per address listed on a successful address page, with unit details.

    Pages are exploded without de-duplication: a page fetched twice lists its
    addresses twice. Details come from `latest_unit_details`, joined on the
    address id; addresses with a null or empty id get no details.
    """
    pages = _of_source(payloads, ADDRESS_PAGE).where(F.col("http_status") == 200)
    addresses = pages.select(
        F.explode(F.from_json("body", _ADDRESS_PAGE_SCHEMA)["_embedded"]["adressen"]).alias("a")
    ).select(
        F.col("a.adresseerbaarObjectIdentificatie").alias("bag_id"),
        F.col("a.openbareruimtenaam").alias("straatnaam"),
        F.col("a.huisnummer").alias("huisnummer"),
        F.col("a.postcode").alias("postcode"),
        F.col("a.woonplaatsnaam").alias("stad"),
        F.col("a.gemeente").alias("gemeente"),
    )
    details = latest_unit_details(payloads).where(F.col("bag_id") != "")
    joined = addresses.join(details, on="bag_id", how="left")
    return joined.select(
        "bag_id", "straatnaam", "huisnummer", "postcode", "stad", "gemeente",
        "oppervlakte", "gebruiksdoelen", "status", "bouwjaar",
    )


def _label_responses(payloads: DataFrame) -> DataFrame:
    rows = _of_source(payloads, ENERGY_LABEL)
    status = F.col("http_status")
    accepted = (status == 404) | ((status == 200) & is_json_object(F.col("body")))
    return rows.withColumn("_accepted", F.coalesce(accepted, F.lit(False)))


def energy_label_extract(payloads: DataFrame) -> DataFrame:
    """Label rows from label responses: found (200) and not found (404).

    `request_key` is `postcode|huisnummer`; the postcode loses every space and
    is upper-cased, the number is null when it is not an integer.
    """
    rows = _label_responses(payloads).where("_accepted")
    key = F.split(F.col("request_key"), r"\|", 2)
    found = F.col("http_status") == 200
    label = F.from_json("body", _LABEL_SCHEMA)
    return rows.select(
        normalize_postcode(key[0]).alias("postcode"),
        F.try_element_at(key, F.lit(2)).try_cast("int").alias("huisnummer"),
        F.when(found, label["Energieklasse"]).alias("energielabel"),
        F.when(found, label["Energieindex"]).alias("energieindex"),
        F.when(found, label["Peilmaand"]).alias("registratiedatum"),
        F.when(found, label["Gebouwtype"]).alias("gebouwtype"),
        F.col("http_status"),
        F.col("gemeente"),
    )


def energy_label_rejects(payloads: DataFrame) -> DataFrame:
    """Label responses that give no label row: failed calls and unreadable bodies."""
    rows = _label_responses(payloads).where(~F.col("_accepted"))
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("missing_status"))
        .when(F.col("http_status") == 200, F.lit("unreadable_body"))
        .otherwise(F.lit("failed_call"))
    )
    return rows.select("payload_id", "request_key", "http_status", reason.alias("reason"))


def district_stats_extract(payloads: DataFrame) -> DataFrame:
    """One row per district (`WK` code, case-sensitive) on the district-statistics pages."""
    rows = _of_source(payloads, DISTRICT_FIGURES)
    values = rows.select(F.explode(F.from_json("body", _DISTRICT_PAGE_SCHEMA)["value"]).alias("v"))
    return values.where(F.col("v.WijkenEnBuurten").startswith("WK")).select(
        F.trim(F.col("v.WijkenEnBuurten")).alias("wijk_code"),
        F.trim(F.col("v.Gemeentenaam_1")).alias("gemeente"),
        *[F.col(f"v.{src}").alias(dst) for src, dst, _ in DISTRICT_FIELDS],
    )


def parcel_features_flatten(payloads: DataFrame) -> DataFrame:
    """One row per feature of every successful parcel feature collection."""
    rows = _of_source(payloads, PARCELS).where(F.col("http_status") == 200)
    feats = rows.select(
        "payload_id", "gemeente",
        F.explode(F.from_json("body", _PARCEL_SCHEMA)["features"]).alias("f"),
    )
    return feats.select(
        "payload_id", "gemeente",
        F.col("f.id").alias("feature_id"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
