"""Typed loads of landed JSON records (one record per `api_payloads` body).

A record body is parsed once into `map<string,string>`: keys in document
order, nested arrays kept as JSON text, numbers as their text. Each target
column then takes its value by key and converts it with `try_cast`, so one
ill-typed value nulls only its own column. All of it is a narrow map over the
payload rows; nothing is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde import schemas
from woonwaarde.functions import columns as C
from woonwaarde.sources.warehouse import TableStore

LANDED_ADDRESSES = "landed_bag"
LANDED_VALUATIONS = "landed_woz"
LANDED_LABELS = "landed_ep"
LANDED_DISTRICTS = "landed_cbs"

# Landed source to the raw table its records belong to.
LANDED_TABLES = {
    LANDED_ADDRESSES: "bag_adressen",
    LANDED_VALUATIONS: "woz_waarden",
    LANDED_LABELS: "ep_online_labels",
    LANDED_DISTRICTS: "cbs_wijk_data",
}

# Address register field names as the source sends them, to column names.
ADDRESS_RENAMES = {
    "adresseerbaarObjectIdentificatie": "bag_id",
    "openbareruimtenaam": "straatnaam",
    "woonplaatsnaam": "stad",
}

def parse_record(body) -> Column:
    """The body as a key/value map; null unless it is exactly one JSON object."""
    return C.json_object(body)


def landed_records(payloads: DataFrame, source: str) -> DataFrame:
    """Rows of one landed source whose body is a JSON object, with the parsed `record`."""
    rows = payloads.where(F.col("source") == source).withColumn("record", parse_record(F.col("body")))
    return rows.where(F.col("record").isNotNull())


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Convert a record value to `data_type`; values that do not fit, and NaN, give null."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.ArrayType):
        return F.from_json(text, data_type)
    value = text.try_cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value), value)
    return value


def _has_key(record: Column, key: str) -> Column:
    return F.array_contains(F.map_keys(record), F.lit(key))


def mapped_value(record: Column, key: str, data_type: T.DataType, default=None) -> Column:
    """Value of exactly `key`; `default` only when the key is absent (explicit null stays null)."""
    value = typed_value(record[key], data_type)
    if default is None:
        return value
    fallback = F.lit(default).cast(data_type) if not isinstance(default, Column) else default
    return F.when(_has_key(record, key), value).otherwise(fallback)


def value_ignoring_case(record: Column, name: str, data_type: T.DataType,
                        aliases: Sequence[str] = ()) -> Column:
    """Value of the first key equal to `name` ignoring case (or exactly one of `aliases`).

    Typed with `typed_value`; null when no key matches.
    """
    def matches(k: Column) -> Column:
        cond = F.lower(k) == F.lit(name.lower())
        for alias in aliases:
            cond = cond | (k == F.lit(alias))
        return cond

    first = F.try_element_at(F.filter(F.map_keys(record), matches), F.lit(1))
    return typed_value(F.try_element_at(record, first), data_type)


def _select_typed(records: DataFrame, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    return records.select(*[c.alias(n) for n, c in columns])


def load_addresses_mapped(payloads: DataFrame) -> DataFrame:
    """Address records with exact-case keys, renames and defaults for absent keys."""
    rec = F.col("record")
    cols = [
        ("bag_id", mapped_value(rec, "adresseerbaarObjectIdentificatie", T.StringType(), "")),
        ("straatnaam", mapped_value(rec, "openbareruimtenaam", T.StringType(), "")),
        ("huisnummer", mapped_value(rec, "huisnummer", T.IntegerType(), 0)),
        ("postcode", mapped_value(rec, "postcode", T.StringType(), "")),
        ("stad", mapped_value(rec, "woonplaatsnaam", T.StringType(), "")),
        ("gemeente", mapped_value(rec, "gemeente", T.StringType(), "")),
        ("oppervlakte", mapped_value(rec, "oppervlakte", T.DoubleType(), 0.0)),
        ("gebruiksdoelen", mapped_value(rec, "gebruiksdoelen", T.ArrayType(T.StringType()),
                                        F.array().cast("array<string>"))),
        ("status", mapped_value(rec, "status", T.StringType(), "")),
        ("bouwjaar", mapped_value(rec, "bouwjaar", T.IntegerType(), 1970)),
        ("s3_key", F.col("request_key")),
    ]
    return _select_typed(landed_records(payloads, LANDED_ADDRESSES), cols)


def load_valuations_mapped(payloads: DataFrame) -> DataFrame:
    """Valuation records with exact-case keys and defaults for absent keys."""
    rec = F.col("record")
    cols = [
        ("woz_object_nummer", F.lit(None).cast("string")),
        ("postcode", mapped_value(rec, "postcode", T.StringType(), "")),
        ("huisnummer", mapped_value(rec, "huisnummer", T.IntegerType(), 1)),
        ("woz_waarde", mapped_value(rec, "woz_waarde", T.LongType(), 0)),
        ("peildatum", mapped_value(rec, "peildatum", T.StringType(), "")),
        ("gebruikscode", F.lit(None).cast("string")),
        ("is_synthetic", F.lit(True)),
    ]
    return _select_typed(landed_records(payloads, LANDED_VALUATIONS), cols)


def load_labels_mapped(payloads: DataFrame) -> DataFrame:
    """Energy-label records with exact-case keys and defaults for absent keys."""
    rec = F.col("record")
    cols = [
        ("postcode", mapped_value(rec, "postcode", T.StringType(), "")),
        ("huisnummer", mapped_value(rec, "huisnummer", T.IntegerType(), 1)),
        ("energielabel", mapped_value(rec, "energielabel", T.StringType(), "")),
        ("energieindex", mapped_value(rec, "energieindex", T.DoubleType(), 1.0)),
        ("registratiedatum", F.lit(None).cast("string")),
        ("gebouwtype", mapped_value(rec, "gebouwtype", T.StringType(), "")),
        ("is_synthetic", F.lit(True)),
    ]
    return _select_typed(landed_records(payloads, LANDED_LABELS), cols)


def load_districts_mapped(payloads: DataFrame) -> DataFrame:
    """District records with exact-case keys; absent text is empty, absent numbers 0."""
    rec = F.col("record")
    text = ["wijk_code", "wijk_naam", "gemeente"]
    numbers = [("gemiddelde_woningwaarde", T.DoubleType()), ("gemiddeld_inkomen", T.DoubleType()),
               ("pct_eigenaar", T.DoubleType()), ("bevolkingsdichtheid", T.DoubleType()),
               ("inwoners", T.IntegerType())]
    cols = [(c, mapped_value(rec, c, T.StringType(), "")) for c in text]
    cols += [(c, mapped_value(rec, c, t, 0)) for c, t in numbers]
    cols += [("oppervlakte_km2", F.lit(None).cast("double")), ("is_synthetic", F.lit(True))]
    return _select_typed(landed_records(payloads, LANDED_DISTRICTS), cols)


def records_by_name(payloads: DataFrame, source: str, loaded_at: Column) -> DataFrame:
    """Records of one landed source bound to its raw table's columns by name, any case.

    Columns without a key are null; `loaded_at` is the given load time.
    """
    table = LANDED_TABLES[source]
    schema = schemas.RAW_TABLES[table]
    rec = F.col("record")
    aliases: dict[str, list[str]] = {}
    if source == LANDED_ADDRESSES:
        for src, dst in ADDRESS_RENAMES.items():
            aliases.setdefault(dst, []).append(src)
    cols = []
    for field in schema.fields:
        if field.name == "loaded_at":
            cols.append(loaded_at.cast(field.dataType).alias(field.name))
        else:
            cols.append(value_ignoring_case(rec, field.name, field.dataType,
                                            aliases.get(field.name, ())).alias(field.name))
    return landed_records(payloads, source).select(*cols)


def append_batches(payloads: DataFrame) -> DataFrame:
    """Landed address records of every batch (request_key), by exact field name, duplicates kept."""
    rec = F.col("record")
    fields = [
        ("adresseerbaarObjectIdentificatie", T.StringType()),
        ("openbareruimtenaam", T.StringType()),
        ("huisnummer", T.IntegerType()),
        ("postcode", T.StringType()),
        ("woonplaatsnaam", T.StringType()),
        ("gemeente", T.StringType()),
        ("oppervlakte", T.DoubleType()),
        ("gebruiksdoelen", T.ArrayType(T.StringType())),
        ("status", T.StringType()),
        ("bouwjaar", T.IntegerType()),
    ]
    cols = [("batch", F.col("request_key"))] + [(k, mapped_value(rec, k, t)) for k, t in fields]
    return _select_typed(landed_records(payloads, LANDED_ADDRESSES), cols)


def load_time() -> Column:
    """The current UTC time as a TIMESTAMP_NTZ literal, fixed for one load."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def append_mapped(store: TableStore, table: str, rows: DataFrame, loaded_at: Column | None = None) -> None:
    """Append mapped rows to a raw table, filling its other columns with null."""
    schema = schemas.RAW_TABLES[table]
    loaded_at = load_time() if loaded_at is None else loaded_at
    store.create_if_absent(table, schema)
    cols = []
    for field in schema.fields:
        if field.name == "loaded_at":
            cols.append(loaded_at.cast(field.dataType).alias(field.name))
        elif field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    store.append(table, rows.select(*cols))


def raw_load_by_name(payloads: DataFrame, store: TableStore, loaded_at: Column | None = None) -> DataFrame:
    """Append every landed record to its raw table, binding keys by name in any case.

    Raw tables are created when absent. Returns one row per landed source with
    the records appended and the bodies skipped for not being JSON objects.
    """
    loaded_at = load_time() if loaded_at is None else loaded_at
    for source, table in LANDED_TABLES.items():
        store.create_if_absent(table, schemas.RAW_TABLES[table])
        store.append(table, records_by_name(payloads, source, loaded_at))
    parsed = payloads.where(F.col("source").isin(list(LANDED_TABLES))).select(
        "source", parse_record(F.col("body")).isNotNull().alias("ok")
    )
    counts = parsed.groupBy("source").agg(
        F.count_if(F.col("ok")).alias("n_loaded"), F.count_if(~F.col("ok")).alias("n_skipped")
    )
    sources = payloads.sparkSession.createDataFrame([(s,) for s in LANDED_TABLES], "source string")
    return sources.join(F.broadcast(counts), "source", "left").select(
        "source",
        F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
        F.coalesce("n_skipped", F.lit(0)).cast("bigint").alias("n_skipped"),
    )
