"""Declared schemas of the raw tables and landed payloads."""

from __future__ import annotations

from pyspark.sql import types as T

BAG_ADRESSEN = T.StructType([
    T.StructField("bag_id", T.StringType()),
    T.StructField("straatnaam", T.StringType()),
    T.StructField("huisnummer", T.IntegerType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("stad", T.StringType()),
    T.StructField("gemeente", T.StringType()),
    T.StructField("oppervlakte", T.DoubleType()),
    T.StructField("gebruiksdoelen", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("bouwjaar", T.IntegerType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("s3_key", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

WOZ_WAARDEN = T.StructType([
    T.StructField("woz_object_nummer", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("huisnummer", T.IntegerType()),
    T.StructField("woz_waarde", T.LongType()),
    T.StructField("peildatum", T.StringType()),
    T.StructField("gebruikscode", T.StringType()),
    T.StructField("is_synthetic", T.BooleanType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

EP_ONLINE_LABELS = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("huisnummer", T.IntegerType()),
    T.StructField("energielabel", T.StringType()),
    T.StructField("energieindex", T.DoubleType()),
    T.StructField("registratiedatum", T.StringType()),
    T.StructField("gebouwtype", T.StringType()),
    T.StructField("is_synthetic", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CBS_WIJK_DATA = T.StructType([
    T.StructField("wijk_code", T.StringType()),
    T.StructField("wijk_naam", T.StringType()),
    T.StructField("gemeente", T.StringType()),
    T.StructField("gemiddelde_woningwaarde", T.DoubleType()),
    T.StructField("gemiddeld_inkomen", T.DoubleType()),
    T.StructField("pct_eigenaar", T.DoubleType()),
    T.StructField("bevolkingsdichtheid", T.DoubleType()),
    T.StructField("inwoners", T.IntegerType()),
    T.StructField("oppervlakte_km2", T.DoubleType()),
    T.StructField("is_synthetic", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CBS_POSTCODE_CODES = T.StructType([
    T.StructField("postcode_code", T.StringType()),
    T.StructField("wijk_code", T.StringType()),
    T.StructField("gemeente", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

POSTCODE_POSITIES = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

OSM_ELEMENTS = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("nodes", T.ArrayType(T.LongType())),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
])

API_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("gemeente", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Envelope of a Kafka record as Spark's Kafka source delivers it.
KAFKA_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

VALUATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("api_key", T.StringType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("huisnummer", T.IntegerType()),
    T.StructField("oppervlakte_m2", T.DoubleType()),
    T.StructField("gebruiksdoel", T.StringType()),
    T.StructField("energielabel", T.StringType()),
    T.StructField("bouwjaar", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

API_KEYS = T.StructType([
    T.StructField("key_hash", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

OBSERVED_SALES = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("huisnummer", T.IntegerType()),
    T.StructField("oppervlakte_m2", T.DoubleType()),
    T.StructField("energielabel", T.StringType()),
    T.StructField("bouwjaar", T.IntegerType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("sale_date", T.TimestampNTZType()),
])

# Sale record inside a Kafka value.
SALE_EVENT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("bag_id", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("stad", T.StringType()),
    T.StructField("oppervlakte_m2", T.DoubleType()),
    T.StructField("energielabel", T.StringType()),
    T.StructField("gebruiksdoel", T.StringType()),
    T.StructField("transaction_price", T.LongType()),
    T.StructField("model_price", T.LongType()),
    T.StructField("price_deviation_pct", T.DoubleType()),
    T.StructField("transaction_timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
])

TRANSACTIONS_STREAM = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("bag_id", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("stad", T.StringType()),
    T.StructField("oppervlakte_m2", T.DoubleType()),
    T.StructField("energielabel", T.StringType()),
    T.StructField("gebruiksdoel", T.StringType()),
    T.StructField("transaction_price", T.LongType()),
    T.StructField("model_price", T.LongType()),
    T.StructField("price_deviation_pct", T.DoubleType()),
    T.StructField("transaction_timestamp", T.TimestampNTZType()),
    T.StructField("kafka_consumed_at", T.TimestampNTZType()),
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

RAW_TABLES = {
    "bag_adressen": BAG_ADRESSEN,
    "woz_waarden": WOZ_WAARDEN,
    "ep_online_labels": EP_ONLINE_LABELS,
    "cbs_wijk_data": CBS_WIJK_DATA,
    "transactions_stream": TRANSACTIONS_STREAM,
}

INPUT_TABLES = {
    "bag_adressen": BAG_ADRESSEN,
    "woz_waarden": WOZ_WAARDEN,
    "ep_online_labels": EP_ONLINE_LABELS,
    "cbs_wijk_data": CBS_WIJK_DATA,
    "cbs_postcode_codes": CBS_POSTCODE_CODES,
    "postcode_posities": POSTCODE_POSITIES,
    "osm_elements": OSM_ELEMENTS,
    "api_payloads": API_PAYLOADS,
    "sale_events": KAFKA_ENVELOPE,
    "valuation_requests": VALUATION_REQUESTS,
    "api_keys": API_KEYS,
    "observed_sales": OBSERVED_SALES,
}
