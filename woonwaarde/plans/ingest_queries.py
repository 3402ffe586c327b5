"""Source-ingest results as functions of (spark, data_dir).

All of them read the landed source responses in `api_payloads`. Jobs that
write (raw loads, landing files) write under a new folder inside the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from woonwaarde import schemas
from woonwaarde.sources import landed, landing, payloads
from woonwaarde.sources.tables import new_run_dir, read_table
from woonwaarde.sources.warehouse import TableStore

ENERGY_LABEL_COLUMNS = ["postcode", "huisnummer", "energielabel", "energieindex",
                        "registratiedatum", "gebouwtype", "http_status"]


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_payloads")


def address_register_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.address_register_extract(_payloads(spark, data_dir))


def energy_label_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.energy_label_extract(_payloads(spark, data_dir)).select(*ENERGY_LABEL_COLUMNS)


def energy_label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.energy_label_rejects(_payloads(spark, data_dir))


def district_stats_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.district_stats_extract(_payloads(spark, data_dir))


def parcel_features_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parcel_features_flatten(_payloads(spark, data_dir))


def _appended(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append mapped records to the raw table in a new store and return them as stored."""
    store = TableStore(spark, new_run_dir(spark, "mapped-load"))
    landed.append_mapped(store, table, rows)
    return store.read(table, schemas.RAW_TABLES[table]).select(*rows.columns)


def load_addresses_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, "bag_adressen", landed.load_addresses_mapped(_payloads(spark, data_dir)))


def load_valuations_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, "woz_waarden", landed.load_valuations_mapped(_payloads(spark, data_dir)))


def load_labels_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, "ep_online_labels", landed.load_labels_mapped(_payloads(spark, data_dir)))


def load_districts_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, "cbs_wijk_data", landed.load_districts_mapped(_payloads(spark, data_dir)))


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.append_batches(_payloads(spark, data_dir))


def raw_load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed records to fresh raw tables and return the per-source counts."""
    store = TableStore(spark, new_run_dir(spark, "raw-load"))
    return landed.raw_load_by_name(_payloads(spark, data_dir), store)


def landing_batches(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame, bool]]:
    """The three extracted batches the landing zone receives: (source, rows, by municipality)."""
    src = _payloads(spark, data_dir)
    return [
        ("bag", payloads.address_register_extract(src), True),
        ("ep_online", payloads.energy_label_extract(src), True),
        ("cbs", payloads.district_stats_extract(src), False),
    ]


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracted batches under a new landing root; one row per file written."""
    root = new_run_dir(spark, "landing")
    return landing.landing_write(spark, landing_batches(spark, data_dir), root)
