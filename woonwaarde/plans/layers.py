"""The feature-build layers as lazy DataFrames over a folder of input tables.

`FeatureLayers(spark, data_dir)` exposes every staged, latest, enriched and
mart DataFrame as a property. Nothing runs until an action; Catalyst sees the
whole plan, pushes filters and prunes columns down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from woonwaarde.config import DEFAULT, Settings
from woonwaarde.operators import features, latest, staging
from woonwaarde.sources.tables import read_table


class FeatureLayers:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                 use_bridge: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.use_bridge = use_bridge

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stg_addresses(self) -> DataFrame:
        return staging.stg_addresses(self.table("bag_adressen"), self.settings)

    @cached_property
    def stg_valuations(self) -> DataFrame:
        return staging.stg_valuations(self.table("woz_waarden"), self.settings)

    @cached_property
    def stg_energy_labels(self) -> DataFrame:
        return staging.stg_energy_labels(self.table("ep_online_labels"))

    @cached_property
    def stg_districts(self) -> DataFrame:
        return staging.stg_districts(self.table("cbs_wijk_data"), self.settings)

    @cached_property
    def bridge(self) -> DataFrame:
        return staging.postcode_district_bridge(self.table("cbs_postcode_codes"))

    @cached_property
    def latest_addresses(self) -> DataFrame:
        return latest.latest_addresses(self.stg_addresses)

    @cached_property
    def latest_valuations(self) -> DataFrame:
        return latest.latest_valuations(self.stg_valuations)

    @cached_property
    def latest_energy_labels(self) -> DataFrame:
        return latest.latest_energy_labels(self.stg_energy_labels)

    @cached_property
    def latest_districts(self) -> DataFrame:
        return latest.latest_districts(self.stg_districts)

    @cached_property
    def postcode_stats(self) -> DataFrame:
        return features.postcode_stats(self.latest_valuations)

    @cached_property
    def properties_enriched(self) -> DataFrame:
        return features.properties_enriched(
            self.latest_addresses,
            self.latest_valuations,
            self.latest_energy_labels,
            self.postcode_stats,
            self.latest_districts,
            self.bridge if self.use_bridge else None,
        )

    @cached_property
    def global_medians(self) -> DataFrame:
        return features.global_medians(self.properties_enriched)

    @cached_property
    def mart_features(self) -> DataFrame:
        return features.mart_features(self.properties_enriched, self.global_medians)
