"""Staging: clean each raw register into a typed, normalised view.

Staging never removes repeats; `operators.latest` keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.config import DEFAULT, Settings
from woonwaarde.functions import columns as C


def stg_addresses(bag: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Address loads with a normalised postcode, valid area and year, use class and age.

    Rows lacking `bag_id` or `postcode` are dropped; empty strings pass.
    """
    pc = C.normalize_postcode("postcode")
    year = C.in_range("bouwjaar", settings.year_min, settings.year_max)
    return (
        bag.where(F.col("bag_id").isNotNull() & F.col("postcode").isNotNull())
        .select(
            "bag_id",
            "straatnaam",
            "huisnummer",
            pc.alias("postcode"),
            C.postcode_prefix(pc).alias("postcode_4digit"),
            "stad",
            "gemeente",
            C.in_range("oppervlakte", settings.area_min, settings.area_max).alias("oppervlakte_m2"),
            C.classify_usage("gebruiksdoelen").alias("gebruiksdoel"),
            year.alias("bouwjaar"),
            C.building_age(year, settings.as_of.year).alias("leeftijd_jaar"),
            "status",
            "loaded_at",
        )
    )


def stg_valuations(woz: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valuations in the plausible range with a normalised postcode and decoded use code."""
    pc = C.normalize_postcode("postcode")
    return (
        woz.where(
            F.col("woz_waarde").between(settings.woz_min, settings.woz_max)
            & F.col("postcode").isNotNull()
        )
        .select(
            "woz_object_nummer",
            pc.alias("postcode"),
            C.postcode_prefix(pc).alias("postcode_4digit"),
            "huisnummer",
            "woz_waarde",
            "peildatum",
            C.decode_usage_code("gebruikscode").alias("gebruikscategorie"),
            F.log(F.col("woz_waarde").cast("double")).alias("woz_waarde_log"),
            "is_synthetic",
            "loaded_at",
        )
    )


def stg_energy_labels(ep: DataFrame) -> DataFrame:
    """Labels trimmed and upper-cased, with their score; unknown labels keep a null score."""
    pc = C.normalize_postcode("postcode")
    label = F.upper(F.trim(F.col("energielabel")))
    return (
        ep.where(F.col("energielabel").isNotNull() & F.col("postcode").isNotNull())
        .select(
            pc.alias("postcode"),
            C.postcode_prefix(pc).alias("postcode_4digit"),
            "huisnummer",
            label.alias("energielabel"),
            C.energy_label_score(label).cast("int").alias("energielabel_score"),
            "energieindex",
            "registratiedatum",
            "gebouwtype",
            "is_synthetic",
            "loaded_at",
        )
    )


def stg_districts(cbs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """District statistics with trimmed text, out-of-range measures and zero population as null."""
    return (
        cbs.where(F.col("wijk_code").isNotNull())
        .select(
            F.trim("wijk_code").alias("wijk_code"),
            F.trim("wijk_naam").alias("wijk_naam"),
            F.trim("gemeente").alias("gemeente"),
            C.in_range("gemiddelde_woningwaarde", *settings.district_value_range)
            .alias("gemiddelde_woningwaarde"),
            C.in_range("gemiddeld_inkomen", *settings.district_income_range).alias("gemiddeld_inkomen"),
            C.in_range("pct_eigenaar", *settings.district_owner_range).alias("pct_eigenaar"),
            C.in_range("bevolkingsdichtheid", *settings.district_density_range)
            .alias("bevolkingsdichtheid"),
            C.zero_to_null("inwoners").alias("inwoners"),
            "oppervlakte_km2",
            "is_synthetic",
            "loaded_at",
        )
    )


def postcode_district_bridge(codes: DataFrame) -> DataFrame:
    """Four-digit postcode area to one district code (the lowest when several).

    Built as an aggregation, so it combines map-side and a hot prefix never
    lands in one task unreduced.
    """
    prefix = F.trim(F.replace(F.col("postcode_code"), F.lit("PC"), F.lit("")))
    return (
        codes.where(F.col("postcode_code").startswith("PC"))
        .select(prefix.alias("postcode_4digit"), F.trim("wijk_code").alias("wijk_code"))
        .where(
            F.col("postcode_4digit").isNotNull() & (F.col("postcode_4digit") != "")
            & F.col("wijk_code").isNotNull() & (F.col("wijk_code") != "")
        )
        .groupBy("postcode_4digit")
        .agg(F.min("wijk_code").alias("wijk_code"))
    )
