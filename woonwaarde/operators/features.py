"""The enriched address table, postcode statistics, global medians and the feature mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.functions import columns as C

DISTRICT_MEASURES = {
    # district column -> enriched column
    "gemiddelde_woningwaarde": "wijk_gemiddelde_waarde",
    "gemiddeld_inkomen": "wijk_gemiddeld_inkomen",
    "pct_eigenaar": "wijk_pct_eigenaar",
    "bevolkingsdichtheid": "wijk_bevolkingsdichtheid",
}


def postcode_stats(latest_valuations: DataFrame) -> DataFrame:
    """Exact median valuation and valuation count per four-digit postcode area.

    Aggregated before any join, so the join that attaches it meets one row
    per prefix. `median` keeps one counter per distinct value of a group,
    which stays small for valuations (they repeat heavily); for very large,
    high-cardinality groups use `approx_postcode_medians`.
    """
    return latest_valuations.groupBy("postcode_4digit").agg(
        F.median(F.col("woz_waarde").cast("double")).alias("median_woz_in_postcode"),
        F.count(F.lit(1)).alias("n_properties_in_postcode"),
    )


def approx_postcode_medians(latest_valuations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per prefix with a bounded rank error.

    `percentile_approx` with accuracy A has rank error at most n / A, so the
    default keeps the error well inside one percent of the group size while
    using a fixed-size sketch per group.
    """
    return latest_valuations.groupBy("postcode_4digit").agg(
        F.percentile_approx(F.col("woz_waarde").cast("double"), 0.5, accuracy)
        .cast("double").alias("approx_median_woz"),
        F.count(F.lit(1)).alias("n_properties_in_postcode"),
    )


def properties_enriched(
    latest_addresses: DataFrame,
    latest_valuations: DataFrame,
    latest_labels: DataFrame,
    stats: DataFrame,
    latest_districts: DataFrame,
    bridge: DataFrame | None,
) -> DataFrame:
    """Each valid address with its valuation, postcode statistics, label and district.

    The valuation and label joins share the key (postcode, huisnummer), so
    the second reuses the first's hash partitioning. The prefix tables and
    districts are small by construction (one row per prefix or district)
    and Spark broadcasts them when their measured size allows; AQE splits a
    skewed address partition if one address is heavily repeated.
    """
    addr = latest_addresses.where(F.col("oppervlakte_m2").isNotNull()).alias("a")
    woz = latest_valuations.select(
        "postcode", "huisnummer", "woz_waarde", "woz_waarde_log",
        F.col("peildatum").alias("woz_peildatum"), "gebruikscategorie",
    )
    ep = latest_labels.select(
        "postcode", "huisnummer", "energielabel", "energielabel_score", "energieindex", "gebouwtype"
    )
    districts = latest_districts.select(
        "wijk_code",
        "wijk_naam",
        *[F.col(k).alias(v) for k, v in DISTRICT_MEASURES.items()],
    )
    keys = ["postcode", "huisnummer"]
    joined = addr.join(woz, keys, "left").join(ep, keys, "left").join(stats, "postcode_4digit", "left")
    if bridge is not None:
        joined = joined.join(bridge, "postcode_4digit", "left").join(districts, "wijk_code", "left")
    else:
        # Without a bridge, join on the district code's first four characters.
        d = districts.withColumn("_code4", F.substring("wijk_code", 1, 4))
        joined = joined.join(d, joined["postcode_4digit"] == d["_code4"], "left").drop("_code4")
    return joined.select(
        "bag_id", "straatnaam", "huisnummer", "postcode", "postcode_4digit", "stad", "gemeente",
        "gebruiksdoel", "oppervlakte_m2", "bouwjaar", "leeftijd_jaar", "status",
        "woz_waarde", "woz_waarde_log", "woz_peildatum", "gebruikscategorie",
        "median_woz_in_postcode", "n_properties_in_postcode",
        "energielabel", "energielabel_score", "energieindex", "gebouwtype",
        "wijk_code", "wijk_naam", "wijk_gemiddelde_waarde", "wijk_gemiddeld_inkomen",
        "wijk_pct_eigenaar", "wijk_bevolkingsdichtheid",
        F.col("woz_waarde").isNull().cast("int").alias("is_woz_missing"),
        F.col("energielabel").isNull().cast("int").alias("is_ep_missing"),
        F.col("wijk_code").isNull().cast("int").alias("is_cbs_missing"),
    )


GLOBAL_MEDIANS = {
    # output column -> enriched column
    "median_energielabel_score": "energielabel_score",
    "median_oppervlakte": "oppervlakte_m2",
    "median_wijk_inkomen": "wijk_gemiddeld_inkomen",
    "median_wijk_waarde": "wijk_gemiddelde_waarde",
    "median_wijk_pct_eigenaar": "wijk_pct_eigenaar",
    "median_bevolkingsdichtheid": "wijk_bevolkingsdichtheid",
}


def global_medians(enriched: DataFrame) -> DataFrame:
    """One row of six exact medians over valued rows, nulls ignored."""
    return enriched.where(F.col("woz_waarde").isNotNull()).agg(
        *[F.median(F.col(src).cast("double")).alias(out) for out, src in GLOBAL_MEDIANS.items()]
    )


def mart_features(enriched: DataFrame, medians: DataFrame, created_at=None) -> DataFrame:
    """The model feature table: one row per valued address, gaps filled with global medians.

    `medians` is a single row; it is attached with a broadcast join, which
    Spark plans as a broadcast nested-loop join over one row.
    """
    created = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    base = enriched.where(F.col("woz_waarde").isNotNull() & F.col("oppervlakte_m2").isNotNull())
    m = F.broadcast(medians)
    j = base.crossJoin(m)
    return j.select(
        "bag_id", "straatnaam", "huisnummer", "postcode", "postcode_4digit", "stad", "gemeente",
        F.col("woz_waarde").alias("target_price"),
        F.log(F.col("woz_waarde").cast("double")).alias("target_price_log"),
        "woz_peildatum",
        "oppervlakte_m2",
        F.log(F.col("oppervlakte_m2")).alias("oppervlakte_log"),
        "bouwjaar", "leeftijd_jaar", "gebruiksdoel",
        C.one_hot("gebruiksdoel", "wonen").alias("is_wonen"),
        C.one_hot("gebruiksdoel", "kantoor").alias("is_kantoor"),
        C.one_hot("gebruiksdoel", "winkel").alias("is_winkel"),
        "energielabel",
        F.coalesce(F.col("energielabel_score").cast("double"), F.col("median_energielabel_score"))
        .alias("energielabel_score"),
        "energieindex", "gebouwtype",
        F.coalesce("wijk_gemiddeld_inkomen", "median_wijk_inkomen").alias("wijk_gemiddeld_inkomen"),
        F.coalesce("wijk_gemiddelde_waarde", "median_wijk_waarde").alias("wijk_gemiddelde_waarde"),
        F.coalesce("wijk_pct_eigenaar", "median_wijk_pct_eigenaar").alias("wijk_pct_eigenaar"),
        F.coalesce("wijk_bevolkingsdichtheid", "median_bevolkingsdichtheid")
        .alias("wijk_bevolkingsdichtheid"),
        "n_properties_in_postcode", "median_woz_in_postcode",
        F.lit(None).cast("double").alias("dist_centrum_m"),
        F.lit(None).cast("double").alias("dist_station_m"),
        F.lit(None).cast("double").alias("dist_water_m"),
        F.lit(None).cast("int").alias("n_shops_500m"),
        F.lit(None).cast("int").alias("n_schools_1km"),
        "is_woz_missing", "is_ep_missing", "is_cbs_missing",
        created.alias("feature_created_at"),
    )
