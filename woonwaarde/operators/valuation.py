"""Valuation of admitted requests: features, rule-based or model estimate, band and comparables.

The service values one request at a time; these operators value a whole
table of requests in one shuffle-free plan (lookups are small, keyed by
postcode prefix, and joined by Spark's size-checked broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde.config import DEFAULT, Settings
from woonwaarde.functions import columns as C

MODEL_FEATURES = [
    "oppervlakte_m2", "oppervlakte_log", "energielabel_score", "is_wonen", "is_kantoor",
    "is_winkel", "postcode_4digit_encoded", "n_properties_in_postcode",
]

# Defaults used when serving meets a prefix the saved lookups do not know.
UNSEEN_PREFIX_ENCODED = 100
UNSEEN_PREFIX_COUNT = 80
SERVING_LABEL_DEFAULT = 5

FACTOR = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])
COMPARABLE = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("oppervlakte_m2", T.DoubleType()),
    T.StructField("energielabel", T.StringType()),
    T.StructField("estimated_price", T.LongType()),
    T.StructField("price_per_m2", T.LongType()),
])
RULE_MODEL_VERSION = "demo_v0"


def request_features(
    valid_requests: DataFrame,
    frequency_lookup: DataFrame | None = None,
    count_lookup: DataFrame | None = None,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """The model's features for each valid request.

    `frequency_lookup` holds (postcode_4digit, postcode_4digit_encoded) and
    `count_lookup` (postcode_4digit, n_properties_in_postcode), both fitted on
    training rows. Unseen prefixes, or no lookups, give 100 and 80.
    """
    pc = C.normalize_postcode("postcode")
    use = F.coalesce(F.col("gebruiksdoel"), F.lit("wonen"))
    df = valid_requests.select(
        "request_id",
        "oppervlakte_m2",
        C.postcode_prefix(pc).alias("_prefix"),
        F.log(F.col("oppervlakte_m2")).alias("oppervlakte_log"),
        serving_label_score(F.col("energielabel")).alias("energielabel_score"),
        C.one_hot(use, "wonen").alias("is_wonen"),
        C.one_hot(use, "kantoor").alias("is_kantoor"),
        C.one_hot(use, "winkel").alias("is_winkel"),
    )
    if frequency_lookup is not None:
        df = df.join(frequency_lookup.withColumnRenamed("postcode_4digit", "_prefix"), "_prefix", "left")
    else:
        df = df.withColumn("postcode_4digit_encoded", F.lit(None).cast("long"))
    if count_lookup is not None:
        df = df.join(count_lookup.select("postcode_4digit", "n_properties_in_postcode")
                     .withColumnRenamed("postcode_4digit", "_prefix"), "_prefix", "left")
    else:
        df = df.withColumn("n_properties_in_postcode", F.lit(None).cast("long"))
    df = df.withColumn(
        "postcode_4digit_encoded",
        F.coalesce(F.col("postcode_4digit_encoded").cast("long"), F.lit(UNSEEN_PREFIX_ENCODED).cast("long")),
    ).withColumn(
        "n_properties_in_postcode",
        F.coalesce(F.col("n_properties_in_postcode").cast("long"), F.lit(UNSEEN_PREFIX_COUNT).cast("long")),
    )
    known = set(df.columns)
    out = ["request_id"] + [
        F.col(f) if f in known else F.lit(0).cast("double").alias(f) for f in features
    ]
    return df.select(*out)


def band(estimate: Column, area: Column, settings: Settings = DEFAULT) -> list[Column]:
    """Rounded estimate, low and high band and price per square metre from an unrounded estimate."""
    est = C.round_money(estimate)
    return [
        est.alias("estimated_value"),
        C.round_money(F.lit(settings.band_low) * est).alias("confidence_low"),
        C.round_money(F.lit(settings.band_high) * est).alias("confidence_high"),
        (est / area).cast("long").alias("price_per_m2"),
    ]


def rule_based_estimate(area: Column, score: Column, settings: Settings = DEFAULT) -> Column:
    """(area x rate) x (score / 6), truncated toward zero."""
    return ((area * F.lit(settings.rule_rate_per_m2)) * (score / F.lit(6.0))).cast("long")


def serving_label_score(label: Column) -> Column:
    """Label score as serving computes it: trimmed, upper-cased, unknown or null scores 5."""
    return C.energy_label_score(F.upper(F.trim(label)), SERVING_LABEL_DEFAULT).cast("double")


def with_rule_based_value(requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add raw_estimate and the rounded band columns to request rows."""
    raw = rule_based_estimate(F.col("oppervlakte_m2"), serving_label_score(F.col("energielabel")), settings)
    return requests.select("*", raw.alias("raw_estimate"), *band(raw, F.col("oppervlakte_m2"), settings))


def valuate_rule_based(served: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rule-based value of served requests (the request columns must be present)."""
    return with_rule_based_value(served, settings).select(
        "request_id", "raw_estimate", "estimated_value", "confidence_low", "confidence_high", "price_per_m2"
    )


def scaled_comparables(estimate: Column, area: Column, postcode: Column, label: Column,
                       plan: Column) -> Column:
    """Two scaled copies of the subject for pro and enterprise plans, else an empty array.

    These are arithmetic variants of the request itself, not market comparables.
    """
    def variant(area_factor: float, price_factor: float, lbl: Column) -> Column:
        price = estimate.cast("double") * F.lit(price_factor)
        scaled_area = area * F.lit(area_factor)
        return F.struct(
            postcode.alias("postcode"),
            F.round(scaled_area, 1).alias("oppervlakte_m2"),
            lbl.alias("energielabel"),
            C.round_money(price).alias("estimated_price"),
            (price / scaled_area).cast("long").alias("price_per_m2"),
        )

    own = F.when(label.isNull() | (label == ""), F.lit("B")).otherwise(label)
    pair = F.array(variant(0.92, 0.95, F.lit("C")), variant(1.08, 1.05, own))
    empty = F.array().cast(T.ArrayType(COMPARABLE))
    return F.when(plan.isin("pro", "enterprise"), pair).otherwise(empty)


def responses(
    served: DataFrame,
    valued: DataFrame,
    factors: Column | None = None,
    model_version: str = RULE_MODEL_VERSION,
    valued_at: Column | None = None,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Assemble the valuation response per served request.

    `served` holds request columns and plan; `valued` holds request_id and
    estimated_value, confidence_low, confidence_high, price_per_m2.
    """
    ts = C.iso_utc_text(C.utc_wall_clock(F.current_timestamp() if valued_at is None else valued_at))
    top = factors if factors is not None else F.array().cast(T.ArrayType(FACTOR))
    j = served.join(valued, "request_id")
    return j.select(
        "request_id", "estimated_value", "confidence_low", "confidence_high",
        F.lit(settings.confidence_level_pct).alias("confidence_level_pct"),
        "price_per_m2",
        top.alias("top_factors"),
        scaled_comparables(
            F.col("estimated_value"), F.col("oppervlakte_m2"), F.col("postcode"),
            F.col("energielabel"), F.col("plan"),
        ).alias("comparable_properties"),
        F.lit(model_version).alias("model_version"),
        "plan",
        ts.alias("timestamp"),
    )


def backtest(sales: DataFrame, valued_by=None, settings: Settings = DEFAULT) -> DataFrame:
    """Value recorded sales as home requests and measure each error against the sale price.

    `valued_by` adds an `estimated_value` column to a table of request rows;
    the default is the rule-based value. Repeated sales each count.
    """
    from woonwaarde.operators.usage import request_errors

    req = sales.withColumn("gebruiksdoel", F.lit("wonen"))
    kept = req.where(
        (F.size(request_errors(settings)) == 0)
        & F.col("sale_price").isNotNull() & (F.col("sale_price") > 0)
    )
    valued = with_rule_based_value(kept, settings) if valued_by is None else valued_by(kept)
    err = F.abs(F.col("sale_price") - F.col("estimated_value"))
    return valued.select(
        "postcode", "huisnummer", "oppervlakte_m2", "energielabel", "bouwjaar", "sale_price", "sale_date",
        F.col("estimated_value").alias("avm_prediction"),
        err.alias("absolute_error"),
        (err.cast("double") / F.col("sale_price") * 100.0).alias("pct_error"),
    )
