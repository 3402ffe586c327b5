"""Column -> Column helpers built from Spark's built-in functions."""

from woonwaarde.functions.columns import (
    LABEL_SCORES,
    building_age,
    clamp,
    classify_usage,
    decode_usage_code,
    energy_label_score,
    hash_key,
    in_range,
    iso_utc_text,
    json_object,
    month_key,
    normalize_postcode,
    one_hot,
    postcode_prefix,
    round_money,
    safe_log,
    zero_to_null,
)

__all__ = [
    "LABEL_SCORES",
    "building_age",
    "clamp",
    "classify_usage",
    "decode_usage_code",
    "energy_label_score",
    "hash_key",
    "in_range",
    "iso_utc_text",
    "json_object",
    "month_key",
    "normalize_postcode",
    "one_hot",
    "postcode_prefix",
    "round_money",
    "safe_log",
    "zero_to_null",
]
