"""Keep the newest row per key.

Implemented as a `max` over a struct whose fields are the ordering columns
followed by every other column. Struct comparison goes field by field with
nulls lowest, which is exactly "newest first, then greatest remaining
columns". Being an aggregation, it is combined map-side before the shuffle,
so a key holding a large share of the rows never reaches one task as a
whole group (a window `row_number` would sort that group in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per `keys`: greatest by `order`, then by the remaining columns in column order."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)]
    out += [F.col(f"_best._r{i}").alias(c) for i, c in enumerate(rest)]
    return best.select(*out).select(*df.columns)


def latest_addresses(stg_addresses: DataFrame) -> DataFrame:
    """Newest staged row per `bag_id` by `loaded_at`."""
    return latest_per_key(stg_addresses, ["bag_id"], ["loaded_at"])


def latest_valuations(stg_valuations: DataFrame) -> DataFrame:
    """Newest staged valuation per address: latest `peildatum`, then `loaded_at`."""
    return latest_per_key(stg_valuations, ["postcode", "huisnummer"], ["peildatum", "loaded_at"])


def latest_energy_labels(stg_labels: DataFrame) -> DataFrame:
    """Newest staged label per address: latest `registratiedatum` text, then `loaded_at`."""
    return latest_per_key(stg_labels, ["postcode", "huisnummer"], ["registratiedatum", "loaded_at"])


def latest_districts(stg_districts: DataFrame) -> DataFrame:
    """Newest staged row per district code by `loaded_at`."""
    return latest_per_key(stg_districts, ["wijk_code"], ["loaded_at"])
