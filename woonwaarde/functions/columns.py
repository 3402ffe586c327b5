"""Scalar column helpers.

Each helper returns a Column expression made of JVM built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Energy label to score, best label first (A+++ scores 10, G scores 1).
LABEL_SCORES = {
    "A+++": 10, "A++": 9, "A+": 8, "A": 7, "B": 6,
    "C": 5, "D": 4, "E": 3, "F": 2, "G": 1,
}

# Use classes of the address register, by priority: the first one an
# address's use list contains decides its class.
USAGE_PRIORITY = [
    ("woonfunctie", "wonen"),
    ("kantoorfunctie", "kantoor"),
    ("winkelfunctie", "winkel"),
    ("industriefunctie", "industrie"),
]
USAGE_OTHER = "overig"
USAGE_CLASSES = ["wonen", "kantoor", "winkel", "industrie", "overig"]

# Tax-register use codes.
USAGE_CODES = {"1000": "wonen", "2000": "bedrijf", "3000": "overig"}
USAGE_CODE_UNKNOWN = "onbekend"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_postcode(c) -> Column:
    """Remove every space (tabs are kept) and upper-case."""
    return F.upper(F.replace(_col(c), F.lit(" "), F.lit("")))


def postcode_prefix(c) -> Column:
    """First four characters of a postcode, digits or not."""
    return F.substring(_col(c), 1, 4)


def in_range(c, lo, hi) -> Column:
    """Value when inside [lo, hi], else null; NaN gives null."""
    col = _col(c)
    # NaN sorts above every number in Spark, so `between` is false for it.
    return F.when(col.between(lo, hi), col)


def energy_label_score(c, default=None) -> Column:
    """Score of an energy label text; unknown or null labels give `default`."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(LABEL_SCORES.items())])
    score = F.try_element_at(mapping, _col(c))
    return score if default is None else F.coalesce(score, F.lit(default))


def classify_usage(c) -> Column:
    """Use class of a use list by priority, not by array order."""
    arr = _col(c)
    expr = None
    for value, label in USAGE_PRIORITY:
        cond = F.array_contains(arr, F.lit(value))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(USAGE_OTHER))


def decode_usage_code(c) -> Column:
    """Known use codes to their class; null to `onbekend`; other codes pass through."""
    col = _col(c)
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(USAGE_CODES.items())])
    return F.coalesce(F.try_element_at(mapping, col), col, F.lit(USAGE_CODE_UNKNOWN))


def one_hot(c, value: str) -> Column:
    """1 when the column equals `value`, else 0 (null gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def safe_log(c) -> Column:
    """Natural log; zero or negative input gives null."""
    col = _col(c)
    return F.when(col > 0, F.log(col.cast("double")))


def zero_to_null(c) -> Column:
    col = _col(c)
    return F.when(col != 0, col)


def building_age(year_col, as_of_year: int) -> Column:
    """`as_of_year` minus a (validated) year built; null stays null."""
    return (F.lit(as_of_year) - _col(year_col)).cast("int")


def round_money(c) -> Column:
    """Truncate toward zero, then round to thousands with ties to even."""
    return F.bround(_col(c).cast("double").cast("long"), -3).cast("long")


def hash_key(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(_col(c), 256)


def clamp(c, lo, hi) -> Column:
    """Limit to [lo, hi]; a missing value stays missing."""
    col = _col(c)
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def utc_wall_clock(ts_col) -> Column:
    """An instant as UTC date and time without zone, whatever the session's time zone."""
    seconds = (F.unix_micros(_col(ts_col)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def month_key(ts_col) -> Column:
    """UTC month of an instant as yyyyMM text."""
    return F.replace(F.substring(utc_wall_clock(ts_col).cast("string"), 1, 7), F.lit("-"), F.lit(""))


def iso_utc_text(utc_col) -> Column:
    """ISO-8601 text ending in Z, with microseconds, of a UTC date and time without zone."""
    text = F.replace(_col(utc_col).cast("string"), F.lit(" "), F.lit("T"))
    dotted = F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit(".")))
    return F.concat(F.rpad(dotted, 26, "0"), F.lit("Z"))


def json_object(text_col) -> Column:
    """A text that is exactly one JSON object as a map of its values' text; anything else gives null.

    Spark's parser stops after the first value. So the text is read as the only
    element of an array and as a field with another one behind it: only a single
    whole value fits both.
    """
    text, strict = _col(text_col), {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    followed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}')), "whole boolean", strict)
    return F.when((F.size(listed) == 1) & F.coalesce(followed["whole"], F.lit(False)), listed[0])
