"""Admission of logged valuation requests: validity, caller plan, rate limit and monthly quota.

The service answers each request in one of five ways; here the whole request
log is admitted at once, as a table, with the same rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woonwaarde.config import DEFAULT, Settings
from woonwaarde.functions import columns as C
from woonwaarde.operators.ranking import count_groups, groups_past_limit, number_past_limit, number_within_groups
from woonwaarde.sources.tables import new_run_dir

REQUEST_FIELDS = ["postcode", "huisnummer", "oppervlakte_m2", "bouwjaar"]

#: Columns of a request that its valuation needs.
VALUED_FIELDS = ["postcode", "huisnummer", "oppervlakte_m2", "gebruiksdoel", "energielabel", "bouwjaar"]


def request_errors(settings: Settings = DEFAULT) -> Column:
    """Names of the failed request fields, in field order; empty when valid."""
    lo_n, hi_n = settings.request_number_range
    lo_a, hi_a = settings.request_area_exclusive
    num = F.col("huisnummer")
    area = F.col("oppervlakte_m2")
    year = F.col("bouwjaar")
    checks = [
        F.when(F.col("postcode").isNull(), F.lit("postcode")),
        F.when(num.isNull() | ~num.between(lo_n, hi_n), F.lit("huisnummer")),
        F.when(area.isNull() | ~((area > lo_a) & (area < hi_a)), F.lit("oppervlakte_m2")),
        F.when(year.isNotNull() & ~year.between(settings.year_min, settings.year_max), F.lit("bouwjaar")),
    ]
    return F.array_compact(F.array(*checks))


def validate_requests(requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per request: is_valid, the failed fields and the use (wonen when absent)."""
    errors = request_errors(settings)
    return requests.select(
        "request_id",
        (F.size(errors) == 0).alias("is_valid"),
        errors.alias("errors"),
        F.coalesce(F.col("gebruiksdoel"), F.lit("wonen")).alias("gebruiksdoel"),
    )


def with_callers(requests: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Add key_hash, authorised, plan and is_demo to requests that have an `api_key`.

    A registered hash gives its stored plan (free when null); an unregistered
    `demo_` key gives pro; anything else is unauthorised. The key table is
    joined on the hash; Spark broadcasts it when its measured size allows.
    """
    key = F.col("api_key")
    hashed = F.when(key.isNotNull() & (key != ""), C.hash_key(key))
    keys = api_keys.select("key_hash", F.col("plan").alias("_plan"), F.lit(True).alias("_registered"))
    j = requests.withColumn("key_hash", hashed).join(keys, "key_hash", "left")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    demo = ~registered & F.coalesce(F.col("api_key").startswith("demo_"), F.lit(False))
    return j.select(
        *requests.columns,
        "key_hash",
        (registered | demo).alias("authorised"),
        F.when(registered, F.coalesce(F.col("_plan"), F.lit("free")))
        .when(demo, F.lit("pro"))
        .alias("plan"),
        demo.alias("is_demo"),
    )


def resolve_plans(requests: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Caller plan per request from the SHA-256 of its key; see `with_callers`."""
    return with_callers(requests.select("request_id", "api_key"), api_keys).drop("api_key")


def rate_limit_audit(requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Number each request within its client address and clock minute; flag those past the limit."""
    minute = F.date_trunc("minute", F.col("requested_at"))
    base = requests.select("request_id", "client_ip", "requested_at", minute.alias("minute_start"))
    numbered = number_within_groups(
        base,
        ["client_ip", "minute_start"],
        ["requested_at", "request_id"],
        F.date_trunc("second", F.col("requested_at")),
        out="n_in_minute",
    )
    return numbered.select(
        "request_id",
        "client_ip",
        "minute_start",
        F.col("n_in_minute").cast("int").alias("n_in_minute"),
        (F.col("n_in_minute") > settings.rate_limit_per_minute).alias("is_rate_limited"),
    )


def plan_limit(plan: Column, settings: Settings = DEFAULT) -> Column:
    """Monthly quota of a plan text; unknown plans get the default quota."""
    expr = None
    for name, limit in settings.quota_by_plan.items():
        cond = plan == F.lit(name)
        expr = F.when(cond, F.lit(limit)) if expr is None else expr.when(cond, F.lit(limit))
    return expr.otherwise(F.lit(settings.quota_default)).cast("long")


def admission_inputs(requests: DataFrame, api_keys: DataFrame, settings: Settings = DEFAULT,
                     keep: Sequence[str] = ()) -> DataFrame:
    """What the admission rules look at, for every request, in one pass over the log, and the columns `keep` beside it."""
    rows = requests.select(
        "request_id", "requested_at", "client_ip", "api_key",
        F.date_trunc("minute", F.col("requested_at")).alias("minute_start"),
        C.month_key("requested_at").alias("month"),
        (F.size(request_errors(settings)) == 0).alias("is_valid"), *keep,
    )
    return with_callers(rows, api_keys).drop("api_key")


#: What requests are counted by for the rate limit and for the quota.
RATE_GROUP, QUOTA_GROUP = ["client_ip", "minute_start"], ["key_hash", "month"]


def minute_counts(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """`ranking.count_groups` of `admission_inputs` rows by client address and clock minute."""
    return count_groups(rows, RATE_GROUP, F.lit(settings.rate_limit_per_minute))


def number_in_minute(rows: DataFrame, past: DataFrame, out: str) -> DataFrame:
    """Number `admission_inputs` rows within their client address and clock minute, as far as the rate limit asks for it."""
    return number_past_limit(rows, past, RATE_GROUP, ["requested_at", "request_id"], F.date_trunc("second", F.col("requested_at")), out)


def early_refusal(is_rate_limited: Column) -> Column:
    """Status of a request that doesn't reach the quota step; null when it does."""
    return (
        F.when(~F.col("authorised"), F.lit(401))
        .when(~F.col("is_valid"), F.lit(422))
        .when(is_rate_limited, F.lit(429))
    )


def metered(rows: DataFrame) -> DataFrame:
    """The requests that count towards a quota; refused ones and demo keys don't. `rows` has `early_refusal` as `_early`."""
    return rows.where(F.col("_early").isNull() & ~F.col("is_demo"))


def quota_counts(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """`ranking.count_groups` of the `metered` requests by caller and month."""
    return count_groups(metered(rows), QUOTA_GROUP, plan_limit(F.col("plan"), settings))


def number_metered(rows: DataFrame, past: DataFrame, out: str) -> DataFrame:
    """Number the `metered` requests within their caller and month, as far as the quota asks for it."""
    return number_past_limit(metered(rows), past, QUOTA_GROUP, ["requested_at", "request_id"], F.date_trunc("hour", F.col("requested_at")), out)


def decide(rows: DataFrame, numbered: DataFrame, settings: Settings = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """Final status and reason of `rows`, whose metered part is `numbered` with its quota count as `_n`; with the columns `keep`."""
    others = rows.where(F.col("_early").isNotNull() | F.col("is_demo")).withColumn("_n", F.lit(None).cast("bigint"))
    early, over = F.col("_early"), F.col("_n") > plan_limit(F.col("plan"), settings)
    status = F.coalesce(early, F.when(over, F.lit(429)).otherwise(F.lit(200)))
    reason = (
        F.when(early == 401, F.lit("unauthorised"))
        .when(early == 422, F.lit("invalid"))
        .when(early == 429, F.lit("rate"))
        .when(over, F.lit("quota"))
    )
    return numbered.unionByName(others).select(
        "request_id", "key_hash", "plan", "is_demo", "authorised", "month", "requested_at",
        status.cast("int").alias("status"), reason.alias("reason"), *keep,
    )


def admission(requests: DataFrame, api_keys: DataFrame, settings: Settings = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """Every request with its plan, validity, rate and quota numbering and final status.

    Columns: request_id, key_hash, plan, is_demo, authorised, month, requested_at,
    status, reason, and those of the request that `keep` names. Quota numbering counts only requests that reach the quota
    step (authorised, valid, not rate-limited, not a demo key). The log is read
    once: what the rules look at is written to the shared folder, and so is the
    outcome of the rate limit. The groups that pass a limit are written too, as
    Spark sends them to all tasks only when it knows that they are few.
    """
    folder = new_run_dir(requests.sparkSession, "admission")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return requests.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    inputs = stored(admission_inputs(requests, api_keys, settings, keep), "inputs")
    crowded = stored(groups_past_limit(minute_counts(inputs, settings), RATE_GROUP), "crowded")
    early = early_refusal(F.col("_in_minute") > settings.rate_limit_per_minute)
    rated = number_in_minute(inputs, crowded, "_in_minute").withColumn("_early", early)
    rows = stored(rated.drop("_in_minute", "client_ip", "minute_start", "is_valid"), "rated")
    used_up = stored(groups_past_limit(quota_counts(rows, settings), QUOTA_GROUP), "used-up")
    return decide(rows, number_metered(rows, used_up, "_n"), settings, keep)


def admit_requests(admitted: DataFrame) -> DataFrame:
    return admitted.select("request_id", "key_hash", "plan", "month", "status", "reason")


def monthly_quota_audit(admitted: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Served and quota-refused requests per registered caller and month, with the plan limit."""
    reg = admitted.where(F.col("authorised") & ~F.col("is_demo"))
    return (
        reg.groupBy("key_hash", "month")
        .agg(
            F.max("plan").alias("plan"),
            F.count(F.when(F.col("status") == 200, 1)).alias("n_served"),
            F.count(F.when(F.col("reason") == "quota", 1)).alias("n_over_quota"),
            F.min(F.when(F.col("reason") == "quota", F.col("requested_at"))).alias("first_refused_at"),
        )
        .select(
            "key_hash", "month", "plan", plan_limit(F.col("plan"), settings).alias("monthly_limit"),
            "n_served", "n_over_quota", "first_refused_at",
        )
    )


def monthly_usage(admitted: DataFrame) -> DataFrame:
    """Successful valuations per registered key hash and UTC month."""
    return (
        admitted.where((F.col("status") == 200) & F.col("authorised") & ~F.col("is_demo"))
        .groupBy("key_hash", "month")
        .agg(F.count(F.lit(1)).alias("n_valuations"))
    )


def usage_billing_report(admitted: DataFrame) -> DataFrame:
    """Per month and plan label: callers, requests and outcome counts."""
    label = (
        F.when(~F.col("authorised"), F.lit("none"))
        .when(F.col("is_demo"), F.lit("demo"))
        .otherwise(F.col("plan"))
    )
    st = F.col("status")
    rs = F.col("reason")
    return admitted.withColumn("plan_label", label).groupBy("month", "plan_label").agg(
        F.count_distinct("key_hash").alias("n_callers"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(st == 200, 1)).alias("n_served"),
        F.count(F.when(st == 422, 1)).alias("n_invalid"),
        F.count(F.when(rs == "rate", 1)).alias("n_rate_limited"),
        F.count(F.when(rs == "quota", 1)).alias("n_over_quota"),
        F.count(F.when(st == 401, 1)).alias("n_unauthorised"),
    )
