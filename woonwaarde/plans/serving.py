"""Serving jobs over the request log: admission, valuation, usage and back-testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woonwaarde import schemas
from woonwaarde.config import DEFAULT, Settings
from woonwaarde.operators import metrics, usage, valuation
from woonwaarde.sources.landing import read_csv
from woonwaarde.sources.tables import new_run_dir, read_table


class ServingTables:
    """Admission and rule-based valuation of a request log, as lazy DataFrames.

    With `valued`, admission carries what a valuation needs, so that the log is read once.
    """

    def __init__(self, requests: DataFrame, api_keys: DataFrame, settings: Settings = DEFAULT, valued: bool = False):
        self.requests = requests
        self.api_keys = api_keys
        self.settings = settings
        self.valued = valued
        self._admitted = None

    @property
    def admitted(self) -> DataFrame:
        if self._admitted is None:
            self._admitted = usage.admission(self.requests, self.api_keys, self.settings, usage.VALUED_FIELDS if self.valued else ())
        return self._admitted

    def served_requests(self) -> DataFrame:
        """What a valuation needs, and the plan, of every request answered with 200."""
        if not self.valued:
            raise ValueError("these requests were admitted without the columns for a valuation")
        return self.admitted.where(F.col("status") == 200).select("request_id", *usage.VALUED_FIELDS, "plan")

    def refusals(self) -> DataFrame:
        return self.admitted.where(F.col("status") != 200).select(
            "request_id", "key_hash", "plan", "month", "status", "reason"
        )

    def rule_based_responses(self, valued_at=None) -> DataFrame:
        served = valuation.with_rule_based_value(self.served_requests(), self.settings)
        return served.select(
            "request_id", "estimated_value", "confidence_low", "confidence_high",
            F.lit(self.settings.confidence_level_pct).alias("confidence_level_pct"),
            "price_per_m2",
            F.array().cast("array<struct<feature:string,importance:double,direction:string>>")
            .alias("top_factors"),
            valuation.scaled_comparables(
                F.col("estimated_value"), F.col("oppervlakte_m2"), F.col("postcode"),
                F.col("energielabel"), F.col("plan"),
            ).alias("comparable_properties"),
            F.lit(valuation.RULE_MODEL_VERSION).alias("model_version"),
            "plan",
            valuation.C.iso_utc_text(valuation.C.utc_wall_clock(F.current_timestamp() if valued_at is None else valued_at))
            .alias("timestamp"),
        )


def serving_tables(spark: SparkSession, data_dir: str, valued: bool = False) -> ServingTables:
    return ServingTables(read_table(spark, data_dir, "valuation_requests"), read_table(spark, data_dir, "api_keys"), valued=valued)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.validate_requests(read_table(spark, data_dir, "valuation_requests"))


def resolve_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.resolve_plans(read_table(spark, data_dir, "valuation_requests"),
                               read_table(spark, data_dir, "api_keys"))


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.rate_limit_audit(read_table(spark, data_dir, "valuation_requests"))


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.admit_requests(serving_tables(spark, data_dir).admitted)


def monthly_quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_quota_audit(serving_tables(spark, data_dir).admitted)


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_usage(serving_tables(spark, data_dir).admitted)


def usage_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_billing_report(serving_tables(spark, data_dir).admitted)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every valid request, without saved lookups."""
    req = read_table(spark, data_dir, "valuation_requests")
    valid = req.where(F.size(usage.request_errors()) == 0)
    return valuation.request_features(valid)


def valuate_rule_based(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuate_rule_based(serving_tables(spark, data_dir, valued=True).served_requests())


def scaled_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    served = valuation.with_rule_based_value(serving_tables(spark, data_dir, valued=True).served_requests())
    return served.select(
        "request_id",
        valuation.scaled_comparables(
            F.col("estimated_value"), F.col("oppervlakte_m2"), F.col("postcode"),
            F.col("energielabel"), F.col("plan"),
        ).alias("comparable_properties"),
    )


def run_batch_valuation(tables: ServingTables, out_dir: str, responses: DataFrame | None = None) -> dict:
    """Write responses, refusals and monthly usage counters under `out_dir`; return their paths.

    The admission table is written once first and the three outputs are read
    from it, so the request log is scanned and admitted a single time.
    """
    spark = tables.requests.sparkSession
    admitted_path = f"{out_dir}/admission"
    tables.admitted.write.mode("overwrite").parquet(admitted_path)
    frozen = ServingTables(tables.requests, tables.api_keys, tables.settings, tables.valued)
    frozen._admitted = spark.read.parquet(admitted_path)
    paths = {
        "responses": f"{out_dir}/responses",
        "refusals": f"{out_dir}/refusals",
        "monthly_usage": f"{out_dir}/monthly_usage",
    }
    out = frozen.rule_based_responses() if responses is None else responses(frozen)
    out.write.mode("overwrite").parquet(paths["responses"])
    frozen.refusals().write.mode("overwrite").parquet(paths["refusals"])
    usage.monthly_usage(frozen.admitted).write.mode("overwrite").parquet(paths["monthly_usage"])
    return paths


def batch_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit and value the whole request log without a model; return the written responses."""
    tables = serving_tables(spark, data_dir, valued=True)
    paths = run_batch_valuation(tables, new_run_dir(spark, "batch-valuation"))
    return spark.read.parquet(paths["responses"])


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.backtest(read_table(spark, data_dir, "observed_sales"))


def backtest_files(spark: SparkSession, paths: list[str], valued_by: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Back-test sales kept as CSV files with a header; `bouwjaar` may be absent.

    `valued_by` replaces the rule, for example `model_queries.model_valuer` of a trained run.
    """
    return valuation.backtest(read_csv(spark, paths, schemas.OBSERVED_SALES, keep_empty=True), valued_by)


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.backtest_metrics(backtest(spark, data_dir))
