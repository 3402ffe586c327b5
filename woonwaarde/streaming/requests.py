"""Admission and valuation of valuation requests arriving as a stream.

Each micro-batch is admitted with the same rules as the batch job. Rate-limit
and quota numbering continue across batches: the job keeps two small state
tables, requests seen per (client address, clock minute) and metered requests
per (key hash, month), and numbers a batch's requests after the counts
carried in from earlier batches. Requests are expected to arrive in
`requested_at` order, so a later batch never holds an earlier request.

Outputs and state are written under the micro-batch id inside `foreachBatch`:
`responses/batch_id=N`, `refusals/batch_id=N` and `state/<kind>/batch_id=N`.
A batch writes only the counters that it changed. Every `SNAPSHOT_EVERY` batches
it writes all of them, without those of past minutes and months, which no
request can change any more; so later batches read from there on. A batch
replayed after a restart reads the same folders and overwrites its own, so no
response is lost or repeated. What several steps of a batch read is written
once, to `steps/batch_id=N`, which is removed when the batch is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from woonwaarde.config import DEFAULT, Settings
from woonwaarde.operators import usage
from woonwaarde.operators.ranking import groups_past_limit
from woonwaarde.sources.landing import remove_own_folder

RATE_STATE = "client_ip string, minute_start timestamp, n_seen bigint"
QUOTA_STATE = "key_hash string, month string, n_metered bigint"

#: Micro-batches after which all counters are written together.
SNAPSHOT_EVERY = 32


def last_snapshot(batch_id: int) -> int:
    """The newest micro-batch before `batch_id` that wrote all counters."""
    return max(0, (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY)


def carried_counters(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """Every counter as it stood before micro-batch `batch_id`; none before the first one. The last column of `schema` is the count."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{folder}/batch_id={k}" for k in range(last_snapshot(batch_id), batch_id)])
    *key, count = rows.columns
    # Counters only grow, so the largest is the newest.
    return rows.groupBy(*key).agg(F.max(count).alias(count))


def changed_counters(counts: DataFrame, before: DataFrame) -> DataFrame:
    """The counters of `before` that a micro-batch's own `counts` change, as they stand after it."""
    *key, count = before.columns
    added = counts.withColumnRenamed(count, "_added").join(before, key, "left")
    return added.select(*key, (F.col("_added") + F.coalesce(count, F.lit(0))).cast("bigint").alias(count))


def all_counters(changed: DataFrame, before: DataFrame, since: str, first: object) -> DataFrame:
    """All counters after a micro-batch whose `since` column (minute or month) is not before `first`."""
    kept = before.join(changed, before.columns[:-1], "left_anti").unionByName(changed)
    return kept if first is None else kept.where(F.col(since) >= F.lit(first))


def valuate_request_stream(requests: DataFrame, api_keys: DataFrame, out_dir: str,
                           settings: Settings = DEFAULT, bounded: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the checkpointed stream job; responses and refusals are appended per micro-batch."""
    from woonwaarde.plans.serving import ServingTables

    out = out_dir.rstrip("/")
    # The session of a stream never adapts a plan to the size of its data, so it only delivers the rows.
    spark = api_keys.sparkSession
    written: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        steps = f"{out}/steps/batch_id={batch_id}"

        def stored(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{steps}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{steps}/{name}")

        inputs = stored(usage.admission_inputs(batch, api_keys, settings, usage.VALUED_FIELDS), "inputs")
        span = inputs.agg(F.min("minute_start"), F.min("month"), F.max("minute_start"), F.max("month")).first()
        first, last = span[:2], span[2:]
        # Counters of minutes and months before the batch can't matter to it.
        rate = carried_counters(spark, f"{out}/state/rate", batch_id, RATE_STATE).where(F.col("minute_start") >= F.lit(first[0]))
        quota = carried_counters(spark, f"{out}/state/quota", batch_id, QUOTA_STATE).where(F.col("month") >= F.lit(first[1]))
        seen = stored(usage.minute_counts(inputs, settings), "seen")
        crowded = stored(groups_past_limit(seen, usage.RATE_GROUP, rate), "crowded")
        early = usage.early_refusal(F.col("_in_minute") > settings.rate_limit_per_minute)
        rated = usage.number_in_minute(inputs, crowded, "_in_minute").withColumn("_early", early)
        rated = stored(rated.drop("_in_minute", "client_ip", "minute_start", "is_valid"), "rated")
        metered = stored(usage.quota_counts(rated, settings), "metered")
        used_up = stored(groups_past_limit(metered, usage.QUOTA_GROUP, quota), "used-up")
        admitted = stored(usage.decide(rated, usage.number_metered(rated, used_up, "_n"), settings, usage.VALUED_FIELDS), "admitted")
        tables = ServingTables(batch, api_keys, settings, valued=True)
        tables._admitted = admitted
        tables.rule_based_responses().write.mode("overwrite").parquet(f"{out}/responses/batch_id={batch_id}")
        tables.refusals().write.mode("overwrite").parquet(f"{out}/refusals/batch_id={batch_id}")
        for k, (name, since, counts, before) in enumerate([("rate", "minute_start", seen, rate), ("quota", "month", metered, quota)]):
            state = changed_counters(counts.drop("least", "most").withColumnRenamed("n", before.columns[-1]), before)
            if batch_id % SNAPSHOT_EVERY == 0:
                state = all_counters(state, before, since, last[k])
            state.write.mode("overwrite").parquet(f"{out}/state/{name}/batch_id={batch_id}")
        remove_own_folder(spark, steps)
        # A repeated batch needs the counters since the snapshot before it; what this run wrote earlier can go.
        written.append(batch_id)
        while written[0] < last_snapshot(batch_id):
            old = written.pop(0)
            for name in ("rate", "quota"):
                remove_own_folder(spark, f"{out}/state/{name}/batch_id={old}")

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_request_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Request files as a stream, oldest file first, a bounded number of files per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(folder))
