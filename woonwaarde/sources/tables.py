"""Read the platform's input tables with their declared schemas."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from woonwaarde import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet` under its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = schemas.INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    Uses the session's `spark.checkpoint.dir`. When that is unset, a local session
    gets a fresh folder; on a cluster, whose executors wouldn't see it, that is an error.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="woonwaarde-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the written copy.

    Used where a result is read several times or must stay fixed between two
    jobs; the copy survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
