"""The landing zone: timestamped JSON Lines batches, and scans of landed files.

A batch's records become lines of JSON, which tasks write to files named
`raw/<source>/gemeente=<gemeente>/<source>_<stamp>.jsonl`, one for each
municipality. An existing file is never replaced, so an earlier batch stays.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde.sources.named_lines import write_named_lines

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LANDING_RESULT = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("gemeente", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_records", T.LongType()),
])


def batch_stamp(now: _dt.datetime | None = None) -> str:
    """UTC batch stamp such as 20240105T061500Z."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def _fs_path(spark: SparkSession, path: str, is_uri: bool = False):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    p = hadoop_path(jvm.java.net.URI(path)) if is_uri else hadoop_path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move_file(spark: SparkSession, src_uri: str, dst: str, modified: int | None = None) -> None:
    """Move the file at URI `src_uri` (as Spark reports file paths) to `dst`.

    Creates the target folder and refuses to replace an existing file. `modified`, in
    milliseconds since 1970, becomes the file's time; streams read files in that order.
    """
    src_p, fs = _fs_path(spark, src_uri, is_uri=True)
    dst_p, dst_fs = _fs_path(spark, dst)
    if dst_fs.exists(dst_p):
        raise FileExistsError(f"refusing to overwrite {dst}")
    dst_fs.mkdirs(dst_p.getParent())
    if modified is not None:
        fs.setTimes(src_p, modified, -1)
    if not fs.rename(src_p, dst_p):
        raise OSError(f"could not move {src_uri} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def land_batch(df: DataFrame, root: str, source: str, by_gemeente: bool = True, stamp: str | None = None) -> DataFrame:
    """Write one source's records as JSON Lines under `<root>/raw/<source>/`.

    With `by_gemeente` every municipality gets one file in its own folder,
    otherwise one file holds the whole batch. Null fields are written as
    explicit nulls and text stays UTF-8. Returns one row of `LANDING_RESULT` per file.
    """
    name = f"{source}_{stamp or batch_stamp()}.jsonl"
    folder = F.lit(f"raw/{source}/")
    if by_gemeente:
        folder = F.concat(folder, F.lit("gemeente="), F.coalesce("gemeente", F.lit(NULL_PARTITION)), F.lit("/"))
    line = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    written = write_named_lines(df, root, F.concat(folder, F.lit(name)), line)
    part = F.regexp_extract("file", "/gemeente=(.*)/", 1) if by_gemeente else F.lit(None).cast("string")
    return written.select(F.lit(source).alias("source"), F.when(part != NULL_PARTITION, part).alias("gemeente"),
                          F.concat(F.lit(f"{root.rstrip('/')}/"), "file").alias("path"), F.col("lines").alias("n_records"))


def landing_write(spark: SparkSession, batches: Sequence[tuple[str, DataFrame, bool]],
                  root: str, stamp: str | None = None) -> DataFrame:
    """Land several sources' batches under one stamp; one result row per written file."""
    stamp = stamp or batch_stamp()
    landed = [land_batch(df, root, source, by_gemeente, stamp) for source, df, by_gemeente in batches]
    return reduce(DataFrame.unionByName, landed, spark.createDataFrame([], LANDING_RESULT))


def scan_jsonl(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Every non-blank line of every file under `root` whose file name starts with `prefix`."""
    lines = (spark.read
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"{prefix}*")
             .option("encoding", "UTF-8")
             .text(root))
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    ).where(F.length(F.trim(F.col("line"))) > 0)


def read_csv(spark: SparkSession, paths: Sequence[str], schema: T.StructType, keep_empty: bool = False) -> DataFrame:
    """Read header CSV files under a declared schema, binding columns by header name.

    Each file may omit columns of the schema; those read as null. Fields are
    converted with `try_cast`, so a value that does not fit gives null, and
    empty text reads as null. With `keep_empty`, only a field without quotes
    does, and `""` is empty text.
    """
    parts = []
    for path in paths:
        # With a null marker of its own, the reader tells quoted empty text from an empty field.
        raw = (spark.read.option("header", "true").option("escape", '"').option("nullValue", "\\N")
               .option("encoding", "UTF-8").csv(path))
        present = set(raw.columns)
        cols = []
        for field in schema.fields:
            if field.name in present:
                text = F.col(f"`{field.name}`")
                text = text if keep_empty else F.nullif(text, F.lit(""))
                cols.append(text.try_cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        parts.append(raw.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
