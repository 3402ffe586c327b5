"""Prepare documents for training: filter by quality and toxicity, remove near duplicates and repeated passages, pack.

`STAGES` lists the steps in order. Each is a function of `(spark, docs, data_dir)`;
`docs` is what the step before kept, with the columns of the table `documents`, and
`data_dir` holds the table `labels` that the filters learn from. `run` writes each
step's result as Parquet to the shared folder and passes the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woonwaarde.llm import packing, quality_rules, repeated_text, similarity_join, toxicity
from woonwaarde.llm.queries import END_ID, tokenizer_file
from woonwaarde.sources.tables import new_run_dir, read_table

#: Documents that score this much or more are toxic.
TOXIC_SCORE = 0.7


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the fixed bounds or the learned rules reject."""
    judged = quality_rules.judge(docs, read_table(spark, data_dir, "labels"), carry=True)
    return judged.where("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents with a toxicity score of `TOXIC_SCORE` or more."""
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), carry=True)
    return scored.where(F.col("score") < TOXIC_SCORE).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = similarity_join.near_duplicates(docs)
    first = classes.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; `n_chars` follows the text that stays."""
    rows = repeated_text.remove_repeats(docs.withColumn("_has_text", F.col("text").isNotNull()), carry=True)
    raw = F.col("kept").cast("string")
    # A cut may part the bytes of a character, whose rest is then left out.
    text = F.when(F.col("document._has_text"), F.when(F.is_valid_utf8(raw), raw).otherwise(F.replace(F.make_valid_utf8(raw), F.lit("\ufffd"), F.lit(""))))
    found = rows.select("document.*", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 1024 tokens."""
    return packing.packed_digests(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
