"""Token counts of whole texts, with a stored cache of the counts by content.

A count depends on the text and the tokenizer alone. Both are named by digests,
texts with a stored count are looked up, each of the other distinct texts is
encoded once, and its count is appended to the cache for the next run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.llm.batches import slices

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@cache
def _counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found.ids) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of each text: `doc_id`, `n_bytes`, `n_tokens`, `over_limit` (more than `limit` tokens).

    `tokenizer_path` is a `.json` file of the tokenizers library or a `.model` file
    of sentencepiece, read by the driver alone. Counts have no begin, end or other
    added tokens and no truncation or padding. `cache_dir` is a folder that all
    executors can reach; it is created if absent and may serve several tokenizers.
    A null text counts as empty. Other columns are ignored, and repeated rows keep
    a row each.
    """
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    kind, version = os.path.splitext(tokenizer_path)[1], hashlib.sha256(model).hexdigest()
    spark = documents.sparkSession
    spark.range(0).selectExpr("'' tokenizer", "binary('') digest", "id n_tokens").write.mode("append").parquet(cache_dir)

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model, kind)
        for batch in slices(batches, "text"):
            found = count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(found)), batch.column("digest"), pa.array(found, pa.int64())],
                                             ["tokenizer", "digest", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    distinct = texts.groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(stored(), "digest", "left_anti").select("digest", "text")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(stored(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
