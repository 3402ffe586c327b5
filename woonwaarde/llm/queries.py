"""Each operator over a whole table, reduced to ids, counts and digests: functions of `(spark, data_dir)`.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from woonwaarde.llm import (byte_bpe, fill_in_middle, filter_audit, licenses, nearest, packing, quality_rules, repeated_text, shared_passages,
                            similarity_join, token_counts, toxicity, warc)
from woonwaarde.sources.tables import new_run_dir, read_table

#: Token id that ends each document in a packed sequence.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and near-duplicate class of every document."""
    return similarity_join.near_duplicates(read_table(spark, data_dir, "documents"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what stays."""
    kept = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, through a cache that starts empty."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), new_run_dir(spark, "token-counts"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return packing.packed_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.7 or more counts as toxic."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives say of every page after writing them and reading them back.

    Size and digest of a response are taken from the payload as read.
    """
    folder, listed = new_run_dir(spark, "archives"), new_run_dir(spark, "archive-list")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder).write.parquet(listed)
    records = warc.read_archives(spark.read.parquet(listed), folder)
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license text or notice in the documents, with its coverage and place."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, step by step and in every order."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    restored = fill_in_middle.restore(fill_in_middle.rearrange(read_table(spark, data_dir, "documents")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def shared_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the others."""
    kept = shared_passages.remove_shared_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
