"""Every whole-table function gives its columns and one row per row of its table, also for odd rows."""

import pytest

from woonwaarde.llm import queries

BY_DOCUMENT = {
    queries.near_duplicate_classes: "doc_id n_shingles component_id",
    queries.repeat_removal: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.byte_bpe_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.fill_in_middle_round_trip: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    queries.shared_passage_removal: "doc_id n_words n_removed kept_sha256",
}


@pytest.mark.parametrize("query", BY_DOCUMENT, ids=lambda query: query.__name__)
def test_one_row_per_document(spark, odd_dir, query):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = query(spark, odd_dir)
    columns = BY_DOCUMENT[query].split()
    assert found.columns[: len(columns)] == columns
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(r["doc_id"] for r in documents.select("doc_id").collect())


def test_other_tables(spark, odd_dir):
    packed = queries.packed_sequences(spark, odd_dir)
    assert packed.columns[:7] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0
    pages = queries.archived_pages(spark, odd_dir)
    assert pages.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert pages.count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    near = queries.embedding_neighbours(spark, odd_dir)
    assert near.columns == ["query_id", "rank", "vec_id", "score"] and near.where("query_id = vec_id OR query_id % 20 <> 0 OR rank > 20").count() == 0
    orders = queries.filter_orders(spark, odd_dir)
    assert orders.count() == 600 * orders.select("part").distinct().count() > 0
    queries.license_matches(spark, odd_dir).collect()
