"""Operators on texts against plain-Python versions over the same rows."""

import base64
import bisect
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from woonwaarde.llm import byte_bpe, packing, quality_rules, repeated_text, similarity_join, token_counts
from woonwaarde.llm.pieces import SPLIT_PATTERN
from woonwaarde.llm.queries import tokenizer_file

ROWS = documents()
TEXTS = {doc: text or "" for doc, text, *_ in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_doc(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes(docs, none):
    sets = {doc: shingle_set(text) for doc, text in TEXTS.items()}
    least = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[a]] == least[a] for a in sets):
            break
    found = by_doc(similarity_join.near_duplicates(docs))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), least[d]) for d in sets}
    assert len(set(least.values())) <= len(least) - 10
    assert similarity_join.near_duplicates(none).count() == 0


def test_repeated_rows_and_null_ids_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", "a", "", "")] * 2 + [(None, "other words", "a", "", "")], SCHEMA)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in similarity_join.near_duplicates(rows).collect()) == [(0, 0), (1, 1), (1, 1)]
    assert repeated_text.remove_repeats(rows).count() == 3
    assert quality_rules.text_statistics(rows).count() == 3


def test_repeats_of_earlier_documents_are_cut(docs, none):
    first, expected = {}, {}
    for doc in sorted(TEXTS):
        data = TEXTS[doc].encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) < doc:
                gone[i : i + 50] = b"\1" * 50
        expected[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    found = by_doc(repeated_text.remove_repeats(docs, carry=True))
    assert {d: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for d, r in found.items()} == expected
    assert {r["document"]["source"] for r in found.values()} == {"a"} and sum(e[1] > 0 for e in expected.values()) > 5
    assert repeated_text.remove_repeats(none).count() == 0


def test_byte_bpe_matches_the_library_and_decodes(docs, none):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, row in by_doc(byte_bpe.decode(byte_bpe.encode(docs, path), path)).items():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(TEXTS[doc])
        assert bytes(row["decoded"]) == TEXTS[doc].encode()
    assert byte_bpe.encode(none, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_come_from_the_cache_the_second_time(spark, docs, tmp_path, name):
    path, cache = tokenizer_file(name), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    expected = {d: (len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 1024) for d, t in TEXTS.items()}
    for _ in range(2):
        found = by_doc(token_counts.count_tokens(docs, path, cache))
        assert {d: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for d, r in found.items()} == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len(set(TEXTS.values()))


def test_packing_fills_sequences_as_best_fit_decreasing_does(docs, none):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.packed_digests(docs, tokenizer_file("byte_bpe_50k.json"), 2, 256).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 256
    for doc, text in TEXTS.items():
        ids, at = [*library.encode(text, add_special_tokens=False).ids, 2], 0
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert len(own) == -(-len(ids) // 256)
        for r in own:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(ids[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
    room = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        k = bisect.bisect_left(room, length)
        bisect.insort(room, (room.pop(k) if k < len(room) else 256) - length)
    assert len(used) == len(room)
    assert packing.packed_digests(none, tokenizer_file("byte_bpe_50k.json"), 2).count() == 0


def test_text_statistics(docs, none):
    for doc, row in by_doc(quality_rules.text_statistics(docs)).items():
        text = TEXTS[doc]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert quality_rules.text_statistics(none).count() == 0


def test_rules_find_shouted_texts_and_keep_the_others(spark):
    # Labelled rows made up for the test: bad texts are in capitals.
    text = " ".join(f"word{k} stands here" for k in range(30))
    rows = spark.createDataFrame([(k, (text.upper() if k % 4 == 0 else text) + f" {k}", "a", "", "") for k in range(240)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 200)] + [(None, 0), (1000, None)], "doc_id long, quality int")
    judged = quality_rules.judge(rows, labels, carry=True).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {k for k in range(240) if k % 4 == 0}
    assert all(r["document"]["n_words"] == "" for r in judged)
    unlabelled = quality_rules.judge(rows, labels.limit(0))
    assert unlabelled.where("kept").count() == 240
