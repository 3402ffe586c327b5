"""Filter orders, fill-in-the-middle and passage removal against plain-Python versions over the same rows."""

import hashlib
import itertools
import random
import re

import pytest

from tests.llm.rows import SCHEMA, documents
from woonwaarde.llm import fill_in_middle, filter_audit, shared_passages

WORD = "[^\x20\x09-\x0D]+"
ROWS = documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fails(doc, text, earlier):
    words = re.findall(WORD, text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": any(d < doc and t == text for d, t in earlier),
    }


def test_every_order_of_the_filters(spark, none):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([60, 400])], k=rng.choice([150, 260]))) for _ in range(60)]
    texts = [t + rng.choice(["", " # $", " " + "CAPITALS " * 9]) for t in texts]
    texts += texts[:25] + [None, "", " \n", "Ünï " * 250]
    rows = [(k * 7 % 101, text, rng.choice(["web", "books", None]), "", "") for k, text in enumerate(texts)]
    labels = [(doc, rng.choice([0, 1, None]), rng.choice([0, 1])) for doc, *_ in rows if rng.random() < 0.7]
    expected = {}
    known = [(doc, text or "") for doc, text, *_ in rows]
    failed = {doc: fails(doc, text, known) for doc, text in known}
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    for part in {source or "" for _, _, source, *_ in rows}:
        every = {doc for doc, _, source, *_ in rows if (source or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = every
            for step, name in enumerate(order, 1):
                gone = {d for d in left if failed[d][name]}
                left = left - gone
                shapley[name] += len(gone)
                redundant = sum(failed[d][name] for d in every) - len(gone)
                alone = sum(failed[d][name] and sum(failed[d].values()) == 1 for d in every)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic), name]
        for row in expected.items():
            if row[0][0] == part:
                row[1][-1] = shapley[row[1][-1]]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(7), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = found.collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == expected and len(rows) == len(expected) == 3 * 600
    assert any(v[4] and v[5] for v in expected.values())
    assert filter_audit.audit_filters(none, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_a_repeated_row_is_no_copy_of_itself(spark):
    rows = [(1, "same", "a", "", "")] * 2 + [(2, "same", "a", "", "")] * 3 + [(None, "same", "a", "", "")]
    masks = filter_audit.failure_masks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r["mask"] >> 4: r["docs"] for r in masks.collect() if r["docs"]} == {0: 2, 1: 4}


def test_neighbour_swaps_reach_every_order_once():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for k in filter_audit.swaps(n):
            order[k : k + 2] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n)))) == 1 + len(list(filter_audit.swaps(n)))


def rearranged(doc, text):
    units = re.findall("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    name = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h = [int(name[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in fill_in_middle.MARKS) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_the_middle_and_back(spark, none):
    rows = [*ROWS, *((200 + k, text, "a", "", "") for k, text in enumerate(
        ["holds <S> itself", " led and trailed by blanks \n", "é", "<P", "a <", "x" * 200_000 + " ü" * 50_000] * 5)), (7, "repeated", "a", "", "")]
    found = fill_in_middle.restore(fill_in_middle.rearrange(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()
    expected = [(doc, *rearranged(doc, text or ""), text or "") for doc, text, *_ in rows]
    key = lambda row: (row[0], row[5])
    assert sorted((tuple(r[:6]) + (r["restored"],) for r in found), key=key) == sorted(expected, key=key)
    assert all(r["output_sha256"] == sha256(r["output"]) and r["restored_sha256"] == sha256(r["restored"]) for r in found)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore(fill_in_middle.rearrange(none)).count() == 0
    nameless = spark.createDataFrame([(None, "some words here", "a", "", "")], SCHEMA)
    assert fill_in_middle.restore(fill_in_middle.rearrange(nameless)).first()["restored"] == "some words here"


def without_repeats(texts):
    first, kept = {}, {}
    for doc in sorted(texts):
        words = re.findall(WORD, texts[doc])
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k : k + 20]), (doc, k)) != (doc, k):
                gone[k : k + 20] = [True] * 20
        kept[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return kept


@pytest.mark.parametrize("unit_bytes, bucket_bytes", [(1 << 22, 1 << 22), (5_000, 3_000)])
def test_passages_shared_with_earlier_texts_are_cut(spark, none, monkeypatch, unit_bytes, bucket_bytes):
    monkeypatch.setattr(shared_passages, "UNIT_BYTES", unit_bytes)
    monkeypatch.setattr(shared_passages, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(8)
    texts = {doc: text or "" for doc, text, *_ in ROWS}
    common = [rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(26)]
    for k in range(60):  # a passage of 12 to 26 words in many surroundings, some with a repeat inside the text
        around = [rng.choice("abcd") for _ in range(rng.choice([0, 5, 40]))]
        texts[300 + k] = " ".join(around + common[: rng.randint(12, 26)] + around[::-1] + rng.choice([[], common]))
    texts |= {500: "a b c " * 9, 501: "\t".join(["word"] * 20), 502: " ".join(["word"] * 19), 503: "one two\n" * 100_000}
    rows = [(doc, text or None, "a", "", "") for doc, text in texts.items()]
    found = shared_passages.remove_shared_passages(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    expected = without_repeats(texts)
    assert {r["doc_id"]: tuple(r[1:]) for r in found} == expected
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 40
    assert shared_passages.remove_shared_passages(none).count() == 0


def test_rows_with_one_id_do_not_remove_each_other(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(2, text, "a", "", "")] * 2 + [(None, text, "a", "", ""), (1, None, "a", "", "")]
    found = shared_passages.remove_shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 30), (1, 0), (2, 0), (2, 0)]
