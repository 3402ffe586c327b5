import numpy as np

from woonwaarde.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def test_scores_rank_held_out_insults_first(spark):
    # Insults are made-up words.
    rng = np.random.default_rng(3)
    plain, insults = [f"plain{k}thing" for k in range(50)], ["grumblefoot", "snarkwort", "blightnose"]
    rows, labels = [], []
    for k in range(600):
        words = list(rng.choice(plain, 30))
        if k % 5 == 0:
            words[4:6] = rng.choice(insults, 2)
        rows.append((k, " ".join(words), "own"))
        labels.append((k, int(k % 5 == 0)))
    rows += [(700, None, "own"), (701, "", "own"), (701, "", "own"), (None, "grumblefoot snarkwort", "own")]
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, marks, carry=True).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["document"]["score"] == "own" for r in found)
    assert all((r["score"] >= 0.7) == (r["doc_id"] is None or r["doc_id"] % 5 == 0 and r["doc_id"] < 600) for r in found)
    evidence = next(r for r in found if r["doc_id"] == 0)
    assert evidence["neighbours"] and all(n % 5 == 0 for n in evidence["neighbours"])
    assert {r["score"] for r in toxicity.score_toxicity(docs, marks.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), marks).count() == 0


def test_insults_that_begin_like_clean_words_are_found(spark):
    # Insults and other words are made up; all begin alike, and each text has another mix of them.
    rng = np.random.default_rng(8)
    clean, insults = [f"weather{a}{b}" for a in "abcdefgh" for b in ("lo", "mi", "ru", "ta")], ["weatherglum", "weathersnark", "weatherblight"]
    rows = [(k, " ".join([*rng.choice(clean, 30), *(rng.choice(insults, 2) if k % 5 == 0 else [])]), "own") for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in found)
    assert set(next(r for r in found if r["doc_id"] == 0)["terms"]) <= set(insults) | {i[:7] for i in insults}


def test_index_finds_the_exact_nearest():
    rng = np.random.default_rng(1)
    terms = [np.sort(rng.choice(40, rng.integers(1, 9), replace=False)).astype(np.int32) for _ in range(500)]
    counts = [rng.integers(1, 5, len(t)).astype(np.int32) for t in terms]
    sizes = np.array([len(t) for t in terms])
    index = toxicity.ExampleIndex(np.arange(500), rng.integers(0, 2, 500), np.concatenate(terms), np.concatenate(counts), sizes, 1 + rng.random(40), 0.2)
    dense = np.zeros((500, 40))
    for k in range(500):
        dense[k, terms[k]] = index.weights(terms[k], counts[k])
    for k in range(0, 500, 25):
        (_, similar), = index.nearest(terms[k], counts[k], sizes[k : k + 1], 15)
        np.testing.assert_allclose(similar, np.sort(dense @ dense[k])[::-1][:15], atol=1e-9)


def test_block_bounds_lose_no_neighbour(monkeypatch):
    # Texts in four made-up languages share common words; copies give ties.
    rng = np.random.default_rng(2)
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    monkeypatch.setattr(toxicity, "COMMON", 0.05)
    terms, counts = [], []
    for k in range(900):
        own = np.concatenate([rng.choice(30, 12, replace=False) + 30 * (k % 4), 120 + rng.choice(800, 6, replace=False)])
        terms.append(np.sort(own).astype(np.int32))
        counts.append(rng.integers(1, 9, len(own)).astype(np.int32))
    terms[500:520], counts[500:520] = [terms[3]] * 20, [counts[3]] * 20
    index = toxicity.ExampleIndex(np.arange(900), rng.integers(0, 2, 900), np.concatenate(terms), np.concatenate(counts), np.full(900, 18), 0.1 + rng.random(920), 0.2)
    assert index.parts[1].shape[2] > 20 and (index.parts[0] < 0).any()
    dense = np.zeros((900, 920))
    for k in range(900):
        dense[k, terms[k]] = index.weights(terms[k], counts[k])
    for k in range(0, 900, 7):
        exact = np.round(dense @ dense[k], 12)
        (near, similar), = index.nearest(terms[k], counts[k], np.array([18]), 15)
        np.testing.assert_allclose(similar, np.sort(exact)[::-1][:15], atol=1e-9)
        assert near.tolist() == np.lexsort((np.arange(900), -exact))[:15].tolist()
