import hashlib
import io

import numpy as np

from woonwaarde.llm import nearest, warc


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>Größe</p>" * 30
    pages = [(5, "http://a/1", long, "x"), (3, "http://a/2\r\nevil: 1", long, "x"), (9, None, long, "x"), (1, "u", "short", "x"), (2, "u", "short", "x"),
             (4, "u", None, "x"), (6, "u", "", "x"), (7, "u", "z" * 3_000_000, "x"), (None, "u", "no id" * 40, "x")]
    folder = f"file://{tmp_path}/archives"
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, payload string"), folder)
    listed = spark.createDataFrame(files.collect(), files.schema)
    found = {r["page_id"]: r for r in warc.read_archives(listed, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html, _ in pages:
        data, row = (html or "").encode(), found[page_id]
        revisit = html == long and page_id != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert row["payload"] is None if revisit else bytes(row["payload"]) == data
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder + "-none").count() == 0


def test_a_file_begins_with_its_dictionary():
    records = [warc.make_record(k, "u", "d", 9, b"payload %d" % k, None) for k in range(200)]
    out = io.BytesIO()
    assert warc.write_file(out, iter(records)) == 200
    assert out.getvalue()[:4] == warc.DICTIONARY_MAGIC.to_bytes(4, "little") and len(out.getvalue()) < sum(map(len, records))
    out.seek(0)
    assert [payload for _, payload in warc.read_file(out)] == [b"payload %d" % k for k in range(200)]


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((3000, 24))
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(matrix)]
    odd = [(5000, None, "x"), (5020, [0.0] * 24, "x"), (5040, [float("nan")] * 24, "x"), (5060, [None] + [1.0] * 23, "x"), (None, [1.0] * 24, "x"), (5080, [9.0] * 23, "x"), (5100, [9.0] * 48, "x"), rows[40]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = nearest.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors).collect()
    hits = 0
    for query in range(0, 3000, 20):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        score = matrix @ matrix[query]
        score[query] = -np.inf
        best = np.argsort(-score)[:20]
        assert [r["rank"] for r in own] == list(range(1, 21)) and np.allclose([r["score"] for r in own], score[[r["vec_id"] for r in own]])
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert len(found) == 150 * 20 and hits >= 0.9 * len(found)
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_search_meets_few_vectors_where_they_form_groups():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((200, 32))
    grouped = centres[rng.integers(0, 200, 8000)] + 0.2 * rng.standard_normal((8000, 32))
    assert nearest.PrefixForest(grouped).enough(20) <= 0.1 * len(grouped)
    assert nearest.PrefixForest(rng.standard_normal((8000, 32))).enough(20) > 0.2 * len(grouped)
