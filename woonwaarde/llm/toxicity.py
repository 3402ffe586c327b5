"""Toxicity scores from the nearest labelled examples.

Terms are all words of the labelled texts and, so that a word is also met in other
forms, the beginnings of longer words. Texts are compared by the exact cosine of their
TF-IDF vectors over these terms. A term weighs more the more it tells about the label,
else the few insults of a long text would count for nothing beside its other words.
The nearest examples vote with their similarity as weight.

Similarities come from an inverted index. Terms that few examples hold have posting
lists, which are summed up in full. Terms that many examples hold say little, but would cost the most.
So the examples lie in blocks of similar ones, and each block knows the largest weight of every
such term. That bounds what its examples can still gain, and only those that can be
among the nearest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde.llm.batches import flat_list, list_array, slices
from woonwaarde.llm.hashing import hash_words, text_bytes, word_places
from woonwaarde.sources.tables import new_run_dir

#: Labelled texts that examples and terms are taken from, at most; those with the smallest hash of `doc_id`.
MAX_EXAMPLES = 20_000
#: Bytes of the beginnings that are terms beside the whole word.
BEGINNINGS = (5, 7)
#: Chosen, like the beginnings above, by cross-validation on labelled texts that aren't held out.
#: What a term weighs that tells nothing about the label, and texts with the usual share of toxic ones that are counted to each term's own.
LEAST_WEIGHT, USUAL_TEXTS = 0.3, 2
#: Terms named as evidence: toxic examples that hold them, at least, and times as often as clean ones.
MIN_TEXTS, MIN_LIFT = 4, 15.0
#: Share of the examples from which a term is bounded by blocks, and groups of similar examples.
COMMON, GROUPS = 0.1, 128
#: Examples in a block, and texts compared at once.
BLOCK, TOGETHER = 64, 192
#: More than what rounding to 32 bits can change in a cosine.
ROUNDING = 1e-5
#: Votes counted, and the weight of the share of toxic texts among all examples beside them.
NEIGHBOURS, PRIOR_WEIGHT = 15, 0.5


@cache
def _between() -> np.ndarray:
    """ASCII other than letters separates words."""
    table = np.zeros(256, bool)
    table[:128] = [not chr(b).isalpha() for b in range(128)]
    return table


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and of every term in them its hash, the number of its text, and where it begins and ends."""
    data, starts = text_bytes(texts)
    begins, ends = word_places(data, starts, _between())
    text = np.searchsorted(starts, begins, "right") - 1
    found = [(hash_words(data, begins, ends), text, begins, ends)]
    for size in BEGINNINGS:
        longer = ends - begins > size
        first = begins[longer]
        found.append((hash_words(data, first, first + size) + np.uint64(size), text[longer], first, first + size))
    terms, text, begins, ends = (np.concatenate(part) for part in zip(*found, strict=True))
    return data, terms.view(np.int64), text, begins, ends


def example_terms(examples: DataFrame) -> DataFrame:
    """`doc_id`, `toxic`, and the hashes (`terms`) and `counts` of all terms of each text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, terms, text, _, _ = _terms(batch.column("text"))
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            sizes, counts = np.bincount(text[first], minlength=batch.num_rows), np.diff(np.append(first, len(terms)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), list_array(terms[first], sizes), list_array(counts.astype(np.int32), sizes)],
                                             ["doc_id", "toxic", "terms", "counts"])

    return examples.select("doc_id", "toxic", "text").mapInArrow(work, "doc_id long, toxic int, terms array<long>, counts array<int>")


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each text's terms that are in the sorted `vocabulary`.

    Returns the number of the text, the place in the vocabulary and the count of each,
    the number of terms per text, and the texts' bytes with one place of each term.
    """
    data, terms, text, begins, ends = _terms(texts)
    names, where = np.unique(terms, return_inverse=True)
    place = np.minimum(np.searchsorted(vocabulary, names), len(vocabulary) - 1)
    place = np.where(vocabulary[place] == names, place, -1)[where]
    known = np.flatnonzero(place >= 0)
    cells, first, counts = np.unique(text[known] * len(vocabulary) + place[known], return_index=True, return_counts=True)
    rows, numbers = np.divmod(cells, len(vocabulary))
    return rows, numbers, counts, np.bincount(rows, minlength=len(texts)), (data, begins[known[first]], ends[known[first]])


def count_texts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each term is, and the number of all texts."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 1, np.int64)
        for batch in slices(batches, "text"):
            held[:-1] += np.bincount(known_terms(batch.column("text"), shared.value)[1], minlength=len(held) - 1)
            held[-1] += batch.num_rows
        some = np.flatnonzero(held)
        for k in range(0, len(some), 1 << 16):
            part = some[k : k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(held[part])], ["term", "n"])

    counts = documents.select("text").mapInArrow(work, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    held = np.zeros(len(vocabulary) + 1, np.int64)
    held[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return held[:-1], int(held[-1])


def label_weights(n: np.ndarray, n_toxic: np.ndarray, share: float) -> np.ndarray:
    """How much a term tells about the label: the divergence of its texts' share of toxic ones from the usual `share`."""
    own = (n_toxic + USUAL_TEXTS * share) / (n + USUAL_TEXTS)
    return LEAST_WEIGHT + own * np.log(own / share) + (1 - own) * np.log((1 - own) / (1 - share))


class ExampleIndex:
    """Labelled vectors of `sizes` terms each, by term.

    It travels as numbers of examples and counts in small integers; the weights are worked out where they are first used.
    """

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, weight: np.ndarray, prior: float) -> None:
        self.ids, self.toxic, self.weight, self.prior = ids, toxic, weight, prior
        self.held = np.bincount(terms, minlength=len(weight)).astype(np.int32)
        order = np.argsort(terms, kind="stable").astype(np.int32)
        self.count = counts.astype(np.min_scalar_type(counts.max(initial=0)))[order]
        self.example = np.repeat(np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), sizes)[order]

    @cached_property
    def parts(self) -> tuple[np.ndarray, ...]:
        """The index in use.

        Each term's column in the blocks or -1; the blocks of examples with their weights of these common terms, and the largest
        ones of each block; where each other term's posting list starts, with the lists' examples (by their place in the blocks)
        and weights; for exact cosines the counts of common terms by place, the weights of these terms and the length of each
        example; and the number of the example at each place.
        """
        values = (1 + np.log(self.count, dtype=np.float64)) * np.repeat(self.weight, self.held)
        length = np.sqrt(np.bincount(self.example, values * values, len(self.ids)))
        values /= length[self.example]
        common = self.held > COMMON * len(self.ids)
        column, in_matrix = np.where(common, np.cumsum(common) - 1, -1), np.repeat(common, self.held)
        matrix, numbers = np.zeros((-(-len(self.ids) // BLOCK) * BLOCK, np.count_nonzero(common)), np.float32), np.flatnonzero(in_matrix)
        cells = self.example[numbers], np.repeat(column[common], self.held[common])
        matrix[cells] = values[numbers]
        # Every example joins the group of the most similar of a few evenly spread ones.
        leaders = matrix[: len(self.ids) : max(1, len(self.ids) // GROUPS)]
        group = (matrix[: len(self.ids)] @ (leaders / np.maximum(np.sqrt((leaders * leaders).sum(axis=1)), 1e-12)[:, None]).T).argmax(axis=1)
        order = np.argsort(group, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        matrix[: len(order)] = matrix[order]
        counts = np.zeros((len(order), matrix.shape[1]), self.count.dtype)
        counts[place[cells[0]], cells[1]] = self.count[numbers]
        blocks = matrix.reshape(-1, BLOCK, matrix.shape[1])
        start = np.concatenate([[0], np.cumsum(np.where(common, 0, self.held))])
        return column, blocks, blocks.max(axis=1), start, place[self.example[~in_matrix]], values[~in_matrix], counts, self.weight[common], length[order], order

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of a text's terms, as a vector of length 1."""
        values = (1 + np.log(counts)) * self.weight[terms]
        return values / np.sqrt((values * values).sum())

    def similarities(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the places of all examples that can be among its `k` nearest, and their exact cosines."""
        columns, blocks, most, start, example, weight, counted, common_weight, length, order = self.parts
        text, column, ends = np.repeat(np.arange(len(sizes)), sizes), columns[terms], np.cumsum(sizes)
        values = np.concatenate([np.zeros(0), *(self.weights(terms[a:b], counts[a:b]) for a, b in zip(ends - sizes, ends, strict=True))])
        common, dense = column >= 0, np.zeros((len(sizes), len(common_weight)))
        dense[text[common], column[common]] = values[common]
        text, terms, values = text[~common], terms[~common], values[~common]
        n, ends = start[terms + 1] - start[terms], np.searchsorted(text, np.arange(len(sizes) + 1))
        lists = list(map(slice, start[terms].tolist(), start[terms + 1].tolist()))
        listed = np.zeros((len(sizes), len(blocks) * BLOCK))
        for row, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if a < b:
                products = np.repeat(values[a:b], n[a:b]) * np.concatenate([weight[x] for x in lists[a:b]])
                listed[row] = np.bincount(np.concatenate([example[x] for x in lists[a:b]]), products, listed.shape[1])
        found, short = listed.astype(np.float32), dense.astype(np.float32)

        def reached(similar: np.ndarray) -> np.ndarray:
            """What each text's k-th nearest reaches at least."""
            return np.partition(similar, -k, axis=1)[:, -k:][:, :1] if similar.shape[1] > k else np.zeros((len(sizes), 1), np.float32)

        # Common terms only add to what the lists give. Blocks that can't get far enough with them are left out.
        bound = found.reshape(len(sizes), -1, BLOCK).max(axis=2) + short @ most.T
        wanted = np.flatnonzero((bound >= reached(found) - ROUNDING).any(axis=0))
        places = (wanted[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        if len(wanted) < len(blocks):
            found, blocks = found[:, places], blocks[wanted]
        found += short @ blocks.reshape(-1, short.shape[1]).T
        least = reached(found) - 2 * ROUNDING
        for row, near in enumerate((found >= least) & (found > 0)):
            near = places[near]
            near = near[near < len(order)]
            known = counted[near].astype(np.float64)
            known = np.where(known > 0, 1 + np.log(np.maximum(known, 1)), 0) @ (common_weight * dense[row])
            similar = listed[row, near] + known / length[near]
            yield order[near[similar > 0]], similar[similar > 0]

    def votes(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[float, list[int], list[float]]]:
        """For each text the share of toxic examples among the nearest, weighted by similarity, with their ids and similarities."""
        for near, similar in self.nearest(terms, counts, sizes, NEIGHBOURS):
            score = (float((similar * self.toxic[near]).sum()) + PRIOR_WEIGHT * self.prior) / (float(similar.sum()) + PRIOR_WEIGHT)
            yield min(1.0, max(0.0, score)), self.ids[near].tolist(), np.minimum(similar, 1).tolist()

    def nearest(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text of `sizes` terms the `k` examples with the largest cosine above 0 and these cosines; ties go to the example stored first."""
        ends = np.concatenate([[0], np.cumsum(sizes)])
        for row in range(0, len(sizes), TOGETHER):
            part = slice(ends[row], ends[min(row + TOGETHER, len(sizes))])
            for near, similar in self.similarities(terms[part], counts[part], sizes[row : row + TOGETHER], k):
                best = np.lexsort((near, -np.round(similar, 12)))[:k]
                yield near[best], similar[best]


def held_out() -> Column:
    """One third of all documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learn(documents: DataFrame, sample: DataFrame) -> tuple[np.ndarray, np.ndarray, ExampleIndex] | None:
    """The sorted vocabulary, which of its terms are evidence, and the index; None without toxic or without clean examples."""
    found = example_terms(documents.select("doc_id", "text").join(sample, "doc_id")).toArrow()
    first = np.unique(found["doc_id"].to_numpy(), return_index=True)[1]
    if len(first) < found.num_rows:
        found = found.take(np.sort(first))
    ids, toxic = found["doc_id"].to_numpy(), found["toxic"].to_numpy().astype(np.int64)
    (terms, sizes), (counts, _) = flat_list(found["terms"]), flat_list(found["counts"])
    del found
    if not len(terms) or toxic.all() or not toxic.any():
        return None
    vocabulary = np.unique(terms)
    numbers = np.searchsorted(vocabulary, terms).astype(np.int32)
    del terms
    n = np.bincount(numbers)
    n_toxic = np.bincount(numbers[np.repeat(toxic == 1, sizes)], minlength=len(n))
    lift = ((n_toxic + 0.5) / toxic.sum()) / ((n - n_toxic + 0.5) / (1 - toxic).sum())
    held, n_documents = count_texts(documents, vocabulary)
    weight = (np.log((1 + n_documents) / (1 + held)) + 1) * label_weights(n, n_toxic, toxic.mean())
    return vocabulary, (n_toxic >= MIN_TEXTS) & (lift >= MIN_LIFT), ExampleIndex(ids, toxic, numbers, counts, sizes, weight, float(toxic.mean()))


def score_toxicity(documents: DataFrame, labels: DataFrame, carry: bool = False) -> DataFrame:
    """Score each text from 0 to 1: `doc_id`, `score`, and as evidence `terms`, `neighbours` (example ids) and `similarities`.

    `labels` has `doc_id` and `toxic` (0 or 1); held-out and null labels are
    ignored. Up to `MAX_EXAMPLES` labelled texts serve as examples; term frequencies
    count all documents. `terms` are those of the text that toxic examples hold far more
    often. A null or empty text, or one without any term of the examples, gets
    the share of toxic texts among the examples. Without toxic or without clean
    examples every score is 0. Repeated rows keep a row each. With `carry` the column
    `document` holds the whole row, so that it can be filtered without a join.
    No text is stored or shuffled.
    """
    spark = documents.sparkSession
    sample = labels.where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    chosen = new_run_dir(spark, "labelled-sample")
    sample.write.parquet(chosen)
    shared = spark.sparkContext.broadcast(learn(documents, F.broadcast(spark.read.parquet(chosen))))
    carried = ["document"] if carry else []

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if shared.value is None:
                found, named = [(0.0, [], [])] * batch.num_rows, [[]] * batch.num_rows
            else:
                vocabulary, telling, index = shared.value
                rows, numbers, counts, sizes, (data, begins, ends) = known_terms(batch.column("text"), vocabulary)
                found, named = list(index.votes(numbers, counts, sizes)), [[] for _ in range(batch.num_rows)]
                for k in np.flatnonzero(telling[numbers]):
                    named[rows[k]].append(data[begins[k] : ends[k]].tobytes().decode(errors="replace").lower())
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.float64()), pa.array(named, pa.list_(pa.string())),
                       pa.array([f[1] for f in found], pa.list_(pa.int64())), pa.array([f[2] for f in found], pa.list_(pa.float64())), *map(batch.column, carried)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "terms", "neighbours", "similarities", *carried])

    rows = documents.select("doc_id", "text", *([F.struct(*(documents[c] for c in documents.columns)).alias("document")] if carry else []))
    fields = T.StructType.fromDDL("doc_id long, score double, terms array<string>, neighbours array<long>, similarities array<double>").fields
    return rows.mapInArrow(work, T.StructType(fields + [f for f in rows.schema.fields if f.name in carried]))
