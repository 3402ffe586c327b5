"""Remove passages that stand earlier in the corpus too, by seeds that are extended.

Each window of 20 words is led by a seed, the smallest hash among the 10-word sequences
in it. Equal windows have equal seeds, so a passage can only repeat where a seed does:

1. Seeds are joined over all documents. Most occur once, and their windows are done.
2. Around a seed that occurs again, the match is extended to both sides until it holds
   20 words, in each of the ways to share these out to left and right. What other
   documents hold too is a repeat; overlapping repeats make up the longest ones.

Documents are dealt to units of a few megabytes. A unit names a seed or a window once
for all its texts, so a passage that a third of all documents hold stays small. The
answer is one bit for each name, in the order in which they were sent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.llm.batches import flat_list, list_array, ranges
from woonwaarde.llm.hashing import distinct, hash_words, mix, text_bytes, word_places

#: Words of a window and of a seed.
WINDOW_WORDS, SEED_WORDS = 20, 10
#: Text of a unit, and text whose names meet in one bucket.
UNIT_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20

_LAST = np.iinfo(np.int64).max
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NAMES = "bucket int, unit int, names array<long>, docs array<long>"
_ANSWERS = "unit int, bucket int, known binary"


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each place on."""
    have = 1
    while have < size and len(words):
        step = min(have, size - have)
        words = mix(words[:-step] * _ODD + words[step:])
        have += step
    return words


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of `width` neighbouring values, from each place on."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _first(values: np.ndarray) -> np.ndarray:
    """Marks where a sorted array shows a new value."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


class Unit:
    """The words of some documents and their windows.

    `seeds` and `windows` are hashes, `starts` the number of each window's first word, and
    `docs` and `places` the document and the place in it where the window starts.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.data, self.texts = text_bytes(rows["text"])
        self.begins, self.ends = word_places(self.data, self.texts, _BLANK)
        self.bounds = np.searchsorted(self.begins, self.texts)
        words = hash_words(self.data, self.begins, self.ends, fold_case=False)
        n_words = np.diff(self.bounds)
        self.starts = ranges(self.bounds[:-1], np.maximum(n_words - WINDOW_WORDS + 1, 0))
        text = np.repeat(np.arange(len(n_words)), np.maximum(n_words - WINDOW_WORDS + 1, 0))
        self.docs = rows["doc_id"].fill_null(_LAST).to_numpy()[text]
        self.places = self.starts - self.bounds[text]
        if len(self.starts):
            self.seeds = _least(_sequences(words, SEED_WORDS), WINDOW_WORDS - SEED_WORDS + 1)[self.starts]
            self.windows = _sequences(words, WINDOW_WORDS)[self.starts]
        else:
            self.seeds = self.windows = np.zeros(0, np.uint64)


@dataclass
class Names:
    """Distinct hashes of a unit in the order of sending: by bucket, then by document."""

    hashes: np.ndarray
    docs: np.ndarray
    buckets: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, docs: np.ndarray, n_buckets: int) -> Names:
        """Each hash with its smallest document."""
        order = np.lexsort((docs, hashes))
        order = order[_first(hashes[order])]
        hashes, docs = hashes[order], docs[order]
        # Buckets are dealt by other bits than the hash shows: names that differ seldom agree in both.
        buckets = ((mix(hashes * _ODD) >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)
        order = np.lexsort((hashes, docs, buckets))
        return Names(hashes[order], docs[order], buckets[order])

    def report(self, unit: int, with_docs: bool) -> pa.Table:
        rows, sizes = np.unique(self.buckets, return_counts=True)
        docs = list_array(self.docs, sizes) if with_docs else list_array(np.zeros(0, np.int64), 0 * sizes)
        return pa.table({"bucket": rows, "unit": np.full(len(rows), unit, np.int32), "names": list_array(self.hashes.view(np.int64), sizes), "docs": docs})

    def known(self, answers: pa.Table) -> np.ndarray:
        """The hashes that the buckets answered with a set bit, sorted."""
        answers = answers.sort_by("bucket")
        _, sizes = np.unique(self.buckets, return_counts=True)
        bits = [np.unpackbits(np.frombuffer(known, np.uint8), count=size) for known, size in zip(answers["known"].to_pylist(), sizes.tolist(), strict=True)]
        return np.sort(self.hashes[np.concatenate(bits).astype(bool)]) if bits else self.hashes[:0]


def _answer(rows: pa.Table, known: np.ndarray, sizes: np.ndarray) -> pa.Table:
    ends = np.cumsum(sizes)
    bits = [np.packbits(known[a:b]).tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
    return pa.table({"unit": rows["unit"], "bucket": rows["bucket"], "known": pa.array(bits, pa.binary())})


def _in_other_units(rows: pa.Table) -> pa.Table:
    """Which seeds were named by several units."""
    names, sizes = flat_list(rows["names"])
    _, group, n = np.unique(names, return_inverse=True, return_counts=True)
    return _answer(rows, n[group] > 1, sizes)


def _in_earlier_documents(rows: pa.Table) -> pa.Table:
    """Which windows a document before the unit's first one holds."""
    (names, sizes), docs = flat_list(rows["names"]), flat_list(rows["docs"])[0]
    order = np.lexsort((docs, names))
    new = _first(names[order])
    known = np.zeros(len(names), bool)
    known[order] = docs[order][new][np.cumsum(new) - 1] < docs[order]
    return _answer(rows, known, sizes)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _seed_names(unit: Unit, n_buckets: int) -> Names:
    """The unit's seeds."""
    hashes = distinct(unit.seeds[_first(unit.seeds)])
    return Names.of(hashes, np.zeros(len(hashes), np.int64), n_buckets)


def _seen_twice(values: np.ndarray) -> np.ndarray:
    """Which values occur again in the array."""
    ordered = np.sort(values)
    return _among(values, distinct(ordered[~_first(ordered)]))


def _repeated(unit: Unit, earlier: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Which of the candidate windows an earlier document or an earlier place in the same one holds."""
    windows, docs, places = unit.windows[candidates], unit.docs[candidates], unit.places[candidates]
    order = np.lexsort((places, docs, windows))
    new = _first(windows[order])
    first = order[new][np.cumsum(new) - 1]
    late = np.zeros(len(windows), bool)
    late[order] = (docs[first] < docs[order]) | (places[first] < places[order])
    return candidates[late | _among(windows, earlier)]


def remove_shared_passages(documents: DataFrame) -> DataFrame:
    """Cut each word that lies in a window of 20 words which also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or before it in the same
    document. Windows are taken from the input, not from what is left. Returns `doc_id`, `n_words`,
    `n_removed` and `kept`, the remaining words joined by one blank.

    Words are what stands between ASCII white space, compared as they are. A null text
    has no words; a text under 20 words is kept. Documents without id come after all
    others and count as one document, as do rows with the same id: windows that start at the same place
    of two such rows do not remove each other. Other columns are ignored.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_units, n_buckets = total // UNIT_BYTES + 1, total // BUCKET_BYTES + 1
    units = documents.select(F.expr(f"cast(pmod(xxhash64(doc_id), {n_units}) as int)").alias("unit"), "doc_id", "text")

    def name_seeds(rows: pa.Table) -> pa.Table:
        return _seed_names(Unit(rows), n_buckets).report(rows["unit"][0].as_py(), False)

    def elsewhere(unit: Unit, answers: pa.Table) -> tuple[np.ndarray, Names]:
        """Marks the windows whose seed other units hold too, and names them."""
        found = _among(unit.seeds, _seed_names(unit, n_buckets).known(answers))
        return found, Names.of(unit.windows[found], unit.docs[found], n_buckets)

    def name_windows(rows: pa.Table, seeds: pa.Table) -> pa.Table:
        return elsewhere(Unit(rows), seeds)[1].report(rows["unit"][0].as_py() if rows.num_rows else 0, True)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        unit = Unit(rows)
        found, names = elsewhere(unit, answers.filter(pc.equal(answers["step"], 1)))
        earlier = names.known(answers.filter(pc.equal(answers["step"], 2)))
        at = unit.starts[_repeated(unit, earlier, np.flatnonzero(found | _seen_twice(unit.windows)))]
        change = np.zeros(len(unit.begins) + WINDOW_WORDS, np.int32)
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW_WORDS, -1)
        kept = np.cumsum(change)[: len(unit.begins)] == 0
        return pa.table({"doc_id": rows["doc_id"], "n_words": np.diff(unit.bounds), **_kept_words(unit, kept)})

    def again(df: DataFrame) -> DataFrame:
        return df.toDF(*df.columns)

    def meet(names: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return names.groupBy("bucket").applyInArrow(answer, _ANSWERS)

    seeds = meet(units.groupBy("unit").applyInArrow(name_seeds, _NAMES), _in_other_units)
    windows = meet(again(units).groupBy("unit").cogroup(seeds.groupBy("unit")).applyInArrow(name_windows, _NAMES), _in_earlier_documents)
    answers = again(seeds).withColumn("step", F.lit(1)).unionByName(windows.withColumn("step", F.lit(2)))
    return again(units).groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _kept_words(unit: Unit, kept: np.ndarray) -> dict[str, pa.Array]:
    """Number of removed words and the text of the kept ones, for each document."""
    n_kept, texts = [], []
    for low, high in zip(unit.bounds[:-1].tolist(), unit.bounds[1:].tolist(), strict=True):
        stay = np.flatnonzero(kept[low:high]) + low
        sizes = unit.ends[stay] - unit.begins[stay]
        text = np.full(int(sizes.sum()) + max(0, len(stay) - 1), 32, np.uint8)
        to = np.cumsum(sizes + 1) - sizes - 1
        text[ranges(to, sizes)] = unit.data[ranges(unit.begins[stay], sizes)]
        n_kept.append(high - low - len(stay))
        texts.append(text.tobytes())
    return {"n_removed": pa.array(n_kept, pa.int64()), "kept": pa.array(texts, pa.binary()).cast(pa.string())}
