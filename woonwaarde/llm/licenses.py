"""Find license texts and notices inside documents, even where words were changed.

Templates are cut into runs of three words, and winnowing keeps a few runs of each
as its fingerprints. Every run of a document is looked up in an inverted index of
these fingerprints. Where enough of a template's fingerprints lie along one diagonal,
the words of the template and of that stretch are aligned in a band around it.
The alignment tells how much of the template is there and where.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from woonwaarde.llm.batches import ranges, slices
from woonwaarde.llm.hashing import hash_words, text_bytes, word_places

#: Words in a run, and runs of which winnowing keeps at least one.
RUN_WORDS, WINDOW = 3, 4
#: Templates with fewer words are notices, which must match word by word.
NOTICE_WORDS = 20
#: Share of a template's fingerprints that a stretch must hold to be aligned.
CANDIDATE_SHARE = 0.2

RESULT = "doc_id long, license string, coverage double, start long, end long, spans array<struct<start:long,end:long>>"


def license_templates() -> list[tuple[str, str]]:
    """The templates that come with the library: (SPDX id, text). Full texts, then headers of source files, then notices."""
    found = []
    for file in sorted(resources.files("woonwaarde.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        if file.name in ("headers.txt", "notices.txt"):
            found += [tuple(line.split(": ", 1)) for line in text.splitlines()]
        else:
            found.append((file.name.removesuffix(".txt"), text))
    return found


@cache
def _between() -> np.ndarray:
    """ASCII other than letters and digits separates words, so comment signs and line ends don't matter."""
    table = np.zeros(256, bool)
    table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of the run that starts at each word."""
    out = np.zeros(max(0, len(words) - RUN_WORDS + 1), np.uint64)
    for k in range(RUN_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)]
    return out


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each window, the last one of equals."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    window = min(window, len(hashes))
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


def align(template: np.ndarray, words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Places in `words` of the longest common subsequence with `template`, whose word i may stand at i + low to i + high."""
    width = high - low + 1
    padded = np.concatenate([words, np.zeros(1, np.uint64)])
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    same = np.zeros((len(template), width), bool)
    for i, word in enumerate(template):
        at = np.arange(i + low, i + high + 1)
        inside = (at >= 0) & (at < len(words))
        same[i] = inside & (padded[np.where(inside, at, -1)] == word)
        # The row before has its band one place to the left.
        best[i + 1, :width] = np.maximum.accumulate(np.maximum(best[i, :width] + same[i], best[i, 1:]))
    i, b = len(template), int(best[-1, :width].argmax())
    places = []
    while i and best[i, b]:
        if b and best[i, b - 1] == best[i, b]:
            b -= 1
        elif same[i - 1, b] and best[i, b] == best[i - 1, b] + 1:
            places.append(i - 1 + low + b)
            i -= 1
        else:
            i, b = i - 1, b + (best[i - 1, b + 1] == best[i, b])
    return np.array(places[::-1], np.int64)


class LicenseIndex:
    """Templates with an inverted index of their fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names, self.words = [], []
        keys, owner, place = [], [], []
        for name, text in templates:
            data, starts = text_bytes(pa.array([text]))
            words = hash_words(data, *word_places(data, starts, _between()))
            runs = _runs(words)
            if not len(runs):
                raise ValueError(f"template {name!r} has fewer than {RUN_WORDS} words")
            chosen = winnow(runs, WINDOW if len(words) >= NOTICE_WORDS else 1)
            keys.append(runs[chosen]), place.append(chosen), owner.append(np.full(len(chosen), len(self.names)))
            self.names.append(name), self.words.append(words)
        keys, owner, place = (np.concatenate([np.zeros(0, kind), *x]) for x, kind in ((keys, np.uint64), (owner, np.int64), (place, np.int64)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner, self.place = keys[order], owner[order], place[order]
        self.n_prints = np.bincount(owner, minlength=len(self.names))
        self.sizes = np.array([len(w) for w in self.words], np.int64)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Template, lowest and highest diagonal of each stretch that holds enough fingerprints."""
        runs = _runs(words)
        left, right = np.searchsorted(self.keys, runs), np.searchsorted(self.keys, runs, "right")
        hits = ranges(left, right - left)
        owner, place = self.owner[hits], self.place[hits]
        diagonal = np.repeat(np.arange(len(runs)), right - left) - place
        order = np.lexsort((diagonal, owner))
        owner, place, diagonal = owner[order], place[order], diagonal[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (np.diff(diagonal) > self.sizes[owner[1:]] // 8)
        # A chain of fingerprints longer than the template is no single copy of it.
        chain = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else order
        part = (diagonal - diagonal[chain]) // np.maximum(1, self.sizes[owner])
        new[1:] |= part[1:] != part[:-1]
        edges = np.append(np.flatnonzero(new), len(owner))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if len(np.unique(place[a:b])) >= CANDIDATE_SHARE * self.n_prints[owner[a]]:
                yield int(owner[a]), int(diagonal[a]), int(diagonal[b - 1])

    def find(self, words: np.ndarray, min_coverage: float) -> list[tuple[int, np.ndarray]]:
        """Templates in a text and the places of their words; of overlapping ones, the one with the most words."""
        found = []
        for template, low, high in self.candidates(words):
            size = len(self.words[template])
            slack = size // 8
            places = align(self.words[template], words, low - slack, high + slack)
            if size < NOTICE_WORDS:
                fits = len(places) == size == places[-1] - places[0] + 1
            else:
                fits = len(places) >= min_coverage * size
            if fits:
                found.append((template, places))
        taken, kept = np.zeros(len(words), bool), []
        for template, places in sorted(found, key=lambda f: (-len(f[1]), len(self.words[f[0]]), f[0], f[1][0])):
            stretch = taken[places[0] : places[-1] + 1]
            if 2 * np.count_nonzero(stretch) <= len(stretch):
                stretch[:] = True
                kept.append((template, places))
        return sorted(kept, key=lambda f: f[1][0])


@cache
def _index(templates: tuple[tuple[str, str], ...]) -> LicenseIndex:
    return LicenseIndex(list(templates))


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """One row for each license text or notice found in a `text`, from its first to its last word.

    Returns `doc_id`, `license`, `coverage` (share of the template's words, in their
    order), `start` and `end` (characters, end exclusive), and `spans`, the stretches
    of words without a gap that matched. `templates` are pairs of a name and a text
    of three words or more; by default those that come with the library. Case and
    signs between words don't count. A notice of under 20 words must match word by
    word, a longer text up to `min_coverage`. Where templates overlap, the one with more
    words found stays. A null or empty text has no rows; repeated rows have theirs each.
    """
    known = tuple(license_templates() if templates is None else templates)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(known)
        for batch in slices(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            begins, ends = word_places(data, starts, _between())
            words, bounds = hash_words(data, begins, ends), np.searchsorted(begins, starts)
            rows = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                found = index.find(words[bounds[i] : bounds[i + 1]], min_coverage)
                if not found:
                    continue
                # Bytes that continue a character don't count.
                characters = np.concatenate([[0], np.cumsum((data[starts[i] : starts[i + 1]] & 0xC0) != 0x80)])
                for template, places in found:
                    cuts = np.flatnonzero(np.diff(places) > 1)
                    first, last = places[np.append(0, cuts + 1)] + bounds[i], places[np.append(cuts, len(places) - 1)] + bounds[i]
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(characters[begins[first] - starts[i]], characters[ends[last] - starts[i]], strict=True)]
                    rows.append({"doc_id": doc, "license": index.names[template], "coverage": len(places) / len(index.words[template]),
                                 "start": spans[0]["start"], "end": spans[-1]["end"], "spans": spans})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64()), ("spans", pa.list_(span))])
    return documents.select("doc_id", "text").mapInArrow(work, RESULT)
