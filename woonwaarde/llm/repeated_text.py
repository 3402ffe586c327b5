"""Remove long passages that also stand in an earlier document.

Every string of 50 bytes that also starts in a document with a smaller id is
removed. Equal strings are found as in a suffix array built by bucket-pointer
refinement: the bucket of a position's first 2q bytes follows from the buckets
of its first q bytes and of the q bytes after them, and each finer bucket is
reused for the next one, until 50 bytes are told apart. Only what can still be
equal is refined further:

1. Each 50-byte string is led by the smallest 24-byte bucket inside it, its
   anchor; neighbouring strings with one anchor form a run. Runs meet the runs
   of other documents in their anchor's bucket, sorted by the finer bucket of the
   whole run. A run that an earlier document holds too is removed.
2. Where an anchor leads different runs, they may still share strings. These
   runs alone are refined to their single strings, which meet in the same way.

Documents are dealt to units of a few megabytes, and a unit reports a run or a
string once, so a passage that a third of all documents hold stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from woonwaarde.llm.batches import flat_list, list_array, ranges, slices
from woonwaarde.llm.hashing import byte_codes, text_bytes

#: Length of the strings that are compared, and of the anchors in them.
STRING_BYTES, ANCHOR_BYTES = 50, 24
#: Text of a unit, and text whose runs meet in one bucket.
UNIT_BYTES, BUCKET_BYTES = 4 << 20, 4 << 20
#: Text refined at once inside a task.
PIECE_BYTES = 1 << 18
#: Strings in a run at most: two strings at its ends then hold all of its bytes.
RUN_STRINGS = 32

_LAST = np.iinfo(np.int64).max
_REPORT = "bucket int, unit int, anchors array<int>, keys array<long>, docs binary"
_ANSWER = "unit int, kind int, keys array<long>, docs array<long>"


def _refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, from each position's bucket and the one `offset` bytes later."""
    finer = buckets[:-offset] * np.uint64(0x9E3779B97F4A7C15)
    finer += buckets[offset:]
    finer ^= finer >> np.uint64(32)
    finer *= np.uint64(0xD6E8FEB86659FD93)
    finer ^= finer >> np.uint64(29)
    return finer


class _Piece:
    """The 50-byte strings of some whole documents and their runs."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.data, self.starts = text_bytes(batch.column("text"))
        self.docs = batch.column("doc_id").fill_null(_LAST).to_numpy()
        empty = np.zeros(0, np.int64)
        self.strings, self.first, self.length, self.anchor, self.run = empty.view(np.uint64), empty, empty, empty, empty
        if len(self.data) >= STRING_BYTES:
            self._find_runs()
        self.doc = self.docs[np.searchsorted(self.starts, self.first, "right") - 1]

    def _find_runs(self) -> None:
        buckets = byte_codes(False)[self.data]
        for size in (1, 2, 4, 8):
            buckets = _refine(buckets, size)
        least = _refine(buckets, ANCHOR_BYTES - 16)
        self.strings = _refine(_refine(buckets, 16), STRING_BYTES - 32)
        width, span = STRING_BYTES - ANCHOR_BYTES + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        inside = np.ones(len(least) + 1, bool)
        inside[-1] = False
        for end in self.starts[1:-1]:
            inside[max(0, end - STRING_BYTES + 1) : end] = False
        begins = inside[:-1].copy()
        begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-2]
        for start in self.starts[1:-1]:
            if start < len(begins):
                begins[start] = inside[start]
        first = np.flatnonzero(begins)
        stops = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        after = np.minimum(np.append(first[1:], len(least)), stops[np.searchsorted(stops, first, "right")] if len(first) else first)
        parts = (after - first + RUN_STRINGS - 1) // RUN_STRINGS
        self.first = ranges(np.zeros(len(first), np.int64), parts) * RUN_STRINGS + np.repeat(first, parts)
        self.length = np.minimum(np.repeat(after, parts) - self.first, RUN_STRINGS)
        self.anchor = least[self.first].view(np.int64)
        ends = self.strings[self.first + self.length - 1] * np.uint64(0x9E3779B97F4A7C15) + self.length.astype(np.uint64)
        ends ^= ends >> np.uint64(31)
        self.run = (self.strings[self.first] * np.uint64(0xD6E8FEB86659FD93) + ends).view(np.int64)


def _earliest(keys: np.ndarray, docs: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, each with its smallest doc and what stands beside it."""
    order = np.lexsort((docs, keys))
    keys = keys[order]
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    return keys[first], *(x[order[first]] for x in (docs, *more))


def _pieces(table: pa.Table) -> Iterator[_Piece]:
    return map(_Piece, slices(table.to_batches(), "text", PIECE_BYTES))


def _pack(docs: np.ndarray) -> bytes:
    """Ascending numbers as steps, whose bytes are put in order of place, so that the many zeros compress well."""
    return np.diff(docs, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    steps = (np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for packed in column.to_pylist())
    return np.concatenate([np.zeros(0, np.int64), *map(np.cumsum, steps)])


def _report(unit: int, n_buckets: int, dealt_by: np.ndarray, keys: np.ndarray, docs: np.ndarray, anchors: np.ndarray | None = None) -> pa.Table:
    """One row for each bucket, with what the unit holds for it, in the order of documents."""
    bucket = ((dealt_by.view(np.uint64) >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    rows, sizes = np.unique(bucket, return_counts=True)
    docs, ends = docs[order], np.cumsum(sizes)
    # Within a bucket half of an anchor is enough: runs that meet by chance are refined in vain, and nothing else.
    short = list_array(anchors[order].astype(np.int32), sizes) if anchors is not None else list_array(np.zeros(0, np.int32), 0 * sizes)
    return pa.table({"bucket": rows.astype(np.int32), "unit": np.full(len(rows), unit, np.int32), "anchors": short, "keys": list_array(keys[order], sizes),
                     "docs": pa.array([_pack(docs[a:b]) for a, b in zip(ends - sizes, ends, strict=True)], pa.binary())})


def _answer(units: np.ndarray, kind: int, keys: np.ndarray, docs: np.ndarray) -> pa.Table:
    order = np.argsort(units, kind="stable")
    rows, sizes = np.unique(units, return_counts=True)
    return pa.table({"unit": rows.astype(np.int32), "kind": np.full(len(rows), kind, np.int32),
                     "keys": list_array(keys[order], sizes), "docs": list_array(docs[order], sizes)})


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where each distinct key starts, and each row's key number."""
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    return np.flatnonzero(first), np.cumsum(first) - 1


def _meet_runs(rows: pa.Table) -> pa.Table:
    """Kind 0: runs that an earlier document of another unit holds. Kind 1: runs to refine, told to the unit of their first document."""
    (anchors, _), (runs, sizes), docs = flat_list(rows["anchors"]), flat_list(rows["keys"]), _unpack(rows["docs"])
    units = np.repeat(rows["unit"].to_numpy(), sizes)
    order = np.lexsort((docs, runs, anchors))
    anchors, runs, docs, units = anchors[order], runs[order], docs[order], units[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (anchors[1:] != anchors[:-1])
    least = docs[new][np.cumsum(new) - 1]
    late = least < docs
    starts, group = _groups(anchors[new])
    several = np.minimum.reduceat(docs[new], starts) < np.maximum.reduceat(docs[new], starts)
    wanted = np.flatnonzero(new)[several[group]]
    return pa.concat_tables([_answer(units[late], 0, runs[late], least[late]), _answer(units[wanted], 1, runs[wanted], docs[wanted])])


def _meet_strings(rows: pa.Table) -> pa.Table:
    """Kind 2: strings that an earlier document of another unit holds."""
    (keys, sizes), docs = flat_list(rows["keys"]), _unpack(rows["docs"])
    units = np.repeat(rows["unit"].to_numpy(), sizes)
    order = np.lexsort((docs, keys))
    keys, docs, units = keys[order], docs[order], units[order]
    starts, group = _groups(keys)
    least = docs[starts][group]
    late = least < docs
    return _answer(units[late], 2, keys[late], least[late])


def _told(answers: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    own = answers.filter(pa.compute.equal(answers["kind"], kind))
    return _earliest(flat_list(own["keys"])[0], flat_list(own["docs"])[0])


def _known(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest doc known for each key; the largest number where there is none."""
    if not len(table[0]):
        return np.full(len(keys), _LAST)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], _LAST)


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return _earliest(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))


def _open_strings(piece: _Piece, wanted: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, bucket and doc of each string in the runs to refine."""
    runs = np.flatnonzero(_known(piece.run, wanted) == piece.doc)
    at, n = ranges(piece.first[runs], piece.length[runs]), piece.length[runs]
    return at, piece.strings[at].view(np.int64), np.repeat(piece.doc[runs], n)


def _gathered(parts: list[tuple[np.ndarray, ...]], n: int) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in range(n))


def remove_repeats(documents: DataFrame, carry: bool = False) -> DataFrame:
    """Cut from each text every byte of a 50-byte string that also starts in a document with a smaller `doc_id`.

    Needs a unique long `doc_id` and a `text`; other columns are ignored. Returns
    `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed stretches) and
    `kept` (binary, the remaining UTF-8 bytes in order) for every document. A null
    text counts as empty; a text under 50 bytes is kept; a document with a null
    `doc_id` comes after all others. Strings are compared in the input texts, and
    repeats inside one document stay. With `carry` the column `document` holds the
    other columns of each row, so that they need no join.
    """
    others = [documents[c] for c in documents.columns if c != "text"] if carry else []
    whole = [F.struct(*others).alias("document")] if carry else []
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_units, n_buckets = total // UNIT_BYTES + 1, total // BUCKET_BYTES + 1
    units = documents.select(F.expr(f"cast(pmod(xxhash64(doc_id), {n_units}) as int)").alias("unit"), "doc_id", "text", *whole)

    def report_runs(rows: pa.Table) -> pa.Table:
        run, doc, anchor = _earliest(*_gathered([_earliest(p.run, p.doc, p.anchor) for p in _pieces(rows)], 3))
        return _report(rows["unit"][0].as_py(), n_buckets, anchor, run, doc, anchor)

    def report_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows or not answers.num_rows:
            return _report(0, n_buckets, *_gathered([], 3))
        wanted = _told(answers, 1)
        string, doc = _earliest(*_gathered([_earliest(*_open_strings(p, wanted)[1:]) for p in _pieces(rows)], 2))
        return _report(rows["unit"][0].as_py(), n_buckets, string, string, doc)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        late, wanted, strings = (_told(answers, kind) for kind in (0, 1, 2))
        own_runs, own_strings, pieces = [], [], list(_pieces(rows))
        for p in pieces:
            own_runs.append(_earliest(p.run, p.doc))
            own_strings.append(_earliest(*_open_strings(p, wanted)[1:]))
        runs, strings = _merged(late, _gathered(own_runs, 2)), _merged(strings, _gathered(own_strings, 2))
        n_removed, n_spans, kept = [], [], []
        for p in pieces:
            gone = np.zeros(len(p.data) + 1, np.int32)
            whole = _known(p.run, runs) < p.doc
            np.add.at(gone, p.first[whole], 1)
            np.add.at(gone, p.first[whole] + p.length[whole] + STRING_BYTES - 1, -1)
            at, string, doc = _open_strings(p, wanted)
            at = at[_known(string, strings) < doc]
            np.add.at(gone, at, 1)
            np.add.at(gone, at + STRING_BYTES, -1)
            covered = np.cumsum(gone[:-1]) > 0
            opens = covered.copy()
            opens[1:] &= ~covered[:-1]
            for low, high in zip(p.starts[:-1], p.starts[1:], strict=True):
                mine = covered[low:high]
                n = int(np.count_nonzero(mine))
                n_removed.append(n)
                n_spans.append(int(np.count_nonzero(opens[low:high])) + bool(n and mine[0] and not opens[low]))
                kept.append((p.data[low:high][~mine] if n else p.data[low:high]).tobytes())
        return pa.table({"doc_id": rows["doc_id"], "n_bytes": pa.compute.fill_null(pa.compute.binary_length(rows["text"]), 0).cast(pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
                         **({"document": rows["document"]} if carry else {})})

    def again(df: DataFrame) -> DataFrame:
        return df.toDF(*df.columns)

    runs = units.groupBy("unit").applyInArrow(report_runs, _REPORT).groupBy("bucket").applyInArrow(_meet_runs, _ANSWER)
    strings = (
        again(units).groupBy("unit").cogroup(runs.groupBy("unit")).applyInArrow(report_strings, _REPORT)
        .groupBy("bucket").applyInArrow(_meet_strings, _ANSWER)
    )
    answers = again(runs).unionByName(strings)
    result = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    result = T.StructType(result.fields + [f for f in units.schema.fields if f.name == "document"])
    return again(units).groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(cut, result)
