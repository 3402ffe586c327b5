"""Rearrange texts for fill-in-the-middle training, by a piece table, and put them back.

A text is a list of descriptors over buffers that never change: the text itself and
the marks. Cutting splits a descriptor, an arrangement permutes the list, and the
inverse permutation restores it. Texts are copied only when a result is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from woonwaarde.llm.batches import slices
from woonwaarde.llm.hashing import text_bytes, word_places

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Order of the pieces (three marks, prefix, middle, suffix) in each form.
FORMS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}
#: Percentage of texts that are rearranged, and of these the percentage whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 50, 80

_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@dataclass(frozen=True)
class PieceTable:
    """Pieces `(buffer, start, end)` that make up a text in their order."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    def cut(self, piece: int, at: int) -> PieceTable:
        """Split a piece `at` bytes after its start."""
        buffer, start, end = self.pieces[piece]
        return PieceTable(self.buffers, (*self.pieces[:piece], (buffer, start, start + at), (buffer, start + at, end), *self.pieces[piece + 1 :]))

    def arranged(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo `arranged` with the same order."""
        return self.arranged(sorted(range(len(order)), key=order.__getitem__))

    def stream(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def _marked(text: memoryview, marks: Sequence[bytes]) -> PieceTable:
    """The marks and then the whole text, a piece each."""
    return PieceTable((text, *map(memoryview, marks)), (*((k + 1, 0, len(mark)) for k, mark in enumerate(marks)), (0, 0, len(text))))


def _unit_ends(begins_at: int, ends_at: int, word_ends: np.ndarray) -> np.ndarray:
    """Where the text's units end, counted from its start: each word with the white space before it, then white space that is left."""
    ends = word_ends - begins_at
    size = ends_at - begins_at
    return np.append(ends, size) if size and (not len(ends) or ends[-1] < size) else ends


def rearrange(documents: DataFrame, seed: int = 42, marks: Sequence[str] = MARKS) -> DataFrame:
    """Cut texts into prefix, middle and suffix and move the middle to the end.

    Cuts and forms follow from a hash of `seed` and `doc_id` alone (a null `doc_id` counts
    as empty text), so repeated rows get equal results. Returns `doc_id`, `n` (units of a
    word and the white space before it), `form`, `prefix_chars`, `middle_chars`, `output`
    and `output_sha256`. The form is `plain`, with the text as it is and null lengths, for
    texts that are left alone: null (taken as empty) or empty ones, those that hold a mark,
    and the share that is not rearranged. Other columns are ignored.
    """
    encoded = [mark.encode() for mark in marks]

    def one(doc_id: int | None, text: memoryview, chars: np.ndarray, unit_ends: np.ndarray) -> tuple:
        n = len(unit_ends)
        name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(name[k : k + 8], 16) for k in (0, 8, 16, 24))
        table = PieceTable((text,), ((0, 0, len(text)),))
        whole = bytes(text)
        if not whole or h3 % 100 >= REARRANGED or any(mark in whole for mark in encoded):
            return n, "plain", None, None, whole, table.sha256()
        first, second = (int(unit_ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        form = "spm" if h4 % 100 < SUFFIX_FIRST else "psm"
        table = _marked(text, encoded).cut(3, first).cut(4, second - first).arranged(FORMS[form])
        return n, form, int(np.count_nonzero(chars[:first])), int(np.count_nonzero(chars[first:second])), b"".join(table.stream()), table.sha256()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            _, ends = word_places(data, starts, _BLANK)
            chars, whole = (data & 0xC0) != 0x80, memoryview(data)
            bounds = np.searchsorted(ends, starts, "right")
            rows = [one(doc_id, whole[a:b], chars[a:b], _unit_ends(a, b, ends[low:high]))
                    for doc_id, a, b, low, high in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist(), bounds[:-1], bounds[1:], strict=True)]
            n, form, prefix, middle, output, digest = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string()), pa.array(digest)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restore(rearranged: DataFrame, marks: Sequence[str] = MARKS) -> DataFrame:
    """Add the column `restored`, the text that `output` and `form` come from, and `restored_sha256`; null for a null `output`."""
    encoded = [mark.encode() for mark in marks]

    def original(output: bytes, form: str) -> PieceTable:
        table, order = PieceTable((memoryview(output),), ((0, 0, len(output)),)), FORMS.get(form)
        if order is None:
            return table
        # Each mark is followed by its own piece of text.
        at = 0
        for k in (0, 2, 4):
            if k:
                found = output.index(encoded[order[k]], at)
                table, at = table.cut(k - 1, found - at), found
            table, at = table.cut(k, len(encoded[order[k]])), at + len(encoded[order[k]])
        table = table.restored(order)
        return PieceTable(table.buffers, table.pieces[len(encoded) :])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            tables = [None if output is None else original(output, form)
                      for output, form in zip(batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist(), strict=True)]
            texts = pa.array([None if t is None else b"".join(t.stream()) for t in tables], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, pa.array([None if t is None else t.sha256() for t in tables], pa.string())],
                                             [*batch.schema.names, "restored", "restored_sha256"])

    added = T.StructType.fromDDL("restored string, restored_sha256 string").fields
    return rearranged.mapInArrow(work, T.StructType(rearranged.schema.fields + added))
