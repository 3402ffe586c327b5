"""Byte-level BPE encoding and decoding of whole texts with a file of token ranks.

The distinct pieces of a batch are sorted into buckets by length, and each bucket
is a padded matrix of token ids. In each round every row merges its leftmost pair
of least rank; the row closes the gap, only the two pairs beside the merge are
looked up again, and rows without a pair left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from woonwaarde.llm.batches import slices
from woonwaarde.llm.pieces import SPLIT_PATTERN, PieceEncoder

#: Cells of a matrix at most.
MATRIX_CELLS = 1 << 19
#: A round touches a whole row, so longer pieces keep their pairs in a heap instead.
MAX_ROW = 512

_NONE = np.iinfo(np.int32).max


class PairTable:
    """Merged token by pair of neighbouring tokens, in a hash table with open addressing."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        keys, merged = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys, self.merged, self.probes = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, _NONE, np.int32), 0
        while len(keys):
            slot = self._slot(keys, self.probes)
            first = np.unique(slot, return_index=True)[1]
            first = first[self.keys[slot[first]] < 0]
            self.keys[slot[first]], self.merged[slot[first]] = keys[first], merged[first]
            keys, merged = np.delete(keys, first), np.delete(merged, first)
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        spread = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        return (spread.astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged token of each pair; the largest number where a pair has none or holds padding (-1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        out = np.full(keys.shape, _NONE, np.int32)
        slot = self._slot(keys, 0)
        for _ in range(self.probes):
            out = np.where(self.keys[slot] == keys, self.merged[slot], out)
            slot = (slot + 1) & ((1 << self.bits) - 1)
        return np.where((left < 0) | (right < 0), _NONE, out)


class ByteBpe:
    """Encoder and decoder for one file of `base64 token, rank` lines."""

    def __init__(self, lines: bytes, pattern: str) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.ranks, self.merge = ranks, PairTable(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.encode = PieceEncoder(self.encode_pieces, pattern)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece."""
        raw = [piece.encode() for piece in pieces]
        out: list[bytes] = [b""] * len(raw)
        rows: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > MAX_ROW:
                out[i] = self._merge_long(piece)
            else:
                rows.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, members in rows.items():
            step = max(1, MATRIX_CELLS // width)
            for low in range(0, len(members), step):
                self._merge_rows(raw, members[low : low + step], width, out)
        return out

    def _merge_rows(self, raw: list[bytes], members: list[int], width: int, out: list[bytes]) -> None:
        sizes = np.array([len(raw[i]) for i in members])
        columns = np.arange(width)
        ids = np.full((len(members), width), -1, np.int32)
        ids[columns < sizes[:, None]] = self.single[np.frombuffer(b"".join(raw[i] for i in members), np.uint8)]
        merged, row = self.merge(ids[:, :-1], ids[:, 1:]), np.array(members)
        while len(row):
            at = merged.argmin(axis=1)
            every = np.arange(len(row))
            done = merged[every, at] == _NONE
            for i, tokens, n in zip(row[done], ids[done], sizes[done], strict=True):
                out[i] = tokens[:n].astype("<u4").tobytes()
            ids, merged, row, at, sizes = (x[~done] for x in (ids, merged, row, at, sizes))
            every = np.arange(len(row))
            ids[every, at] = merged[every, at]
            sizes = sizes - 1
            ids = np.take_along_axis(np.pad(ids, ((0, 0), (0, 1)), constant_values=-1), columns + (columns > at[:, None]), axis=1)
            merged = np.take_along_axis(np.pad(merged, ((0, 0), (0, 1)), constant_values=_NONE), columns[:-1] + (columns[:-1] > at[:, None]), axis=1)
            right = np.minimum(at, width - 2)
            merged[every, right] = self.merge(ids[every, right], ids[every, right + 1])
            left = np.maximum(at - 1, 0)
            merged[every, left] = self.merge(ids[every, left], ids[every, left + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        ids: list[int | None] = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs = self.merge.pairs
        heap = [(rank, i) for i in range(len(ids) - 1) if (rank := pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= len(ids) or pairs.get(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (new := pairs.get(ids[k] << 32 | ids[after[k]])) is not None:
                    heapq.heappush(heap, (new, k))
        return np.array([x for x in ids if x is not None], "<u4").tobytes()

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@cache
def _codec(lines: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(lines, pattern)


def _ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace `text` by `ids`, its token ids packed as little-endian unsigned 32-bit integers.

    `ranks_path` is read by the driver alone. No special tokens are recognised or
    added. A null or empty text has no ids. Other columns than `doc_id` are left out.
    """
    lines = _ranks(ranks_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines, pattern)
        for batch in slices(batches, "text"):
            ids = codec.encode(batch.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`, the bytes that the packed `ids` stand for; null ids: no bytes."""
    lines = _ranks(ranks_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines, SPLIT_PATTERN)
        for batch in slices(batches, "ids"):
            found = [codec.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(found, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids binary, decoded binary")
