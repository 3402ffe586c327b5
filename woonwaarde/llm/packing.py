"""Pack tokenised texts into as few fixed-length training sequences as best-fit decreasing needs.

Best-fit decreasing takes the pieces from long to short and puts each into the
open sequence with the least room that still holds it. Its choice depends only on
the lengths, and there are at most as many lengths as a sequence has tokens. So
the counts by length are packed first: a segment tree over the remaining
capacities finds the tightest open sequences in logarithmic time, and a whole
stretch of equal sequences is filled in one step. The outcome is a short table of
slots, whose size does not grow with the corpus; each piece then takes the slot of
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woonwaarde.llm.batches import slices
from woonwaarde.llm.pieces import PieceEncoder
from woonwaarde.sources.tables import new_run_dir

#: Pieces ranked together in one task, on average.
BLOCK_PIECES = 50_000


class CapacityTree:
    """Which remaining capacities have open sequences; finds the smallest one that is large enough."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.used = [False] * (2 * self.leaves)

    def set(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = length + self.leaves
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.used[2 * node])
                return node - self.leaves
            node //= 2
        return None


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts by length: rows of (length, first rank, last rank + 1, first sequence, offset)."""
    tree, room, slots, n_sequences = CapacityTree(size), {}, [], 0
    for length in sorted((k for k in counts if k > 0), reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                # Opens the sequences that the rest of this length needs, each filled up before the next one opens.
                capacity, fresh = size, -(-left // (size // length))
                room[size] = [(n_sequences, fresh)]
                tree.set(size, True)
                n_sequences += fresh
            first, n = room[capacity].pop()
            take = min(n, left)
            if take < n:
                room[capacity].append((first + take, n - take))
            tree.set(capacity, bool(room[capacity]))
            room.setdefault(capacity - length, []).append((first, take))
            tree.set(capacity - length, True)
            slots.append((length, rank, rank + take, first, size - capacity))
            rank, left = rank + take, left - take
    return slots


@cache
def _encoder(model: str) -> tuple[PieceEncoder, object, list[str]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceEncoder(encode), encode, [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024) -> DataFrame:
    """Encode each text, end it with `end_id`, and cut it if it exceeds `size` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (packed little-endian
    unsigned 32-bit integers). Of a long text all pieces but the first are full.
    The tokenizer is a byte-level BPE `.json` file of the tokenizers library.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    end = end_id.to_bytes(4, "little")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_piece, whole, special = _encoder(model)
        for batch in slices(batches, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            # Special strings inside a text are found before it is split, so such a text is encoded as a whole.
            marked = [i for i, text in enumerate(texts) if any(token in text for token in special)]
            found = by_piece(texts)
            for i, ids in zip(marked, whole([texts[i] for i in marked]), strict=True):
                found[i] = ids
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                rows += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give each row of `pieces` a `sequence_id` and its `offset` there, by its `length` (1 to `size`).

    Needs `doc_id`, `piece` and `length`; every other column is kept. Sequences are
    filled without gaps from offset 0. Equal lengths are served in the order of
    `doc_id` within blocks of documents, so the result doesn't depend on how
    the rows were partitioned. `pieces` is read twice: pass a written table.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, size), "length long, low long, high long, first_sequence long, offset long")
    n_blocks = sum(counts.values()) // BLOCK_PIECES + 1
    dealt = pieces.withColumn("block", F.expr(f"pmod(xxhash64(doc_id), {n_blocks})"))
    before = dealt.groupBy("length", "block").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n"))
    ranked = (
        dealt.withColumn("own", F.row_number().over(Window.partitionBy("block", "length").orderBy("doc_id", "piece")))
        .join(before.select("length", "block", "before"), ["length", "block"])
        .withColumn("rank", F.col("before") + F.col("own") - 1)
    )
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    return placed.select(*(pieces[c] for c in pieces.columns), (F.col("first_sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def packed_digests(documents: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pack all documents and describe each piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset`.

    A null text is empty and has only its end token; repeated rows are packed like any others.
    """
    path = new_run_dir(documents.sparkSession, "token-pieces")
    pieces = token_pieces(documents, tokenizer_path, end_id, size)
    pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return pack(documents.sparkSession.read.parquet(path), size)
