"""Exact Jaccard join of texts on word shingles by a token-group matrix.

Near duplicates are found in four steps, each over all documents:

1. Documents with the same shingle set become one set, so copies cost nothing.
2. A set can only have a partner if most of its shingles occur in other sets.
   Each shingle is looked up once in the union of all the others, and the sets
   that fall short of the bound are done.
3. The remaining sets are partitioned into groups that share their smallest
   common shingle hash. The token-group matrix says for each shingle which groups have
   it among the rarest shingles of a member, and a set opens the groups that share one
   of its own rarest: two sets that reach the bound always do.
4. In an opened group the set is compared exactly with the members, and one
   link is kept for each of the group's own components that it touches.

Copies and links are never expanded into all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.llm.batches import flat_list, list_array, ranges, slices
from woonwaarde.llm.components import components
from woonwaarde.llm.hashing import distinct, shingles, text_bytes, word_hashes
from woonwaarde.sources.tables import cut_lineage

#: Shingles looked up together in one task.
BUCKET_SHINGLES = 1_000_000
#: Shingles that a task gathers before it hands them out to the buckets.
GATHER_SHINGLES = 2_000_000
#: Members of a group, on average at most; larger groups are split.
GROUP_SETS = 256
#: Queries compared with a group in one task, on average at most.
QUERY_SETS = 1024


def _sets(batch: pa.RecordBatch, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's sorted distinct shingle hashes, and a 64-bit name for each set."""
    runs, bounds = shingles(*word_hashes(*text_bytes(batch.column("text"))), size)
    found = [distinct(runs[bounds[i] : bounds[i + 1]]) for i in range(batch.num_rows)]
    names = np.frombuffer(b"".join(hashlib.blake2b(x.tobytes(), digest_size=8).digest() for x in found), np.int64)
    return found, names


def shingle_sets(documents: DataFrame, size: int = 5) -> DataFrame:
    """`doc_id`, `n_shingles` and `set_id`, the same for equal shingle sets, of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, names = _sets(batch, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in found], pa.int64()), pa.array(names)],
                ["doc_id", "n_shingles", "set_id"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, n_shingles long, set_id long")


def shared_counts(documents: DataFrame, n_buckets: int, size: int = 5) -> DataFrame:
    """How many of a set's shingles occur in other sets too: `set_id`, `n_shared` (sets with none are left out).

    Shingles are dealt to buckets by their hash, packed by set, and each bucket
    answers with counts packed in the same way. Counts may be too high by a
    rare 32-bit collision, never too low.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, seen = [], 0, set()

        def hand_out() -> pa.RecordBatch:
            names = np.array([name for name, _ in held], np.int64)
            sizes = np.array([len(x) for _, x in held])
            hashes, owner = np.concatenate([x for _, x in held]), np.repeat(np.arange(len(held)), sizes)
            bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket * len(held) + owner, kind="stable")
            cell, n = np.unique((bucket * len(held) + owner)[order], return_counts=True)
            rows, first = np.unique(cell // len(held), return_index=True)
            per_row = np.diff(np.append(first, len(cell)))
            keys = hashes[order].astype(np.uint32).view(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(rows.astype(np.int32)), list_array(names[cell % len(held)], per_row), list_array(n.astype(np.int32), per_row),
                 list_array(keys, np.add.reduceat(n, first))], ["bucket", "sets", "sizes", "keys"])

        for batch in slices(batches, "text"):
            for x, name in zip(*_sets(batch, size), strict=True):
                if len(x) and name not in seen:
                    seen.add(name)
                    held.append((name, x))
                    n_held += len(x)
            if n_held >= GATHER_SHINGLES:
                yield hand_out()
                held, n_held, seen = [], 0, set()
        if held:
            yield hand_out()

    def look_up(rows: pa.Table) -> pa.Table:
        names, _ = flat_list(rows["sets"])
        sizes, _ = flat_list(rows["sizes"])
        keys, _ = flat_list(rows["keys"])
        first = np.unique(names, return_index=True)[1]  # a copy met by another task counts once
        starts = np.cumsum(sizes) - sizes
        keys, owner = keys[ranges(starts[first], sizes[first].astype(np.int64))], np.repeat(np.arange(len(first)), sizes[first])
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        same = ordered[1:] == ordered[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        n = np.bincount(owner[order][shared], minlength=len(first))
        names, n = names[first][n > 0], n[n > 0]
        home = (names.view(np.uint64) >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        order = np.argsort(home, kind="stable")
        homes, per_row = np.unique(home, return_counts=True)
        return pa.table({"home": homes.astype(np.int32), "sets": list_array(names[order], per_row), "counts": list_array(n[order], per_row)})

    def add_up(rows: pa.Table) -> pa.Table:
        names, _ = flat_list(rows["sets"])
        counts, _ = flat_list(rows["counts"])
        found, at = np.unique(names, return_inverse=True)
        return pa.table({"set_id": found, "n_shared": np.bincount(at, weights=counts, minlength=len(found)).astype(np.int64)})

    dealt = documents.select("text").mapInArrow(deal, "bucket int, sets array<long>, sizes array<int>, keys array<int>")
    answers = dealt.groupBy("bucket").applyInArrow(look_up, "home int, sets array<long>, counts array<long>")
    return answers.groupBy("home").applyInArrow(add_up, "set_id long, n_shared long")


def _linked(members: tuple[np.ndarray, np.ndarray], queries: tuple[np.ndarray, np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of queries: the first query's number, and which members each query links to (queries x members)."""
    (m_tokens, m_sizes), (q_tokens, q_sizes) = members, queries
    order = np.argsort(m_tokens, kind="stable")
    owner, ordered = np.repeat(np.arange(len(m_sizes)), m_sizes)[order], m_tokens[order]
    ends = np.cumsum(q_sizes)
    for low in range(0, len(q_sizes), 256):
        sizes = q_sizes[low : low + 256]
        tokens = q_tokens[ends[low] - sizes[0] : ends[low + len(sizes) - 1]]
        left, right = np.searchsorted(ordered, tokens), np.searchsorted(ordered, tokens, "right")
        hits = owner[ranges(left, right - left)] + len(m_sizes) * np.repeat(np.repeat(np.arange(len(sizes)), sizes), right - left)
        common = np.bincount(hits, minlength=len(sizes) * len(m_sizes)).reshape(len(sizes), -1)
        yield low, 100 * common >= percent * (sizes[:, None] + m_sizes[None] - common)


def _own_components(linked: np.ndarray) -> np.ndarray:
    """The smallest reachable member number of each member, from a symmetric matrix of links."""
    labels = np.arange(len(linked))
    while True:
        lower = np.where(linked, labels[None], len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def near_duplicates(documents: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` % or more, directly or by a chain.

    Needs a unique long `doc_id` and a `text`; other columns are ignored. Returns
    `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` of the group,
    for every document. Words are split at white space with A-Z in lower case. A
    text with fewer than `size` words has its whole sequence as one shingle; a
    null text or one without words has none and stays alone.
    """
    sets = cut_lineage(shingle_sets(documents, size))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    unique = sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    shared = shared_counts(documents, int(total) // BUCKET_SHINGLES + 1, size)
    open_sets = unique.join(shared, "set_id").where(f"100 * n_shared >= {percent} * n_shingles").select("doc_id")

    def take_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, _ = _sets(batch, size)
            sizes = np.array([len(x) for x in found], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), list_array(np.concatenate(found).view(np.int64), sizes)],
                                             ["doc_id", "n", "tokens"])

    left = cut_lineage(documents.select("doc_id", "text").join(open_sets, "doc_id").mapInArrow(take_tokens, "doc_id long, n long, tokens array<long>"))

    # Rare shingles first: a pair that reaches the bound shares one of the first few of each set.
    tokens = left.select("doc_id", "n", F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    rare = (
        tokens.join(held, "token").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("t"))
        .withColumn("alone", F.col("n") - F.size("t"))
        .withColumn("probe", F.expr(f"cast(n - ceil({percent} * n / 100) + 1 - alone as int)"))
        .withColumn("index", F.expr(f"cast(n - ceil(2 * {percent} * n / {100 + percent}) + 1 - alone as int)"))
        .where("probe > 0")
    )
    # A shingle that no other set holds says nothing about a set's neighbours, so groups go by the others.
    rare = cut_lineage(rare.select("doc_id", F.array_min("t.token").alias("least"), F.expr("slice(t.token, 1, probe)").alias("probes"),
                                   F.expr("slice(t.token, 1, greatest(index, 0))").alias("indexed")))
    parts = rare.groupBy("least").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    rare = rare.join(parts, "least").withColumn("group", F.xxhash64("least", F.expr("pmod(xxhash64(doc_id), parts)")))
    grouped = rare.select("doc_id", "group")
    matrix = rare.select("group", F.explode("indexed").alias("token")).groupBy("token").agg(F.collect_set("group").alias("groups"))
    opened = cut_lineage(
        rare.select("doc_id", F.explode("probes").alias("token")).join(matrix, "token")
        .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))
        .select("doc_id", F.explode("groups").alias("group"))
    )
    # A group is sent once for each block of the queries that open it.
    asked = opened.groupBy("group").agg(F.ceil(F.count("*") / QUERY_SETS).alias("n_parts"))
    queries = opened.join(asked, "group").select("doc_id", "group", F.expr("pmod(xxhash64(doc_id), n_parts)").alias("part")).join(left, "doc_id")
    members = grouped.join(asked, "group").select("doc_id", "group", F.expr("explode(sequence(0L, n_parts - 1))").alias("part")).join(left, "doc_id")

    def open_group(rows: pa.Table, asked: pa.Table) -> pa.Table:
        a, b = [], []
        if rows.num_rows and asked.num_rows:
            ids, others = rows["doc_id"].to_numpy(), asked["doc_id"].to_numpy()
            held = flat_list(rows["tokens"])
            own = _own_components(np.concatenate([x for _, x in _linked(held, held, percent)]))
            a.append(ids), b.append(ids[own])
            for low, linked in _linked(held, flat_list(asked["tokens"]), percent):
                query, member = np.nonzero(linked)
                query, touched = np.divmod(np.unique(query * len(ids) + own[member]), len(ids))
                a.append(others[low + query]), b.append(ids[touched])
        return pa.table({"a": np.concatenate(a) if a else np.zeros(0, np.int64), "b": np.concatenate(b) if b else np.zeros(0, np.int64)})

    links = (
        members.select("group", "part", "doc_id", "tokens").groupBy("group", "part")
        .cogroup(queries.select("group", "part", "doc_id", "tokens").toDF("group", "part", "doc_id", "tokens").groupBy("group", "part"))
        .applyInArrow(open_group, "a long, b long")
    )
    found = components(links).withColumnRenamed("id", "first_id")
    classes = unique.withColumnRenamed("doc_id", "first_id").join(found, "first_id", "left")
    return sets.join(classes.select("set_id", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")), ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
