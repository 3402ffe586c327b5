"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a 62-bit string, one bit per random hyperplane, and
keeps the strings as a sorted array. Vectors whose strings share a long prefix with
the query's lie around its place in that array. A search goes down each tree to the
longest match and then up all trees at the same pace, one bit of prefix at a time,
until it has met enough candidates; these are ranked by their true inner product.

The vectors are cut into blocks with a forest each, and every query goes to every
block. So a block's memory is bounded, and only each block's best few are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woonwaarde.llm.batches import flat_list
from woonwaarde.sources.tables import new_run_dir

#: Vectors in a block and queries searched there together, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 25_000, 5_000
#: Bits of a hash string.
BITS = 62
#: Trees of a forest.
TREES = 24
#: Vectors of a block that it is tried on, the share of their nearest that must be found, and shares of the block to meet for that.
TRIED, WANTED_RECALL, SHARES = 100, 0.95, (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0)


class PrefixForest:
    """Sorted hash strings of one block of vectors in several trees."""

    def __init__(self, vectors: np.ndarray, n_trees: int = TREES, seed: int = 11) -> None:
        self.vectors, rng = vectors, np.random.default_rng(seed)
        # Hyperplanes go through the middle of the block, so that they part it evenly.
        self.middle = vectors.mean(axis=0)
        self.planes = rng.standard_normal((n_trees, vectors.shape[1], BITS))
        hashed = [self._strings(vectors, tree) for tree in range(n_trees)]
        self.order = [np.argsort(strings, kind="stable") for strings in hashed]
        self.strings = [strings[order] for strings, order in zip(hashed, self.order, strict=True)]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = (vectors - self.middle) @ self.planes[tree] > 0
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query the numbers of at least `wanted` vectors (or all), by the longest shared prefix in any tree."""
        n, found = len(self.vectors), []
        strings = [self._strings(queries, tree) for tree in range(len(self.strings))]
        # Range of each tree that shares a prefix of each length with each query.
        low = np.empty((BITS + 1, len(strings), len(queries)), np.int64)
        high = np.empty_like(low)
        for tree, own in enumerate(strings):
            for length in range(BITS + 1):
                first = own >> (BITS - length) << (BITS - length)
                low[length, tree] = np.searchsorted(self.strings[tree], first, "left")
                high[length, tree] = np.searchsorted(self.strings[tree], first + (1 << (BITS - length)), "left")
        met_by_trees = (high - low).sum(axis=1)
        for query in range(len(queries)):
            # Distinct candidates are at most those met by all trees together, so longer prefixes need no look.
            length = int(np.searchsorted(-met_by_trees[:, query], -min(wanted, n), "right")) - 1
            met = np.zeros(n, bool)
            while True:
                for tree, order in enumerate(self.order):
                    met[order[low[length, tree, query] : high[length, tree, query]]] = True
                if length == 0 or np.count_nonzero(met) >= wanted:
                    break
                length -= 1
            found.append(np.flatnonzero(met))
        return found


    def enough(self, k: int) -> int:
        """How many vectors a search must meet to find `WANTED_RECALL` of the `k` nearest, tried on evenly spread vectors of the block."""
        n = len(self.vectors)
        tried = self.vectors[:: max(1, n // TRIED)]
        scores = tried @ self.vectors.T
        near = np.argpartition(-scores, min(k, n - 1), axis=1)[:, : k + 1]
        for share in SHARES:
            wanted = max(2 * k, int(share * n))
            met = self.candidates(tried, wanted)
            if np.mean([np.isin(own, found).mean() for own, found in zip(near, met, strict=True)]) >= WANTED_RECALL:
                break
        return wanted


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Vectors without null or non-finite components that aren't null, empty or zero."""
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("vector")).where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The `k` nearest vectors found for each query by inner product: `query_id`, `rank` (from 1), `vec_id`, `score`.

    Both tables have a numeric id and an array of numbers. A vector
    that is null, empty or zero, holds a null or non-finite component, or has another
    length than most vectors, takes no part, and neither does a row without an id. How many vectors a search
    meets follows from trials on each block, so it is small where vectors form groups. A row isn't its own neighbour. Equal
    scores go to the smaller id, and rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    paths = [new_run_dir(spark, "vectors"), new_run_dir(spark, "vector-queries")]
    for path, rows in zip(paths, (vectors, queries), strict=True):
        _usable(rows, id_column, vector_column).groupBy("vec_id").agg(F.min("vector").alias("vector")).write.parquet(path)
    rows, asked = (spark.read.parquet(path) for path in paths)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows, asked = (table.where(F.size("vector") == length) for table in (rows, asked))
    n_blocks, n_parts = rows.count() // BLOCK_VECTORS + 1, asked.count() // BLOCK_QUERIES + 1
    every = "explode(sequence(0, {})) as {}"
    rows = rows.selectExpr("vec_id", "vector", f"cast(pmod(xxhash64(vec_id), {n_blocks}) as int) as block", every.format(n_parts - 1, "part"))
    asked = asked.selectExpr("vec_id", "vector", every.format(n_blocks - 1, "block"), f"cast(pmod(xxhash64(vec_id), {n_parts}) as int) as part")

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if own.num_rows and others.num_rows:
            own, others = own.sort_by("vec_id"), others.sort_by("vec_id")
            ids, names = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            matrix, points = (flat_list(t["vector"])[0].reshape(t.num_rows, -1) for t in (own, others))
            forest = PrefixForest(matrix)
            wanted = forest.enough(k)
            for start in range(0, len(names), 256):
                for query, near in enumerate(forest.candidates(points[start : start + 256], wanted), start):
                    near = near[ids[near] != names[query]]
                    score = matrix[near] @ points[query]
                    if len(near) > k:
                        near = near[score >= np.partition(score, len(near) - k)[len(near) - k] - 1e-9]
                    # Summed in the order of the components, so that equal vectors have equal scores in every block.
                    score = np.add.accumulate(matrix[near] * points[query], axis=1)[:, -1] if len(near) else np.zeros(0)
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), names[query]), ids[near[best]], score[best]))
        columns = [np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in enumerate((np.int64, np.int64, np.float64))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    best = rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
