"""Exact interventional Shapley attributions of the price model, as Spark jobs.

For an explained row e, a coalition S of the features and the background set
B, v(S) is the mean model prediction over b in B of the hybrid row taking
S's features from e and the rest from b. Each feature's attribution is

    phi_i = sum over S of c_i(S) * v(S),
    c_i(S) = w(|S| - 1) if i is in S, else -w(|S|),  w(s) = s! (n - s - 1)! / n!

so after v(S) is known the attributions are a weighted sum per (e, feature).

The boosted-tree model is a weighted sum of trees, and a tree is a sum over
its leaves of the leaf value times "the row reaches the leaf". A leaf is
reached when every feature lies in the leaf's interval (lo, hi] along its
path. For a hybrid row this holds when every feature of S satisfies its
interval on e and every other feature satisfies it on b. With m_e(L) the bit
mask of features that e fails on leaf L and m_b(L) the same for b:

    v(S) = sum over L of value(L) * [m_e(L) & S == 0] * G(L, S),
    G(L, S) = share of background rows b with m_b(L) a subset of S,

G is a per-leaf histogram of m_b(L) summed over subsets (one pass per bit),
computed once from the background; it does not depend on the explained rows.
With these, a leaf adds to each feature's attribution an amount that depends on m_e(L) alone:

    A(L, m)_i = value(L) * sum over S with S & m == 0 of c_i(S) * G(L, S).

So A is worked out for every leaf and mask, for a block of trees at a time, and an explained
row looks up one entry per leaf. The trees see of a row only between which limits its features
lie, so rows that are alike in this are explained once. Rows with equal features meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from woonwaarde.operators import sampling
from woonwaarde.operators.boosting import BoostedTrees

BACKGROUND_ROWS = 100
#: Entries of the lookup table that are held at once (8 bytes each), and rows explained and returned together.
BLOCK_ENTRIES, BLOCK_ROWS = 4_000_000, 4096


def shapley_weight(s: int, n: int) -> float:
    return math.factorial(s) * math.factorial(n - s - 1) / math.factorial(n)


def background_rows(train_rows: DataFrame, n: int = BACKGROUND_ROWS, seed: int = 42) -> DataFrame:
    """n training rows chosen by a seeded hash of bag_id."""
    return sampling.sample_n(train_rows, n, seed, key=["bag_id"])


SHAP_SCHEMA = "bag_id string, feature string, phi double, base_value double, prediction_log double"


def coalition_coefficients(n: int) -> np.ndarray:
    """c_i(S) as a 2^n x n matrix, so that phi = v @ C for the vector v of all v(S)."""
    masks = np.arange(2 ** n)
    size = np.array([bin(m).count("1") for m in masks])
    weights = np.array([shapley_weight(s, n) for s in range(n)] + [0.0])
    coef = np.empty((2 ** n, n))
    for j in range(n):
        inside = (masks >> j) & 1 == 1
        coef[:, j] = np.where(inside, weights[np.maximum(size - 1, 0)], -weights[size])
    return coef


def tree_leaves(model: BoostedTrees, trees: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves of some trees that a row can reach, as (lo, hi, value): lo <= x < hi per feature."""
    (lo, hi), value = model.leaf_bounds(trees), model.value[trees]
    reached = (lo < hi).all(axis=2) & (value != 0)
    return lo[reached], hi[reached], value[reached]


def miss_masks(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Per row of x (rows x n) and leaf: bit mask of features outside the leaf's interval."""
    masks = np.zeros((len(x), len(lo)), np.int64)
    for k in range(x.shape[1]):
        column = x[:, k : k + 1]
        masks |= ((column < lo[:, k]) | (column >= hi[:, k])).astype(np.int64) << k
    return masks


def place_masks(steps: list[np.ndarray], lo: np.ndarray, hi: np.ndarray) -> list[np.ndarray]:
    """For each feature its bit where a place between its `steps` is outside a leaf's interval (places x leaves)."""
    kind = np.min_scalar_type((1 << len(steps)) - 1)
    places = [np.concatenate([[-np.inf], s]) for s in steps]
    return [(((least[:, None] < lo[:, k]) | (least[:, None] >= hi[:, k])).astype(kind) << k).astype(kind) for k, least in enumerate(places)]


def leaf_attributions(background: np.ndarray, lo: np.ndarray, hi: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, float]:
    """A(L, m) for every leaf and mask of missed features (leaves x 2^n x n), and the leaves' mean sum over the background."""
    n = background.shape[1]
    subsets, leaf = np.arange(2 ** n), np.arange(len(lo))
    reach = np.zeros((len(lo), 2 ** n))
    masks = miss_masks(background, lo, hi)
    np.add.at(reach, (np.broadcast_to(leaf, masks.shape), masks), 1 / len(background))
    base = float((value * reach[:, 0]).sum())
    for k in range(n):
        inside = (subsets >> k) & 1 == 1
        reach[:, inside] += reach[:, ~inside]
    found = (value[:, None] * reach)[:, :, None] * coalition_coefficients(n)
    for k in range(n):
        inside = (subsets >> k) & 1 == 1
        found[:, inside] += found[:, ~inside]
    # Summed over the subsets of a set; those that share nothing with m are the subsets of its complement.
    return found[:, ::-1], base


def shapley_values(model: BoostedTrees, explain: DataFrame, background: DataFrame) -> DataFrame:
    """bag_id, feature, phi, base_value, prediction_log for every explained row and feature.

    `background` is a small set of rows, as `background_rows` draws it; it is sent to every task.
    """
    spark, names = explain.sparkSession, model.features
    reference = background.select(*[F.col(f).cast("double").alias(f) for f in names]).toPandas().to_numpy(dtype=float)
    if not len(reference):
        raise ValueError("attributions need background rows")
    shared = spark.sparkContext.broadcast((model, reference))
    n, leaves = len(names), max(1, model.value.shape[1])
    together = max(1, BLOCK_ENTRIES // (leaves * 2 ** n * n))

    def attribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rows = shared.value
        # A block's table serves all rows of the task, of which only the features are kept.
        parts = [pdf for pdf in batches if len(pdf)]
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        places, sample, kind = np.unique(known.places(pdf[names].to_numpy(dtype=float)), axis=0, return_index=True, return_inverse=True)
        x, base = pdf[names].to_numpy(dtype=float)[sample], known.base
        phi = np.zeros((len(x), n))
        for first in range(0, len(known.value), together):
            lo, hi, value = tree_leaves(known, slice(first, first + together))
            table, mean = leaf_attributions(rows, lo, hi, value)
            base += mean
            missed = place_masks(known.steps, lo, hi)
            for start in range(0, len(x), BLOCK_ROWS):
                part = places[start : start + BLOCK_ROWS]
                masks = missed[0].take(part[:, 0], axis=0)
                for k in range(1, n):
                    masks |= missed[k].take(part[:, k], axis=0)
                masks = np.ascontiguousarray(masks.T)
                for leaf in range(len(lo)):
                    phi[start : start + BLOCK_ROWS] += table[leaf].take(masks[leaf], axis=0)
        prediction = known.predict_rows(x)
        for start in range(0, len(pdf), BLOCK_ROWS):
            own = kind[start : start + BLOCK_ROWS]
            yield pd.DataFrame({"bag_id": np.repeat(pdf["bag_id"].to_numpy()[start : start + BLOCK_ROWS], n), "feature": names * len(own), "phi": phi[own].ravel(),
                                "base_value": base, "prediction_log": np.repeat(prediction[own], n)})

    # Explaining a row costs far more than moving its few numbers, so the rows are spread over all cores.
    rows = explain.select("bag_id", *[F.col(f).cast("double").alias(f) for f in names])
    return rows.repartition(max(rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism), *names).mapInPandas(attribute, SHAP_SCHEMA)


def attribution_summary(shap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean absolute and mean signed attribution per feature, ranked by mean absolute."""
    order = F.create_map(*[F.lit(x) for i, f in enumerate(features) for x in (f, i)])
    agg = shap.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_shap"), F.avg("phi").alias("mean_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.try_element_at(order, F.col("feature")))
    return agg.select("feature", "mean_abs_shap", "mean_shap", F.row_number().over(w).cast("int").alias("rank"))
