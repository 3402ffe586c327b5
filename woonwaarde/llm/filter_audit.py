"""How text filters overlap: what each of them removes, in every order of applying them.

A document's failures are a bit mask with one bit per filter. Spark counts the masks of
each part of the corpus; a part has no more than 32 for five filters. They become a
decision diagram with one level per filter. The path on which a document passes every
filter shows what each step keeps and removes, and swapping two neighbouring levels
leads to the next order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that separates words.
BLANKS = " \t\n\x0b\f\r"
#: Position of documents without an id.
LAST = (1 << 63) - 1

Counts = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """Documents that reach a level, with the nodes of those that pass its filter and of those that fail it."""

    counts: Counts
    passed: Node | None = None
    failed: Node | None = None


def _joined(level: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
    """The level's only node with these two below it."""
    key = id(passed), id(failed)
    if key not in level:
        level[key] = Node(tuple(a + b for a, b in zip(passed.counts, failed.counts, strict=True)), passed, failed)
    return level[key]


class Diagram:
    """A decision diagram over counts by failure mask, where bit k stands for the k-th filter of `order`."""

    def __init__(self, order: str, masks: Mapping[int, Counts], zero: Counts) -> None:
        self.order, self.levels = list(order), []
        leaves: dict[Counts, Node] = {}
        nodes = [leaves.setdefault(counts, Node(counts)) for counts in (masks.get(mask, zero) for mask in range(1 << len(order)))]
        for _ in order:
            # The last filter that is left has the highest bit.
            half, level = len(nodes) // 2, {}
            nodes = [_joined(level, passed, failed) for passed, failed in zip(nodes[:half], nodes[half:], strict=True)]
            self.levels.insert(0, list(level.values()))
        self.root = nodes[0]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one; nodes of other levels stay as they are."""
        below: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            passed, failed = node.passed, node.failed
            node.passed = _joined(below, passed.passed, failed.passed)
            node.failed = _joined(below, passed.failed, failed.failed)
        self.levels[level + 1] = list(below.values())
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """For each filter in order what it keeps and what it removes."""
        node = self.root
        for name in self.order:
            yield name, node.passed.counts, node.failed.counts
            node = node.passed


def swaps(n: int) -> Iterator[int]:
    """Places of the neighbour swaps that lead through all orders of n things, each order once."""
    if n < 2:
        return
    down = True
    for other in [*swaps(n - 1), None]:
        # The last thing moves through all places before the others change theirs.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if other is not None:
            yield other + down
        down = not down


def every_order(names: str, masks: Mapping[int, Counts], zero: Counts) -> list[tuple[str, int, str, Counts, Counts]]:
    """Order, step, filter, and the counts kept and removed, for all orders of the filters."""
    diagram, found = Diagram(names, masks, zero), []
    for swap in [None, *swaps(len(names))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        found += [(order, k, *step) for k, step in enumerate(diagram.steps(), 1)]
    return found


def text_filters(words: Column, text: Column) -> dict[str, Column]:
    """When a text fails: A few words, B many repeated words, C many capitals, D signs of markup or code."""
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": n_words < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words, "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents by part of the corpus and failure mask: `part`, `mask`, `docs`, `good`, `toxic`.

    The filters are those of `text_filters` and, as the highest bit, E: a document with a
    smaller `doc_id` has the same text. Copies are found by digest; of each text only
    counts and the smallest id are gathered, so many copies make no large group.
    """
    text = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    bare = F.btrim("text", F.lit(BLANKS))
    words = text.select("*", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{BLANKS}]+")).alias("words"))
    fails = text_filters(F.col("words"), F.col("text"))
    mask = sum((F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(fails.values())), F.lit(0))
    rows = words.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    # Repeated rows are one row with their number from here on.
    rows = rows.repartition("doc_id").groupBy("doc_id", "part", "mask", "digest").agg(F.count("*").alias("n"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    alike = rows.join(marks, "doc_id", "left").groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "n")).alias("first"))
    ranked = alike.withColumn("least", F.min("first.doc_id").over(Window.partitionBy("digest")))
    originals = F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    copy = F.lit(1 << len(fails))
    split = ranked.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", originals.alias("n")), F.struct(F.col("mask").bitwiseOR(copy).alias("mask"), (F.col("n") - originals).alias("n")))).alias("found"))
    n = F.col("found.n")
    return split.groupBy("part", F.col("found.mask").alias("mask")).agg(
        F.sum(n).alias("docs"), *(F.sum(F.when(F.col(c), n).otherwise(0)).alias(c) for c in ("good", "toxic")))


def audit_filters(documents: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each step removes in every order of the filters A to E, for each `source` (column `part`).

    Returns `part`, `filter_order`, `step`, `kept` and `removed`; `redundant` (the step's
    filter fails them too, but they are gone already), `unique_fails` (only this filter
    fails them), `good_lost` and `toxic_lost` (removed here and labelled `quality` or `toxic`
    1) and `shapley` (what the filter removes, summed over all orders).

    A null `text` is empty and a null `source` the part "". Each repeated row counts and is
    no copy of itself. A document without id comes after all others. If a document
    has several labels, one of 1 is enough; null labels count as none. Without documents
    there are no parts and no rows. Other columns are ignored.
    """

    def orders(rows: pa.Table) -> pa.Table:
        masks = {row["mask"]: (row["docs"], row["good"], row["toxic"]) for row in rows.to_pylist()}
        steps = every_order(names, masks, (0, 0, 0))
        fails, alone, total = {}, {}, dict.fromkeys(names, 0)
        for _, step, name, _, removed in steps:
            total[name] += removed[0]
            # First in an order, a filter removes all that it fails; last, only what no other one fails.
            if step == 1:
                fails[name] = removed[0]
            if step == len(names):
                alone[name] = removed[0]
        return pa.Table.from_pylist([
            {"part": rows["part"][0].as_py(), "filter_order": order, "step": step, "kept": kept[0], "removed": removed[0], "redundant": fails[name] - removed[0],
             "unique_fails": alone[name], "good_lost": removed[1], "toxic_lost": removed[2], "shapley": total[name]}
            for order, step, name, kept, removed in steps], pa.schema([
                ("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in (
                    "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))]))

    return failure_masks(documents, labels).groupBy("part").applyInArrow(
        orders, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")
