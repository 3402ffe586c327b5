"""Exact numbering of rows within groups that stays balanced when one group is huge.

A plain `row_number().over(Window.partitionBy(group))` sends each group to a
single task. Here each group is cut into chunks by a coarse ordering key
(for example the second or hour of a timestamp). Rows are numbered within
their (group, chunk), and each chunk's offset is the number of rows in the
group's earlier chunks, computed from a per-chunk count table whose size is
bounded by the number of chunks, not rows. The result equals the plain
window numbering whenever the chunk key is monotone in the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    out: str = "n_in_group",
) -> DataFrame:
    """Add `out`: 1, 2, ... within `group` by `order`.

    `chunk` must not decrease along `order`; group and chunk values must be non-null.
    """
    group = list(group)
    keyed = df.withColumn("_chunk", chunk)
    local = keyed.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(*order)),
    )
    counts = keyed.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy(*group).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_cnt")
    joined = local.join(offsets, [*group, "_chunk"], "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out))


def count_groups(df: DataFrame, group: Sequence[str], limit: Column) -> DataFrame:
    """The number of rows (`n`) of each group, with the smallest (`least`) and largest (`most`) `limit` of its rows."""
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min(limit).alias("least"), F.max(limit).alias("most"))


def groups_past_limit(counts: DataFrame, group: Sequence[str], before: DataFrame | None = None) -> DataFrame:
    """The groups of `count_groups` with a row past its limit, how many rows came `_before`, and whether only some rows are past it.

    The last column of `before` says how many rows of a group came earlier.
    """
    earlier = F.lit(0).cast("bigint")
    if before is not None:
        earlier = F.coalesce(before.columns[-1], earlier)
        counts = counts.join(before, list(group), "left")
    return counts.select(*group, "n", "least", "most", earlier.alias("_before")).where("_before + n > least").select(
        *group, "_before", (F.col("_before") < F.col("most")).alias("_some"))


def number_past_limit(df: DataFrame, past: DataFrame, group: Sequence[str], order: Sequence[str], chunk: Column, out: str) -> DataFrame:
    """Like `number_within_groups`, but with true numbers only in groups that pass their limit within `df`.

    `past` is what `groups_past_limit` says of `df`. Every other row gets a number on the same side of
    its limit as its true one, so that most rows are neither sorted nor shuffled.
    """
    known = df.where(" and ".join(f"{g} is not null" for g in group)).join(past, list(group), "left")
    some = F.coalesce("_some", F.lit(False))
    numbered = number_within_groups(known.where(some), group, order, chunk, "_number")
    others = known.where(~some).withColumn("_number", F.lit(1).cast("bigint"))
    return numbered.unionByName(others).select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_number")).alias(out))
