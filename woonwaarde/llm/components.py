"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woonwaarde.sources.tables import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id: columns `id`, `component_id`.

    `links` has two long columns `a` and `b`; direction, repeats and self links
    don't matter. Each pass points every id's larger neighbours and then its
    smaller ones at the smallest id around it, until every link leads straight
    to the smallest id of its component. Only links move between passes, so a
    component of any size is never gathered in one place.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct()
        )
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
