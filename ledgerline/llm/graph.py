"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.work import stored


def _hooked(spark: SparkSession, edges: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours at the smallest node around them.

    Upward, a node's larger neighbours move to its smallest neighbour; otherwise its smaller
    neighbours and the node itself do. Neither step changes the components.
    """
    if upward:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    least = stored(spark, least.withColumn("least", F.least("node", "least")), "least")
    moved = edges.join(least, F.col("a") == F.col("node"))
    if upward:
        new = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return stored(spark, new.where("a > b").distinct(), "edges")


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) but the smallest of each component.

    The component is named by its smallest node. Large-star and small-star steps alternate until
    the edges form one star for each component, after a number of rounds that grows with the
    logarithm of the longest chain.
    """
    pair = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(spark, edges.where("a != b").select(pair.alias("e")).select("e.*").distinct(), "edges")
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(edges)
    while before[0]:
        edges = _hooked(spark, _hooked(spark, edges, upward=True), upward=False)
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
