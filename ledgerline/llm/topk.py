"""Exact nearest vectors by inner product, pruned by a threshold that is uniform over score parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.work import stored, table

PARTS = 4
CELLS = 1 << 21
FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def _slices(width: int) -> list[np.ndarray]:
    return np.array_split(np.arange(width), PARTS)


def _lengths(rows: np.ndarray) -> np.ndarray:
    """Length of each row's slices; no partial score is above the product of two such lengths."""
    return np.stack([np.sqrt((rows[:, s] ** 2).sum(axis=1)) for s in _slices(rows.shape[1])], axis=1)


def _parts(rows: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Inner products of every row and query, split into one partial score per slice of the components."""
    return [rows[:, s] @ queries[:, s].T for s in _slices(rows.shape[1])]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > floor), np.flatnonzero(scores == floor)
        return np.concatenate([above, level[np.argsort(ids[level], kind="stable")[: k - len(above)]]])
    return np.arange(len(ids))


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray | None):
    """Task that scores its rows against one block of queries.

    Without cutoffs it returns the scores of rows that lead any part's local list. With them it
    looks only at rows of which some part reaches the query's cutoff divided by the number of
    parts, since no other row's total can reach the cutoff, and resolves those exactly. Rows whose
    slices are too short to reach any query's cutoff are not multiplied at all.
    """
    reach = None if cutoffs is None else _lengths(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS // max(1, len(query_ids)))
        for batch in batches:
            all_ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for at in range(0, len(batch), step):
                rows = _matrix(batch.slice(at, step).column("cells"), queries.shape[1])
                ids = all_ids[at : at + step]
                if cutoffs is not None:
                    # The bound is raised a little, so that rounding in the roots drops no row.
                    near = (_lengths(rows) @ reach.T * (1 + 1e-9) + 1 >= cutoffs).any(axis=1)
                    rows, ids = rows[near], ids[near]
                parts = _parts(rows, queries)
                found = []
                for q, query in enumerate(query_ids):
                    lists = [p[:, q] for p in parts]
                    if cutoffs is None:
                        lead = max(1, min(len(ids), k + 1))
                        rows = np.unique(np.concatenate([np.argpartition(-x, lead - 1)[:lead] for x in lists]))
                    else:
                        rows = np.flatnonzero(np.maximum.reduce(lists) >= cutoffs[q] / PARTS)
                    rows = rows[ids[rows] != query]
                    total = np.sum([x[rows] for x in lists], axis=0)
                    if cutoffs is not None:
                        rows, total = rows[total >= cutoffs[q]], total[total >= cutoffs[q]]
                    best = _best(ids[rows], total, k)
                    found.append((np.full(len(best), query), ids[rows][best], total[best].astype(np.int64)))
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, block: int = 4096
) -> DataFrame:
    """The k rows with the highest inner product for each query row, as (query_id, rank, vec_id, score).

    Components are turned into floor(256 * x) first, so scores are exact integers; ties go to
    the smaller ``vec_id``. Queries run in blocks of at most ``block``, each against all rows in
    three phases: local lists of partial scores name candidates, whose k-th best exact total is
    a safe cutoff; the rows that may reach it are collected; their totals are resolved exactly.

    Vectors that are null, empty, or hold a null or non-finite component take no part. A query is compared
    with the vectors of its own length only, and never finds rows with its own id.
    """
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", F.size("embedding").alias("width"), cells.alias("cells"), is_query.alias("is_query")
    )
    rows = stored(spark, rows, "vectors")
    result = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    for (width,) in rows.where("is_query").select("width").distinct().orderBy("width").collect():
        for found in _nearest(spark, rows.where(F.col("width") == width), width, k, block):
            result = result.unionAll(found)
    return result


def _nearest(spark: SparkSession, rows: DataFrame, width: int, k: int, block: int) -> Iterator[DataFrame]:
    """The results of one block of queries after another, among vectors of one length."""
    queries = rows.where("is_query").select("vec_id", "cells").dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // block))
    queries = stored(spark, queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(2 * blocks))), "queries")
    for b in range(2 * blocks):
        asked = queries.where(F.col("block") == b).drop("block").toArrow().combine_chunks()
        if len(asked) == 0:
            continue
        ids = asked["vec_id"].to_numpy()
        matrix = _matrix(asked["cells"].combine_chunks(), width)
        base = rows.select("vec_id", "cells")
        led = _top(base.mapInArrow(_search(ids, matrix, k, None), FOUND), k)
        cut = led.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).collect()
        known = {r["query_id"]: r["score"] for r in cut if r["n"] == k}
        cutoffs = np.array([known.get(i, -np.inf) for i in ids.tolist()])
        best = _top(base.mapInArrow(_search(ids, matrix, k, cutoffs), FOUND), k)
        yield stored(spark, best.select("query_id", "rank", "vec_id", "score"), "nearest")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth one."""
    return nearest_vectors(spark, table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
