"""Group near-duplicate texts by MinHash signatures within a Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.grams import mixed, pieces, shingles
from ledgerline.llm.graph import components
from ledgerline.llm.work import light, stored, table

CHUNKS, WIDTH = 10, 5
VALUES = CHUNKS * WIDTH
SALTS = mixed(np.arange(1, 513, dtype=np.uint64)).reshape(2, 256)
SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"

# Word runs are ordered by how often their slot in a table of this fixed size occurs.
SLOTS = 1 << 20
RAREST = "key bigint, doc_id bigint, component bigint, place bigint, n bigint, early boolean"


def _signatures(runs: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """16-bit MinHash values, one row for each text and one column for each hash function."""
    out = np.empty((len(starts), count), np.uint64)
    for k in range(count):
        order = (runs ^ SALTS[0, k]) * (SALTS[1, k] | np.uint64(1))
        out[:, k] = np.minimum.reduceat(order, starts) if len(starts) else 0
    return mixed(out) & np.uint64(0xFFFF)


def _keys(signature: np.ndarray) -> np.ndarray:
    """One key for each chunk and each value left out of it, so that one wrong value leaves a key equal."""
    keys = []
    for chunk in range(CHUNKS):
        values = signature[:, chunk * WIDTH : (chunk + 1) * WIDTH]
        for out in range(WIDTH):
            packed = np.zeros(len(signature), np.uint64)
            for k in range(WIDTH):
                if k != out:
                    packed = (packed << np.uint64(16)) | values[:, k]
            keys.append(mixed(packed ^ SALTS[0, chunk * WIDTH + out]))
    return np.stack(keys, axis=1)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in pieces(batch.column("text")):
                runs, at = shingles(offsets, data, size)
                counts = np.diff(at)
                full = counts > 0
                starts = at[:-1][full]
                keys = _keys(_signatures(runs, starts, VALUES))
                sums = np.zeros((2, len(counts)), np.uint64)
                if len(starts):
                    sums[0, full] = np.add.reduceat(runs, starts)
                    sums[1, full] = np.add.reduceat(mixed(runs), starts)
                ends = np.concatenate([[0], np.cumsum(full * VALUES)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
                ids = batch.column("doc_id").slice(row, len(counts))
                columns = [ids, pa.array(counts.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def _tally(size: int):
    """How many texts hold a word run of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, offsets, data in pieces(batch.column("text")):
                runs, _ = shingles(offsets, data, size)
                counts += np.bincount((runs % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    return run


def _rarest(size: int, percent: int, common: np.ndarray):
    """The rarest word runs of each text, with their places in the order from rare to common.

    Similar texts share one of them: the longer text has it in the places returned, the shorter
    one in those marked ``early``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in pieces(batch.column("text")):
                runs, at = shingles(offsets, data, size)
                counts = np.diff(at)
                owner, n = np.repeat(np.arange(len(counts)), counts), np.repeat(counts, counts)
                runs = runs[np.lexsort((runs, common[(runs % np.uint64(SLOTS)).astype(np.int64)], owner))]
                place = np.arange(len(runs)) - np.repeat(at[:-1], counts)
                held = place <= n - -(-percent * n // 100)
                early = place <= n - -(-2 * percent * n // (100 + percent))
                ids = pa.array(owner[held] + row)
                columns = [
                    pa.array(runs[held].view(np.int64)),
                    batch.column("doc_id").take(ids),
                    batch.column("component").take(ids),
                    *(pa.array(x[held]) for x in (place, n, early)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "component", "place", "n", "early"])

    return run


def _compare(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sides = []
                for name in ("text_a", "text_b"):
                    sets = []
                    for _, offsets, data in pieces(part.column(name)):
                        runs, ends = shingles(offsets, data, size)
                        sets.extend(np.split(runs, ends[1:-1]))
                    sides.append(sets)
                keep = []
                for x, y in zip(*sides, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(spark: SparkSession, docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets of word runs are similar enough."""
    pairs = stored(spark, pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    ids = light(stored(spark, ids, "pair-ids"))
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")
    texts = stored(spark, texts.dropDuplicates(["doc_id"]), "pair-texts")
    side = lambda s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return stored(spark, both.mapInArrow(_compare(size, percent), "a bigint, b bigint"), "links")


def _contested(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows (key, component, ...) whose key occurs in several components, with the largest as ``main``."""
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
    split = stored(spark, split.where("groups > 1").select("key", F.col("top.component").alias("main")), "contested-keys")
    return stored(spark, rows.join(split, "key"), "contested")


def _across(spark: SparkSession, docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of texts in different components that may be similar enough, none of these left out.

    ``groups`` (id, component) names the texts. Each is looked up by its rarest word runs only, so
    texts that share common runs but differ in the rest never meet.
    """
    texts = docs.select("doc_id", "text").join(light(groups), F.col("doc_id") == F.col("id"))
    slots = texts.select("text").mapInArrow(_tally(size), "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.int64)
    common[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    rarest = texts.select("doc_id", "component", "text").mapInArrow(_rarest(size, percent, common), RAREST)
    rarest = _contested(spark, stored(spark, rarest, "rarest-runs"))

    def meet(longer: DataFrame, shorter: DataFrame) -> DataFrame:
        x, y = longer.alias("x"), shorter.where("early").alias("y")
        rest = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))
        fits = (F.col("x.n") >= F.col("y.n")) & (rest * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)
        both = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & fits)
        return both.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))

    outside = rarest.where("component != main")
    return meet(outside, rarest).unionAll(meet(rarest, outside)).distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Each document with the group of near-duplicates it belongs to.

    Two documents are linked if the shared part of their sets of ``words``-word runs is at least
    ``percent`` per cent of the union; a group holds all that links connect, named by its smallest
    ``doc_id``, which is the one ``kept``.

    Signatures hold 50 MinHash values in ten chunks. Two signatures that differ in fewer than 20
    values have a chunk with at most one difference, so they share one of the keys that leave
    out a value each. Texts with equal sets are joined first. Then every text is compared with the
    first text of each of its keys. Where that leaves a key in several groups, its texts are looked
    up by their rarest word runs, which finds every similar pair across groups.

    A null or empty text has no word runs and forms a group of its own, as does a row with a null
    ``doc_id``. Rows that repeat a ``doc_id`` are returned once each and share their group.
    """
    sketches = stored(spark, docs.select("doc_id", "text").mapInArrow(_sketch(words), SKETCH), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    classes = stored(spark, classes, "classes")
    firsts = sketches.join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi")

    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    shared = stored(spark, shared.select("key", "hub"), "shared-keys")
    members = stored(spark, keys.join(shared, "key"), "members")
    stars = members.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = _confirmed(spark, docs, stars, words, percent)
    groups = components(spark, links)

    placed = members.drop("hub").join(groups, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = _contested(spark, placed).select(F.col("doc_id").alias("id"), "component").distinct()
    others = _across(spark, docs, stored(spark, apart, "apart"), words, percent)
    others = stored(spark, others.join(stars, ["a", "b"], "left_anti"), "more-pairs")
    more = _confirmed(spark, docs, others, words, percent) if not others.isEmpty() else others
    if not more.isEmpty():
        groups = components(spark, links.unionAll(more))

    repeated = classes.where("n > 1").select(*(F.col(c).alias(f"c_{c}") for c in same), "first")
    match = F.lit(True)
    for c in same:
        match = match & (F.col(c) == F.col(f"c_{c}"))
    found = sketches.select("doc_id", *same).join(repeated, match, "left")
    found = found.withColumn("first", F.coalesce("first", "doc_id")).join(groups, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component", "first")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus, on runs of four words."""
    return near_duplicates(spark, table(spark, folder, "documents"), words=4)
