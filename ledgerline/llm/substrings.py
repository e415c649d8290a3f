"""Remove long byte strings that occur more than once in a corpus.

Suffixes are compared only as far as the repeat length. They fall into buckets by the smallest
hash among the strings of half that length within their reach, so equal suffixes always share a
bucket, and neighbouring suffixes mostly do too: a stretch of them is one row. A stretch that
equals another is settled as a whole. One representative of each stretch in a bucket with several
kinds is dealt into finer buckets, by longer strings, and in the end suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.grams import BASE, BYTE, PIECE, mixed, pieces, powers
from ledgerline.llm.work import light, stored, table

REFINED = (0.5, 0.9)
MOST_SPREAD = 2_000_000
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STRETCHES = "bucket bigint, content bigint, doc_id bigint, start bigint, n bigint, folded boolean"


class Hashes:
    """Hashes of any substring of some bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        up, down = powers(len(data) + 1), np.full(len(data) + 1, INVERSE, np.uint64)
        down[0] = 1
        self.down = np.multiply.accumulate(down)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.down[start] + np.uint64(length))

    def all(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n] + np.uint64(length))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, values.dtype)
    padded = np.full(-(-len(values) // width) * width, TOP, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts to search as (doc_id, place in the document, offsets, bytes).

    These are whole texts, or the bytes under the suffixes listed in ``spans`` as start and number
    in turn; lists that follow each other directly make one part.
    """
    if "spans" not in batch.schema.names:
        for row, offsets, data in pieces(batch.column("text")):
            yield batch.column("doc_id").slice(row, len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64), offsets, data
        return
    ids, places, parts, held = [], [], [], 0
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    for row, (text, spans) in enumerate(zip(texts, batch.column("spans"), strict=True)):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        start, n = spans.values.to_numpy().reshape(-1, 2).T
        order = np.argsort(start)
        start, end = start[order], (start + n)[order]
        opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        for a, b in zip(start[opens].tolist(), np.maximum.reduceat(end, opens).tolist(), strict=True):
            ids.append(row)
            places.append(a)
            parts.append(data[a : b + length - 1])
            held += len(parts[-1])
        if parts and (held > PIECE or row == len(texts) - 1):
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
            yield batch.column("doc_id").take(pa.array(ids)), np.array(places), offsets, np.concatenate(parts)
            ids, places, parts, held = [], [], [], 0


def _stretches(length: int, size: int):
    """Suffixes by bucket, neighbours of one bucket as one row; ``size`` is that of the strings hashed for it."""
    reach = length - size + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, places, offsets, data in _parts(batch, length):
                if len(data) < length:
                    continue
                hashes = Hashes(data)
                gram = hashes.all(size)
                bucket = lowest(gram, reach)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(bucket)]
                valid = np.arange(len(bucket)) + length <= offsets[owner + 1]
                fresh = np.ones(len(bucket), bool)
                fresh[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])
                opens = np.flatnonzero(fresh)
                start, n = opens[valid[opens]], np.diff(opens, append=len(bucket))[valid[opens]]

                # Where a bucket's hash occurs twice in a row, its suffixes may repeat within a stretch.
                around = np.full(len(gram) + reach - 1, TOP, np.uint64)
                around[reach - 1 : reach - 1 + len(bucket)] = np.where(valid, ~bucket, TOP)
                chosen = gram[~lowest(around, reach) == gram]
                folded = np.isin(bucket[start], chosen[1:][chosen[1:] == chosen[:-1]])
                columns = [
                    pa.array(bucket[start].view(np.int64)),
                    pa.array(hashes.of(start, n + length - 1).view(np.int64)),
                    ids.take(pa.array(owner[start])),
                    pa.array(start - offsets[owner[start]] + places[owner[start]]),
                    pa.array(n),
                    pa.array(folded),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "content", "doc_id", "start", "n", "folded"])

    return run


def _removed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            rows = []
            for text, spans in zip(texts, batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if spans.is_valid:
                    start, n = spans.values.to_numpy().reshape(-1, 2).T
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + n + length - 1, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
                else:
                    rows.append((len(data), 0, 0, data.tobytes()))
            size, cut, runs, kept = zip(*rows, strict=True) if rows else ([], [], [], [])
            columns = [
                batch.column("doc_id"),
                *(pa.array(c, pa.int64()) for c in (size, cut, runs)),
                pa.array([sha256(k).hexdigest() for k in kept], pa.string()),
                pa.array(kept, pa.binary()),
            ]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document's bytes without those covered by a string of ``length`` bytes that occurs elsewhere.

    Every copy goes, the first one too, and copies may overlap or lie in one document; none reaches
    over the end of a document. Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept),
    where ``kept`` holds the remaining bytes and ``n_spans`` counts the removed runs.

    Null and empty texts have no bytes, and texts shorter than ``length`` stay whole. ``doc_id`` must
    be unique: rows that repeat one are searched, but all of them lose what any of them should.
    """
    texts = docs.select("doc_id", "text")
    searched, repeats = texts, None
    for size in (*(int(length * part) for part in REFINED), length):
        rows = stored(spark, searched.mapInArrow(_stretches(length, size), STRETCHES), "stretches")
        shared = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.max("folded").alias("any"))
        shared = light(stored(spark, shared.where("n > 1 OR any").select("bucket"), "shared-buckets"))
        rows = stored(spark, rows.join(shared, "bucket"), "shared-stretches")
        if size == length:
            repeats = repeats.unionAll(rows.select("doc_id", "start", "n"))
            break
        same = rows.groupBy("bucket", "content").agg(
            F.count("*").alias("copies"),
            F.max("folded").alias("folded"),
            F.min(F.struct("doc_id", "start", "n")).alias("first"),
        )
        same = stored(spark, same, "distinct-stretches")
        copied = light(stored(spark, same.where("copies > 1").select("bucket", "content"), "copied-stretches"))
        whole = rows.join(copied, ["bucket", "content"]).select("doc_id", "start", "n")
        repeats = whole if repeats is None else repeats.unionAll(whole)
        open_buckets = same.groupBy("bucket").agg(F.count("*").alias("kinds"), F.max("folded").alias("any"))
        open_buckets = light(stored(spark, open_buckets.where("kinds > 1 OR any").select("bucket"), "open-buckets"))
        left = _by_document(spark, same.join(open_buckets, "bucket").select("first.*"))
        searched = texts.join(left, F.col("doc_id") == F.col("id")).select("doc_id", "text", "spans")
    spans = _by_document(spark, repeats)
    found = texts.join(spans, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    return found.mapInArrow(
        _removed(length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
    )


def _by_document(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Starts and numbers of suffixes as one list for each document, in (id, spans).

    If the lists hold few numbers in all, they are broadcast, so that texts need not move.
    """
    spans = rows.groupBy(F.col("doc_id").alias("id")).agg(F.flatten(F.collect_list(F.array("start", "n"))).alias("spans"))
    spans = stored(spark, spans, "spans")
    held = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    return F.broadcast(spans) if held <= MOST_SPREAD else spans


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once byte strings of 200 that occur twice are gone."""
    return remove_repeats(spark, table(spark, folder, "documents")).drop("kept")
