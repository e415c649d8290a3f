"""Exact duplicates, found by exchanging compressed fingerprints before any digest is moved.

Each task sorts the fingerprints of its texts and sends them to the owners of their ranges, as
Golomb-coded gaps of a few bits each. An owner answers with a bitmap of the fingerprints that came
more than once. Only the SHA-256 digests of texts whose bit is set are then shuffled and compared, so
texts are read once and never moved, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.work import stored, table

HELD = 1 << 21  # fingerprints that a task sorts at a time
OWNED = 1 << 18  # documents for each owner
SPARE = 6  # bits beyond those that number the documents: one unique text in 64 is compared in vain
MOST = 28  # bits that a place in the bitmaps has at most, so that all of them take 32 MB
SENT = "owner long, n long, low_bits int, high binary, low binary"


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted numbers as Golomb-coded gaps: bits of each remainder, all quotients in unary, all remainders."""
    gaps = np.diff(values, prepend=0)
    bits = max(0, int(np.log2(gaps.mean()))) if gaps.any() and gaps.mean() >= 1 else 0
    ends = np.cumsum((gaps >> bits) + 1) - 1
    high = np.zeros(ends[-1] + 1, np.uint8)
    high[ends] = 1
    low = (gaps[:, None] >> np.arange(bits)) & 1
    return bits, np.packbits(high).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def decode(n: int, bits: int, high: bytes, low: bytes) -> np.ndarray:
    """The numbers that ``encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
    rest = np.unpackbits(np.frombuffer(low, np.uint8), count=n * bits).reshape(n, bits)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << bits) + rest @ (1 << np.arange(bits)))


def _send(width: int, owners: int):
    def messages(held: list[np.ndarray]) -> pa.RecordBatch:
        prints = np.sort(np.concatenate(held))
        # Two copies show that a text repeats; further ones from the same task say nothing new.
        prints = prints[np.concatenate([[True, True], prints[2:] != prints[:-2]])[: len(prints)]]
        owner = prints >> (width - owners)
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            rows.append((owner[a], b - a, *encode(prints[a:b] & ((1 << width - owners) - 1))))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["owner", "n", "low_bits", "high", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if len(batch):
                held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= HELD:
                yield messages(held)
                held = []
        if held:
            yield messages(held)

    return run


def _answer(dropped: int, places: int):
    """Owner's task: one bit for each place of its range, set if a fingerprint there came twice."""

    def run(sent: pa.Table) -> pa.Table:
        prints = np.sort(np.concatenate([decode(*list(m.values())[1:]) for m in sent.to_pylist()]))
        repeated = np.zeros(places, np.uint8)
        repeated[prints[1:][prints[1:] == prints[:-1]] >> dropped] = 1
        words = np.packbits(repeated, bitorder="little").view(np.int64)
        return pa.table({"owner": sent["owner"][:1], "repeated": pa.array([words], pa.list_(pa.int64()))})

    return run


@F.arrow_udf(T.StringType())
def _plain_case(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text)


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row for each document.

    Texts are equal if they are identical after A-Z are put in lower case; a null one counts as empty.
    Of equal texts the one with the largest ``doc_id`` stays, and rows that share this id all stay; a
    null id ranks lowest.
    The digest is that of the text in lower case. An empty table gives no rows.

    A hot group moves little: each task sends at most two of its fingerprints and one digest. The
    bitmaps are broadcast; their size is bounded, so on very large corpora more unique digests are compared.
    """
    texts = docs.select("doc_id", _plain_case(F.coalesce("text", F.lit(""))).alias("normal"))
    known = stored(
        spark, texts.select("doc_id", F.xxhash64("normal").alias("h"), F.sha2("normal", 256).alias("text_sha256")), "digests"
    )
    n = max(1, known.count())
    owners = max(6, ceil(log2(n / OWNED)))
    width = max(owners + 6, ceil(log2(n)) + SPARE)
    places = max(owners + 6, min(width, MOST))
    top = lambda bits: F.shiftrightunsigned("h", 64 - bits)

    sent = known.select(top(width).alias("h")).mapInArrow(_send(width, owners), SENT)
    answer = _answer(width - places, 1 << places - owners)
    bitmaps = stored(spark, sent.groupBy("owner").applyInArrow(answer, "owner long, repeated array<long>"), "bitmaps")

    place = top(places).bitwiseAND((1 << places - owners) - 1)
    word = F.get("repeated", F.shiftright(place, 6).cast("int"))
    suspects = (
        known.withColumn("owner", top(owners))
        .join(F.broadcast(bitmaps), "owner")
        .where(F.getbit(word, place.bitwiseAND(63).cast("int")) == 1)
    )
    groups = suspects.groupBy("text_sha256").agg(F.max("doc_id").alias("keep"), F.count("*").alias("copies"))
    groups = stored(spark, groups.where("copies > 1"), "copies")
    keep: Column = F.coalesce("keep", "doc_id")
    return known.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(spark, table(spark, folder, "documents"))
