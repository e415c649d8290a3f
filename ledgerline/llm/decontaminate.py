"""Find documents that hold benchmark passages, in order or rearranged, by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.grams import mixed, pieces, powers, words
from ledgerline.llm.work import stored, table

BLOCK_CHARS = 4_000_000
PAIRS = 1 << 20  # pairs of equal runs looked at together
FOUND = "doc_id bigint, item_id bigint, item_words bigint, covered_words bigint, coverage double"


def _plain(text: str) -> Column:
    """Letters and digits in lower case, with single blanks for all that lies between."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def _seeds(word: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of all runs of ``size`` words inside one text, and where they start."""
    n = len(word) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(n, np.uint64)
    for j, factor in enumerate(powers(size)):
        run += word[j : j + n] * factor
    start = np.arange(n)
    inside = start + size <= at[np.searchsorted(at, start, side="right")]
    return mixed(run[inside]), start[inside]


def _neighbours(run: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs one word earlier and one word later in the same text, 0 where there is none."""
    same = owner[1:] == owner[:-1]
    none = np.zeros(min(1, len(run)), np.uint64)
    return np.concatenate([none, np.where(same, run[:-1], 0)]), np.concatenate([np.where(same, run[1:], 0), none])


def tiles(left: np.ndarray, right: np.ndarray, length: np.ndarray, size: int) -> int:
    """Words of the right text that greedy tiling covers, given where its matches with the left one start.

    The longest match is marked first, then the longest part of a match that touches no marked word on
    either side, and so on, down to ``size`` words.
    """
    covered = 0
    while len(left):
        longest = np.flatnonzero(length == length.max())
        first = longest[np.lexsort((left[longest], (left - right)[longest]))[0]]
        a, b, n = left[first], right[first], length[first]
        covered += int(n)
        marks = np.sort([a - left, b - right], axis=0)
        begins = np.maximum([np.zeros_like(left), marks[0] + n, marks[1] + n], 0)
        ends = np.minimum([marks[0], marks[1], length], length)
        free = ends - begins >= size
        shift = lambda x: (x + begins)[free]
        left, right, length = shift(left), shift(right), (ends - begins)[free]
    return covered


def _joined(runs: list[np.ndarray]) -> np.ndarray:
    """Rows (pair, diagonal, start) of several blocks in order."""
    rows = np.concatenate([np.zeros((3, 0), np.int64), *runs], axis=1)
    return rows[:, np.lexsort(rows[::-1])]


def _match(items: pa.Table, size: int, least: float):
    item_ids = items["item_id"].to_numpy()
    none = np.zeros(0, np.int64)
    hashes, owners, places, lengths = [none.view(np.uint64)], [none], [none], np.zeros(len(items), np.int64)
    for row, offsets, data in pieces(items["text"].combine_chunks()):
        word, at = words(offsets, data)
        run, start = _seeds(word, at, size)
        owner = np.searchsorted(at, start, side="right") - 1
        lengths[row : row + len(at) - 1] = np.diff(at)
        hashes.append(run)
        owners.append(owner + row)
        places.append(start - at[owner])
    seed, owner, place = (np.concatenate(x) for x in (hashes, owners, places))
    before, after = _neighbours(seed, owner)
    order = np.argsort(seed, kind="stable")
    seed, owner, place, before, after = (x[order] for x in (seed, owner, place, before, after))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, offsets, data in pieces(batch.column("text")):
                word, at = words(offsets, data)
                own, start = _seeds(word, at, size)
                text = np.searchsorted(at, start, side="right") - 1
                earlier, later = _neighbours(own, text)
                low = np.searchsorted(seed, own)
                hit = np.flatnonzero(seed[np.minimum(low, len(seed) - 1)] == own) if len(seed) else low[:0]
                low, many = low[hit], np.searchsorted(seed, own[hit], side="right") - low[hit]
                # Only the ends of matches are kept of each block, however often a word repeats on both sides.
                firsts, lasts = [], []
                for block in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(many) // PAIRS)) + 1):
                    here = np.repeat(hit[block], many[block])
                    slot = np.arange(len(here)) + np.repeat(low[block] - np.cumsum(many[block]) + many[block], many[block])
                    found = np.stack([text[here] * len(items) + owner[slot], start[here] - place[slot], start[here]])
                    firsts.append(found[:, (earlier[here] != before[slot]) | (earlier[here] == 0)])
                    lasts.append(found[:, (later[here] != after[slot]) | (later[here] == 0)])
                pair, diagonal, left = _joined(firsts)
                length = _joined(lasts)[2] - left + size
                for group in np.split(np.arange(len(pair)), np.flatnonzero(np.diff(pair)) + 1) if len(pair) else []:
                    doc, item = divmod(int(pair[group[0]]), len(items))
                    covered = tiles(left[group], (left - diagonal)[group], length[group], size)
                    if covered >= least * lengths[item]:
                        rows.append(
                            {
                                "doc_id": batch.column("doc_id")[row + doc].as_py(),
                                "item_id": int(item_ids[item]),
                                "item_words": int(lengths[item]),
                                "covered_words": covered,
                                "coverage": covered / int(lengths[item]),
                            }
                        )
            types = [pa.int64()] * 4 + [pa.float64()]
            names = ["doc_id", "item_id", "item_words", "covered_words", "coverage"]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types, strict=True))))

    return run


def find_leaks(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least: float = 0.5
) -> DataFrame:
    """(doc_id, item_id, item_words, covered_words, coverage) for every leak of an item into a document.

    Texts are compared word by word, without case and punctuation. A document and an item that share
    a run of ``seed_words`` words are tiled with common passages, longest first, and the document
    leaks the item if the tiles cover at least ``least`` of the item's words. So a passage counts
    even if its parts were rearranged or spread out.

    The benchmark is taken in blocks of about four million characters, each against all documents.
    Items with a null text or fewer than ``seed_words`` words match nothing, and neither do null or
    empty documents. Repeated rows on either side give repeated result rows.
    """
    items = stored(spark, benchmark.where("text IS NOT NULL").select("item_id", _plain("text").alias("text")), "items")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    plain = docs.select("doc_id", _plain("text").alias("text"))
    result = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()
        found = plain.mapInArrow(_match(block, seed_words, least), FOUND)
        result = found if result is None else result.unionAll(found)
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the corpus that hold at least half of a benchmark item."""
    return find_leaks(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
