"""Byte models: for each group of texts, how likely every byte is after the bytes before it.

Runs of four bytes are counted over all texts of a group, and every run counts in its model, however
rare it is. Where a text has a byte that never followed the last three, the longest shorter context
that knows it answers. A model grows with the number of different runs, not with the amount of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.grams import pieces
from ledgerline.llm.work import stored

ORDER = 3
HELD = 1 << 21


def _codes(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text, in one number; zeros stand before a text."""
    code = data.astype(np.uint32)
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), np.uint32)
        earlier[back:] = data[: max(0, len(data) - back)]
        for j in range(back):
            outside = offsets[:-1] + j
            earlier[outside[outside < len(data)]] = 0
        code |= earlier << np.uint32(8 * back)
    return code


def _summed(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    code, count = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(code)
    code, count = code[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    return code[first], np.add.reduceat(count, first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: list[str] = []
    codes: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        code, count = _summed(codes, counts)
        group = pa.DictionaryArray.from_arrays((code >> np.uint64(32)).astype(np.int32), pa.array(names, pa.string()))
        columns = [group.cast(pa.string()), pa.array((code & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(count)]
        return pa.RecordBatch.from_arrays(columns, ["name", "code", "n"])

    for batch in batches:
        known = batch.column("name").dictionary_encode()
        names.extend(n for n in known.dictionary.to_pylist() if n not in names)
        number = np.array([names.index(n) for n in known.dictionary.to_pylist()], np.uint64)
        group = number[known.indices.to_numpy()]
        for row, offsets, data in pieces(batch.column("text")):
            if len(data) == 0:
                continue
            owner = np.repeat(group[row : row + len(offsets) - 1], np.diff(offsets))
            code = np.sort((owner << np.uint64(32)) | _codes(offsets, data))
            first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
            codes.append(code[first])
            counts.append(np.diff(first, append=len(code)))
            if sum(map(len, codes)) > HELD:
                merged = _summed(codes, counts)
                codes[:], counts[:] = [merged[0]], [merged[1]]
                if len(merged[0]) > HELD // 2:
                    yield rows()
                    codes.clear()
                    counts.clear()
    if codes:
        yield rows()


def count_runs(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(name, code, n): how often each run of four bytes occurs in the texts (name, text) of each name."""
    found = texts.select("name", "text").mapInArrow(_count, "name string, code bigint, n bigint")
    return stored(spark, found.groupBy("name", "code").agg(F.sum("n").alias("n")), "byte-runs")


class Model:
    """The chance of each byte after every context of up to three bytes, for each name."""

    def __init__(self, runs: pa.Table, smooth: Callable[..., tuple[np.ndarray, np.ndarray]], types: bool = False):
        """``runs`` is the result of ``count_runs``.

        ``smooth(counts, context, shorter)`` takes the runs of one length: their counts, the number of the
        context of each, and the chance that the next shorter context gives its last byte. It returns the
        chance of each run's last byte, and for each context the factor for bytes that never followed it.

        With ``types``, runs shorter than the longest count the distinct bytes seen before them instead
        of their occurrences.
        """
        self.names = sorted(runs["name"].unique().to_pylist())
        self.levels: list[list[tuple[np.ndarray, ...]]] = []
        for name in self.names:
            mine = runs.filter(pc.equal(runs["name"], name))
            counted = [_summed([mine["code"].to_numpy().astype(np.uint32)], [mine["n"].to_numpy()])]
            for size in range(ORDER, 0, -1):
                code, n = counted[0]
                counted.insert(0, _summed([_last(code, size)], [np.ones_like(n) if types else n]))
            levels: list[tuple[np.ndarray, ...]] = []
            for code, n in counted:
                contexts, context = np.unique(code >> np.uint32(8), return_inverse=True)
                levels.append((code, contexts, *smooth(n, context, _chances(levels, code))))
            self.levels.append(levels)

    def lengths(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Bits that each text takes (rows) under each name's model (columns)."""
        out = np.zeros((len(offsets) - 1, len(self.names)))
        full = np.diff(offsets) > 0
        if full.any():
            runs = pa.array(_codes(offsets, data)).dictionary_encode()
            different, place = runs.dictionary.to_numpy(), runs.indices.to_numpy()
            for k, levels in enumerate(self.levels):
                bits = -np.log2(_chances(levels, different))
                out[full, k] = np.add.reduceat(bits[place], offsets[:-1][full])
        return out


def _last(code: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each run."""
    return code & np.uint32((1 << 8 * size) - 1)


def _find(among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _chances(levels: list[tuple[np.ndarray, ...]], code: np.ndarray) -> np.ndarray:
    """The chance of each run's last byte after the others, by the longest context that knows it."""
    chance = np.full(len(code), 1 / 256)
    for size, (runs, contexts, known, rest) in enumerate(levels, 1):
        run = _last(code, size)
        at, seen = _find(contexts, run >> np.uint32(8))
        chance = np.where(seen, rest[at] * chance, chance)
        at, seen = _find(runs, run)
        chance = np.where(seen, known[at], chance)
    return chance
