"""Hashes of words, word runs and byte strings, computed over whole Arrow columns at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(n: int) -> np.ndarray:
    """BASE ** 0 .. BASE ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of about a megabyte of whole texts: first row, byte offsets from 0, bytes.

    A null text counts as empty. A longer text makes a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + PIECE, side="right")) - 1)
        yield row, ends[row : stop + 1] - ends[row], data[ends[row] : ends[stop]]
        row = stop


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, split at ASCII white space with A-Z in lower case, and each text's offsets in them."""
    inside = np.flatnonzero(~SPACE[data])
    if len(inside) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    first = opens[inside]
    first[0] = True
    first[1:] |= inside[1:] != inside[:-1] + 1
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    values = BYTE[LOWER[data[inside]]] * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, starts)), np.searchsorted(inside[starts], offsets)


def shingles(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, and each text's offsets in them.

    A text with fewer words has its whole sequence as its only run, and one without words has none.
    """
    word, at = words(offsets, data)
    counts = np.diff(at)
    end = np.repeat(at[1:], counts)
    index = np.arange(len(word))
    begins = (index + size <= end) | ((index == np.repeat(at[:-1], counts)) & (np.repeat(counts, counts) < size))
    start, end = index[begins], end[begins]
    run, factor = np.zeros(len(start), np.uint64), powers(size + 1)
    padded = np.append(word, np.zeros(size, np.uint64))
    for j in range(size):
        run += np.where(start + j < end, padded[start + j], np.uint64(0)) * factor[j + 1]
    run = mixed(run)
    bounds = np.searchsorted(start, at)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        run[a:b].sort()
    fresh = np.ones(len(run), bool)
    fresh[1:] = run[1:] != run[:-1]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return run[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
