"""Fill-in-middle examples: texts cut in three and put in another order, so that a model learns to fill gaps.

Cuts fall between units: a run of ASCII letters, or any other single character. An indexable skip
list finds them. Its lowest lane holds every unit, each higher lane every sixteenth node of the one
below, and every node carries how many units and how many code points it spans. Descending while the
spans still fit reaches any unit in a few steps, together with its place in the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.grams import pieces
from ledgerline.llm.work import table

SPAN = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUTS = T.StructType([T.StructField(c, T.LongType()) for c in ("n", "first", "second")])
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class Lane(NamedTuple):
    """Nodes of one lane over many texts, one text after another, with an endless node behind the last."""

    units: np.ndarray
    points: np.ndarray
    below: np.ndarray  # each node's place in the next lower lane
    heads: np.ndarray  # each text's first node


def skip_list(offsets: np.ndarray, data: np.ndarray) -> list[Lane]:
    """Lanes over the units of several UTF-8 texts, the lowest first."""
    opens = (data & 0xC0) != 0x80
    characters = opens.copy()
    letters = LETTER[data]
    opens[1:] &= ~(letters[1:] & letters[:-1])
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    nodes = np.flatnonzero(opens)
    heads = np.searchsorted(nodes, offsets[:-1])
    rank = np.arange(len(nodes)) - np.repeat(heads, np.diff(heads, append=len(nodes)))
    units = np.ones(len(nodes), np.int64)
    points = np.add.reduceat(characters, nodes, dtype=np.int64) if len(nodes) else units
    endless = np.iinfo(np.int64).max // 4
    lanes = [Lane(np.append(units, endless), np.append(points, 0), np.arange(len(nodes) + 1), heads)]
    while len(nodes) and rank.max() > 0:
        nodes = np.flatnonzero(rank % SPAN == 0)
        heads = np.searchsorted(nodes, heads)
        units, points = np.add.reduceat(units, nodes), np.add.reduceat(points, nodes)
        lanes.append(Lane(np.append(units, endless), np.append(points, 0), np.append(nodes, len(rank)), heads))
        rank = rank[nodes] // SPAN
    return lanes


def places(lanes: list[Lane], ranks: np.ndarray) -> np.ndarray:
    """Code points before the unit of the given rank in each text."""
    node, units, points = lanes[-1].heads, np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
    for lane in reversed(lanes):
        while (ahead := units + lane.units[node] <= ranks).any():
            units = units + np.where(ahead, lane.units[node], 0)
            points = points + np.where(ahead, lane.points[node], 0)
            node = node + ahead
        node = lane.below[node]
    return points


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, draw: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the code points before its two cuts, drawn from all places between units."""
    draws = np.stack([draw.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    found = np.zeros((3, len(text)), np.int64)
    for row, offsets, data in pieces(text):
        lanes, rows = skip_list(offsets, data), slice(row, row + len(offsets) - 1)
        n = np.diff(lanes[0].heads, append=len(lanes[0].units) - 1)
        cuts = np.sort(draws[:, rows] % (n + 1), axis=0)
        found[:, rows] = n, places(lanes, cuts[0]), places(lanes, cuts[1])
    return pa.StructArray.from_arrays([pa.array(x) for x in found], CUTS.names)


def fill_in_middle(docs: DataFrame, seed: int = 1, reordered: int = 90, suffix_first: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): one training example for each document.

    ``reordered`` per cent of the texts are cut, of these ``suffix_first`` per cent with the suffix in
    front (``spm``), the others with the prefix in front (``psm``). Draws depend on ``seed`` and doc_id
    alone, so runs agree and repeated rows come out alike. A text that is null, empty or holds one of the
    three markers stays as it is (``plain``, without lengths; a null one becomes empty). ``n`` counts units.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("text") == "") | marked | (draw(2) % 100 >= reordered), "plain")
    form = form.when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", form.alias("form"), _cuts("text", draw(0), draw(1)).alias("cut")
    )
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", second + 1))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
    output = output.when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text"))
    size = lambda chars: F.when(F.col("form") != "plain", chars)
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        size(F.col("cut.first")).alias("prefix_chars"),
        size(F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def original(output: str, form: str) -> Column:
    """The text that an example was made from. Each marker occurs once in a text that was cut."""
    after = lambda marker: F.substring_index(output, marker, -1)
    until = lambda part, marker: F.substring_index(part, marker, 1)
    middle = after(MIDDLE)
    psm = F.concat(until(after(PREFIX), SUFFIX), middle, until(after(SUFFIX), MIDDLE))
    spm = F.concat(until(after(PREFIX), MIDDLE), middle, until(after(SUFFIX), PREFIX))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the example made from every document and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original("output", "form"), 256).alias("restored_sha256"),
    )
