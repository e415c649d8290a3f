"""Language identification by prediction with partial matching."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contexts import Model, count_runs
from ledgerline.llm.grams import pieces
from ledgerline.llm.work import table

UNKNOWN = "und"


def escaping(counts: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities with escapes: a byte not seen after a context is left to the next shorter one.

    The escape takes as many parts as the context has different followers.
    """
    kinds = np.bincount(context)
    parts = np.bincount(context, counts) + kinds
    return counts / parts[context], kinds / parts


def _predict(learned: pa.Table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(learned, escaping)
        names = np.array([*model.names, UNKNOWN], dtype=object)
        for batch in batches:
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for row, offsets, data in pieces(batch.column("text")):
                bits, n = model.lengths(offsets, data), len(offsets) - 1
                best, score = np.full(n, len(model.names)), np.zeros(n)
                if model.names:
                    odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                    known = letters[row : row + n]
                    best = np.where(known, bits.argmin(axis=1), best)
                    score = np.where(known, 1 / odds.sum(axis=1), 0.0)
                ids = batch.column("doc_id").slice(row, n)
                columns = [ids, pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(spark: SparkSession, labelled: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score): the language whose statistics encode a text in the fewest bits.

    ``labelled`` (text, lang) gives the statistics, which stay as they are while texts are scored;
    rows without a language teach nothing. The score is the chance of the chosen language, given
    equal chances beforehand. A null text, or one without letters, is ``und`` with score 0, and so
    is every text if nothing is labelled. Equal code lengths go to the first language by name.
    """
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").alias("name"), "text")
    learned = count_runs(spark, texts).toArrow()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        _predict(learned), "doc_id bigint, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(spark, docs.where(~held_out), docs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
