"""Quality scores for documents, learnt from labelled ones.

Document statistics are computed once for the whole corpus and written; the
labelled part of that small table trains boosted trees, which then score every
row.  Only statistics of the text are inputs of a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.llm.boosting import Trees, train
from arcwallet.llm.tables import filter_batches, map_batches, read_table, written
from arcwallet.llm.textstats import FEATURES, features
from arcwallet.llm.words import text_slices

#: At most this many labelled documents are used for training, those with the smallest hash of their doc_id.
TRAINING_ROWS = 30_000
THRESHOLD = 0.3


def document_features(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of its text as one binary column of 32-bit floats."""
    width = 4 * len(FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                x = np.ascontiguousarray(features(data, offsets))
                rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), hi - lo, [None, pa.py_buffer(x)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), rows.cast(pa.binary())],
                                                 ["doc_id", "features"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, features binary")


def held_out() -> F.Column:
    """True for a fixed fifth of all doc_ids, which training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit(stats: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Train on labelled documents outside the held-out part; null labels are left out."""
    marked = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).dropna()
    sample = (stats.where(~held_out()).join(marked, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("features", "quality").toArrow())
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, len(FEATURES))
    return train(x, sample["quality"].to_numpy().astype(float))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (1 from ``threshold`` on).

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1); other
    columns are ignored.  Null and empty texts are scored by their all-zero
    statistics, repeated rows each get a row, and without labels every score is 0.5.
    """
    stats = written(document_features(docs), "document-features")
    model = docs.sparkSession.sparkContext.broadcast(fit(stats, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(-1, len(FEATURES))
            score = model.value.score(x)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return map_batches(stats.select("doc_id", held_out().alias("held_out"), "features"), run,
                       "doc_id long, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more."""
    model = docs.sparkSession.sparkContext.broadcast(fit(written(document_features(docs), "document-features"), labels))
    return filter_batches(docs, lambda batch: np.concatenate(
        [model.value.score(features(data, offsets)) >= threshold for _, _, data, offsets in text_slices(batch.column("text"))]))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learnt from ``labels``."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
