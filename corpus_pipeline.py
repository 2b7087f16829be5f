"""Prepare a document corpus for training: filter, remove copies, cut repeats, pack.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns those it keeps, with the same columns; the last one
returns where every piece of every document stands in the training sequences.
Every step's result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.llm.packing import pack_documents, word_vocabulary
from arcwallet.llm.passages import cut_repeated_passages
from arcwallet.llm.quality import good_documents
from arcwallet.llm.rules import kept_documents
from arcwallet.llm.similar import without_copies
from arcwallet.llm.tables import file_text, read_table, written


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def keep_regular(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return kept_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_copies(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; n_chars follows the text."""
    cut = cut_repeated_passages(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, file_text(word_vocabulary()))


STAGES = [
    ("quality_classifier", keep_quality),
    ("quality_rules", keep_regular),
    ("similar_documents", drop_copies),
    ("repeated_passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
