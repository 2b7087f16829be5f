"""Token-id files for training loaders: one id array and compact document boundaries.

A segment file holds the ids of many documents in ascending ``doc_id`` order,
two bytes each where the vocabulary allows it, followed by the document ids and
the document ends, both Elias-Fano encoded.  A loader maps the file, asks for
the i-th end and reads its document, without an 8-byte offset per document::

    magic | header | ids | document ids | document ends | newline

Spark's own text writer stores the segments as raw bytes, so they reach every
file system that Spark can write to; the newline it adds ends the file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.llm.eliasfano import EliasFano, encode
from arcwallet.llm.packing import word_vocabulary
from arcwallet.llm.tables import file_text, map_batches, read_table, written
from arcwallet.llm.wordpiece import encoder
from arcwallet.llm.words import text_slices
from arcwallet.session import fresh_run_dir

MAGIC = b"TOKSEG1\n"
_HEAD = struct.Struct("<qqBqq")     # task, segment of the task, bytes an id, ids, documents without a doc_id
SEGMENT_IDS = 4_000_000


def segment_bytes(task: int, number: int, doc_ids: np.ndarray, unnamed: int, sizes: np.ndarray, ids: np.ndarray,
                  width: int) -> bytes:
    """One file; the first ``unnamed`` documents have no doc_id."""
    return b"".join([MAGIC, _HEAD.pack(task, number, width, len(ids), unnamed), ids.astype(f"<u{width}").tobytes(),
                     encode(doc_ids[unnamed:]), encode(np.cumsum(sizes))])


class Segment:
    """Reads one file: ids and boundaries of any of its documents."""

    def __init__(self, content: bytes | memoryview):
        if bytes(content[:len(MAGIC)]) != MAGIC:
            raise ValueError("not a token segment")
        self.task, self.number, width, n, self.unnamed = _HEAD.unpack_from(content, len(MAGIC))
        at = len(MAGIC) + _HEAD.size
        self.ids = np.frombuffer(content, f"<u{width}", n, at)
        self.doc_ids = EliasFano(content, at + n * width)
        self.ends = EliasFano(content, self.doc_ids.end)

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document of the file."""
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Null texts are empty and hold only the end id; documents without a doc_id
    come first; repeated rows stay separate documents.  One document is never
    split over files, so a file is as large as its largest document at least.
    """
    from tokenizers import Tokenizer

    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, task = encoder(content.value).encode, TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        number = count = 0

        def flush() -> pa.RecordBatch:
            names = pa.concat_arrays([h[0] for h in held])
            blob = segment_bytes(task, number, names.fill_null(0).to_numpy(), names.null_count,
                                 np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]), width)
            return pa.RecordBatch.from_arrays([pa.array([blob], pa.binary())], ["content"])

        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encode_texts(data, offsets)
                ids = np.insert(ids, bounds[1:], end_id)
                held.append((batch.column(0).slice(lo, hi - lo), np.diff(bounds) + 1, ids))
                count += len(ids)
                if count >= segment_ids:
                    yield flush()
                    held, number, count = [], number + 1, 0
        if held:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (map_batches(ordered, run, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start over all files, n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                if not value.as_buffer().size:
                    continue        # a task without documents leaves an empty file
                s = Segment(memoryview(value.as_buffer()))
                ends = s.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                view = memoryview(s.ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([pa.nulls(s.unnamed, pa.int64()), pa.array(s.doc_ids.all())]), pa.array(starts),
                     pa.array(ends - starts), pa.array(crc, pa.int64()), pa.array(np.full(n, s.task)),
                     pa.array(np.full(n, s.number)), pa.array(np.full(n, len(s.ids)))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "task", "segment", "segment_ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = written(map_batches(files, run, "doc_id long, start long, n_tokens long, ids_crc32 long, task long, "
                                           "segment long, segment_ids long"), "token-rows")
    upto = Window.orderBy("task", "segment").rowsBetween(Window.unboundedPreceding, 0)    # one row per file
    base = (rows.where("start = 0").groupBy("task", "segment").agg(F.max("segment_ids").alias("n"))
            .select("task", "segment", (F.sum("n").over(upto) - F.col("n")).alias("base")))
    return (rows.join(base, ["task", "segment"])
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and list the documents found in them."""
    path = fresh_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), file_text(word_vocabulary(tokenizer_dir)), path)
    return read_token_files(spark, path)
