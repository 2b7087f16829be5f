"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Only the number of pieces of each length decides the plan, so the
plan is made from a table of at most ``capacity`` counts, whatever the size of
the corpus: for each largest remaining piece, look for one, two or three lengths
that fill its gap exactly, use that combination as often as the counts allow,
and add the best-fitting piece only where no exact filling exists.  Pieces then
find their place from their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.llm.tables import file_text, map_batches, read_table, written
from arcwallet.llm.wordpiece import encoder
from arcwallet.llm.words import text_slices


class GapIndex:
    """Finds available lengths whose sum is exactly a gap."""

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self.pairs: dict[int, tuple[int, int]] = {}      # a pair for a sum, checked again when used

    def fits(self, lengths: tuple[int, ...]) -> bool:
        return all(self.left[x] >= n for x, n in Counter(lengths).items())

    def single(self, gap: int) -> tuple[int, ...] | None:
        return (gap,) if self.left[gap] else None

    def pair(self, gap: int) -> tuple[int, ...] | None:
        found = self.pairs.get(gap)
        if found and self.fits(found):
            return found
        half = gap // 2
        small = np.arange(1, half + 1)
        ok = (self.left[small] > 0) & (self.left[gap - small] > 0)
        if gap % 2 == 0 and half and self.left[half] < 2:
            ok[half - 1] = False
        at = int(np.argmax(ok)) if len(ok) else 0
        if len(ok) and ok[at]:
            self.pairs[gap] = (gap - at - 1, at + 1)
            return self.pairs[gap]
        self.pairs.pop(gap, None)
        return None

    def triple(self, gap: int) -> tuple[int, ...] | None:
        for a in np.flatnonzero(self.left[:gap - 1])[::-1].tolist():
            if 3 * a < gap:
                return None
            self.left[a] -= 1
            rest = self.pair(gap - a)
            self.left[a] += 1
            if rest:
                return (a, *rest)
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each; every piece is placed once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    index, plan = GapIndex(left), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            used: tuple[int, ...] = (longest,)
            left[longest] -= 1
            gap = capacity - longest
            while gap:
                exact = index.single(gap) or index.pair(gap) or index.triple(gap)
                some = np.flatnonzero(left[:gap + 1])
                more = exact or ((int(some[-1]),) if len(some) else ())
                if not more:
                    break
                for x in more:
                    left[x] -= 1
                used += more
                gap -= sum(more)
            for x in used:
                left[x] += 1
            copies = min(int(left[x]) // n for x, n in Counter(used).items())
            for x in used:
                left[x] -= copies
            plan.append((used, copies))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Slots of the plan, sorted by length and rank: where each run of equal pieces goes."""
    next_rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for used, copies in plan:
        offset = 0
        for x in used:
            rows.append((x, next_rank[x], sequence, offset))
            next_rank[x] += copies
            offset += x
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T, strict=True))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of every document with their rank among equal lengths of the same task."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(content.value).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                ids, bounds = encode(data, offsets)
                sizes = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                begin = (np.cumsum(sizes) - sizes)[doc] + start
                view = memoryview(ids).cast("B")
                crc = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
                seen += counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(doc), part, np.int32)), pa.array(rank)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "local_rank"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, piece int, start long, length long, ids_crc32 long, part int, local_rank long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null texts
    are empty and hold only the end id.  Repeated rows are packed as separate
    documents.  An empty table gives an empty result.  ``tokenizer`` is the
    content of a tokenizer file.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = written(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}   # capacity rows at most
    slots = spark.sparkContext.broadcast(places(plan_sequences(totals, capacity)))
    before = counts.select("part", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = slots.value
        first = np.searchsorted(s["length"], np.arange(capacity + 2))       # slots of each length
        span = int(s["rank"].max(initial=0)) + 1
        keys = s["length"] * span + s["rank"]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.searchsorted(keys, length * span + np.minimum(rank, span - 1), side="right") - 1
            assert (at >= first[length]).all()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(s["sequence"][at] + rank - s["rank"][at]), pa.array(s["offset"][at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("local_rank")).alias("rank"))
    return map_batches(ranked, place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), file_text(word_vocabulary(tokenizer_dir)))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Path of the word-level vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    import os

    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
