"""Nearest neighbours by largest inner product, with a forest of random-projection trees.

Trees are grown on a bounded sample of different vectors and every vector is indexed.  Each split is
the direction between two sampled vectors, cut at the median.  A query walks all
trees through one priority queue, always opening the branch whose splits it
misses by least, until it has seen enough leaves; the vectors in them are then
ranked by their exact inner product.

Inner products are turned into angles by one more dimension that gives all
indexed vectors the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.llm.tables import map_batches, read_table, written

SAMPLE = 20_000             # vectors that the trees are grown on
TREES = 8
LEAF_SAMPLE = 80            # sampled vectors in a leaf
LEAVES = 160                # leaves that a query opens, in all trees together


class Forest:
    """Complete binary trees in flat arrays; leaves are numbered through all trees."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = longest
        x = self.lifted(sample)
        self.depth = max(0, int(np.ceil(np.log2(max(len(x), 1) / LEAF_SAMPLE))))
        splits = 2 ** self.depth - 1
        self.normal = np.zeros((TREES, splits, x.shape[1]), np.float32)
        self.cut = np.zeros((TREES, splits), np.float32)
        for tree in range(TREES):
            inside = {0: np.arange(len(x))}
            for node in range(splits):
                rows = inside.pop(node)
                if len(rows) > 1:
                    a, b = x[rng.choice(rows, 2, replace=False)]
                    self.normal[tree, node] = (a - b) / max(float(np.linalg.norm(a - b)), 1e-12)
                side = x[rows] @ self.normal[tree, node]
                self.cut[tree, node] = np.median(side) if len(rows) else np.inf
                if not (side > self.cut[tree, node]).any():
                    self.cut[tree, node] = np.inf       # nothing to split: the right side stays shut for vectors and queries
                inside[2 * node + 1], inside[2 * node + 2] = rows[side <= self.cut[tree, node]], rows[side > self.cut[tree, node]]

    def lifted(self, x: np.ndarray) -> np.ndarray:
        more = np.sqrt(np.maximum(self.longest ** 2 - (x.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([x, more]).astype(np.float32)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Leaf of every vector in each tree."""
        x, out = self.lifted(x), []
        for tree in range(TREES):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", x, self.normal[tree, node]) > self.cut[tree, node])
            out.append(node - (2 ** self.depth - 1) + tree * 2 ** self.depth)
        return np.stack(out, axis=1)

    def search(self, queries: np.ndarray, leaves: int = LEAVES) -> Iterator[list[int]]:
        """Leaves to open for each query, nearest first."""
        scale = self.longest / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        x = np.column_stack([queries * scale, np.zeros(len(queries))]).astype(np.float32)
        splits = 2 ** self.depth - 1
        for row in x:
            margin = (self.normal @ row - self.cut).tolist()
            queue, found = [(0.0, tree, 0) for tree in range(TREES)], []
            while queue and len(found) < leaves:
                missed, tree, node = heapq.heappop(queue)
                while node < splits:
                    m = margin[tree][node]
                    near, far = (2 * node + 2, 2 * node + 1) if m > 0 else (2 * node + 1, 2 * node + 2)
                    if m > -np.inf:
                        heapq.heappush(queue, (max(missed, abs(m)), tree, far))
                    node = near
                found.append(node - splits + tree * 2 ** self.depth)
            yield found


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector as doubles, without null, zero and non-finite vectors."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), v.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each query.

    ``vectors`` needs vec_id and embedding; queries are the rows whose vec_id is
    divisible by ``every``.  A row never finds its own vec_id.  Ties go to the
    smaller vec_id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those shorter or longer than most.
    """
    rows = usable(vectors)
    width = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    # repeated rows would crowd other vec_ids out of the limits below
    rows = written(rows.where(F.size("v") == (width.n if width else 0)).dropDuplicates(["vec_id", "v"]), "vectors")
    # of equal vectors only the k + 1 smallest vec_ids can be among anyone's nearest
    for keys in (["v", F.pmod(F.xxhash64("vec_id"), F.lit(64))], ["v"]):
        kept = (rows if len(keys) == 2 else kept).withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(f"copy <= {k + 1}")
    kept = written(kept, "kept-vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    longest = rows.agg(F.max(length)).first()[0] or 1.0
    # one of each: a split between two equal vectors would part nothing
    sample = kept.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()["v"].to_pylist()
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(np.array(sample, float).reshape(len(sample), width.n if width else 1), longest))

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = forest.value.leaves(matrix(batch.column(1)))
                for tree in range(TREES):
                    yield pa.RecordBatch.from_arrays([pa.array(leaf[:, tree]), *batch.columns], ["leaf", "vec_id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = list(forest.value.search(matrix(batch.column(1))))
                at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *(c.take(at) for c in batch.columns)], ["leaf", "vec_id", "v"])

    def rank(found: pa.Table, queries: pa.Table) -> pa.Table:
        """The best of one leaf for each query that opened it."""
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if found.num_rows and queries.num_rows:
            found = found.sort_by("vec_id")
            ids, x = found["vec_id"].to_numpy(), matrix(found["v"].combine_chunks())
            for query, q in zip(queries["vec_id"].to_numpy(), matrix(queries["v"].combine_chunks()), strict=True):
                score = (x * q).sum(axis=1)
                best = np.argsort(-score, kind="stable")
                best = best[ids[best] != query][:k]
                for column, values in zip(out, (np.full(len(best), query), ids[best], score[best]), strict=True):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in out], ["query_id", "vec_id", "score"])

    schema = "leaf long, vec_id long, v array<double>"
    leaves = map_batches(kept.select("vec_id", "v"), index, schema).groupBy("leaf")
    asked = map_batches(rows.where(F.col("vec_id") % every == 0), ask, schema).groupBy("leaf")
    met = leaves.cogroup(asked).applyInArrow(rank, "query_id long, vec_id long, score double").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of ``embeddings``."""
    return nearest(read_table(spark, folder, "embeddings"))
