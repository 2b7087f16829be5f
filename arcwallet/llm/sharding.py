"""Deal documents into shards of near-equal size, equal texts together.

Documents with the same text form a group that is not divided, unless it is
larger than a shard.  Groups are packed best-fit decreasing: from the largest
down, each enters the fullest shard that still has room for it.  The capacity is
the smallest one for which the wanted number of shards is enough.

Only large groups, of which a few hundred fill a shard, are packed one by one;
the many small ones are first pooled into parcels.  The plan is therefore made
from a bounded number of sizes, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.llm.tables import numbered, read_table, written

#: A group is large from this part of a shard on.
LARGE = 1 / 250
PARCELS_PER_SHARD = 100
ROW_BYTES = 16


class RoomTree:
    """Bins ordered by the room they have left, in a tree that priorities keep balanced."""

    def __init__(self):
        self.root = None
        self.seed = 1

    def add(self, room: int, bin_: int) -> None:
        self.seed = self.seed * 6364136223846793005 % 2**64 + 1442695040888963407
        low, high = self._split(self.root, (room, bin_))
        self.root = self._join(self._join(low, [(room, bin_), self.seed >> 11, None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that is enough."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[2]:
            node = node[2]
        key = node[0]
        _, rest = self._split(high, (key[0], key[1] + 1))
        self.root = self._join(low, rest)
        return key

    def _split(self, node, key):
        """Nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return [low[0], low[1], low[2], self._join(low[3], high)]
        return [high[0], high[1], self._join(low, high[2]), high[3]]


def pack(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each size (given in falling order) and the number of bins used."""
    tree, used, bins = RoomTree(), 0, []
    for size in sizes:
        room, bin_ = tree.take(size) or (capacity, used)
        used = max(used, bin_ + 1)
        tree.add(room - size, bin_)
        bins.append(bin_)
    return bins, used


def plan(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size (in falling order), at the smallest capacity found to be enough."""
    low = max([-(-sum(sizes) // shards), *sizes[:1], 1])
    high, best = low, None
    while best is None:
        bins, used = pack(sizes, high)
        if used <= shards:
            best = bins
        else:
            low, high = high + 1, high + max(1, high // 50)
    while high - low > max(1, high // 20_000):
        middle = (low + high) // 2
        bins, used = pack(sizes, middle)
        if used <= shards:
            high, best = middle, bins
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard) of every document.

    Needs doc_id and text; other columns are ignored.  A document's size is its
    UTF-8 text plus 16 bytes; null texts have no bytes and go with the empty
    ones.  Repeated rows each get a slot.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sizes")
    key = ["text_hash", "text_crc32", "size"]
    groups = written(rows.groupBy(*key).agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    shard_bytes = max(1, total // shards)
    parcels = shards * PARCELS_PER_SHARD
    # a group above a shard's size is cut into parts by doc_id
    parts = F.when(F.col("bytes") > shard_bytes, F.ceil(F.col("bytes") * 8 / shard_bytes)).otherwise(1).cast("int")
    large = groups.where(F.col("bytes") >= max(1, int(shard_bytes * LARGE))).select(*key, parts.alias("parts"))
    large = written(large.withColumn("number", parcels + F.xxhash64(*key) % 2**40 + 2**40), "large-groups")
    # at most shards / LARGE large groups exist, which bounds this broadcast
    item = F.when(F.col("parts").isNull(), F.pmod(F.col("text_hash"), F.lit(parcels))).otherwise(
        F.col("number") * 1024 + F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id"), F.col("parts"))).otherwise(0))
    items = rows.join(F.broadcast(large), key, "left").select("doc_id", "size", "text_crc32", item.alias("item"))
    sizes = items.groupBy("item").agg(F.sum("size").alias("bytes")).orderBy(F.desc("bytes"), "item").collect()
    found = plan([r["bytes"] for r in sizes], shards) if sizes else []
    spark = docs.sparkSession
    shard = spark.createDataFrame([(r["item"], s) for r, s in zip(sizes, found, strict=True)], "item long, shard int")
    return numbered(items.join(F.broadcast(shard), "item").select("doc_id", "size", "text_crc32", "shard"), "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in 40 shards of near-equal bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
