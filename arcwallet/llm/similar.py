"""Group documents whose sets of five-word shingles are alike (Jaccard 0.75 or more).

Shingles have one order for all documents, common ones last.  Two similar sets
share at least ``m`` shingles among the first ``size - overlap + m`` of each, so
only such prefixes are compared.  Each document picks its own ``m``: where the
prefix holds common shingles, a longer prefix that demands more matches is
cheaper than verifying every document met on one of them.

Equal sets count once.  Of each shared shingle, the document that names it
earliest serves as hub, and all others are first compared with the hub alone.
That joins large families of near copies by one link a member.  Pairs are then
only formed between different groups, so no link between groups is missed and
no family is expanded into all its pairs.

Two cheap tests that no similar pair fails come before the exact comparison: the
prefixes must share as many shingles as what lies behind them cannot make up
for, and short parity bitmaps of the sets must not differ in more places than
similar sets can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.functions.joins import broadcast_bounded
from arcwallet.llm.components import components
from arcwallet.llm.tables import map_batches, packets, read_table, regroup, shuffle_partitions, written
from arcwallet.llm.words import find_words, mix, text_slices, window_hashes, windows_inside

SHINGLE = 5
#: A shingle is common from this share of all documents on, so there are at most
#: 1000 times as many of them as a document has shingles on average.
COMMON_SHARE = 0.001
CHUNK_BYTES = 24_000_000
LONGEST = 4             # largest number of matches asked for
KEPT = 5                # bytes kept of each shingle hash while two sets are compared
NAMED_AT_ONCE = 4_000_000   # doc_ids or set names, of 8 bytes each, that are broadcast to pick out their rows; more are joined
VERIFY_COST = 20.0      # of comparing two sets, in prefix entries
MOST_COUNTED = 16       # shared shingles asked of the prefixes of a pair; more would rule out few further pairs
#: Summed sizes of a pair for each shared shingle asked beyond the first.  Each
#: lets in matches one place further back.  In short sets these soon reach what
#: all members of a family have in common, and every two of them would meet there.
SIZES_PER_MATCH = 200


def raw_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every shingle; fewer than five words make one shingle."""
    w = find_words(data, offsets, lower=True)
    at, doc = windows_inside(w.first, SHINGLE)
    docs, hashes = [doc], [window_hashes(w.hashes, SHINGLE)[at]]
    words = np.diff(w.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words == size)
        if len(short):
            docs.append(short)
            hashes.append(window_hashes(w.hashes, size)[w.first[short]])
    return np.concatenate(docs), np.concatenate(hashes) >> np.uint64(8)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, common: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds per document and its distinct shingles in the common order.

    The top eight bits hold how common a shingle is, so plain numbers sort right.
    """
    doc, h = raw_shingles(data, offsets)
    if len(common):
        at = np.minimum(np.searchsorted(common, h), len(common) - 1)
        h = h | np.where(common[at] == h, classes[at], 0).astype(np.uint64) << np.uint64(56)
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    doc, h = doc[new], h[new]
    return np.searchsorted(doc, np.arange(len(offsets))), h


def set_names(bounds: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(h))])[bounds]
    return mix(np.diff(total) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common shingles, sorted, and how common each is on a scale of 1 to 255.

    A shingle in a given share of all documents has that share in some chunk, so
    chunks only report shingles above it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, n in _chunks(batches, lambda column, lo, hi, data, offsets: _distinct(data, offsets)):
            u, c = np.unique(hashes, return_counts=True)
            often = c >= max(8, COMMON_SHARE * n)
            yield pa.RecordBatch.from_arrays([pa.array(u[often].view(np.int64)), pa.array(c[often])], ["h", "n"])

    rows = texts.count()
    found = (map_batches(texts.select("text", "doc_id"), run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(8, COMMON_SHARE * rows)).toArrow())
    h, n = found["h"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(h)
    return h[order], np.clip(8 * np.log2(np.maximum(n[order], 2)), 1, 255).astype(np.int64)


def _distinct(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray]:
    return (shingle_sets(data, offsets, np.zeros(0, np.uint64), np.zeros(0, np.int64))[1],)


def _chunks(batches: Iterator[pa.RecordBatch], fn) -> Iterator[tuple]:
    """Results of ``fn`` over text slices, put together for about CHUNK_BYTES of text, and the number of documents."""
    held, size, rows = [], 0, 0
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(0)):
            held.append(fn(batch.column(1), lo, hi, data, offsets))
            size, rows = size + len(data), rows + hi - lo
            if size >= CHUNK_BYTES:
                yield *map(np.concatenate, zip(*held, strict=True)), rows
                held, size, rows = [], 0, 0
    if held:
        yield *map(np.concatenate, zip(*held, strict=True)), rows


def prefixes(bounds: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of all prefixes: document, place in it; and per document the matches it asks for."""
    n = np.diff(bounds)
    least = -(-3 * n // 4)                              # any similar set shares so many
    often = np.where(h >> np.uint64(56) > 0, 2.0 ** ((h >> np.uint64(56)).astype(float) / 8), 0)
    met = np.concatenate([[0], np.cumsum(often)])
    cost = np.stack([m + (1 + VERIFY_COST / m ** 2) * (met[bounds[:-1] + np.minimum(n - least + m, n)] - met[bounds[:-1]])
                     for m in range(1, LONGEST + 1)])
    matches = np.minimum(cost.argmin(axis=0) + 1, np.maximum(least, 1))
    length = np.minimum(n - least + matches, n)
    doc = np.repeat(np.arange(len(n)), length)
    return doc, np.arange(len(doc)) - np.repeat(np.cumsum(length) - length, length), matches


_ENTRY = np.dtype([("h", "<u8"), ("name", "<i8"), ("size", "<i4"), ("place", "<i4"), ("matches", "<i4")])
_SHARED = "h long, name long, size int, place int, matches int, hub long, hub_size int, hub_place int"


def _narrow(values: np.ndarray) -> bytes:
    """Numbers that are not negative in as few bytes each as the largest needs, led by that width."""
    kind = np.min_scalar_type(int(values.max()))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _packed(entries: np.ndarray) -> bytes:
    """Entries field by field.  Those of a set follow each other, so what belongs to the set is written once."""
    new = np.ones(len(entries), bool)
    new[1:] = (entries["name"][1:] != entries["name"][:-1]) | (entries["size"][1:] != entries["size"][:-1])
    sets = entries[new]
    h = np.ascontiguousarray(entries["h"]).view(np.uint8).reshape(-1, 8)
    return b"".join([len(entries).to_bytes(4, "little"), len(sets).to_bytes(4, "little"), h[:, :7].tobytes(), h[:, 7].tobytes(), sets["name"].tobytes(),
                     _narrow(np.diff(np.flatnonzero(np.append(new, True)))), *(_narrow(sets[c]) for c in ("size", "matches")), _narrow(entries["place"])])


def _unpacked(payload: pa.Buffer) -> np.ndarray:
    n, sets = np.frombuffer(payload, "<u4", 2).tolist()
    out, h, at = np.empty(n, _ENTRY), np.empty((n, 8), np.uint8), 8 + 8 * n
    h[:, :7] = np.frombuffer(payload, np.uint8, 7 * n, 8).reshape(n, 7)
    h[:, 7] = np.frombuffer(payload, np.uint8, n, 8 + 7 * n)
    out["h"], names = h.view("<u8").ravel(), np.frombuffer(payload, "<i8", sets, at)
    at, found = at + 8 * sets, []
    for count in (sets, sets, sets, n):
        width = np.frombuffer(payload, np.uint8, 1, at)[0]
        found.append(np.frombuffer(payload, f"<u{width}", count, at + 1))
        at += 1 + count * int(width)
    repeats, size, matches, out["place"] = found
    out["name"], out["size"], out["matches"] = (np.repeat(c, repeats) for c in (names, size, matches))
    return out


def shared_entries(texts: DataFrame, common) -> DataFrame:
    """Prefix entries whose shingle occurs in two different sets or more, each with the shingle's hub."""
    n = max(2, shuffle_partitions(texts))

    def entries(column, lo, hi, data, offsets) -> tuple[np.ndarray]:
        bounds, h = shingle_sets(data, offsets, *common.value)
        doc, place, matches = prefixes(bounds, h)
        out = np.empty(len(doc), _ENTRY)
        out["h"], out["name"], out["size"] = h[bounds[doc] + place], set_names(bounds, h)[doc], np.diff(bounds)[doc]
        out["place"], out["matches"] = place, matches[doc]
        return (out,)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, _ in _chunks(batches, entries):
            for to, (some,) in packets((mix(found["h"]) % np.uint64(n)).astype(np.int32), found):
                yield pa.RecordBatch.from_arrays([pa.array([to], pa.int32()), pa.array([_packed(some)], pa.binary())], ["to", "payload"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [_unpacked(x.as_buffer()) for batch in batches for x in batch.column(1)]
        if not got:
            return
        e = np.concatenate(got)
        _, count = np.unique(e["h"], return_counts=True)
        e = e[np.argsort(e["h"], kind="stable")][np.repeat(count, count) > 1]
        e = e[np.lexsort((e["name"], e["place"] / e["size"], e["h"]))]
        new = np.ones(len(e), bool)
        new[1:] = (e["h"][1:] != e["h"][:-1]) | (e["name"][1:] != e["name"][:-1])
        e = e[new]
        _, at, count = np.unique(e["h"], return_index=True, return_counts=True)
        hub, many = np.repeat(at, count), np.repeat(count, count) > 1
        e, hub = e[many], e[hub[many]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(e["h"].view(np.int64) if e["h"].flags.c_contiguous else e["h"].copy().view(np.int64)),
             *(pa.array(e[c].copy()) for c in ("name", "size", "place", "matches")), *(pa.array(hub[c].copy()) for c in ("name", "size", "place"))],
            ["h", "name", "size", "place", "matches", "hub", "hub_size", "hub_place"])

    return written(regroup(map_batches(texts.select("text", "doc_id"), send, "to int, payload binary"), n, meet, _SHARED), "shared")


def _widened(rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), 8), np.uint8)
    out[:, :KEPT] = rows
    return out.view(np.uint64).ravel()


def long_bitmap(h: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit, with about a bit for each shingle.

    A shingle in only one of two sets changes one bit, so bitmaps differ in no
    more places than sets do.
    """
    bits = 1 << max(9, int(len(h)).bit_length())
    return np.packbits(np.bincount((h % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def may_be_alike(x: np.ndarray, y: np.ndarray, sizes: int) -> bool:
    """False only if the bitmaps rule out that sets with ``sizes`` shingles in sum are similar."""
    while len(x) != len(y):     # halves of the longer one, put together, are the bitmap of half the length
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return 7 * int(np.bitwise_count(x ^ y).sum()) <= sizes


def verified(pairs: DataFrame, texts: DataFrame, first: DataFrame, common) -> DataFrame:
    """Pairs (a, b) of set names that are similar enough, by their whole sets.

    ``first`` names one document for each set; only those in a pair are read again.
    Bitmaps are compared first, so whole sets only travel for pairs that are
    similar or nearly so.  The set of ``a`` travels to ``b``.
    """
    pairs = written(pairs, "pairs")
    wanted = written(pairs.select(F.col("a").alias("name")).unionAll(pairs.select("b")).distinct().join(first, "name").select("doc_id"), "wanted")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                bounds, h = shingle_sets(data, offsets, *common.value)
                kept = np.ascontiguousarray(h.view(np.uint8).reshape(-1, 8)[:, :KEPT])
                rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo,
                                                        [None, pa.py_buffer(KEPT * bounds.astype(np.int64)), pa.py_buffer(kept)])
                bitmaps = [long_bitmap(h[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(set_names(bounds, h)), pa.array(np.diff(bounds)), pa.array(bitmaps, pa.binary()),
                                                  rows.cast(pa.binary())], ["name", "size", "bitmap", "shingles"])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = [may_be_alike(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), n)
                  for x, y, n in zip(*batch.columns[2:4], batch.column(4).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(ok, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint8).reshape(-1, KEPT) for v in (x, y))
                both = len(x) + len(y) - len(np.unique(_widened(np.concatenate([x, y]))))
                ok.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(ok, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    wanted = broadcast_bounded(wanted, NAMED_AT_ONCE)      # texts then stay where they are
    sets = written(map_batches(texts.join(wanted, "doc_id", "left_semi").select("text"), build,
                               "name long, size long, bitmap binary, shingles binary"), "sets")

    def both(pairs: DataFrame, column: str) -> DataFrame:
        """Attach a column of the sets to each side of the pairs; only sets in a pair are sent."""
        sides = (("a", "x"), ("b", "y"))
        some = (sets.join(broadcast_bounded(pairs.select(F.col(k).alias("name")).distinct(), NAMED_AT_ONCE), "name", "left_semi") for k, _ in sides)
        x, y = (own.select(F.col("name").alias(k), F.col(column).alias(v), F.col("size").alias(f"size_{k}")) for own, (k, v) in zip(some, sides, strict=True))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("size_a") + F.col("size_b")).alias("sizes"))

    near = written(map_batches(both(pairs, "bitmap"), screen, "a long, b long"), "near")
    return written(map_batches(both(near, "shingles"), compare, "a long, b long"), "links")


def _enough_left(size_a: str, place_a: str, size_b: str, place_b: str, matches: str) -> str:
    """Holds for the first ``matches`` shingles that two similar sets share.

    Similar sets share 3/7 of their summed sizes at least, and all that they share
    from the k-th one on stands at or behind its place in both.
    """
    return f"least({size_a} - {place_a}, {size_b} - {place_b}) >= ceil(3 * ({size_a} + {size_b}) / 7) - {matches} + 1"


def _due_in_prefixes(x: str, y: str) -> str:
    """How many shingles similar sets share at least within both prefixes, counted up to MOST_COUNTED, in short sets to fewer.

    All that they share behind the prefixes fits into the longer of the two rests.
    """
    rests = ", ".join(f"ceil(3 * {side}.size / 4) - {side}.matches" for side in (x, y))
    return f"least({MOST_COUNTED}, 1 + ({x}.size + {y}.size) div {SIZES_PER_MATCH}, ceil(3 * ({x}.size + {y}.size) / 7) - greatest({rests}, 0))"


def matches_across_groups(mixed: DataFrame) -> DataFrame:
    """Pairs x, y of entries with one shingle, from sets of different groups whose sizes and places allow them to be similar.

    ``due`` is the number of such matches that a similar pair has at least.
    """
    x, y, due = mixed.where("other").alias("x"), mixed.alias("y"), _due_in_prefixes("x", "y")
    return x.join(y, F.expr(f"""x.h = y.h and x.label != y.label and (not y.other or x.name < y.name)
        and 4 * least(x.size, y.size) >= 3 * greatest(x.size, y.size)
        and {_enough_left("x.size", "x.place", "y.size", "y.place", due)}""")).select(
            F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b"), F.expr(due).alias("due"))


def link_sets(texts: DataFrame, names: DataFrame, common) -> DataFrame:
    """Links that connect every two sets joined by a chain of similar sets."""
    shared = shared_entries(texts, common)
    first = written(names.groupBy("name").agg(F.min("doc_id").alias("doc_id")), "sets-named")
    hubs = (shared.where("name != hub").where(_enough_left("size", "place", "hub_size", "hub_place", "1")).groupBy("name", "hub").agg(F.count("*").alias("n"))
            .groupBy("name").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))      # the hub met most often
            .select(F.col("name").alias("a"), F.col("hub").alias("b")))      # a hub's set stays, its many partners come
    links = verified(hubs, texts, first, common)
    labels = components(links)
    labels = broadcast_bounded(labels, NAMED_AT_ONCE)
    e = written(shared.drop("hub_size", "hub_place").join(labels.select(F.col("node").alias("name"), "label"), "name", "left")
                .join(labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label")), "hub", "left")
                .withColumn("label", F.coalesce("label", "name")).withColumn("hub_label", F.coalesce("hub_label", "hub")).drop("hub"), "labelled")
    # A shingle's hub shows whether it is shared across groups.  The group met most often is compared as a
    # whole; if none is met twice, the hub's will do.  Entries move once, and both sides of the join start from there.
    mixed = written(e.where("label != hub_label").select("h").distinct(), "mixed-shingles")
    mixed = (e.join(broadcast_bounded(mixed, NAMED_AT_ONCE), "h", "left_semi").repartition("h")
             .withColumn("n", F.count("*").over(Window.partitionBy("h", "label")))
             .withColumn("main", F.max(F.struct("n", "label")).over(Window.partitionBy("h")))
             .withColumn("other", F.expr("label != if(main.n > 1, main.label, hub_label)")).drop("n", "main", "hub_label"))
    pairs = matches_across_groups(mixed).groupBy("a", "b").agg(F.count("*").alias("n"), F.min("due").alias("due")).where("n >= due").select("a", "b")
    return links.unionAll(verified(pairs, texts, first, common))


def group_similar(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable over links) of every document.

    Needs doc_id and text; other columns are ignored.  Words are compared without
    regard to the case of A-Z.  Null and empty texts have no shingles and are
    linked with nothing.  Repeated rows each get a row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                bounds, h = shingle_sets(data, offsets, *common.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(np.diff(bounds)), pa.array(set_names(bounds, h))],
                                                 ["doc_id", "n_shingles", "name"])

    names = written(map_batches(texts, run, "doc_id long, n_shingles long, name long"), "set-names")
    full = names.where("n_shingles > 0")
    labels = written(full.groupBy("name").agg(F.min("doc_id").alias("least"))
                     .join(components(link_sets(texts, full, common)).withColumnRenamed("node", "name"), "name", "left")
                     .withColumn("label", F.coalesce("label", "name")), "set-labels")
    groups = labels.groupBy("label").agg(F.min("least").alias("component_id"))
    return (names.join(labels.join(groups, "label").select("name", "component_id"), "name", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest doc_id.

    Rows with the same doc_id count as one document; rows without one stay.
    """
    others = written(group_similar(docs).where("component_id != doc_id").select("doc_id").distinct(), "copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in the ``documents`` table."""
    return group_similar(read_table(spark, folder, "documents"))
