"""Byte-level BPE encoding and decoding with recursive queries in each task.

A task splits its texts into words, and an in-process DuckDB merges the words it
has not met before: token-position rows join the table of mergeable pairs, every
word contracts its lowest-ranked pair from the left, and the query repeats until
no word has a pair left.  Decoding joins ids with their bytes and puts them
together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.llm.hashindex import HashIndex
from arcwallet.llm.tables import KEPT, file_text, map_batches, read_table, release_memory
from arcwallet.llm.words import hash_spans, text_slices

#: How texts are split into words before merging; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that \\s knows and units are not cut at; where it meets a cut, the words around depend on each other.
WIDE_SPACE = r"[^\S \t\n\x0b\f\r]"
UNSURE = -1
CACHE_WORDS = 250_000       # both caches take about 50 MB together when full
CACHE_UNITS = 500_000
LEARNED_TOGETHER = 20_000   # units, whose texts and words are Python objects meanwhile
LONG_WORD = 64
MERGED_TOGETHER = 8_000     # words of one query, which keeps the rows of all its rounds
SLICE_TEXTS = 500

#: Tokens are linked to the next one of their word.  One round contracts each word's leftmost lowest pair; words without a
#: pair are final and take no further part.
MERGE_SQL = """
WITH RECURSIVE state(word, spot, follower, token, final) AS (
    SELECT word, spot, follower, token, false FROM letters
  UNION ALL
    (WITH lowest AS (
        SELECT a.word, min(merged * 4294967296 + a.spot) AS pair FROM state a JOIN state b ON a.follower = b.spot
        JOIN merges ON pair = a.token * 4294967296 + b.token WHERE NOT a.final GROUP BY a.word),
      chosen AS (
        SELECT a.word, a.spot, a.follower AS gone, b.follower, pair >> 32 AS merged
        FROM lowest JOIN state a ON a.spot = pair & 4294967295 JOIN state b ON a.follower = b.spot)
    SELECT s.word, s.spot, coalesce(c.follower, s.follower), coalesce(c.merged, s.token), lowest.word IS NULL
    FROM state s LEFT JOIN lowest ON s.word = lowest.word LEFT JOIN chosen c ON s.spot = c.spot
    WHERE NOT s.final AND s.spot NOT IN (SELECT gone FROM chosen))
)
SELECT word, token FROM state WHERE final ORDER BY spot
"""

#: The same for long words, which would take a round for every merge: contracts all occurrences of the lowest pair together
#: and, where they touch, every second one from the left.
MERGE_LONG_SQL = """
WITH RECURSIVE state(word, spot, follower, token, final) AS (
    SELECT word, spot, follower, token, false FROM letters
  UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.word, a.spot, b.spot AS gone, b.follower, merged FROM state a JOIN state b ON a.follower = b.spot
        JOIN merges ON pair = a.token * 4294967296 + b.token WHERE NOT a.final),
      lowest AS (SELECT pairs.* FROM pairs JOIN (SELECT word, min(merged) AS merged FROM pairs GROUP BY word) USING (word, merged)),
      linked AS (SELECT *, lag(gone) OVER w IS NOT DISTINCT FROM spot AS touches FROM lowest WINDOW w AS (PARTITION BY word ORDER BY spot)),
      runs AS (SELECT *, count(*) FILTER (NOT touches) OVER (PARTITION BY word ORDER BY spot) AS run FROM linked),
      chosen AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY spot) % 2 = 1)
    SELECT s.word, s.spot, coalesce(c.follower, s.follower), coalesce(c.merged, s.token), open.word IS NULL
    FROM state s LEFT JOIN (SELECT DISTINCT word FROM chosen) open ON s.word = open.word LEFT JOIN chosen c ON s.spot = c.spot
    WHERE NOT s.final AND s.spot NOT IN (SELECT gone FROM chosen))
)
SELECT word, token FROM state WHERE final ORDER BY spot
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(letters, '' ORDER BY pos)) AS data
FROM ids JOIN tokens ON ids.token = tokens.token GROUP BY text
"""


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def unit_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places between units: behind every run of other bytes than white space, and around each text."""
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


def _ranges(ids: np.ndarray, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of ids, one after another, and the bounds of each."""
    upto = np.concatenate([[0], np.cumsum(count)])
    return ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])], upto


class Learned:
    """Ids of up to ``most`` words or units met so far, found by the hashes of their bytes."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.rows = HashIndex()
        self.begin, self.count, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def look_up(self, hashes: np.ndarray, learn: Callable[[list[int]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds for all hashes; ``learn`` gives ids and counts for the places of those not met before."""
        row = self.rows.get(hashes)
        new = np.flatnonzero(row < 0)
        if len(new):
            fresh, at = np.unique(hashes[new], return_index=True)
            if self.rows.size and self.rows.size + len(fresh) > self.most:
                self.clear()
                return self.look_up(hashes, learn)
            at = new[at]
            for lo in range(0, len(at), LEARNED_TOGETHER):
                ids, count = learn(at[lo:lo + LEARNED_TOGETHER].tolist())
                self.rows.add(fresh[lo:lo + LEARNED_TOGETHER], np.arange(len(count)) + len(self.begin))
                self.begin = np.concatenate([self.begin, (np.cumsum(count) - count + len(self.ids)).astype(np.int32)])
                self.count = np.concatenate([self.count, count.astype(np.int32)])
                self.ids = np.concatenate([self.ids, ids])
            row[new] = self.rows.get(hashes[new])
        return _ranges(self.ids, self.begin[row], self.count[row])


class BytePairs:
    """One vocabulary in one Python process, with the words merged so far."""

    def __init__(self, content: str):
        import duckdb
        import regex

        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line.strip())}
        self.letter = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.find, self.wide_space = regex.compile(SPLIT).findall, regex.compile(WIDE_SPACE).search
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = (x for t, n in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks for x in (ranks[t[:i]], ranks[t[i:]], n))
        first, second, merged = np.fromiter(merges, np.int64).reshape(-1, 3).T
        self._table("merges", pair=first << 32 | second, merged=merged)
        self._table("tokens", token=np.array(list(ranks.values()), np.int32), letters=[t.hex() for t in ranks])
        self.words, self.units = Learned(CACHE_WORDS), Learned(CACHE_UNITS)

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and how many each has; some thousands are merged at a time, long ones by themselves."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = sum(len(w) <= LONG_WORD for w in words)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for query, lo, hi in [*((MERGE_SQL, lo, min(lo + MERGED_TOGETHER, short)) for lo in range(0, short, MERGED_TOGETHER)),
                              *((MERGE_LONG_SQL, i, i + 1) for i in range(short, len(words)))]:
            some = [words[i].encode() for i in order[lo:hi]]
            data, sizes = b"".join(some), np.fromiter(map(len, some), np.int64, len(some))
            spot = np.arange(len(data))
            follower = np.where(spot + 1 < np.repeat(np.cumsum(sizes), sizes), spot + 1, -1)
            self._table("letters", word=np.repeat(np.arange(len(some)), sizes), spot=spot, follower=follower,
                        token=self.letter[np.frombuffer(data, np.uint8)].astype(np.int64))
            out = self.db.sql(query).to_arrow_table()
            counts.append(np.bincount(out["word"].to_numpy(), minlength=len(some)))
            ids.append(out["token"].to_numpy().astype(np.int32))
        count = np.concatenate(counts)
        back = np.argsort(order)
        return _ranges(np.concatenate(ids), (np.cumsum(count) - count)[back], count[back])[0], count[back]

    def _spell(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one after another, and how many each has."""
        split = [self.find(t) for t in texts]
        words = list(chain.from_iterable(split))
        upto = np.concatenate([[0], np.cumsum([len(w.encode()) for w in words], dtype=np.int64)])
        hashes = hash_spans(np.frombuffer("".join(words).encode(), np.uint8), upto[:-1], upto[1:])
        ids, bounds = self.words.look_up(hashes, lambda at: self._merge([words[i] for i in at]))
        return ids, np.diff(bounds[np.concatenate([[0], np.cumsum([len(s) for s in split], dtype=np.int64)])])

    def _learn(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units, UNSURE alone for those whose words depend on the text around them."""
        sure = np.array([self.wide_space(u) is None for u in units])
        ids, sizes = self._spell([u for u, s in zip(units, sure.tolist(), strict=True) if s])
        count = np.ones(len(units), np.int64)
        count[sure] = sizes
        out = np.full(int(count.sum()), UNSURE, np.int32)
        out[np.repeat(sure, count)] = ids
        return out, count

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after another, and the range of each text.

        A *unit* is a run of white space and what follows it up to the next
        space.  Words never reach beyond one, so a unit's ids are looked up
        whole once it was met before.
        """
        cut = unit_cuts(data, offsets)
        ids, upto = self.units.look_up(hash_spans(data, cut[:-1], cut[1:]),
                                       lambda at: self._learn([data[cut[i]:cut[i + 1]].tobytes().decode() for i in at]))
        bounds = upto[np.searchsorted(cut, offsets)]
        unsure = np.unique(np.searchsorted(bounds, np.flatnonzero(ids == UNSURE), side="right") - 1)
        return self._whole(data, offsets, ids, bounds, unsure) if len(unsure) else (ids, bounds)

    def _whole(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode some texts again without cutting them into units."""
        own, count = self._spell([data[offsets[d]:offsets[d + 1]].tobytes().decode() for d in docs.tolist()])
        again = dict(zip(docs.tolist(), np.split(own, np.cumsum(count)[:-1]), strict=True))
        parts = [again[d] if d in again else ids[bounds[d]:bounds[d + 1]] for d in range(len(bounds) - 1)]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Bytes of each range of ids."""
        self._table("ids", text=np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), pos=np.arange(len(ids)), token=ids)
        out: list[bytes] = [b""] * (len(bounds) - 1)
        for text, data in self.db.execute(DECODE_SQL).fetchall():
            out[text] = data
        return out


def _pairs(content: str) -> BytePairs:
    """The vocabulary of a rank file's content, kept with its words for the next tasks of the stage."""
    key = hash(content)
    found = KEPT.get("byte pairs")
    if found is None or found[0] != key:
        found = KEPT["byte pairs"] = key, BytePairs(content)
    return found[1]


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and the token ids of each text; null texts are empty and have no ids.

    ``ranks`` is the content of a rank file.  Other columns are ignored; repeated
    rows each get a row.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                ids, bounds = _pairs(content.value).encode(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                                                 ["doc_id", "ids"])
                del ids, bounds
                release_memory()        # what learning and merging took, which else adds up to the next slice's

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and ``data``, the bytes that the ids stand for (none for null or empty ids)."""
    content = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_TEXTS):
                some = batch.slice(lo, SLICE_TEXTS)
                sizes = some.column(1).value_lengths().fill_null(0).to_numpy()
                data = _pairs(content.value).decode(some.column(1).flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, data binary")


def byte_pair_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table: token counts and digests of ids and decoded bytes."""
    ranks = file_text(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    read = decode_ids(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return read.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("data", 256).alias("decoded_sha256"))
