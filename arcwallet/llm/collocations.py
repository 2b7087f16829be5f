"""Find phrases whose words stand together far more often than chance, per language.

Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
phrases never cross a piece.  A phrase can only be frequent if its first words
are, so phrases grow by one word at a time:

1. Count all words.
2. Compile the frequent phrases of the present length into double-array tries
   and broadcast them.  A task moves all positions of its texts through a trie
   together, one word at a time, and counts the states that they end in.
3. Positions that end in a phrase name the word behind it.  What is named often
   enough over the corpus is a phrase of the next length; back to 2.

A trie holds at most ``TRIE_PHRASES`` phrases.  More phrases take more tries and
a pass over the texts for each, so no broadcast grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.llm.doublearray import ROOT, DoubleArray
from arcwallet.llm.hashindex import HashIndex
from arcwallet.llm.tables import map_batches, packets, read_table, regroup, shuffle_partitions, written
from arcwallet.llm.words import hash_spans, mix, text_slices

LONGEST = 4
MIN_COUNT = 30
INSIDE = 80             # percent of its occurrences that a longer phrase must explain to replace a shorter one
TRIE_PHRASES = 1_000_000
CHUNK_WORDS = 1_500_000
TASK_PAIRS = 4_000_000  # words counted over all texts for each task that adds up what follows phrases
FILTER_BITS = 1 << 25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


class PieceWords(NamedTuple):
    """Words of a slice of documents and where their pieces end."""

    data: np.ndarray      # uint8, lower-cased
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    left: np.ndarray      # words from this one to the end of its piece
    doc: np.ndarray


def piece_words(data: np.ndarray, offsets: np.ndarray) -> PieceWords:
    data = _LOWER[data]
    kind, n = _KIND[data], len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    word = np.zeros(n + 2, bool)
    word[1:n + 1] = kind == 0
    starts = np.flatnonzero(word[1:n + 1] & (~word[:n] | edge[:n]))
    ends = np.flatnonzero(word[1:n + 1] & (~word[2:] | edge[1:])) + 1
    piece = np.cumsum((kind == 2) | edge[:n], dtype=np.int32)[starts]
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else np.zeros(0, np.int64)
    left = np.repeat(last + 1, np.diff(last, prepend=-1)) - np.arange(len(starts))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return PieceWords(data, starts, ends, hash_spans(data, starts, ends), left, doc)


def _languages(column: pa.Array) -> tuple[list[str], np.ndarray]:
    coded = column.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def count_words(texts: DataFrame) -> DataFrame:
    """lang, word, its hash ``h`` and number of occurrences ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, lang = _languages(batch.column(0))
            for lo, hi, data, offsets in text_slices(batch.column(1), 8_000_000):
                w = piece_words(data, offsets)
                own = lang[lo:hi][w.doc]
                _, at, n = np.unique(mix(w.hashes + own.astype(np.uint64)), return_index=True, return_counts=True)
                sizes = w.ends[at] - w.starts[at]
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                letters = w.data[np.repeat(w.starts[at] - bounds[:-1], sizes) + np.arange(bounds[-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()).take(pa.array(own[at])), pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)),
                     pa.array(w.hashes[at].view(np.int64)), pa.array(n)], ["lang", "word", "h", "n"])
    return map_batches(texts, run, "lang string, word string, h long, n long").groupBy("lang", "word").agg(F.first("h").alias("h"), F.sum("n").alias("n"))


class PhraseTrie:
    """Phrases of one length, as languages and word hashes, in a double array.

    A word is spelled with two letters, so no node has a child for every word.
    """

    def __init__(self, langs: list[str], hashes: np.ndarray, ids: np.ndarray):
        self.ids, self.length = ids, hashes.shape[1]
        known = np.unique(hashes)
        self.radix = int(np.ceil(np.sqrt(len(known) + 1)))
        self.codes = HashIndex()
        self.codes.add(known, np.arange(1, len(known) + 1))
        self.langs = {name: i for i, name in enumerate(sorted(set(langs)))}
        code = self.codes.get(hashes.ravel()).reshape(hashes.shape)
        first = np.array([self.langs[x] for x in langs], np.int64)
        spelled = np.stack([first, *(part for c in code.T for part in (c // self.radix, c % self.radix))], axis=1)
        self.trie = DoubleArray(spelled)
        self.number = np.full(len(self.trie.base), -1, np.int32)
        self.number[self.trie.ends] = np.arange(len(ids))

    def find(self, w: PieceWords, lang: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase starts, and which one it is."""
        roots = self.trie.step(np.full(len(names), ROOT), np.array([self.langs.get(x, self.trie.width - 1) for x in names], np.int64))
        roots[[x not in self.langs for x in names]] = 0
        code = np.maximum(self.codes.get(w.hashes), 0)
        state = roots[lang[w.doc]]
        at = np.flatnonzero(state)
        state = state[at]
        for further in range(self.length):
            stays = w.left[at] > further
            at, state = at[stays], state[stays]
            c = code[at + further]
            state = self.trie.step(self.trie.step(state, c // self.radix), c % self.radix)
            at, state = at[state > 0], state[state > 0]
        return at, self.number[state]


def _sums(*columns: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up ``n`` over equal entries of all columns."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order[1:]] != c[order[:-1]] for c in columns])
    at = np.flatnonzero(new)
    return *(c[order[at]] for c in columns), np.add.reduceat(n[order], at) if len(at) else n[:0]


def scan_phrases(texts: DataFrame, trie: PhraseTrie, tasks: int, min_count: int, common: np.ndarray | None) -> DataFrame:
    """Occurrences of a trie's phrases, and the words that follow them ``min_count`` times or more.

    Rows are (id, word, n): without a word, ``n`` is how often the phrase stands in
    the texts; with one, it says only that the longer phrase is frequent.
    ``common`` is a bit filter of frequent words; without it nothing is said about
    the words behind.
    """
    shared = texts.sparkSession.sparkContext.broadcast((trie, common))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, often), held, size = shared.value, [], 0
        counts = np.zeros(len(known.ids), np.int64)

        def followed() -> Iterator[pa.RecordBatch]:
            phrase, word = map(np.concatenate, zip(*held, strict=True))
            phrase, word, n = _sums(phrase, word, n=np.ones(len(phrase), np.int64))
            to = (mix(word + phrase.astype(np.uint64)) % np.uint64(tasks)).astype(np.int32)
            yield from _packed(to, phrase, word, np.minimum(n, min_count))

        for batch in batches:
            names, lang = _languages(batch.column(0))
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                w = piece_words(data, offsets)
                at, phrase = known.find(w, lang[lo:hi], names)
                counts += np.bincount(phrase, minlength=len(counts))
                if often is None:
                    continue
                more = w.left[at] > known.length
                word, phrase = w.hashes[at[more] + known.length], phrase[more]
                bit = word % np.uint64(FILTER_BITS)
                more = often[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                held.append((phrase[more], word[more]))
                size += len(held[-1][0])
                if size >= CHUNK_WORDS:
                    yield from followed()
                    held, size = [], 0
        if held:
            yield from followed()
        phrase = np.flatnonzero(counts)
        yield from _packed((phrase % tasks).astype(np.int32), phrase.astype(np.int32), np.zeros(0, np.uint64), counts[phrase])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: dict[bool, list[tuple[np.ndarray, ...]]] = {False: [], True: []}
        for batch in batches:
            for phrase, word, n in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                row = [np.frombuffer(x.as_buffer(), t) for x, t in zip((phrase, word, n), ("<i4", "<u8", "<u4" if len(word.as_buffer()) else "<i8"), strict=True)]
                got[len(row[1]) > 0].append(tuple(row))
        ids = shared.value[0].ids
        if got[False]:
            phrase, n = (np.concatenate(x) for i, x in enumerate(zip(*got[False], strict=True)) if i != 1)
            phrase, n = _sums(phrase, n=n)
            yield _rows(ids[phrase], None, n)
        if got[True]:
            phrase, word, n = map(np.concatenate, zip(*got[True], strict=True))
            phrase, word, n = _sums(phrase, word, n=n.astype(np.int64))
            often = n >= min_count
            yield _rows(ids[phrase[often]], word[often].view(np.int64), n[often])

    sent = map_batches(texts, send, "to int, phrase binary, word binary, n binary")
    return written(regroup(sent, tasks, add, "id long, word long, n long"), "phrases-found")


def _packed(to: np.ndarray, phrase: np.ndarray, word: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    columns = (phrase, n.astype("<u4"), word) if len(word) else (phrase, n)
    for receiver, (phrase, n, *word) in packets(to, *columns):
        blobs = [phrase.astype("<i4").tobytes(), word[0].tobytes() if word else b"", n.tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([receiver], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)], ["to", "phrase", "word", "n"])


def _rows(ids: np.ndarray, word: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()) if word is None else pa.array(word), pa.array(n)], ["id", "word", "n"])


def _tries(phrases: DataFrame, most: int) -> Iterator[PhraseTrie]:
    """The phrases in tries of about ``most`` phrases; each is held by the driver for as long as its pass takes."""
    parts = -(-phrases.count() // most)
    for part in range(parts):
        some = phrases.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "lang", "hashes").toArrow().combine_chunks()
        if len(some):
            hashes = some["hashes"].combine_chunks()
            hashes = hashes.chunk(0) if isinstance(hashes, pa.ChunkedArray) else hashes
            yield PhraseTrie(some["lang"].to_pylist(), hashes.flatten().to_numpy().view(np.uint64).reshape(len(some), -1), some["id"].to_numpy())


def _word_filter(words: DataFrame) -> np.ndarray:
    """A bit for the hash of every word, in a fixed number of bits: a word without its bit is not in ``words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, np.uint8)
        for batch in batches:
            bits[(batch.column(0).to_numpy().view(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
        packed = np.packbits(bits, bitorder="little")
        at = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(packed[at].astype(np.int32))], ["at", "bits"])

    found = map_batches(words.select("h"), run, "at int, bits int").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``min_count`` times or more, and the words of each language.

    The first table has lang, words, phrase (joined by spaces) and ``a``, its
    occurrences, overlaps included; the second has lang and ``total``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = written(count_words(texts), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = written(counted.where(F.col("n") >= min_count), "frequent-words")
    common = _word_filter(words)
    tasks = max(2, shuffle_partitions(docs), -(-(counted.agg(F.sum("n")).first()[0] or 0) // TASK_PAIRS))
    phrases = written(words.select(F.monotonically_increasing_id().alias("id"), "lang", F.array("word").alias("words"), F.array("h").alias("hashes"), "n"), "phrases")
    levels = [phrases.select("lang", "words", F.col("n").alias("a"))]
    for length in range(1, longest + 1):
        found = [scan_phrases(texts, trie, tasks, min_count, common if length < longest else None) for trie in _tries(phrases, trie_phrases)]
        if not found:
            break
        both = reduce(DataFrame.unionAll, found)
        if length > 1:
            levels.append(phrases.join(both.where("word is null").select("id", F.col("n").alias("a")), "id").select("lang", "words", "a"))
        if length < longest:
            longer = (both.where("word is not null").select("id", F.col("word").alias("h")).join(phrases, "id")
                      .join(words.select("lang", "h", "word"), ["lang", "h"]))
            phrases = written(longer.select(F.monotonically_increasing_id().alias("id"), "lang", F.concat("words", F.array("word")).alias("words"),
                                            F.concat("hashes", F.array("h")).alias("hashes")), "phrases")
    return written(reduce(DataFrame.unionAll, levels).withColumn("phrase", F.array_join("words", " ")), "frequent-phrases"), totals


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, best: int = 2000, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``best`` phrases of two words or more in each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` is the number of occurrences of a phrase, ``l`` and ``r`` those of the
    parts before and behind its weakest cut, ``n`` the words of the language.
    ``score`` is 2,000,000 * a / (l + r), rounded down: a million if the parts
    never stand apart.  Phrases that mostly occur inside one longer phrase are left
    out.

    Needs text and lang; other columns are ignored.  Null and empty texts have no
    words, a null lang counts as "und", repeated rows count each, and an empty
    table has no phrases.  Equal scores are ordered by ``a``, then by the bytes of
    the phrase.  Texts and words may be of any length.
    """
    phrases, totals = frequent_phrases(docs, longest, min_count, trie_phrases)
    candidates = phrases.where(F.size("words") > 1)
    counts = phrases.select("lang", "phrase", F.col("a").cast("decimal(20,0)").alias("times"))

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words")).alias("rest"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
            .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = (candidates.where(F.size("words") > 2).withColumn("size", F.explode(sizes))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
             .select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(inner, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or 100 * cast(longer as decimal(20,0)) < {INSIDE} * cast(a as decimal(20,0))"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase"))
    return (own.withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("weakest.l").cast("long").alias("l"),
                    F.col("weakest.r").cast("long").alias("r"), F.col("total").alias("n"), F.col("weakest.score").alias("score")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
