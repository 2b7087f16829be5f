"""Cut repeated passages out of documents, keeping each passage where it stands first.

A *window* is 20 consecutive words of one document.  A word goes if a window
that covers it also starts earlier in the corpus: in a document with a smaller
doc_id, or earlier in the same one.  Windows are judged on the input.

Documents are dealt into blocks by doc_id, one block per task:

1. Every document names a few of its eight-word phrases, chosen so that equal
   windows name an equal phrase.  Phrases named in several blocks are confirmed
   as recurring, and each block is told its own.
2. Each block compiles its recurring phrases into an Aho-Corasick automaton and
   streams its documents through it.  Only windows around a phrase that was
   found can recur elsewhere; each block reports them once.
3. Blocks learn which of their windows stand in an earlier block, and cut.

A passage that a large part of the corpus shares is reported once per block, so
no task sees more of it than there are blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.llm.tables import map_batches, packets, read_table, regroup, shuffle_partitions
from arcwallet.llm.words import Words, find_words, text_slices, window_hashes, windows_inside

WINDOW = 20
PHRASE = 8
BLOCK_BYTES = 10_000_000
SHARD_PHRASES = 30_000      # in one automaton, which then takes about 40 MB
TEXT_WORDS = 200_000        # spelled at once
_PACKET = "to int, sender int, payload binary"


def named_phrases(w: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window: its start, and the smallest phrase hash in it."""
    at, _ = windows_inside(w.first, window)
    low, span, width = window_hashes(w.hashes, PHRASE), 1, window - PHRASE + 1
    while span * 2 <= width:        # smallest of 2, 4, 8, ... phrases from each position on
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return at, np.minimum(low[at], low[at + width - span]) if len(at) else np.zeros(0, np.uint64)


def phrase_occurrences(w: Words, examples: np.ndarray) -> np.ndarray:
    """Start of every occurrence, in any document, of the phrases that start at ``examples``.

    Words are written with three characters from separate alphabets, which keeps
    the automata's nodes narrow and their matches aligned.  The phrases are
    compiled shard by shard, and all documents pass through each shard.
    """
    import ahocorasick

    patterns = w.hashes[examples[:, None] + np.arange(PHRASE)]
    known = np.unique(patterns)
    base = max(2, math.ceil((len(known) + 1) ** (1 / 3)))

    def spell(hashes: np.ndarray) -> str:
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        code = np.where(known[at] == hashes, at + 1, 0)
        digits = np.stack([code % base, code // base % base + base, code // base ** 2 + 2 * base], axis=-1)
        return (digits + 48).astype("<u4").tobytes().decode("utf-32-le")

    texts = [(lo, spell(w.hashes[lo:lo + TEXT_WORDS + PHRASE - 1])) for lo in range(0, len(w.hashes), TEXT_WORDS)]
    starts = [np.zeros(0, np.int64)]
    for shard in range(0, len(patterns), SHARD_PHRASES):
        automaton, phrases = ahocorasick.Automaton(), spell(patterns[shard:shard + SHARD_PHRASES])
        for i in range(0, len(phrases), 3 * PHRASE):
            automaton.add_word(phrases[i:i + 3 * PHRASE], 0)
        automaton.make_automaton()
        for lo, text in texts:
            ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
            starts.append((ends + 1) // 3 - PHRASE + lo)
    return np.concatenate(starts)


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def block_cuts(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of blocks, and the doc_ids that end them."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = max(2, shuffle_partitions(docs), -(-size // BLOCK_BYTES))
    shares = [i / count for i in range(1, count)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 20 * count)).first()[0] or []
    return count, np.unique(np.array(cuts, np.int64))


def block_of(doc_ids: pa.Array, cuts: np.ndarray) -> np.ndarray:
    """Block of each row; documents without a doc_id count as the first."""
    return np.searchsorted(cuts, doc_ids.fill_null(-2**63).to_numpy(), side="left").astype(np.int32)


def packed(docs: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Documents, compressed, for the tasks of their blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = block_of(batch.column(batch.schema.get_field_index("doc_id")), cuts)
            for to, (rows,) in packets(block, np.arange(batch.num_rows)):
                yield _packet(to, -1, _pack(batch.take(pa.array(rows))))
    return map_batches(docs, run, _PACKET)


def _packet(to: int, sender: int, payload: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([to], pa.int32()), pa.array([sender], pa.int32()), pa.array([payload], pa.binary())],
                                      ["to", "sender", "payload"])


def _received(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, np.ndarray, np.ndarray]:
    """Documents of a block in order, and the hashes sent to it with their senders."""
    docs, hashes, senders = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for batch in batches:
        for sender, payload in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            if sender < 0:
                docs.append(pa.ipc.open_stream(payload.as_buffer()).read_all())
            else:
                hashes.append(np.frombuffer(payload.as_buffer(), np.uint64))
                senders.append(np.full(len(hashes[-1]), sender, np.int32))
    table = pa.concat_tables(docs).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks() if docs else None
    if table is not None and table["doc_id"].null_count:      # nulls first
        known = table["doc_id"].is_valid()
        table = pa.concat_tables([table.filter(table["doc_id"].is_null()), table.filter(known)]).combine_chunks()
    return table, np.concatenate(hashes), np.concatenate(senders)


def _text(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["text"].combine_chunks()
    _, _, data, offsets = next(text_slices(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, 2**62))
    return data, offsets


def _recurring(first_stays: bool):
    """Tell blocks which hashes other blocks have too: all of them, or all but the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, hashes, senders = _received(batches)
        order = np.lexsort((senders, hashes))
        hashes, senders = hashes[order], senders[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (senders[1:] != senders[:-1])
        hashes, senders = hashes[new], senders[new]
        again = np.zeros(len(hashes), bool)
        same = hashes[1:] == hashes[:-1]
        again[1:] = same
        if not first_stays:
            again[:-1] |= same
        for to, (some,) in packets(senders[again], hashes[again]):
            yield _packet(to, 0, some.tobytes())
    return run


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_words`` and ``n_removed``.

    Needs doc_id and text and keeps all other columns (columns named n_words or
    n_removed are replaced).  A removed word goes with the white space after it;
    the rest of a text stays as it is.  Null texts stay null and have no words.
    Rows with equal doc_id count in order of their text.
    """
    docs = (docs.drop("n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
            .withColumn("text", F.col("text").cast("string")))
    texts = docs.select("doc_id", "text")
    n, cuts = block_cuts(texts)

    def name_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, found, home = block_of(batch.column(0), cuts), [], []
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                w = find_words(data, offsets)
                at, low = named_phrases(w, window)
                change = np.ones(len(low), bool)
                change[1:] = low[1:] != low[:-1]
                found.append(low[change])
                home.append(block[lo:hi][np.searchsorted(w.first, at[change], side="right") - 1])
            if found:
                low, home = np.concatenate(found), np.concatenate(home)
                for to, (hashes, senders) in packets((low % np.uint64(n)).astype(np.int32), low, home):
                    for sender, (some,) in packets(senders, hashes):
                        yield _packet(to, sender, np.unique(some).tobytes())

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, recurring, _ = _received(batches)
        if table is None or not len(recurring):
            return
        w = find_words(*_text(table))
        phrases, at = np.unique(window_hashes(w.hashes, PHRASE), return_index=True)
        starts = phrase_occurrences(w, at[np.isin(phrases, recurring)])
        near = np.bincount(np.maximum(starts + PHRASE - window, 0), minlength=len(w.hashes) + 1)
        near = np.cumsum(near - np.bincount(starts + 1, minlength=len(near))) > 0
        at, _ = windows_inside(w.first, window)
        windows = np.unique(window_hashes(w.hashes, window)[at[near[at]]])
        own = int(block_of(table["doc_id"].chunk(0).slice(0, 1), cuts)[0])
        for to, (some,) in packets((windows % np.uint64(n)).astype(np.int32), windows):
            yield _packet(to, own, some.tobytes())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, earlier, _ = _received(batches)
        if table is None:
            return
        data, offsets = _text(table)
        w = find_words(data, offsets)
        at, _ = windows_inside(w.first, window)
        hashes, first = np.unique(window_hashes(w.hashes, window)[at], return_index=True)
        stays = np.zeros(len(at), bool)
        stays[first[~np.isin(hashes, earlier)]] = True
        gone = at[~stays]
        del at, hashes, first, stays, earlier
        covered = np.bincount(gone, minlength=len(w.hashes) + 1) - np.bincount(gone + window, minlength=len(w.hashes) + 1)
        removed = np.cumsum(covered)[:-1] > 0
        doc = np.repeat(np.arange(len(table)), np.diff(w.first))
        until = np.append(w.starts[1:], len(data))[:len(w.starts)]
        until = np.minimum(until, offsets[doc + 1])
        edge = np.zeros(len(data) + 1, np.int8)         # removed stretches never overlap
        np.add.at(edge, w.starts[removed], 1)
        np.add.at(edge, until[removed], -1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        del edge
        less = np.bincount(doc[removed], (until - w.starts)[removed], len(table)).astype(np.int64)
        ends = offsets - np.concatenate([np.zeros(1, np.int64), np.cumsum(less)])
        text = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(ends), pa.py_buffer(data[keep]))
        text = pa.compute.if_else(table["text"].combine_chunks().is_valid(), text, None).cast(pa.string())
        out = table.set_column(table.schema.get_field_index("text"), "text", text)
        out = out.append_column("n_words", pa.array(np.diff(w.first)))
        out = out.append_column("n_removed", pa.array(np.bincount(doc[removed], minlength=len(table))))
        yield from out.to_batches(max_chunksize=2000)

    named = map_batches(texts, name_phrases, _PACKET)
    recurring = regroup(named, n, _recurring(first_stays=False), _PACKET)
    candidates = regroup(packed(texts, cuts).unionAll(recurring), n, find_candidates, _PACKET)
    earlier = regroup(candidates, n, _recurring(first_stays=True), _PACKET)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return regroup(packed(docs, cuts).unionAll(earlier), n, cut, f"{fields}, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: words, removed words and a digest of the kept words."""
    cut = cut_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    blank = r"[ \t\n\x0B\f\r]+"
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), f"^{blank}|{blank}$", ""), blank, " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
