"""Keep or reject documents by how their text is distributed.

A document is compared with its language: the shares of character classes, and
the shares of the language's most common words, by Jensen-Shannon distance.  The
references come from the corpus itself, from every document that passes the
plain count rules.  Short texts have noisy shares, so each comparison needs a
minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcwallet.llm.tables import filter_batches, map_batches, read_table, written
from arcwallet.llm.textstats import N_CLASSES, base_counts, class_counts
from arcwallet.llm.words import find_words, text_slices

#: Words are counted in this many hash buckets per language.
BUCKETS = 1 << 14
#: The buckets with most words stand for a language's common words; the rest is one share.
COMMON = 48
#: Languages with a smaller share of all words are compared with the nearest reference instead.
LANGUAGE_SHARE = 0.001
MIN_WORDS = 10
MAX_REPEATED = 20           # per cent of words
MIN_CHARS = 100             # for character classes
MIN_COMMON_WORDS = 20       # for common words
#: Largest distance of a very long text, and what the noise of short ones adds, divided by the root of their length.
MAX_CLASS_DISTANCE = 0.11, 3.0
MAX_WORD_DISTANCE = 0.12, 2.8

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between rows of ``p`` and ``q``, given as counts; 0 where a row is all zero."""
    p, q = (x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300) for x in (p.astype(float), q.astype(float)))
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        part = sum(np.where(x > 0, x * np.log2(x / m), 0).sum(axis=-1) for x in (p, q)) / 2
    return np.sqrt(np.clip(np.where((p.sum(axis=-1) > 0) & (q.sum(axis=-1) > 0), part, 0), 0, 1))


def base_failed(base: dict[str, np.ndarray]) -> np.ndarray:
    return (base["n_words"] < MIN_WORDS) | (100 * base["n_repeat_words"] > MAX_REPEATED * base["n_words"])


def allowed(limit: tuple[float, float], length: np.ndarray) -> np.ndarray:
    return limit[0] + limit[1] / np.sqrt(np.maximum(length, 1))


def _word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def language_counts(docs: DataFrame) -> DataFrame:
    """Per language and bin: characters by class (bins from 0) and words by bucket (bins from N_CLASSES)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in total.items():
                bins = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(bins), pa.string()), pa.array(bins.astype(np.int32)), pa.array(counts[bins])],
                    ["lang", "bin", "n"])
            total.clear()

        for batch in batches:
            langs = batch.column(1).fill_null("").dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                w, classes = find_words(data, offsets, lower=True), class_counts(data, offsets)
                good = ~base_failed(base_counts(w, classes))
                of_word = np.repeat(np.where(good, codes[lo:hi], -1), np.diff(w.first))
                for code in np.unique(codes[lo:hi][good]):
                    counts = np.concatenate([classes[good & (codes[lo:hi] == code)].sum(axis=0),
                                             np.bincount(_word_buckets(w.hashes[of_word == code]), minlength=BUCKETS)])
                    total[names[code]] = total.get(names[code], 0) + counts
            if len(total) > 200:
                yield from rows()
        yield from rows()

    parts = map_batches(docs.select(F.col("text").cast("string"), F.col("lang").cast("string")), run, "lang string, bin int, n long")
    return parts.groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def references(counts: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """Class counts, common word buckets and their counts of each language that is common enough."""
    words = F.sum(F.when(F.col("bin") >= N_CLASSES, F.col("n")))
    size = counts.groupBy("lang").agg(words.alias("words")).withColumn("all", F.sum("words").over(Window.partitionBy()))
    common = size.where(F.col("words") > LANGUAGE_SHARE * F.col("all")).select("lang", "words")
    rank = F.row_number().over(Window.partitionBy("lang", F.col("bin") < N_CLASSES).orderBy(F.desc("n"), "bin"))
    found: dict[str, dict] = {}
    for r in counts.join(common, "lang").withColumn("rank", rank).where(f"rank <= {COMMON}").collect():    # under 1000 languages
        ref = found.setdefault(r.lang, {"classes": np.zeros(N_CLASSES), "top": [], "n": [], "words": r.words})
        if r.bin < N_CLASSES:
            ref["classes"][r.bin] = r.n
        else:
            ref["top"].append(r.bin - N_CLASSES)
            ref["n"].append(r.n)
    for ref in found.values():
        column = np.full(BUCKETS, len(ref["top"]), np.int64)        # the last column takes all other words
        column[ref["top"]] = np.arange(len(ref["top"]))
        ref["column"], ref["counts"] = column, np.array([*ref["n"], ref["words"] - sum(ref["n"])])
    return found


def verdicts(known: dict[str, dict[str, np.ndarray]], lang: np.ndarray, data: np.ndarray,
             offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Base counts, base verdict, final verdict, and both distances of a slice of documents."""
    n, classes = len(lang), class_counts(data, offsets)
    base = base_counts(find_words(data, offsets), classes)
    w = find_words(data, offsets, lower=True)
    bucket, doc = _word_buckets(w.hashes), np.repeat(np.arange(n), np.diff(w.first))
    far = np.full((2, n), np.inf)
    strange = ~np.isin(lang, list(known))
    for name, ref in known.items():
        mine = (lang == name) | strange
        if mine.any():
            width = len(ref["counts"])
            common = np.bincount(doc * width + ref["column"][bucket], minlength=n * width).reshape(-1, width)
            pair = np.stack([jensen_shannon(classes, ref["classes"]), jensen_shannon(common, ref["counts"])])
            far = np.where(mine & (pair.sum(axis=0) < far.sum(axis=0)), pair, far)
    far[np.isinf(far)] = 0
    failed, chars, words = base_failed(base), classes.sum(axis=1), base["n_words"]
    kept = (~failed & ((chars < MIN_CHARS) | (far[0] <= allowed(MAX_CLASS_DISTANCE, chars)))
            & ((words < MIN_COMMON_WORDS) | (far[1] <= allowed(MAX_WORD_DISTANCE, words))))
    return base, failed, kept, far


def _languages(column: pa.Array) -> np.ndarray:
    return np.array(column.cast(pa.string()).fill_null("").to_pylist(), object)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Base counts, distances and the verdict for every document.

    ``docs`` needs doc_id, text and lang; other columns are ignored.  Null texts
    are empty and fail the base rules; a null or rare language is compared with
    the nearest reference; repeated rows each get a row.
    """
    refs = docs.sparkSession.sparkContext.broadcast(references(written(language_counts(docs), "language-counts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _languages(batch.column(2))
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                base, failed, kept, far = verdicts(refs.value, langs[lo:hi], data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *(pa.array(base[c].astype(np.int64)) for c in BASE), pa.array(failed),
                     pa.array(kept), pa.array(far[0]), pa.array(far[1])],
                    ["doc_id", *BASE, "base_failed", "kept", "class_distance", "word_distance"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")), run,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                       "base_failed boolean, kept boolean, class_distance double, word_distance double")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_documents`` keeps."""
    refs = docs.sparkSession.sparkContext.broadcast(references(written(language_counts(docs), "language-counts")))

    def keep(batch: pa.RecordBatch) -> np.ndarray:
        langs = _languages(batch.column("lang"))
        return np.concatenate([verdicts(refs.value, langs[lo:hi], data, offsets)[2] for lo, hi, data, offsets in text_slices(batch.column("text"))])

    return filter_batches(docs, keep)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution verdicts for the ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents"))
