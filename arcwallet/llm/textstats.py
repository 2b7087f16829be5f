"""Per-document text statistics, computed for whole batches with array operations."""

from __future__ import annotations

import numpy as np

from arcwallet.llm.words import Words, find_words, hash_spans, mix, window_hashes, windows_inside

#: Classes that characters are counted in; each byte belongs to one of them.
CHAR_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "newline": b"\n",
    "stop": b".,;:?",
    "shout": b"!",
    "quote": b"'\"()-",
    "symbol": b"#*$%&|<>",
    "markup": b"{}[]=/\\_@~^+`",
}
SYMBOLS = CHAR_CLASSES["symbol"]
OTHER = len(CHAR_CLASSES)           # letters and signs outside ASCII, counted by their first byte
CONTROL = OTHER + 1
N_CLASSES = OTHER + 2
_CLASS = np.full(256, CONTROL, np.uint8)
_CLASS[128:192] = N_CLASSES         # the further bytes of a character are not counted
_CLASS[192:] = OTHER
for _i, _bytes in enumerate(CHAR_CLASSES.values()):
    _CLASS[list(_bytes)] = _i
REPEAT_WINDOW = 5


def class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Characters of each class per document."""
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    n = (len(offsets) - 1) * (N_CLASSES + 1)
    return np.bincount(doc * (N_CLASSES + 1) + _CLASS[data], minlength=n).reshape(-1, N_CLASSES + 1)[:, :N_CLASSES]


def _per_doc(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each document's range."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def within(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal items of the same document."""
    return mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def duplicate_lines(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines that hold a word, and those of them equal to an earlier line."""
    cut = w.data == 10
    edges = np.unique(np.concatenate([np.flatnonzero(cut) + 1, w.offsets]))
    starts, ends = edges[:-1], edges[1:].copy()
    ends -= cut[ends - 1] if len(ends) else 0
    has_word = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    doc = np.searchsorted(w.offsets, starts, side="right") - 1
    _, at = np.unique(within(doc, hash_spans(w.data, starts, ends)), return_index=True)
    lines = np.bincount(doc, minlength=len(w.first) - 1)
    return lines, lines - np.bincount(doc[at], minlength=len(w.first) - 1)


def repeated_words(w: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per document: words inside windows of ``size`` words that occur twice or more in it."""
    at, doc = windows_inside(w.first, size)
    key = within(doc, window_hashes(w.hashes, size)[at])
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(w.hashes) + 1, np.int64)
    cover[at[again]] += 1
    cover -= np.bincount(at[again] + size, minlength=len(cover))
    return _per_doc(np.cumsum(cover[:-1]) > 0, w.first)


def base_counts(w: Words, classes: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol, duplicate-line and repetition counts of each document."""
    started = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80, dtype=np.int64)])
    chars = started[w.ends] - started[w.starts]
    lines, dup_lines = duplicate_lines(w)
    return {
        "n_words": np.diff(w.first),
        "word_chars": _per_doc(chars, w.first),
        "n_symbols": classes[:, list(CHAR_CLASSES).index("symbol")],
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated_words(w),
        "n_lines": lines,
    }


FEATURES = [*CHAR_CLASSES, "other", "control", "log_words", "log_chars", "word_length", "word_length_spread",
            "long_words", "distinct_words", "top_word", "dup_lines", "repeat_words", "words_per_line"]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per document; all are 0 for an empty text."""
    w = find_words(data, offsets)
    classes = class_counts(data, offsets)
    base = base_counts(w, classes)
    chars, words = np.maximum(classes.sum(axis=1), 1), np.maximum(base["n_words"], 1)
    size = (w.ends - w.starts).astype(np.float64)
    doc = np.repeat(np.arange(len(words)), np.diff(w.first))
    mean = np.bincount(doc, size, len(words)) / words
    spread = np.sqrt(np.maximum(np.bincount(doc, size * size, len(words)) / words - mean * mean, 0))
    _, at, times = np.unique(within(doc, w.hashes), return_index=True, return_counts=True)
    top = np.zeros(len(words))
    np.maximum.at(top, doc[at], times)
    return np.column_stack([
        classes / chars[:, None], np.log1p(base["n_words"]), np.log1p(classes.sum(axis=1)), mean, spread,
        np.bincount(doc, size > 20, len(words)) / words, np.bincount(doc[at], minlength=len(words)) / words, top / words,
        base["n_dup_lines"] / np.maximum(base["n_lines"], 1), base["n_repeat_words"] / words,
        base["n_words"] / np.maximum(base["n_lines"], 1)]).astype(np.float32)
