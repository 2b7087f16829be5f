"""Phrase mining against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arcwallet.llm.collocations import collocations
from arcwallet.llm.doublearray import ROOT, DoubleArray

SCHEMA = "doc_id long, text string, lang string, score string"      # score clashes with an output column


def expected(rows, min_count, best):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, times in found.items():
        kept = {p: a for p, a in times.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in kept.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in kept.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2000000 * a // (times[p[:k]] + times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with set phrases, overlaps, odd white space and long words."""
    rng = np.random.default_rng(4)
    words, weight = ["the", "of", "New", "york", "é", "don't", "#a", "x" * 300, "in", "ab", "a", "b"], np.array([9, 8, 3, 3, 2, 2, 1, 1, 6, 2, 2, 2])
    joins = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " ? "]
    texts = ["".join(w + rng.choice(joins) for w in rng.choice(words, n, p=weight / weight.sum())) for n in rng.integers(1, 150, 90)]
    texts += ["ha " * 500, "as soon as possible now " * 40, None, "", " \n,", "once"]
    return [(i, t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("trie_phrases, best", [(1_000_000, 2000), (15, 7)])
def test_equals_plain_counting(spark, rows, trie_phrases, best):
    """Also when the phrases take several tries, and when only the best are wanted."""
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in collocations(df, min_count=5, best=best, trie_phrases=trie_phrases).collect())
    assert got == expected(rows, 5, best)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_holds_exactly_its_rows():
    rng = np.random.default_rng(1)
    rows = np.unique(rng.integers(0, 40, (6000, 3)) ** 2 // 40, axis=0)
    trie = DoubleArray(rows[rng.permutation(len(rows))])
    every = np.stack(np.meshgrid(*[np.arange(rows.max() + 1)] * 3), axis=-1).reshape(-1, 3)
    state = np.full(len(every), ROOT)
    for letters in every.T:
        state = trie.step(state, letters)
    inside = state > 0
    assert {tuple(r) for r in every[inside].tolist()} == {tuple(r) for r in rows.tolist()}
    assert sorted(state[inside]) == sorted(trie.ends)
