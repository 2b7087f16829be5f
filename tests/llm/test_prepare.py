"""Corpus preparation from end to end, and promises of single steps, against plain loops."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from arcwallet.llm import chat, rules, sharding
from arcwallet.llm.tables import read_table

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents(spark):
    """Sample documents, some of them twice, with a null, an empty and a blank text."""
    docs = read_table(spark, SMALL, "documents")
    first = docs.orderBy("doc_id").limit(3).collect()
    odd = [r.asDict() | {"doc_id": -1 - i, "text": t} for i, (r, t) in enumerate(zip(first, (None, "", " \n "), strict=True))]
    return docs.unionAll(spark.createDataFrame([tuple(r[c] for c in docs.columns) for r in odd] + [tuple(r) for r in first], docs.schema))


def test_every_stage_keeps_whole_documents_and_takes_empty_tables(spark, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, SMALL).collect(), docs.schema)
        before, after = {r.doc_id: r for r in docs.collect()}, kept.collect()
        assert kept.columns == docs.columns and 0 < len(after) <= docs.count(), name
        if name != "repeated_passages":
            assert all(r.text == before[r.doc_id].text for r in after), name
        else:
            assert len(after) == docs.count()
            assert all(r.n_chars == len(r.text) <= len(before[r.doc_id].text) for r in after)
        assert stage(spark, docs.limit(0), SMALL).count() == 0, name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, SMALL).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}


def test_copies_leave_one_document_of_each_text(spark, documents):
    twice = documents.unionAll(documents.where("doc_id >= 0").withColumn("doc_id", documents.doc_id + 1_000_000))
    kept = corpus_pipeline.drop_copies(spark, twice, SMALL).where("trim(text, ' \n') != ''").distinct().collect()
    texts = [r.text for r in kept]
    assert len(texts) == len(set(texts)) and all(r.doc_id < 1_000_000 for r in kept)


def test_texts_unlike_their_language_are_rejected(spark):
    """Made-up language: the strange texts pass the base rules and differ only in their distribution."""
    rng = np.random.default_rng(5)
    words, others = (["".join(rng.choice(list(letters), 5)) for _ in range(60)] for letters in ("abcdefgh", "0123456789#%"))
    regular = [(i, " ".join(rng.choice(words, 300)), "xx") for i in range(60)]
    strange = [(100 + i, " ".join(rng.choice(others, 300)), "xx") for i in range(3)]
    short = [(200, " ".join(words[:12]), "xx")]
    got = {r.doc_id: r for r in rules.judge_documents(spark.createDataFrame(regular + strange + short, "doc_id long, text string, lang string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {d for d, r in got.items() if not r.kept} == {100, 101, 102}


def test_sizes_enter_the_tightest_bin():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = sorted(rng.integers(1, 60, 40).tolist(), reverse=True)
        room, expected = [], []
        for size in sizes:
            fits = [(r, i) for i, r in enumerate(room) if r >= size]
            if not fits:
                room.append(100)
            at = min(fits)[1] if fits else len(room) - 1
            room[at] -= size
            expected.append(at)
        assert sharding.pack(sizes, 100) == (expected, len(room))


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i % 37} " * 20) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {}
    for r in sharding.shard_documents(docs, 4).collect():
        shards.setdefault(r.doc_id % 37, set()).add(r.shard)
    assert len(shards) == 37 and all(len(s) == 1 for s in shards.values())


def test_replies_in_a_circle_are_left_out(spark):
    """Made-up messages: b, c and d answer each other in a circle, e hangs below them."""
    rows = [("a", None), ("b", "d"), ("c", "b"), ("d", "c"), ("e", "d"), ("f", "a"), ("g", "f"), ("h", "g"), ("i", "h")]
    tree = spark.createDataFrame(rows, "message_id string, parent_id string").selectExpr(
        "1L as conv_id", "*", "'user' as role", "message_id as text", "0d as score")
    out = chat.format_conversations(tree, branches=9).select(chat.read_turns(chat.F.col("formatted")).alias("turns")).collect()
    assert [[t.text for t in r.turns] for r in out] == [["a", "f", "g", "h", "i"]]
    assert chat.format_conversations(tree.limit(0)).count() == 0


def test_plain_conversations_become_chains(spark):
    rows = [(1, 2, "user", "late"), (1, None, None, "first"), (1, 2, "assistant", "tie"), (None, 1, "user", None)]
    got = chat.reply_chains(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    above = {r.message_id: r.parent_id for r in got}
    text = {r.message_id: r.text for r in got}
    assert {(text[m], text.get(p)) for m, p in above.items()} == {("", None), ("first", None), ("tie", "first"), ("late", "tie")}
