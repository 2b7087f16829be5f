"""Conversation repair against an exhaustive search."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from arcwallet.llm.repair import Repair, repair_conversations, repair_summaries

FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
REPLY = {0: 2, 1: 2, 2: 3, 3: 2}


def cheapest(messages) -> tuple[int, str]:
    """Least cost and, among its edits, the smallest letters: tries everything."""
    @cache
    def rest(i, state, inserted):
        found = [(0, "")] if i == len(messages) and state in (0, 3) else []

        def add(cost, letter, *then):
            further = rest(*then)
            if further:
                found.append((cost + further[0], letter + further[1]))
        if inserted < 3:
            add(2, "I", i, REPLY[state], inserted + 1)
        if i < len(messages):
            initial, must_go, unfinished = messages[i]
            add(3, "D", i + 1, state, 0)
            if not must_go:
                if initial in FOLLOWS[state]:
                    add(unfinished, "K", i + 1, FOLLOWS[state][initial], 0)
                add(2 + unfinished, "R", i + 1, REPLY[state], 0)
        return min(found, default=None)
    return rest(0, 0, 0)


def test_cheapest_edits_with_smallest_letters():
    rng = random.Random(5)
    for _ in range(4000):
        messages = [(rng.choice("suuaax"), rng.random() < 0.25, rng.random() < 0.25) for _ in range(rng.randint(0, 9))]
        repair, edits = Repair(), []
        for m in messages:
            edits += repair.add(m, *m)
        cost, last = repair.finish()
        assert (cost, "".join(e.letter for e in edits + last)) == cheapest(messages), messages


def test_long_conversations_settle_as_they_go():
    """Few edits stay open, however long the conversation."""
    rng, repair, settled, most = random.Random(2), Repair(), 0, 0
    for i in range(1, 20001):
        settled += sum(e.letter != "I" for e in repair.add(i, rng.choice("ua"), rng.random() < 0.1, False))
        most = max(most, i - settled)
    assert most < 100


def expected(rows):
    """Summaries of made-up conversations, row by row."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv),
                     key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
        seen, faults, messages = set(), [], []
        for _, role, text in own:
            words = re.sub(r"[\x20\x09-\x0D]", "", text)
            faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
            seen.add((role, text))
            messages.append((role[:1], faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
        cost, audit = cheapest(tuple(messages))
        state, left, lines = 0, iter(own), []
        for letter in audit:
            turn, role, text = next(left) if letter != "I" else (None, None, "")
            if letter == "D":
                continue
            state = FOLLOWS[state][role[:1]] if letter == "K" else REPLY[state]
            lines.append(f"{role if letter == 'K' else {2: 'user', 3: 'assistant'}[state]}:{text}")
        turns = {t for t, *_ in own if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        out[conv] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


SCHEMA = "conv_id long, turn int, role string, text string, cost string"     # cost clashes with an output column


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations with missing, repeated, blank and cut-off messages."""
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", None, "ok. \t", "Ünd so", "same.", "same."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    out = [(c, rng.choice([t, t, t, t + 1, None]), rng.choice(roles), rng.choice(texts)) for c in range(150) for t in range(rng.randint(1, 8))]
    return out + [(None, 0, "user", "Alone."), (900, 0, "user", "x" * 200_000 + "."), (900, 1, "assistant", "Long."), (901, None, "tool", "")]


def test_summaries_equal_brute_force(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    ids = df.select("conv_id").unionAll(spark.createDataFrame([(77777,)], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in repair_summaries(df, ids).collect()}
    want = expected(rows) | {77777: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert got == want


def test_edits_list_every_message_in_order(spark):
    """A made-up exchange in which the question was lost and an answer was sent twice."""
    df = spark.createDataFrame([(1, 2, "assistant", "Paris."), (1, 3, "assistant", "Paris."), (1, 4, "user", "Thanks!"), (1, 5, "user", "Bye.")],
                               "conv_id long, turn int, role string, text string")
    got = [(r.edit, r.turn, r.was, r.role, r.fault) for r in repair_conversations(df).collect()]
    assert got == [("I", None, None, "user", None), ("K", 2, "assistant", "assistant", None), ("D", 3, "assistant", None, "duplicate"),
                   ("K", 4, "user", "user", None), ("R", 5, "user", "assistant", None), (None, None, None, None, None)]


def test_no_conversations(spark):
    assert repair_summaries(spark.createDataFrame([], SCHEMA)).collect() == []
