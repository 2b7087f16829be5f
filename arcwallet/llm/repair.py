"""Repair the turn structure of conversations with as few edits as possible.

A conversation should be an optional system message followed by pairs of user
and assistant messages.  Damaged ones are mended by keeping, re-labelling or
deleting messages and inserting empty ones.  The cheapest edits are found by
walking the messages in order and remembering, for each state that a repaired
conversation can be in, the cheapest way there.

The ways share their beginnings: they form a tree of edits that point back to
the edit before.  As soon as all ways that are still open start with the same
edits, these are settled and leave memory, so a long conversation takes little
more than a short one.  Ways of equal cost are told apart by all their edits
since they parted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.llm.tables import map_batches

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
UNFINISHED = 1          # added for a message that stays although it breaks off
#: States: nothing yet, after the system message, after a user's, after an assistant's; and what may follow.
START, SYSTEM, ASKED, ANSWERED = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
SPOKEN = {ASKED: "user", ANSWERED: "assistant"}         # roles that can be given to a message
REPLY = {state: next(to for letter, to in follows.items() if letter != "s") for state, follows in FOLLOWS.items()}

_WORD = r"[^\x20\x09-\x0D]"


class Edit:
    """One edit on some way through a conversation; ``uses`` counts the ways and edits that build on it."""

    __slots__ = ("letter", "role", "message", "before", "depth", "uses")

    def __init__(self, letter: str, role: str | None, message: Any, before: Edit | None):
        self.letter, self.role, self.message, self.before, self.uses = letter, role, message, before, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def _released(edit: Edit | None) -> None:
    """Forget a way, and all edits that only it has used."""
    while edit is not None:
        edit.uses -= 1
        if edit.uses:
            return
        edit = edit.before


def _precedes(letter: str, way: Edit, other_letter: str, other: Edit) -> bool:
    """Whether the first way has the smaller letters, from where the two parted."""
    mine, theirs = [letter], [other_letter]
    while way is not other:
        if way.depth >= other.depth:
            mine.append(way.letter)
            way = way.before
        else:
            theirs.append(other.letter)
            other = other.before
    return mine[::-1] < theirs[::-1]


class Repair:
    """Takes the messages of one conversation in order and gives edits back as they are settled."""

    def __init__(self):
        self.settled = Edit("", None, None, None)
        self.ways: dict[int, tuple[int, Edit]] = {}
        self._extend({START: [(0, "", None, self.settled)]}, None)

    def _extend(self, options: dict[int, list[tuple[int, str, str | None, Edit]]], message: Any) -> None:
        """Take the best option into every state, then try inserting replies behind it."""
        old, self.ways = self.ways, {}
        best: dict[int, tuple[int, str, str | None, Edit]] = {}

        def offer(state: int, option: tuple[int, str, str | None, Edit]) -> None:
            held = best.get(state)
            if held is None or option[0] < held[0] or option[0] == held[0] and _precedes(option[1], option[3], held[1], held[3]):
                best[state] = option

        for state, some in options.items():
            for option in some:
                offer(state, option)
        while best:
            state = min(best, key=lambda s: best[s][0])     # an insertion costs, so nothing can improve this one
            cost, letter, role, before = best.pop(state)
            edit = Edit(letter, role, None if letter == INSERT else message, before) if letter else before
            edit.uses += 1
            self.ways[state] = cost, edit
            to = REPLY[state]
            if to not in self.ways:
                offer(to, (cost + COST[INSERT], INSERT, SPOKEN[to], edit))
        for _, edit in old.values():
            _released(edit)
        if ANSWERED in self.ways:       # what an answered conversation can do as cheaply need not be followed
            for state, spare in ((START, COST[DELETE]), (SYSTEM, 0)):
                if state in self.ways and self.ways[state][0] > self.ways[ANSWERED][0] + spare:
                    _released(self.ways.pop(state)[1])

    def add(self, message: Any, initial: str, must_go: bool, unfinished: bool) -> Iterator[Edit]:
        options: dict[int, list[tuple[int, str, str | None, Edit]]] = {}
        for state, (cost, way) in self.ways.items():
            options.setdefault(state, []).append((cost + COST[DELETE], DELETE, None, way))
            if must_go:
                continue
            stays = cost + UNFINISHED * unfinished
            if initial in FOLLOWS[state]:
                options.setdefault(FOLLOWS[state][initial], []).append((stays + COST[KEEP], KEEP, None, way))
            to = REPLY[state]
            options.setdefault(to, []).append((stays + COST[RELABEL], RELABEL, SPOKEN[to], way))
        self._extend(options, message)
        return self._agreed()

    def finish(self) -> tuple[int, list[Edit]]:
        """Cost of the whole repair, and the edits that were still open."""
        (cost, way), *others = sorted((self.ways[s] for s in (START, ANSWERED) if s in self.ways), key=lambda w: w[0])
        for other_cost, other in others:
            if other_cost == cost and other is not way and _precedes("", other, "", way):
                way = other
        for _, edit in self.ways.values():
            if edit is not way:
                _released(edit)
        self.ways = {ANSWERED: (cost, way)}
        return cost, list(self._agreed())

    def _agreed(self) -> Iterator[Edit]:
        """Edits that all open ways have in common."""
        if self.settled.uses > 1:
            return
        line, edit = [], next(iter(self.ways.values()))[1]
        while edit is not self.settled:
            line.append(edit)
            edit = edit.before
        while line and self.settled.uses == 1:
            self.settled = line.pop()
            self.settled.before = None
            yield self.settled


_EDITS = "conv_id long, turn long, was string, edit string, role string, text string, fault string, cost long"


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Edits that mend each conversation: conv_id, turn, was, edit, role, text, fault, cost.

    ``rows`` needs conv_id, turn, role and text; other columns are ignored.
    Messages count in order of turn, those without one first; equal turns in order
    of role and text.  Null roles and texts count as one space.  Roles are told by
    their first letters.

    Every message has a row, and so has every inserted one; rows of a conversation
    follow each other in order.  ``edit`` is K (kept), R (given ``role``), D
    (deleted) or I (inserted).  ``was`` is the role before, null if inserted.
    ``fault`` is the first that applies of blank, duplicate (role and text stood
    earlier) and truncated (the last character but white space is none of ``.!?``);
    blank and duplicate messages are always deleted.  Of equally cheap repairs that
    with the smallest letters in ``edit`` is taken.  The last row of a conversation
    also has the whole ``cost``; its ``edit`` is null, and it stands for no message.

    A conversation passes through one task as a stream, whatever its length.
    """
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                       *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    last = F.regexp_extract("text", rf"(?s)({_WORD})[\x20\x09-\x0D]*\z", 1)
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    ordered = (rows.repartition("conv_id").withColumn("digest", F.sha2("text", 256)).withColumn("same", same)
               .withColumn("fault", F.when(last == "", "blank").when(F.col("same") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
               .sortWithinPartitions("conv_id", "turn", "role", "text", "same").select("conv_id", "turn", "role", "text", "fault"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current, repair = None, None

        def told(edits: Iterator[Edit] | list[Edit]) -> None:
            for e in edits:
                turn, was, text, fault = e.message or (None, None, "", None)
                out.append((current, turn, was, e.letter, was if e.letter == KEEP else e.role, text, fault, None))

        def ended() -> None:
            cost, edits = repair.finish()
            told(edits)
            out.append((current, None, None, None, None, None, None, cost))

        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv_id != current:
                    if repair is not None:
                        ended()
                    current, repair = conv_id, Repair()
                told(repair.add((turn, role, text, fault), role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
            if out:
                yield _batch(out)
                out.clear()
        if repair is not None:
            ended()
            yield _batch(out)

    return map_batches(ordered, run, _EDITS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["conv_id", "turn", "was", "edit", "role", "text", "fault", "cost"])


LEGAL = {"su", "ua", "au"}
_SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


def repair_summaries(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what its repair did.

    gaps (turns missing between the first and the last), blank, duplicate and
    truncated messages, illegal neighbours (by role), the cost and letters of the
    edits, and a digest of the repaired ``role:text`` lines.  ``conversations``
    (conv_id) adds those of which no message is left: all numbers 0, no edits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = audit = digest = turns = None
        for batch in batches:
            done = []
            for conv_id, turn, was, edit, role, text, fault, cost in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if count is None:
                    count, audit, digest, turns = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0), [], None, None
                    seen, before = 0, None
                if edit is None:
                    gaps = turns[1] - turns[0] + 1 - seen if turns else 0
                    done.append((conv_id, gaps, *count.values(), cost, "".join(audit), (digest or hashlib.sha256()).hexdigest()))
                    count = None
                    continue
                audit.append(edit)
                if edit != INSERT:
                    if fault:
                        count[fault] += 1
                    count["illegal"] += before is not None and before[:1] + was[:1] not in LEGAL
                    before = was
                    if turn is not None and (turns is None or turn != turns[1]):
                        turns, seen = (turns[0] if turns else turn, turn), seen + 1
                if edit != DELETE:
                    if digest is None:
                        digest = hashlib.sha256()
                    else:
                        digest.update(b"\n")
                    digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [f.split()[0] for f in _SUMMARY.split(", ")])

    found = map_batches(repair_conversations(rows), run, _SUMMARY)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long")).distinct().withColumnRenamed("conv_id", "own")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(found, F.col("own").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("own").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
