"""Turn trees of chat messages into formatted conversations.

A message may have several replies.  Every way from a first message to one
without replies is a *path*; the paths of a conversation are ranked by the sum
of their messages' scores and the best ones are written with turn markers::

    <|im_start|>role
    text<|im_end|>

Inside roles and texts a backslash is put before every backslash and between
``<`` and ``|``, so no text can end its turn, and reading undoes it.  Paths are
found by self-joins that double their reach, so a conversation of a thousand
turns takes ten of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.llm.tables import written


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_chains(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each replies to the turn before.

    Null roles and texts are empty; null turns come first; rows with equal turn
    follow each other by role and text.
    """
    rows = rows.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    return (rows.withColumn("place", place)
            .select("conv_id", F.concat_ws(":", name, "place").alias("message_id"),
                    F.when(F.col("place") > 1, F.concat_ws(":", name, F.col("place") - 1)).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def paths(messages: DataFrame) -> DataFrame:
    """leaf, message_id and steps (from the leaf up) for every message on the way to each leaf."""
    up = written(messages.where("parent_id is not null").select("message_id", F.col("parent_id").alias("above")), "replies")
    found = messages.select("message_id").join(up.select(F.col("above").alias("message_id")), "message_id", "left_anti")
    found = written(found.select(F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("steps")), "paths")
    reach, waiting = 1, up.count()
    while waiting:
        further = found.join(up, "message_id").select("leaf", F.col("above").alias("message_id"), (F.col("steps") + reach).alias("steps"))
        above = up.select(F.col("message_id").alias("above"), F.col("above").alias("top"))
        up = written(up.join(above, "above").select("message_id", F.col("top").alias("above")), "replies")
        before, waiting = waiting, up.count()
        if waiting == before:       # every chain that ends gets shorter, so only circles are left
            return found.join(up.select(F.col("message_id").alias("leaf")), "leaf", "left_anti")
        found = written(found.unionAll(further), "paths")
        reach *= 2
    return found


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of every conversation: conv_id, branch, formatted, trained.

    ``messages`` needs conv_id, message_id (unique), parent_id (null for a first
    message), role, text and score; other columns are ignored.  ``trained`` holds
    one flag a turn: whether the loss covers its text.  A reply whose parent is
    missing is on no complete path and its branch starts there.  Messages that
    reply to each other in a circle have no first message: they and the branches
    below them are left out.  An empty table gives an empty result.
    """
    parts = messages.select("conv_id", "message_id", escaped(F.coalesce("role", F.lit(""))).alias("role"),
                            escaped(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    turn = F.struct(-F.col("steps"), F.regexp_replace("role", "\n", "\\\\\n").alias("role"), "text")
    whole = (paths(messages).join(parts, "message_id").groupBy("conv_id", "leaf")
             .agg(F.sum("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns")))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    text = F.transform("turns", lambda t: F.concat(F.lit("<|im_start|>"), t.role, F.lit("\n"), t.text, F.lit("<|im_end|>\n")))
    return (whole.withColumn("branch", rank).where(F.col("branch") <= branches)
            .select("conv_id", "branch", F.array_join(text, "").alias("formatted"),
                    F.transform("turns", lambda t: t.role == trained_role).alias("trained")))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    parts = r"(?s)^<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.regexp_extract(p, parts, 1)).alias("role"), unescaped(F.regexp_extract(p, parts, 2)).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: counts and digests per conversation."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    under = F.transform(F.filter(F.arrays_zip("turns", "trained"), lambda z: z.trained), lambda z: z.turns.text)
    return read.withColumn("loss", F.array_join(under, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
