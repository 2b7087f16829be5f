"""Tap settlement: sequential approval of reader taps against running wallets.

Settling taps is inherently sequential per card: with 100 on a card, taps of
80, 50 and 20 are approved, declined, approved.  ``settle_taps`` still runs it
in parallel, and exactly, even for a card that holds a large share of all
taps:

* Only the total ``t = main + bonus`` decides a tap (approve iff
  ``t >= price``; an approval subtracts the price).  The main balance follows
  from ``t`` in closed form: after at least one approval,
  ``main = max(t - bonus0, -1)``.
* **Fast prefix.**  With non-negative prices, every tap is approved while the
  opening total covers the running price sum, so that prefix is a running
  sum (``running_sums``, computed in time blocks).
* **Bounded tail.**  After the first decline ``t`` is below the highest price
  ``P`` and never rises again.  For each (card, time block) a pandas task
  builds the block's transition table over the ``P`` possible states; the
  small per-block tables are chained per card, and each block is then
  replayed from its known start state.  No task ever sees more than one
  block of one card.
* When no card has more than ``block_rows`` taps (found by one small
  aggregate), every card is a single block and only the sorted fold runs.

A tap with a negative price adds money.  That would break the running sum and
the bounded tail, so while any reader has such a price every card is folded in
one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcwallet.functions.cards import reader_reply
from arcwallet.functions.scan import DEFAULT_BLOCK_ROWS, blocks_for, running_sums
from arcwallet.operators.taps import screen_taps
from arcwallet.session import checkpoint_root, ship_package

_TABLE = T.StructType([
    T.StructField("rfid", T.StringType()), T.StructField("blk", T.LongType()),
    T.StructField("next_state", T.ArrayType(T.IntegerType())),
    T.StructField("any_approved", T.ArrayType(T.BooleanType())),
])
_STARTS = T.StructType([
    T.StructField("rfid", T.StringType()), T.StructField("blk", T.LongType()),
    T.StructField("start_state", T.LongType()), T.StructField("start_flag", T.BooleanType()),
])
_CARRY = [("event_id", T.LongType()), ("ts", T.TimestampType()), ("rfid", T.StringType()),
          ("device_mac", T.StringType()), ("customer_id", T.LongType()),
          ("main0", T.LongType()), ("bonus0", T.LongType()), ("setup_id", T.LongType()),
          ("price", T.LongType()), ("game_id", T.LongType()), ("game_name", T.StringType())]
_TAIL_OUT = T.StructType([T.StructField(n, t) for n, t in _CARRY] + [
    T.StructField("approved", T.BooleanType()),
    T.StructField("t_before", T.LongType()), T.StructField("t_after", T.LongType()),
    T.StructField("main_before", T.LongType()), T.StructField("main_after", T.LongType()),
])
_SETTLED_COLS = [f.name for f in _TAIL_OUT.fields]


def _block_table(n_states: int):
    """Transition table of one (card, block) over states ``0..n_states-1``."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "event_id"], kind="mergesort")
        state = np.arange(n_states, dtype=np.int64)
        approved = np.zeros(n_states, dtype=bool)
        for p in pdf["price"].to_numpy():
            ok = state >= p
            state = np.where(ok, state - p, state)
            approved |= ok
        return pd.DataFrame({"rfid": [pdf["rfid"].iloc[0]], "blk": [pdf["blk"].iloc[0]],
                             "next_state": [state.astype(np.int32)],
                             "any_approved": [approved]})
    return build


def _chain_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    """Start state of each tail block of one card, from the per-block tables.

    A negative state is absorbing (no price can be covered), so it passes
    through unchanged.
    """
    pdf = pdf.sort_values("blk")
    state = int(pdf["t_star"].iloc[0])
    flag = bool(pdf["flag0"].iloc[0])
    starts, flags = [], []
    for nxt, app in zip(pdf["next_state"], pdf["any_approved"]):
        starts.append(state)
        flags.append(flag)
        if state >= 0:
            flag = flag or bool(app[state])
            state = int(nxt[state])
    return pd.DataFrame({"rfid": pdf["rfid"].to_numpy(), "blk": pdf["blk"].to_numpy(),
                         "start_state": starts, "start_flag": flags})


def _replay_sorted(batches):
    """Replay taps streamed in ``(rfid, blk, ts, event_id)`` order.

    Each (card, block) starts from its given ``start_state`` (wallet total)
    and ``start_flag`` (an approval happened before).  Only the current
    block's state is held, so a partition streams through in Arrow batches.
    """
    key, t, main = None, 0, 0
    names = [name for name, _ in _CARRY]
    for pdf in batches:
        rfid = pdf["rfid"].to_numpy()
        blk = pdf["blk"].to_numpy()
        prices = pdf["price"].to_numpy()
        start = pdf["start_state"].to_numpy()
        start_flag = pdf["start_flag"].to_numpy()
        main0, bonus0 = pdf["main0"].to_numpy(), pdf["bonus0"].to_numpy()
        n = len(pdf)
        approved = np.zeros(n, dtype=bool)
        t_before = np.zeros(n, dtype=np.int64)
        t_after = np.zeros(n, dtype=np.int64)
        m_before = np.zeros(n, dtype=np.int64)
        m_after = np.zeros(n, dtype=np.int64)
        for i in range(n):
            k = (rfid[i], blk[i])
            if k != key:
                key, t = k, int(start[i])
                main = max(t - int(bonus0[i]), -1) if start_flag[i] else int(main0[i])
            p = int(prices[i])
            t_before[i], m_before[i] = t, main
            if t >= p:
                approved[i] = True
                t -= p
                main = max(main - p, -1)
            t_after[i], m_after[i] = t, main
        out = pdf[names].copy()
        out["approved"], out["t_before"], out["t_after"] = approved, t_before, t_after
        out["main_before"], out["main_after"] = m_before, m_after
        yield out


def settle_taps(taps: DataFrame, customers: DataFrame, readers: DataFrame,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Decide every tap against the running wallet of its card and debit it.

    Taps of a card apply in ``(ts, event_id)`` order, starting from the
    lowest-id customer with that card id.  One row per distinct event with
    ``rfid, device_mac, decision, price, balance_before, main_after,
    bonus_after, response`` and the reader, customer and balance details
    needed for billing rows and closing wallets.
    """
    ship_package(taps.sparkSession)
    checkpoint_root(taps.sparkSession)
    screened = screen_taps(taps, customers, readers).checkpoint(eager=True)
    errors = screened.filter(F.col("error"))
    ok = (screened.filter(~F.col("error"))
          .withColumn("t0", (F.col("main0") + F.col("bonus0")).cast("bigint"))
          .select("event_id", "ts", "rfid", "device_mac", "customer_id", "main0", "bonus0",
                  "t0", "setup_id", "price", "game_id", "game_name"))
    if readers.where("device_ok and price < 0").isEmpty():
        ok, split = blocks_for(ok, ["rfid"], "ts", "blk", block_rows)
    else:
        ok, split = ok.withColumn("blk", F.lit(0).cast("bigint")).withColumn("n_blocks", F.lit(1).cast("bigint")), False

    carry = [name for name, _ in _CARRY]
    # A card in a single block is folded from its opening wallet directly.
    single = (ok.filter(F.col("n_blocks") == 1)
              .select(*carry, "blk", F.col("t0").alias("start_state"),
                      F.lit(False).alias("start_flag")))
    n_parts = int(taps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if split:
        settled = _settle_split_cards(ok, single, readers, carry, n_parts)
    else:
        settled = _fold_blocks(single, n_parts).select(*_SETTLED_COLS)
    return _finish_settlement(settled, errors)


def _fold_blocks(rows: DataFrame, n_parts: int) -> DataFrame:
    return (rows.repartition(n_parts, "rfid", "blk")
            .sortWithinPartitions("rfid", "blk", "ts", "event_id")
            .mapInPandas(_replay_sorted, _TAIL_OUT))


def _settle_split_cards(ok: DataFrame, single: DataFrame, readers: DataFrame,
                        carry: list[str], n_parts: int) -> DataFrame:
    """Settle when some cards span several blocks (see the module notes)."""
    # A busy card cut into several blocks: the fast prefix (approved while the
    # opening total covers the running price sum) is a running sum ...
    multi = ok.filter(F.col("n_blocks") > 1)
    scanned = running_sums(multi, ["rfid"], "blk", ["ts", "event_id"],
                           {"cum": "price", "n_before": F.lit(1)}, inclusive=True)
    scanned = scanned.withColumn("n_before", F.col("n_before") - 1)
    fast_ok = F.col("t0") >= F.col("cum")
    fast = (scanned.filter(fast_ok)
            .withColumn("approved", F.lit(True))
            .withColumn("t_before", F.col("t0") - F.col("cum") + F.col("price"))
            .withColumn("t_after", F.col("t0") - F.col("cum"))
            .withColumn("main_before", F.when(F.col("n_before") > 0, F.greatest(F.col("t_before") - F.col("bonus0"), F.lit(-1)))
                        .otherwise(F.col("main0")))
            .withColumn("main_after", F.greatest(F.col("t_after") - F.col("bonus0"), F.lit(-1))))
    # ... and after the first decline, per-block transition tables over the
    # bounded states are chained to give each block its start state.
    tail = scanned.filter(~fast_ok)
    first = (tail.groupBy("rfid")
             .agg(F.min_by(F.struct((F.col("t0") - F.col("cum") + F.col("price")).alias("t_star"),
                                    (F.col("n_before") > 0).alias("flag0")),
                           F.struct("ts", "event_id")).alias("f"))
             .select("rfid", "f.t_star", "f.flag0"))
    n_states = max(_max_price(readers) or 0, 1)
    tables = (tail.select("rfid", "blk", "ts", "event_id", "price")
              .groupBy("rfid", "blk").applyInPandas(_block_table(n_states), _TABLE))
    starts = tables.join(first, "rfid").groupBy("rfid").applyInPandas(_chain_blocks, _STARTS)
    chained = (tail.join(starts, ["rfid", "blk"])
               .select(*carry, "blk", "start_state", "start_flag"))
    replayed = _fold_blocks(single.unionByName(chained), n_parts)
    return fast.select(*_SETTLED_COLS).unionByName(replayed.select(*_SETTLED_COLS))


def _finish_settlement(settled: DataFrame, errors: DataFrame) -> DataFrame:
    """Decisions, balances and replies from the settled totals and the errors."""
    decided = (settled
               .withColumn("decision", F.when(F.col("approved"), "APPROVED").otherwise("DECLINED"))
               .withColumn("balance_before", F.col("t_before"))
               .withColumn("bonus_before", F.col("t_before") - F.col("main_before"))
               .withColumn("bonus_after", F.col("t_after") - F.col("main_after")))
    err = errors.select(
        "event_id", "ts", "rfid", "device_mac", "customer_id",
        F.lit("ERROR").alias("decision"), *[F.lit(None).cast("bigint").alias(c) for c in (
            "price", "balance_before", "main_before", "bonus_before", "main_after",
            "bonus_after", "setup_id", "game_id")],
        F.lit(None).cast("string").alias("game_name"))
    keep = ["event_id", "ts", "rfid", "device_mac", "customer_id", "decision", "price",
            "balance_before", "main_before", "bonus_before", "main_after", "bonus_after",
            "setup_id", "game_id", "game_name"]
    out = decided.select(*keep).unionByName(err.select(*keep))
    return out.withColumn("response", reader_reply(F.col("decision"), F.col("balance_before")))


def _max_price(readers: DataFrame) -> int | None:
    """Highest price of a usable reader: one scalar from the small reader map."""
    row = readers.filter(F.col("device_ok")).agg(F.max("price").alias("p")).first()
    return None if row is None or row["p"] is None else int(row["p"])


def play_billing_rows(settled: DataFrame) -> DataFrame:
    """One billing row per approved tap, keyed by a hash of its event id.

    Balances before and after are wallet totals; ``amount`` is the price and
    the true split is in ``main_debited`` and ``bonus_debited``.
    """
    a = settled.filter(F.col("decision") == "APPROVED")
    return a.select(
        F.abs(F.xxhash64(F.lit("tap"), F.col("event_id"))).alias("id"),
        F.sha2(F.concat(F.lit("tap:"), F.col("event_id").cast("string")), 256).alias("guid"),
        "event_id", "rfid", "setup_id", "customer_id",
        F.col("balance_before").alias("pre_amount"), F.col("price").alias("amount"),
        (F.col("balance_before") - F.col("price")).alias("post_amount"),
        F.col("game_name").alias("log_game"),
        F.col("price").alias("customer_main_amount_used"),
        F.lit(0).cast("bigint").alias("customer_bonus_amount_used"),
        (F.col("main_before") - F.col("main_after")).alias("main_debited"),
        (F.col("bonus_before") - F.col("bonus_after")).alias("bonus_debited"),
        F.lit("NO").alias("is_deleted"), F.lit("NO").alias("is_refund"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at_dt"), F.unix_seconds("ts").alias("created_at_unix"))


def closing_wallets(customers: DataFrame, settled: DataFrame) -> DataFrame:
    """The customer snapshot with each card's balances after its last approved tap.

    Only the lowest-id customer of a card holds its wallet; other rows are
    unchanged, and so are customers without an approved tap.
    """
    last = (settled.filter(F.col("decision") == "APPROVED")
            .groupBy("customer_id")
            .agg(F.max_by(F.struct("main_after", "bonus_after", "ts"),
                          F.struct("ts", "event_id")).alias("w"))
            .select(F.col("customer_id").alias("_cid"), "w.*"))
    j = customers.join(last, customers["id"] == last["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    return (j.withColumn("balance_main", F.when(hit, F.col("main_after")).otherwise(F.col("balance_main")))
            .withColumn("balance_bonus", F.when(hit, F.col("bonus_after")).otherwise(F.col("balance_bonus")))
            .withColumn("last_activity", F.when(hit, F.col("ts")).otherwise(F.col("last_activity")))
            .drop("_cid", "main_after", "bonus_after", "ts"))
