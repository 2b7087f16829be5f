"""Wallet replay: top-ups, refunds and taps applied in order per card.

Credits go to the main balance; a tap is approved when main + bonus covers
its price and then takes ``max(main - price, -1)`` from main and the rest from
bonus.  See ``replay_wallets`` for how a busy card is split across tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcwallet.functions.joins import broadcast_bounded
from arcwallet.functions.scan import DEFAULT_BLOCK_ROWS, blocks_for
from arcwallet.operators.taps import distinct_events, opening_wallets, parse_taps
from arcwallet.session import checkpoint_root, ship_package

# Kinds of wallet events, in the order they apply when they share a time.
TOPUP, REFUND, TAP = 0, 1, 2
_REPLAY_FIELDS = [("rfid", T.StringType()), ("kind", T.IntegerType()),
                  ("event_id", T.LongType()), ("ts", T.TimestampType()),
                  ("amount", T.LongType()), ("decision", T.StringType()),
                  ("main_before", T.LongType()), ("bonus_before", T.LongType()),
                  ("main_after", T.LongType()), ("bonus_after", T.LongType())]
REPLAY_OUTPUT = T.StructType([T.StructField(n, t) for n, t in _REPLAY_FIELDS])


def wallet_events(taps: DataFrame, accepted_topups: DataFrame, applied_refunds: DataFrame,
                  customers: DataFrame, readers: DataFrame) -> DataFrame:
    """One table of wallet events keyed by card.

    Columns: ``rfid, kind, event_id, ts, amount`` (credit or price),
    ``has_wallet``, ``main0, bonus0`` (the opening wallet, if any) and
    ``usable`` (taps: well-formed, and the reader can charge).

    A refund goes to the billed customer's own wallet.  If no card opens that
    wallet (the customer has none, or shares one that charges a customer with
    a lower id), ``rfid`` holds ``customer <id>`` instead of a card.
    """
    cards = opening_wallets(customers)
    own = F.concat(F.lit("customer "), F.coalesce(F.col("id").cast("string"), F.lit("unknown")))
    wallets = (cards.unionByName(opening_wallets(customers.withColumn("rfid", own)))
               .select("rfid", "main0", "bonus0"))
    r = broadcast_bounded(readers.select("device_mac", "price", "device_ok"))
    tap_ev = (parse_taps(distinct_events(taps))
              .join(r, "device_mac", "left")
              .select("rfid", F.lit(TAP).alias("kind"), "event_id", "ts",
                      F.col("price").alias("amount"),
                      F.coalesce(F.col("valid") & F.col("device_ok"), F.lit(False)).alias("usable")))
    top_ev = accepted_topups.select("rfid", F.lit(TOPUP).alias("kind"), "event_id", "ts",
                                    F.col("credit").alias("amount"), F.lit(True).alias("usable"))
    holders = (cards.groupBy(F.col("customer_id").alias("id"))
               .agg(F.min("rfid").alias("card")))
    ref_ev = (applied_refunds.withColumnRenamed("customer_id", "id").join(holders, "id", "left")
              .select(F.coalesce("card", own).alias("rfid"), F.lit(REFUND).alias("kind"), "event_id",
                      F.col("refund_at").alias("ts"), "amount", F.lit(True).alias("usable")))
    events = tap_ev.unionByName(top_ev).unionByName(ref_ev)
    return (events.join(wallets, "rfid", "left")
            .withColumn("has_wallet", F.col("main0").isNotNull()))


def _replay_partition(batches):
    """Fold sorted wallet events; the wallet is carried across Arrow batches."""
    card, main, bonus, exists = None, 0, 0, False
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            if r.rfid != card:
                card, exists = r.rfid, bool(r.has_wallet)
                main = int(r.main0) if exists else 0
                bonus = int(r.bonus0) if exists else 0
            mb, bb = main, bonus
            amount = None if pd.isna(r.amount) else int(r.amount)
            if r.kind == TAP:
                if not exists or not r.usable or amount is None:
                    rows.append((r.rfid, r.kind, r.event_id, r.ts, amount, "ERROR",
                                 None, None, None, None))
                    continue
                if main + bonus >= amount:
                    new_main = max(main - amount, -1)
                    bonus = main + bonus - amount - new_main
                    main = new_main
                    decision = "APPROVED"
                else:
                    decision = "DECLINED"
            else:
                exists = True
                main += amount
                decision = "CREDITED"
            rows.append((r.rfid, r.kind, r.event_id, r.ts, amount, decision, mb, bb, main, bonus))
        yield pd.DataFrame(rows, columns=[n for n, _ in _REPLAY_FIELDS])


def replay_wallets_serial(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Plain replay: one sorted fold per card, the baseline for ``replay_wallets``.

    Every event gets a decision (taps: APPROVED, DECLINED or ERROR; credits:
    CREDITED) with the wallet before and after.  A declined tap changes
    nothing, so each decision depends on the earlier ones; the fold streams
    through each partition sorted by card and time, holding one wallet at a
    time, never a whole card's history.
    """
    ship_package(events.sparkSession)
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (events.repartition(n, "rfid")
               .sortWithinPartitions("rfid", "ts", "kind", "event_id"))
    return ordered.mapInPandas(_replay_partition, REPLAY_OUTPUT)


# Start totals tabulated per block of a busy card in ``replay_wallets``:
# REPLAY_STATES non-negative totals and REPLAY_NEGATIVE_STATES below zero.
REPLAY_STATES = 16384
REPLAY_NEGATIVE_STATES = 1024
_REPLAY_STEP = 32                     # events that are tabulated at once for a busy card
_NEG = -(1 << 62)                     # "no floor yet" in the main-balance transform
_REPLAY_TABLE = T.StructType([
    T.StructField("rfid", T.StringType()), T.StructField("blk", T.LongType()),
    T.StructField("t_next", T.ArrayType(T.LongType())),
    T.StructField("m_add", T.ArrayType(T.LongType())),
    T.StructField("m_floor", T.ArrayType(T.LongType())),
    T.StructField("h", T.LongType()), T.StructField("lin_dt", T.LongType()),
    T.StructField("lin_add", T.LongType()), T.StructField("lin_floor", T.LongType()),
])
_REPLAY_STARTS = T.StructType([
    T.StructField("rfid", T.StringType()), T.StructField("blk", T.LongType()),
    T.StructField("start_t", T.LongType()), T.StructField("start_m", T.LongType()),
    T.StructField("fallback", T.BooleanType()),
])


def _replay_step(t: np.ndarray, kinds: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Effect of a few events on each total of ``t``: the main balance becomes ``max(main + add, floor)``.

    The total changes by ``add`` too.  All totals that cover every tap fare alike,
    so only one of them and those below it are followed.
    """
    change = np.where(kinds == TAP, -amounts, amounts)
    low = int(t.min())
    enough = int((amounts - np.cumsum(change) + change)[kinds == TAP].max(initial=low))
    at: np.ndarray | slice = slice(None)
    if enough - low < len(t):
        t, at = np.arange(low, enough + 1), np.minimum(t, enough) - low
    add = np.zeros(len(t), dtype=np.int64)
    floor = np.full(len(t), _NEG, dtype=np.int64)
    for k, amt in zip(kinds, amounts):
        if k == TAP:
            ok = t + add >= amt
            add = np.where(ok, add - amt, add)
            floor = np.where(ok, np.maximum(np.where(floor > _NEG, floor - amt, _NEG), -1),
                             floor)
        else:
            add = add + amt
            floor = np.where(floor > _NEG, floor + amt, floor)
    return add[at], floor[at]


def _replay_table(n_states: int):
    """Effect of one (card, block) of events on the wallet, for every start.

    For start totals ``-REPLAY_NEGATIVE_STATES..n_states-1`` (array index =
    total + REPLAY_NEGATIVE_STATES) it gives the end total and the main
    balance as ``max(main + m_add, m_floor)`` (credits add to main, an approved
    tap sets ``max(main - price, -1)``, so the composition keeps this form).
    Starts at or above ``h`` approve every tap and are linear (``lin_*``).
    """
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "kind", "event_id"], kind="mergesort")
        kinds = pdf["kind"].to_numpy()
        amounts = pdf["amount"].to_numpy().astype(np.int64)
        running, h = 0, _NEG
        for k, amt in zip(kinds, amounts):
            if k == TAP:
                h = max(h, int(amt) - running)
                running -= int(amt)
            else:
                running += int(amt)
        lin_start = max(h, n_states)
        t = np.arange(-REPLAY_NEGATIVE_STATES, n_states + 1, dtype=np.int64)
        t[-1] = lin_start
        add = np.zeros(len(t), dtype=np.int64)
        floor = np.full(len(t), _NEG, dtype=np.int64)
        for lo in range(0, len(kinds), _REPLAY_STEP):
            more, least = _replay_step(t, kinds[lo:lo + _REPLAY_STEP], amounts[lo:lo + _REPLAY_STEP])
            t, add = t + more, add + more
            floor = np.maximum(np.where(floor > _NEG, floor + more, _NEG), least)
        return pd.DataFrame({"rfid": [pdf["rfid"].iloc[0]], "blk": [pdf["blk"].iloc[0]],
                             "t_next": [t[:-1]], "m_add": [add[:-1]], "m_floor": [floor[:-1]],
                             "h": [h], "lin_dt": [int(t[-1] - lin_start)],
                             "lin_add": [int(add[-1])], "lin_floor": [int(floor[-1])]})
    return build


def _replay_chain(n_states: int):
    """Start wallet of each block of one card, or a fallback flag.

    A start total outside the tabulated range that is not high enough for
    the block's linear case sends the whole card to the serial fold.
    """
    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("blk")
        t, m = int(pdf["t0"].iloc[0]), int(pdf["m0"].iloc[0])
        starts = []
        for r in pdf.itertuples(index=False):
            starts.append((t, m))
            if r.h == _NEG or t >= r.h:
                t, m = t + int(r.lin_dt), max(m + int(r.lin_add), int(r.lin_floor))
            elif -REPLAY_NEGATIVE_STATES <= t < n_states:
                i = t + REPLAY_NEGATIVE_STATES
                t, m = int(r.t_next[i]), max(m + int(r.m_add[i]), int(r.m_floor[i]))
            else:
                return pd.DataFrame({"rfid": pdf["rfid"].to_numpy(), "blk": pdf["blk"].to_numpy(),
                                     "start_t": None, "start_m": None, "fallback": True})
        return pd.DataFrame({"rfid": pdf["rfid"].to_numpy(), "blk": pdf["blk"].to_numpy(),
                             "start_t": [x[0] for x in starts], "start_m": [x[1] for x in starts],
                             "fallback": False})
    return chain


def _replay_from_starts(batches):
    """Fold events streamed in ``(rfid, blk, ts, kind, event_id)`` order.

    Each (card, block) starts from its given total and main balance; only
    the current wallet is held.
    """
    key, t, m = None, 0, 0
    cols = [n for n, _ in _REPLAY_FIELDS]
    for pdf in batches:
        rfid, blk = pdf["rfid"].to_numpy(), pdf["blk"].to_numpy()
        kinds = pdf["kind"].to_numpy()
        amounts = pdf["amount"].to_numpy()
        st, sm = pdf["start_t"].to_numpy(), pdf["start_m"].to_numpy()
        n = len(pdf)
        decision = np.empty(n, dtype=object)
        nums = np.zeros((n, 4), dtype=np.int64)
        for i in range(n):
            k = (rfid[i], blk[i])
            if k != key:
                key, t, m = k, int(st[i]), int(sm[i])
            amt = int(amounts[i])
            before = (m, t - m)
            if kinds[i] == TAP:
                if t >= amt:
                    m = max(m - amt, -1)
                    t -= amt
                    decision[i] = "APPROVED"
                else:
                    decision[i] = "DECLINED"
            else:
                t += amt
                m += amt
                decision[i] = "CREDITED"
            nums[i] = (before[0], before[1], m, t - m)
        out = pdf[["rfid", "kind", "event_id", "ts", "amount"]].copy()
        out["decision"] = decision
        for j, c in enumerate(("main_before", "bonus_before", "main_after", "bonus_after")):
            out[c] = nums[:, j]
        yield out[cols]


def replay_wallets(events: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                   n_states: int = REPLAY_STATES) -> DataFrame:
    """Apply top-ups, refunds and taps in ``(ts, kind, event_id)`` order per card.

    Every event gets a decision (taps: APPROVED, DECLINED or ERROR; credits:
    CREDITED) with the wallet before and after.  A declined tap changes
    nothing, so each decision depends on the earlier ones.

    Taps at unusable readers, and taps of a card that has no wallet yet
    (before its first top-up), are errors decided up front.  The rest is
    folded per card: an ordinary card in one sorted pass, while a card with
    more than ``block_rows`` events is cut into time blocks whose effects,
    tabulated for every start total below ``n_states`` (and linear above the
    block's all-approved threshold), are chained to give each block its start
    wallet; blocks are then replayed in parallel.  A card whose total leaves
    the tabulated range is folded serially, so the result is always exact.
    """
    spark = events.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    order = F.struct("ts", "kind", "event_id")
    first_credit = (events.filter(F.col("kind") != TAP).groupBy("rfid")
                    .agg(F.min(order).alias("_first_credit")))
    ev = events.join(first_credit, "rfid", "left")
    pre_wallet = (~F.col("has_wallet")) & (F.col("_first_credit").isNull()
                                           | (order < F.col("_first_credit")))
    error = (F.col("kind") == TAP) & (~F.col("usable") | F.col("amount").isNull() | pre_wallet)
    ev = ev.withColumn("_error", F.coalesce(error, F.lit(False))).checkpoint(eager=True)
    errors = ev.filter(F.col("_error")).select(
        "rfid", "kind", "event_id", "ts", "amount", F.lit("ERROR").alias("decision"),
        *[F.lit(None).cast("bigint").alias(c)
          for c in ("main_before", "bonus_before", "main_after", "bonus_after")])
    live = (ev.filter(~F.col("_error"))
            .withColumn("t0", F.coalesce(F.col("main0") + F.col("bonus0"), F.lit(0)))
            .withColumn("m0", F.coalesce(F.col("main0"), F.lit(0)))
            .select("rfid", "kind", "event_id", "ts", "amount", "t0", "m0"))
    live, split = blocks_for(live, ["rfid"], "ts", "blk", block_rows)
    cols = ["rfid", "kind", "event_id", "ts", "amount", "blk"]
    single = (live.filter(F.col("n_blocks") == 1)
              .select(*cols, F.col("t0").alias("start_t"), F.col("m0").alias("start_m")))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not split:
        return _fold_from_starts(single, n_parts).unionByName(errors)
    multi = live.filter(F.col("n_blocks") > 1)
    tables = (multi.select("rfid", "blk", "kind", "event_id", "ts", "amount")
              .groupBy("rfid", "blk").applyInPandas(_replay_table(n_states), _REPLAY_TABLE))
    openings = multi.groupBy("rfid").agg(F.first("t0").alias("t0"), F.first("m0").alias("m0"))
    starts = (tables.join(openings, "rfid")
              .groupBy("rfid").applyInPandas(_replay_chain(n_states), _REPLAY_STARTS))
    multi = multi.join(starts, ["rfid", "blk"])
    chained = (multi.filter(~F.col("fallback"))
               .select(*cols, "start_t", "start_m"))
    serial = (multi.filter(F.col("fallback"))
              .select("rfid", "kind", "event_id", "ts", "amount", F.lit(0).cast("bigint")
                      .alias("blk"), F.col("t0").alias("start_t"), F.col("m0").alias("start_m")))
    replayed = _fold_from_starts(single.unionByName(chained).unionByName(serial), n_parts)
    return replayed.unionByName(errors)


def _fold_from_starts(rows: DataFrame, n_parts: int) -> DataFrame:
    return (rows.repartition(n_parts, "rfid", "blk")
            .sortWithinPartitions("rfid", "blk", "ts", "kind", "event_id")
            .mapInPandas(_replay_from_starts, REPLAY_OUTPUT))


def replay_closing_wallets(decisions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every wallet after its last event: customer_id, rfid, balance_main, balance_bonus, events.

    ``events`` counts approved taps, top-ups and refunds.  Customers without any
    keep their balances.  A card that was first seen at a top-up has no
    customer_id, and a refunded customer that is not on the list no rfid.
    """
    last = (decisions.where("decision != 'ERROR'").groupBy("rfid")
            .agg(F.max_by(F.struct("main_after", "bonus_after"), F.struct("ts", "kind", "event_id")).alias("w"),
                 F.count_if(F.col("decision") != "DECLINED").alias("events")))
    held = opening_wallets(customers).select("rfid", F.col("customer_id").alias("holder"))
    last = (last.join(held, "rfid", "left")
            .withColumn("holder", F.coalesce("holder", F.regexp_extract("rfid", r"^customer (-?\d+)$", 1).try_cast("long")))
            .select(F.col("rfid").alias("card"), "holder", "w.*", "events"))
    own = customers.select(F.col("id").alias("customer_id"), "rfid", "balance_main", "balance_bonus")
    joined = own.join(last, F.col("customer_id") == F.col("holder"), "full")
    return joined.select(
        F.coalesce("customer_id", "holder").alias("customer_id"),
        F.when(F.col("customer_id").isNotNull(), F.col("rfid")).when(F.col("holder").isNull(), F.col("card")).alias("rfid"),
        F.coalesce("main_after", "balance_main", F.lit(0)).alias("balance_main"),
        F.coalesce("bonus_after", F.when(F.col("main_after").isNull(), F.col("balance_bonus")), F.lit(0)).alias("balance_bonus"),
        F.coalesce("events", F.lit(0)).alias("events"))
