"""Wallet jobs against plain sequential folds over small, made-up inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcwallet.operators import orders as od
from arcwallet.operators import refunds as rf
from arcwallet.operators import replay
from arcwallet.operators.debits import debit_wallets
from arcwallet.operators.settlement import settle_taps
from arcwallet.operators.taps import authorize_taps
from arcwallet.plans.ledgers import recharge_checkout_job, refund_processing_job
from arcwallet.plans.replay import replay_wallets_job
from arcwallet.plans.settlement import tap_settlement_job
from arcwallet.session import fresh_run_dir
from arcwallet.sources.ledger import append_ledger, committed, write_once
from arcwallet.sources.tables import load
from tests.conftest import sample_dir
from arcwallet.functions.periods import local_day

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Made-up readers: MAC -> (setup price, usable).  "m5" has no game, "m6" is
# inactive, "m7" is unknown.
READERS = {"m1": (50, True), "m2": (0, True), "m3": (120, True), "m4": (250, True),
           "m5": (40, False), "m6": (60, False)}


def _readers(spark):
    rows = [(mac, 1, price, 1, "Game", ok) for mac, (price, ok) in READERS.items()]
    return spark.createDataFrame(rows, "device_mac string, setup_id long, price long, "
                                       "game_id long, game_name string, device_ok boolean")


def _made_up_taps(seed: int, n: int = 600):
    """Made-up reader taps: a hot card holds a third of them; resends and junk included."""
    rng = random.Random(seed)
    cards = ["{HOT}"] + [f"{{C{i}}}" for i in range(12)] + ["{NOBODY}"]
    rows, eid = [], 0
    for _ in range(n):
        eid += 1
        card = "{HOT}" if rng.random() < 0.34 else rng.choice(cards)
        mac = rng.choice(list(READERS) + ["m7"])
        ts = T0 + timedelta(seconds=rng.randrange(0, 86400 * 5))
        msg = rng.choice([f"{card}<{mac}>", f"<{mac}>{card}", f"  {card}<{mac}>\r\n",
                          f"{card}", "", f"}}A{{<{mac}"]) if rng.random() < 0.1 else f"{card}<{mac}>"
        rows.append((eid, ts, msg, None))
        if rng.random() < 0.05:
            rows.append((eid, ts, msg, None))           # resend: identical copy
    customers = [(1, "{HOT}", 900, 80)] + [
        (i + 2, f"{{C{i}}}", rng.choice([-5, 0, 40, 300, 5000]), rng.choice([None, 0, 25]))
        for i in range(12)] + [(99, "{C0}", 1, 1)]      # a re-issued card: lowest id wins
    return rows, customers


def _fold(taps, customers):
    """Expected results from a plain loop: one wallet per card, taps in (ts, event_id) order."""
    wallets = {}
    for cid, rfid, main, bonus in sorted(customers):
        wallets.setdefault(rfid, [main, bonus or 0])
    seen, out = set(), {}
    import re
    for eid, ts, msg, _ip in sorted(taps, key=lambda r: (r[1], r[0])):
        if eid in seen:
            continue
        seen.add(eid)
        m1 = re.match(r"^[^{}]*(\{[^}]*\})", msg or "")
        m2 = re.match(r"^[^<>]*<([^>]+)>", msg or "")
        rfid, mac = (m1.group(1) if m1 else None), (m2.group(1) if m2 else None)
        reader = READERS.get(mac)
        if rfid is None or mac is None or rfid not in wallets or reader is None or not reader[1]:
            out[eid] = ("ERROR", None, None)
            continue
        price = reader[0]
        w = wallets[rfid]
        if w[0] + w[1] >= price:
            new_main = max(w[0] - price, -1)
            w[1] = w[0] + w[1] - price - new_main
            w[0] = new_main
            out[eid] = ("APPROVED", w[0], w[1])
        else:
            out[eid] = ("DECLINED", w[0], w[1])
    return out


@pytest.mark.parametrize("seed,block_rows", [(1, 50_000), (2, 7), (3, 25)])
def test_settle_taps_matches_sequential_fold(spark, seed, block_rows):
    taps, customers = _made_up_taps(seed)
    tdf = spark.createDataFrame(taps, "event_id long, ts timestamp, message string, "
                                      "device_ip string")
    cdf = spark.createDataFrame(customers, "id long, rfid string, balance_main long, "
                                           "balance_bonus long")
    got = {r.event_id: (r.decision, r.main_after, r.bonus_after)
           for r in settle_taps(tdf, cdf, _readers(spark), block_rows=block_rows).collect()}
    assert got == _fold(taps, customers)


def test_settlement_does_not_depend_on_partitioning(spark):
    taps, customers = _made_up_taps(4)
    tdf = spark.createDataFrame(taps, "event_id long, ts timestamp, message string, "
                                      "device_ip string")
    cdf = spark.createDataFrame(customers, "id long, rfid string, balance_main long, "
                                           "balance_bonus long")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in settle_taps(
                tdf, cdf, _readers(spark), block_rows=9).drop("ts").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_sequential_approval_example(spark):
    taps = [(i, T0 + timedelta(minutes=i), f"{{K}}<p{i}>", None) for i in (1, 2, 3)]
    readers = spark.createDataFrame([("p1", 1, 80, 1, "G", True), ("p2", 1, 50, 1, "G", True),
                                     ("p3", 1, 20, 1, "G", True)],
                                    "device_mac string, setup_id long, price long, game_id long, "
                                    "game_name string, device_ok boolean")
    cdf = spark.createDataFrame([(1, "{K}", 100, None)],
                                "id long, rfid string, balance_main long, balance_bonus long")
    tdf = spark.createDataFrame(taps, "event_id long, ts timestamp, message string, "
                                      "device_ip string")
    got = [(r.decision, r.main_after) for r in
           settle_taps(tdf, cdf, readers).orderBy("event_id").collect()]
    assert got == [("APPROVED", 20), ("DECLINED", 20), ("APPROVED", 0)]


def test_negative_prices_add_money_everywhere(spark):
    """Authorisation, settlement and replay agree on a reader with a price below zero."""
    taps = spark.createDataFrame([(i, T0 + timedelta(minutes=i), f"{{K}}<{m}>", None) for i, m in enumerate(["fee", "gift", "fee", "fee"])],
                                 "event_id long, ts timestamp, message string, device_ip string")
    readers = spark.createDataFrame([("fee", 1, 60, 1, "G", True), ("gift", 2, -10, 1, "G", True)],
                                    "device_mac string, setup_id long, price long, game_id long, game_name string, device_ok boolean")
    customers = spark.createDataFrame([(1, "{K}", 50, 60)], "id long, rfid string, balance_main long, balance_bonus long")
    want = [(0, "APPROVED", -1, 51), (1, "APPROVED", 9, 51), (2, "APPROVED", -1, 1), (3, "DECLINED", -1, 1)]
    columns = ["event_id", "decision", "main_after", "bonus_after"]
    assert [tuple(r) for r in settle_taps(taps, customers, readers, block_rows=2).select(*columns).orderBy("event_id").collect()] == want
    credits = spark.createDataFrame([], "rfid string, event_id long, ts timestamp, credit long")
    refunds = spark.createDataFrame([], "customer_id long, event_id long, refund_at timestamp, amount long")
    events = replay.wallet_events(taps, credits, refunds, customers, readers)
    assert [tuple(r) for r in replay.replay_wallets(events, block_rows=2).select(*columns).orderBy("event_id").collect()] == want
    assert authorize_taps(taps, customers, readers).where("decision = 'APPROVED'").count() == 4


def test_replay_neither_makes_nor_loses_money(spark):
    """All closing wallets hold the opening balances plus credits less approved prices."""
    folder = sample_dir("odd")
    paths = replay_wallets_job(spark, folder, fresh_run_dir(spark, "replay"))
    closing, decisions = (spark.read.parquet(paths[k]) for k in ("wallets", "decisions"))
    opening = load(spark, folder, "customers").agg(F.sum(F.col("balance_main") + F.coalesce("balance_bonus", F.lit(0)))).first()[0]
    moved = decisions.agg(F.sum(F.when(F.col("decision") == "CREDITED", F.col("amount")).when(F.col("decision") == "APPROVED", -F.col("amount")))).first()[0]
    assert closing.agg(F.sum(F.col("balance_main") + F.col("balance_bonus"))).first()[0] == opening + moved
    assert closing.agg(F.sum("events")).first()[0] == decisions.where("decision in ('CREDITED', 'APPROVED')").count()


def test_jobs_run_again_add_nothing(spark, tmp_path):
    folder = sample_dir("sf0.001")
    for job, ledgers in ((recharge_checkout_job, ("billing", "payments", "customers")), (tap_settlement_job, ("billing", "customers")),
                         (refund_processing_job, ("billing", "customers"))):
        counts = []
        for _ in range(2):
            paths = job(spark, folder, str(tmp_path / job.__name__))
            counts.append([spark.read.parquet(paths[k]).count() for k in ledgers])
        assert counts[0] == counts[1]
        if job is recharge_checkout_job:
            ids = [{(r.event_id, r.customer_id) for r in spark.read.parquet(paths[k]).collect()} for k in ledgers[:2]]
            assert ids[0] == ids[1] and len(ids[0]) == counts[0][0]


def test_debit_wallets_matches_fold(spark):
    rng = random.Random(7)
    plays, main0 = [], {1: -5, 2: 30, 3: 0, 4: 1000}
    for i in range(400):
        cust = 1 if rng.random() < 0.4 else rng.choice([1, 2, 3, 4, 5])
        plays.append((i, cust, rng.choice([0, 10, 50, 120, -30]),
                      T0 + timedelta(seconds=rng.randrange(0, 3 * 86400))))
    pdf = spark.createDataFrame(plays, "id long, customer_id long, price long, "
                                       "created_at timestamp")
    cdf = spark.createDataFrame([(k, v, 40) for k, v in main0.items()],
                                "id long, balance_main long, balance_bonus long")
    got = {r.id: (r.main_after, r.bonus_after, r.main_debited, r.bonus_debited)
           for r in debit_wallets(pdf, cdf, block_seconds=3600).collect()}
    want, state = {}, {k: [v, 40] for k, v in main0.items()}
    for pid, cust, price, _ts in sorted(plays, key=lambda r: (r[3], r[0])):
        if cust not in state:
            continue
        m, b = state[cust]
        nm = max(m - price, -1)
        nb = m + b - price - nm
        state[cust] = [nm, nb]
        want[pid] = (nm, nb, m - nm, b - nb)
    assert got == want


def test_refunds_apply_once(spark):
    billing = spark.createDataFrame(
        [(1, 7, 100, "Air Hockey", "NO", "NO"), (2, 7, 50, "Package Recharge - Rs 50", "NO", "NO"),
         (3, 7, 30, "Dino", "YES", "NO"), (4, 8, 70, "Dino", "NO", "YES")],
        "id long, customer_id long, amount long, log_game string, is_deleted string, "
        "is_refund string")
    requests = spark.createDataFrame(
        [(10, T0, 1, "staff"), (11, T0 + timedelta(hours=1), 1, "staff"),
         (12, T0, 2, "staff"), (13, T0, 3, "staff"), (14, T0, 4, "staff"), (15, T0, 99, "staff")],
        "event_id long, ts timestamp, billing_id long, refund_by string")
    customers = spark.createDataFrame([(7, 500, 0)], "id long, balance_main long, "
                                                     "balance_bonus long")
    applied, rejected = rf.refund_decisions(requests, billing, customers)
    a = [(r.billing_id, r.main_before, r.main_after) for r in applied.collect()]
    assert a == [(1, 500, 600)]
    reasons = {r.event_id: r.reason for r in rejected.collect()}
    assert reasons == {11: "REPEATED", 12: "NOT_REFUNDABLE", 13: "NOT_REFUNDABLE",
                       14: "NOT_REFUNDABLE", 15: "UNKNOWN_BILLING"}
    billing2 = rf.refunded_billing(billing.withColumn("refund_at", F.lit(None).cast("timestamp"))
                                   .withColumn("refund_by", F.lit("--"))
                                   .withColumn("customer_main_balance_before_refund", F.lit(0))
                                   .withColumn("customer_main_balance_after_refund", F.lit(0))
                                   .withColumn("customer_bonus_balance_before_refund", F.lit(0))
                                   .withColumn("customer_bonus_balance_after_refund", F.lit(0)),
                                   applied)
    again, _ = rf.refund_decisions(requests, billing2, customers)
    assert again.count() == 0


def test_checkout_credits_main_with_bonus(spark):
    # Made-up till orders for the test.
    orders = spark.createDataFrame(
        [(1, T0, "0000000255", "Asha", 1000, None), (1, T0, "0000000255", "Asha", 1000, None),
         (2, T0 + timedelta(hours=1), "256", "New Person", None, 700),
         (3, T0 + timedelta(hours=2), "256", " ", None, 700),
         (4, T0 + timedelta(hours=3), "256", "New Person", None, 300),
         (5, T0 + timedelta(hours=4), None, "X", None, 300),
         (6, T0 + timedelta(hours=5), "255", "Asha", None, 0)],
        "event_id long, ts timestamp, card_scan string, name string, package_amount long, "
        "amount long").withColumn("email", F.lit(None).cast("string")) \
        .withColumn("phone", F.lit("9")).withColumn("dob", F.lit(None).cast("date")) \
        .withColumn("payment_mode", F.lit("CASH")).withColumn("center_code", F.lit("CENTER_1"))
    customers = spark.createDataFrame([(1, "{FF}", 200, 5)], "id long, rfid string, "
                                                             "balance_main long, balance_bonus long")
    packages = spark.createDataFrame([(1, 1000, 100), (2, 1000, 999)],
                                     "id long, amount long, bonus_amount long")
    accepted, rejected = od.recharge_credits(orders, customers, packages)
    got = {r.event_id: (r.rfid, r.is_new, r.amount, r.bonus, r.pre_main, r.post_main)
           for r in accepted.collect()}
    assert got == {1: ("{FF}", False, 1000, 100, 200, 1300),
                   2: ("{100}", True, 700, 0, 0, 700),
                   4: ("{100}", False, 300, 0, 700, 1000)}
    assert {r.event_id: r.reason for r in rejected.collect()} == {
        3: "NO_NAME", 5: "NO_CARD", 6: "NO_AMOUNT"}


def test_ledger_append_is_idempotent(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, "g1", 5, T0), (2, "g1", 5, T0), (3, None, 6, T0), (4, None, 6, T0),
         (5, "g2", 7, T0 + timedelta(days=2))],
        "id long, guid string, customer_id long, created_at timestamp"
    ).withColumn("local_day", local_day("created_at"))
    path = str(tmp_path / "ledger")
    append_ledger(spark, rows, path)
    append_ledger(spark, rows, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 3, 4, 5]
    retried = spark.createDataFrame([(6, "g1", 5, T0 + timedelta(days=9))], rows.drop("local_day").schema)
    append_ledger(spark, retried.withColumn("local_day", local_day("created_at")), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 3, 4, 5]


def test_replay_conserves_money(spark):
    taps, customers = _made_up_taps(11, 300)
    tdf = spark.createDataFrame(taps, "event_id long, ts timestamp, message string, "
                                      "device_ip string")
    cdf = spark.createDataFrame(customers, "id long, rfid string, balance_main long, "
                                           "balance_bonus long")
    topups = spark.createDataFrame([("{HOT}", 9001, T0 + timedelta(days=1), 500),
                                    ("{NEW}", 9002, T0, 100)],
                                   "rfid string, event_id long, ts timestamp, credit long")
    refunds = spark.createDataFrame([(1, 9003, T0 + timedelta(days=2), 50)],
                                    "customer_id long, event_id long, refund_at timestamp, "
                                    "amount long")
    events = replay.wallet_events(tdf, topups, refunds, cdf, _readers(spark))
    decisions = replay.replay_wallets(events)
    closing = {r.rfid: r.balance_main + r.balance_bonus
               for r in replay.replay_closing_wallets(decisions, cdf).where("events > 0").collect()}
    rows = decisions.collect()
    opening = {}
    for cid, rfid, main, bonus in sorted(customers):
        opening.setdefault(rfid, main + (bonus or 0))
    for card, total in closing.items():
        credits = sum(r.amount for r in rows if r.rfid == card and r.decision == "CREDITED")
        charges = sum(r.amount for r in rows if r.rfid == card and r.decision == "APPROVED")
        assert total == opening.get(card, 0) + credits - charges
    assert closing["{NEW}"] == 100


def test_replay_keeps_malformed_taps_and_credits_the_billed_customer(spark):
    # Made-up taps, two of them malformed; customers 1 and 2 share a card, 3 has none.
    taps = spark.createDataFrame([(1, T0, "{A}<m1>", None), (2, T0, "{A}", None), (3, T0, "", None)],
                                 "event_id long, ts timestamp, message string, device_ip string")
    customers = spark.createDataFrame([(1, "{A}", 100, 0), (2, "{A}", 200, 5), (3, None, 300, 0)],
                                      "id long, rfid string, balance_main long, balance_bonus long")
    topups = spark.createDataFrame([], "rfid string, event_id long, ts timestamp, credit long")
    refunds = spark.createDataFrame([(c, 10 + c, T0, 7) for c in (1, 2, 3, 4)],
                                    "customer_id long, event_id long, refund_at timestamp, amount long")
    decisions = replay.replay_wallets(replay.wallet_events(taps, topups, refunds, customers, _readers(spark)))
    assert {r.event_id: (r.decision, r.main_after) for r in decisions.collect()} == {
        1: ("APPROVED", 57), 2: ("ERROR", None), 3: ("ERROR", None), 11: ("CREDITED", 107),
        12: ("CREDITED", 207), 13: ("CREDITED", 307), 14: ("CREDITED", 7)}
    assert {tuple(r) for r in replay.replay_closing_wallets(decisions, customers).collect()} == {
        (1, "{A}", 57, 0, 2), (2, "{A}", 207, 5, 1), (3, None, 307, 0, 1), (4, None, 7, 0, 1)}


def test_replay_job_writes_every_decision_and_the_closing_wallets(spark, tmp_path):
    folder = sample_dir("sf0.01")
    paths = replay_wallets_job(spark, folder, str(tmp_path))
    decisions, wallets = (spark.read.parquet(paths[k]) for k in ("decisions", "wallets"))
    taps = load(spark, folder, "taps").select("event_id").distinct().count()
    assert decisions.filter("kind = 'TAP'").count() == taps
    applied = decisions.filter("decision <> 'ERROR'")
    assert wallets.where("events > 0").count() == applied.where("decision <> 'DECLINED'").select("rfid").distinct().count()
    assert wallets.join(load(spark, folder, "customers"), wallets["customer_id"] == F.col("id"), "right").where("events is null").isEmpty()
    last = applied.select("rfid", F.col("main_after").alias("balance_main"), F.col("bonus_after").alias("balance_bonus"))
    # A refund to a customer whose card charges someone else is kept under the customer's id.
    balances = ["balance_main", "balance_bonus"]
    unexplained = wallets.where("events > 0").join(last, ["rfid", *balances], "left_anti")
    unexplained = unexplained.select(F.concat(F.lit("customer "), F.col("customer_id").cast("string")).alias("rfid"), *balances)
    assert unexplained.join(last, ["rfid", *balances], "left_anti").isEmpty()


def _made_up_events(seed: int, n: int = 700):
    """Made-up wallet events: a hot card with a third of them, top-ups and refunds
    mixed in, a card without a wallet, a negative opening balance, unusable readers."""
    rng = random.Random(seed)
    cards = ["{HOT}", "{A}", "{B}", "{NEW}", "{NEG}"]
    opening = {"{HOT}": (900, 80), "{A}": (0, 0), "{B}": (5000, 10), "{NEG}": (-50, 20)}
    rows = []
    for eid in range(1, n + 1):
        card = "{HOT}" if rng.random() < 0.34 else rng.choice(cards)
        ts = T0 + timedelta(seconds=rng.randrange(0, 86400 * 4))
        r = rng.random()
        if r < 0.08:
            kind, amount, usable = replay.TOPUP, rng.choice([300, 1120, 3550, 13000]), True
        elif r < 0.12:
            kind, amount, usable = replay.REFUND, rng.choice([50, 120]), True
        else:
            kind, amount = replay.TAP, rng.choice([0, 50, 120, 250, None])
            usable = amount is not None and rng.random() > 0.05
        main0, bonus0 = opening.get(card, (None, None))
        rows.append((card, kind, eid, ts, amount, usable, main0, bonus0, card in opening))
    return rows


@pytest.mark.parametrize("seed,block_rows,n_states", [(5, 50_000, 16384), (6, 9, 16384),
                                                      (7, 11, 300), (9, 9, 60)])
def test_parallel_replay_equals_serial_fold(spark, seed, block_rows, n_states):
    rows = _made_up_events(seed)
    ev = spark.createDataFrame(rows, "rfid string, kind int, event_id long, ts timestamp, "
                                     "amount long, usable boolean, main0 long, bonus0 long, "
                                     "has_wallet boolean")
    got = sorted(tuple(r) for r in replay.replay_wallets(ev, block_rows=block_rows,
                                                         n_states=n_states).collect())
    want = sorted(tuple(r) for r in replay.replay_wallets_serial(ev).collect())
    assert got == want
    assert len(got) == len(rows)


def test_a_few_events_act_alike_on_every_total():
    rng = np.random.default_rng(4)
    for totals in (np.arange(-40, 3000), np.array([-7, 90, 10**9])):
        kinds = rng.choice([replay.TOPUP, replay.TAP, replay.TAP], 30)
        amounts = rng.choice([-10, 0, 20, 50, 250], 30)
        add, floor = replay._replay_step(totals, kinds, amounts)
        for total, more, least in zip(totals.tolist(), add.tolist(), floor.tolist(), strict=True):
            now, main = total, 15
            for kind, amount in zip(kinds.tolist(), amounts.tolist(), strict=True):
                if kind != replay.TAP:
                    now, main = now + amount, main + amount
                elif now >= amount:
                    now, main = now - amount, max(main - amount, -1)
            assert (now, main) == (total + more, max(15 + more, least))


def test_running_balances_do_not_depend_on_block_size(spark):
    folder = sample_dir("sf0.01")
    customers = load(spark, folder, "customers")
    orders, packages = load(spark, folder, "recharge_orders"), load(spark, folder, "packages")
    requests, billing = load(spark, folder, "refund_requests"), load(spark, folder, "billing")
    cols = ["event_id", "rfid", "is_new", "pre_main", "post_main"]
    whole = sorted(map(tuple, od.recharge_credits(orders, customers, packages)[0]
                       .select(*cols).collect()))
    split = sorted(map(tuple, od.recharge_credits(orders, customers, packages, block_rows=2)[0]
                       .select(*cols).collect()))
    assert whole == split
    rcols = ["billing_id", "main_before", "main_after"]
    whole = sorted(map(tuple, rf.refund_decisions(requests, billing, customers)[0]
                       .select(*rcols).collect()))
    split = sorted(map(tuple, rf.refund_decisions(requests, billing, customers, block_rows=1)[0]
                       .select(*rcols).collect()))
    assert whole == split


def test_write_once_skips_committed_outputs(spark, tmp_path):
    path = str(tmp_path / "batch_id=7")
    df = spark.range(5)
    assert not committed(spark, path)
    assert write_once(df, path) is True
    assert committed(spark, path)
    assert write_once(spark.range(50), path) is False
    assert spark.read.parquet(path).count() == 5
