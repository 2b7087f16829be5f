"""Audit checks and equal-sized blocks against plain loops over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from arcwallet.functions.scan import row_blocks, running_sums, with_previous
from arcwallet.operators import audit, sales

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
CUSTOMER = "id long, rfid string, phone string, email string, balance_main long, balance_bonus long"


def test_a_chain_of_links_is_one_group(spark):
    """Customer n shares a phone with n - 1 and an email with n + 1; ids run against the chain now and then."""
    rng = random.Random(1)
    ids = list(range(1, 1001))
    rng.shuffle(ids)
    rows = [(i, f"{{{i}}}", f"+91 90000 {n // 2:05d}", f" P{(n + 1) // 2}@x.org\t", 10, None if n % 2 else 1) for n, i in enumerate(ids)]
    rows += [(5000 + i, "{SHARED}", None, "", 1, 1) for i in range(500)] + [(9000, None, "12345", " ", -3, None), (9001, "", "12345", None, 0, 0)]
    got = {r.id: tuple(r)[1:] for r in audit.linked_customers(spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert got == {**{i: (1, 1000, 10_500) for i in ids}, **{5000 + i: (5000, 500, 1000) for i in range(500)},
                   9000: (9000, 1, -3), 9001: (9001, 1, 0)}


def test_random_links_equal_a_plain_search(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, f"{{{rng.randrange(250)}}}"]), f"98{rng.randrange(300):08d}", rng.choice(["", f"M{rng.randrange(200)}@x.org"]), 1, None)
            for i in range(300)]
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for key in (1, 2, 3):
            least = {}
            for r in rows:
                if r[key]:
                    least[r[key]] = min(least.get(r[key], r[0]), group[r[0]])
            for r in rows:
                group[r[0]] = min(group[r[0]], least.get(r[key], group[r[0]]))
    got = {r.id: r.group_id for r in audit.linked_customers(spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert got == group


@pytest.mark.parametrize("block_rows", [50, 100_000])
def test_cloned_cards_across_blocks(spark, block_rows):
    """A house card with most of the taps is spread over many blocks; resends and unknown readers count for nothing."""
    rng = random.Random(3)
    venue = {f"m{i}": f"CENTER_{i % 3}" for i in range(6)} | {"none": None}
    taps = []
    for i in range(1500):
        card = rng.choice(["{HOUSE}", "{HOUSE}", "{A}", "{B}", None])
        taps.append((i, T0 + timedelta(minutes=rng.randrange(0, 9000)), f"{card}<{rng.choice([*venue, 'unknown'])}>" if card else "<m1>", None))
    df = spark.createDataFrame(taps + rng.sample(taps, 100), "event_id long, ts timestamp, message string, device_ip string")
    devices = spark.createDataFrame([(i, m, v, "ACTIVE") for i, (m, v) in enumerate(venue.items())] + [(90, "m1", "CENTER_9", "ACTIVE"), (-1, "m2", "CENTER_9", "OFF")],
                                    "id long, device_mac string, center_code string, status string")
    last, want = {}, set()
    for event, ts, message, _ in sorted(taps, key=lambda t: (t[1], t[0])):
        card, mac = message.rstrip(">").split("<")
        if card and venue.get(mac):
            before = last.get(card)
            if before and before[2] != venue[mac] and ts - before[1] <= timedelta(minutes=30):
                want.add((event, before[0]))
            last[card] = event, ts, venue[mac]
    got = audit.cloned_cards(df, devices, block_rows=block_rows).select("event_id", "previous_event_id").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_blocks_are_equal_in_rows_however_uneven_in_time(spark):
    """Almost all taps of a card fall into one second."""
    taps = spark.range(60_000).select(F.lit("{HOUSE}").alias("rfid"), F.col("id").alias("event_id"), F.when(F.col("id") < 59_000, F.lit(0)).otherwise(F.col("id") * 60)
                                      .alias("seconds")).withColumn("ts", F.timestamp_seconds("seconds"))
    rows = row_blocks(taps, ["rfid"], ["ts", "event_id"], target_rows=2000)
    sizes = [r["count"] for r in rows.groupBy("blk").count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 4000
    sums = running_sums(rows, ["rfid"], "blk", ["ts", "event_id"], {"upto": F.lit(1)})
    assert sums.where("upto != event_id + 1").isEmpty()
    assert with_previous(taps, ["rfid"], ["ts", "event_id"], ["event_id"], 2000).where("previous_event_id is distinct from nullif(event_id - 1, -1)").isEmpty()


def test_wallets_are_reconciled_with_both_ledgers(spark):
    """A retried top-up, a refund, a till row, deleted rows and an unregistered payer."""
    customers = spark.createDataFrame([(1, 130, None), (2, 0, 5), (3, 7, 0)], "id long, balance_main long, balance_bonus long")
    payments = spark.createDataFrame([(1, "a", 1, 100, 50, "NO"), (2, "a", 1, 100, 50, "NO"), (3, None, 2, 5, 0, "NO"), (4, None, 9, 40, 0, "NO"), (5, "b", 3, 9, 0, "YES")],
                                     "id long, guid string, customer_id long, main_amount long, bonus_amount long, is_deleted string")
    billing = spark.createDataFrame([(1, "x", 1, 20, 4, "NO", "NO"), (2, "x", 1, 20, 4, "NO", "NO"), (3, None, 1, 30, 4, "YES", "NO"), (4, None, 1, 150, 1, "NO", "NO"),
                                     (5, None, 2, 3, 4, None, "NO")],
                                    "id long, guid string, customer_id long, amount long, setup_id long, is_refund string, is_deleted string")
    got = {r.customer_id: tuple(r)[1:] for r in audit.wallet_reconciliation(customers, payments, billing).collect()}
    assert got == {1: (True, 150, 20, 130, 0), 2: (True, 5, 3, 5, 3), 3: (True, 0, 0, 7, 7), 9: (False, 40, 0, None, None)}


def test_retention_counts_a_customer_once_a_month(spark):
    """One payment is made late on 31 January, which is February at the venue."""
    paid = [(1, "2024-01-05 00:00"), (1, "2024-01-20 00:00"), (1, "2024-03-01 00:00"), (2, "2024-01-31 18:29"), (3, "2024-01-31 18:30"), (3, "2024-03-30 00:00")]
    df = spark.createDataFrame([(c, datetime.fromisoformat(t).replace(tzinfo=timezone.utc), "NO") for c, t in paid] + [(4, T0, "YES")],
                               "customer_id long, created_at timestamp, is_deleted string")
    got = sorted((str(r.cohort_month)[:7], r.months_since, r.customers, r.cohort_size, r.retention) for r in sales.customer_retention(df).collect())
    assert got == [("2024-01", 0, 2, 2, 1.0), ("2024-01", 2, 1, 2, 0.5), ("2024-02", 0, 1, 1, 1.0), ("2024-02", 1, 1, 1, 1.0)]


def test_period_summary_has_four_rows_without_data(spark):
    payments = spark.createDataFrame([], "customer_id long, recharge_amount long, created_at timestamp, is_deleted string")
    billing = spark.createDataFrame([], "amount long, log_game string, is_refund string, refund_at timestamp, created_at timestamp, is_deleted string")
    got = sales.period_summary(payments, billing, "2024-03-12").collect()
    assert sorted(r.period for r in got) == ["lastMonth", "thisMonth", "today", "yesterday"]
    assert all(tuple(r)[3:] == (0,) * 7 for r in got)
