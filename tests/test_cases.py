"""Hand-made cases for the column logic, reports and wallet rules."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from arcwallet.functions.cards import mac_of, reader_reply, rfid_of
from arcwallet.functions.periods import in_period, local_day
from arcwallet.operators import billing as bill
from arcwallet.operators import customers as cust
from arcwallet.operators import games, orders, sales
from arcwallet.operators.debits import debit_wallets
from arcwallet.operators.venues import approx_daily_customers
from arcwallet.sources.tables import load
from tests.conftest import sample_dir


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_tap_message_parsing(spark):
    msgs = ["{TEST1234}<567890123>", "<567890123>{TEST1234}", "{}<1>", "}{A}<1>", "{A}<>",
            "{A}", "  {X}<9> \r\n", "{a{b}<c<d>", "", None]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    got = [(r.r, r.m) for r in df.select(rfid_of(F.col("message")).alias("r"),
                                         mac_of(F.col("message")).alias("m")).collect()]
    assert got == [("{TEST1234}", "567890123"), ("{TEST1234}", "567890123"), ("{}", "1"),
                   (None, "1"), ("{A}", None), ("{A}", None), ("{X}", "9"),
                   ("{a{b}", "c<d"), (None, None), (None, None)]


def test_scanner_text_to_card_keys(spark):
    scans = ["0000000255", " 12a3\r", "99999999999999999999", "abc", "", None,
             "9223372036854775807"]
    df = orders.normalize_cards(spark.createDataFrame([(s,) for s in scans], "card_scan string"))
    got = [(r.rfid, r.low32) for r in df.collect()]
    assert got == [("{FF}", "000000FF"), ("{7B}", "0000007B"), (None, None), (None, None),
                   (None, None), (None, None), ("{7FFFFFFFFFFFFFFF}", "FFFFFFFF")]


def test_tax_split(spark):
    df = spark.createDataFrame([(1, 1000), (2, 3000), (3, 1)], "id long, recharge_amount long")
    got = {r.id: (float(r.base), float(r.tax), float(r.tax_on_gross))
           for r in orders.tax_breakdown(df).collect()}
    assert got[1] == (847.46, 152.54, 180.0)
    assert got[2] == (2542.37, 457.63, 540.0)
    assert got[3] == (0.85, 0.15, 0.18)


def test_reader_replies(spark):
    rows = [("APPROVED", 70), ("APPROVED", 1500), ("DECLINED", 5), ("DECLINED", -5),
            ("ERROR", None)]
    df = spark.createDataFrame(rows, "decision string, balance long")
    got = [r[0] for r in df.select(reader_reply(F.col("decision"), F.col("balance"))).collect()]
    assert got == ["(@0070)", "(@01500)", "<@005>", "<@-005>", "@ERROR"]


def test_local_day_boundary(spark):
    df = spark.createDataFrame([(utc(2024, 1, 31, 18, 29, 59),), (utc(2024, 1, 31, 18, 30),)],
                               "ts timestamp")
    got = [r[0] for r in df.select(local_day("ts")).collect()]
    assert got == [date(2024, 1, 31), date(2024, 2, 1)]


def test_three_play_definitions(spark):
    df = spark.createDataFrame([(1, "VIP Lounge", "NO"), (2, "recharge race", "NO"),
                                (3, None, "NO"), (4, "", "NO"), (5, "Air Hockey", "YES")],
                               "id long, log_game string, is_refund string")
    got = {r.id: (r.rank_play, r.report_play, r.history_play)
           for r in bill.classify_billing(df).collect()}
    assert got == {1: (False, True, True), 2: (False, False, True), 3: (False, False, False),
                   4: (True, False, True), 5: (True, False, True)}


def _payments(spark, rows):
    return spark.createDataFrame(
        [(i, c, a, ts, "NO") for i, (c, a, ts) in enumerate(rows, start=1)],
        "id long, customer_id long, recharge_amount long, created_at timestamp, is_deleted string")


def test_week_over_week_uses_calendar_days(spark):
    # Local day 1 = 2024-03-01 (sales at 06:00 UTC fall on the same local day).
    p = _payments(spark, [(1, 100, utc(2024, 3, 1, 6)), (1, 150, utc(2024, 3, 8, 6)),
                          (1, 80, utc(2024, 3, 9, 6))])
    got = {r.local_day: (r.prev_sales, r.pct_change, r.trend)
           for r in sales.sales_week_over_week(p, "2024-03-01", "2024-03-31",
                                               "2024-03-12").collect()}
    assert got[date(2024, 3, 8)] == (100, 50.0, "up")
    assert got[date(2024, 3, 9)] == (None, None, "none")


def test_projection(spark):
    p = _payments(spark, [(1, 1000, utc(2024, 2, 1, 6))])
    assert sales.projected_sales(p, "2024-02-01").first()["projected"] == 1000.0
    assert sales.projected_sales(p, "2024-02-10").first()["projected"] == 2900.0


def test_latest_payment_decides_vip(spark):
    p = _payments(spark, [(7, 5000, utc(2024, 3, 2, 6)), (7, 300, utc(2024, 3, 3, 6))])
    r = cust.customer_report(p.withColumn("name", F.lit("A")).withColumn("phone", F.lit("1"))
                             .withColumn("pre_amount", F.lit(0)).withColumn("bonus_amount", F.lit(0)),
                             "2024-03-01", "2024-03-31", "2024-03-12").first()
    assert (r.is_vip, r.high_value, r.premium, r.total_spent) == (False, True, False, 5300)


def test_dashboard_growth_truncates_toward_zero(spark):
    rows = []
    for n in range(3):                       # 3 customers yesterday, 2 today
        rows.append((n, 100, utc(2024, 3, 11, 6)))
    for n in range(2):
        rows.append((10 + n, 50, utc(2024, 3, 12, 6)))
    d = sales.dashboard(_payments(spark, rows), "2024-03-12").first()
    assert d.daily_customer_growth == -33
    assert d.sales_growth == -66             # 100 vs 300
    empty = sales.dashboard(_payments(spark, [(1, 5, utc(2024, 3, 12, 6))]), "2024-03-12").first()
    assert empty.sales_growth == 0 and empty.today_sales == 5


def test_growth_example_100_to_129(spark):
    rows = [(n, 1, utc(2024, 3, 11, 6)) for n in range(100)]
    rows += [(1000 + n, 1, utc(2024, 3, 12, 6)) for n in range(129)]
    d = sales.dashboard(_payments(spark, rows), "2024-03-12").first()
    assert d.daily_customer_growth == 29 and d.sales_growth == 29


def test_performance_tiers(spark):
    def tiers(revs):
        df = spark.createDataFrame([(f"g{i}", "T", 1, 1, r) for i, r in enumerate(revs)],
                                   "game_name string, device_type string, price long, "
                                   "sessions long, revenue long")
        return [r.tier for r in games.game_performance(df).orderBy(F.col("revenue").desc())
                .collect()]
    assert tiers([80, 20]) == ["Top Performer", "Needs Attention"]
    assert tiers([50, 30, 20]) == ["Good", "Average", "Needs Attention"]
    assert tiers([0, 0]) == ["Average", "Average"]


@pytest.mark.parametrize("main,bonus,price,expect", [
    (100, 50, 100, (0, 50)), (30, 100, 50, (-1, 81)), (-5, 100, 50, (-1, 46))])
def test_debit_rule(spark, main, bonus, price, expect):
    plays = spark.createDataFrame([(1, 9, price, utc(2024, 3, 1))],
                                  "id long, customer_id long, price long, created_at timestamp")
    customers = spark.createDataFrame([(9, main, bonus)],
                                      "id long, balance_main long, balance_bonus long")
    r = debit_wallets(plays, customers).first()
    assert (r.main_after, r.bonus_after) == expect
    assert r.main_debited + r.bonus_debited == price


def test_per_venue_figures_add_up_to_the_whole(spark):
    payments = load(spark, sample_dir("sf0.01"), "payments")
    whole = sales.sales_kpis(payments, "2024-03-12").first().asDict()
    per = sales.sales_kpis(payments, "2024-03-12", by=["center_code"]).drop("center_code")
    summed = per.agg(*[F.sum(c).alias(c) for c in per.columns]).first().asDict()
    assert summed == whole
    d = sales.dashboard(payments, "2024-03-12", by=["center_code"])
    assert d.count() == payments.select("center_code").distinct().count()
    assert d.agg(F.sum("today_sales")).first()[0] == whole["today"]


def test_dashboard_figures_from_daily_table(spark):
    payments = load(spark, sample_dir("sf0.01"), "payments")
    daily = (payments.filter(F.col("is_deleted") == "NO")
             .groupBy(local_day("created_at").alias("local_day"), "customer_id")
             .agg(F.count(F.lit(1)).alias("transactions"), F.sum("recharge_amount").alias("sales")))
    got = sales.kpis_from_daily(daily, "2024-03-12").first().asDict()
    kpis = sales.sales_kpis(payments, "2024-03-12").first().asDict()
    counts = sales.customer_kpis(payments, "2024-03-12").first().asDict()
    assert {k: got[k] for k in kpis} == kpis
    assert {k: got[f"{k}_customers"] for k in counts} == counts
    assert got["projected"] == sales.projected_sales(payments, "2024-03-12").first()["projected"]


def test_order_checks_treat_unicode_spaces_as_blank(spark):
    # Made-up till orders for the test.
    rows = [(1, "12", "\u00a0\u2003", None, 100), (2, "12", "\t", None, 100), (3, "12", " x ", None, 100),
            (4, "", "A", 500, None), (5, "12", "A", None, 0), (6, "12", "A", 0, None)]
    df = spark.createDataFrame(rows, "event_id long, card_scan string, name string, "
                                     "package_amount long, amount long")
    got = {r.event_id: r.reason for r in orders.validate_recharges(df).collect()}
    assert got == {1: "NO_NAME", 2: "NO_NAME", 3: None, 4: "NO_CARD", 5: "NO_AMOUNT", 6: None}


def test_approximate_daily_customers_stay_within_bounds(spark):
    payments = load(spark, sample_dir("sf0.1"), "payments")
    approx = approx_daily_customers(payments)
    exact = (payments.filter(F.col("is_deleted") == "NO")
             .groupBy("center_code", local_day("created_at").alias("local_day"))
             .agg(F.countDistinct("customer_id").alias("exact")))
    rows = approx.join(exact, ["center_code", "local_day"], "full_outer").collect()
    assert rows and all(r.customers is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact <= 100:
            assert r.customers == r.exact
        else:
            assert abs(r.customers - r.exact) <= 0.05 * r.exact


def test_approximate_daily_customers_on_large_groups(spark):
    n = 50_000
    big = (spark.range(n).select(F.col("id").alias("customer_id"))
           .withColumn("center_code", F.when(F.col("customer_id") % 5 == 0, "C2").otherwise("C1"))
           .withColumn("created_at", F.lit(utc(2024, 3, 1, 6)).cast("timestamp"))
           .withColumn("is_deleted", F.lit("NO")))
    got = {r.center_code: r.customers for r in approx_daily_customers(big).collect()}
    for center, exact in (("C1", n * 4 // 5), ("C2", n // 5)):
        assert abs(got[center] - exact) <= 0.05 * exact


def test_top_games_per_venue(spark):
    billing = load(spark, sample_dir("sf0.01"), "billing")
    per = bill.top_games(billing, "2024-03-12", k=3, by=["center_code"]).collect()
    assert per and all(1 <= r["rank"] <= 3 for r in per)
    for center in {r.center_code for r in per}:
        mine = sorted((r["rank"], -r.revenue, r.log_game) for r in per if r.center_code == center)
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1))
        assert [m[1] for m in mine] == sorted(m[1] for m in mine)
    whole = bill.top_games(billing, "2024-03-12", k=5).collect()
    assert [r["rank"] for r in whole] == list(range(1, len(whole) + 1))


def test_period_presets(spark):
    # Instants around local midnights at +05:30 (18:30 UTC the day before).
    rows = [(1, utc(2024, 3, 11, 18, 29, 59)), (2, utc(2024, 3, 11, 18, 30)),
            (3, utc(2024, 3, 10, 18, 30)), (4, utc(2024, 2, 29, 18, 29)),
            (5, utc(2024, 1, 31, 18, 30)), (6, utc(2024, 3, 12, 18, 30))]
    df = spark.createDataFrame(rows, "id long, created_at timestamp")

    def ids(period, **kw):
        return sorted(r.id for r in in_period(df, period, as_of="2024-03-12", **kw).collect())
    assert ids("today") == [2]
    assert ids("yesterday") == [1, 3]
    assert ids("this_month") == [1, 2, 3]
    assert ids("last_month") == [4, 5]
    assert ids("custom", start="2024-02-29", end="2024-03-12") == [1, 2, 3, 4]
    assert ids("today", tz="UTC") == [6]


def test_per_venue_billing_figures_add_up(spark):
    billing = load(spark, sample_dir("sf0.01"), "billing")
    whole = bill.billing_kpis(billing, "2024-03-12").first().asDict()
    per = bill.billing_kpis(billing, "2024-03-12", by=["center_code"]).drop("center_code")
    summed = per.agg(*[F.sum(c).alias(c) for c in per.columns]).first().asDict()
    for k in whole:
        if k == "projected":
            assert abs(summed[k] - whole[k]) < 1e-6 * max(1.0, abs(whole[k]))
        else:
            assert summed[k] == whole[k]
    revenue = bill.play_revenue(billing, "2024-03-12", by=["center_code"])
    assert (revenue.agg(F.sum("revenue")).first()[0]
            == bill.play_revenue(billing, "2024-03-12").first()["revenue"])
