"""Figures for many venues at once, keyed by ``center_code`` and local day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.functions.joins import broadcast_bounded, lowest_id_per_key
from arcwallet.functions.periods import (VENUE_TZ, as_date, local_day, local_midnight,
                                         offset_seconds, on_days)
from arcwallet.functions.plays import game_play, is_live, report_play
from arcwallet.operators.taps import distinct_events, parse_taps

# log2 of the HLL sketch width: about 0.8% relative standard error, while
# small groups stay in the sketch's exact coupon mode.
HLL_LG_CONFIG_K = 14


def venue_daily_summary(payments: DataFrame, billing: DataFrame,
                        tz: str = VENUE_TZ) -> DataFrame:
    """Per venue and local day: top-ups, top-up sales, paying customers, plays
    and play revenue.

    Each ledger is aggregated on its own (partial aggregation before the
    shuffle); the two small per-day tables are then joined by a full outer
    join on ``(center_code, local_day)``.
    """
    keys = ["center_code", "local_day"]
    pay = (payments.filter(is_live())
           .withColumn("local_day", local_day("created_at", tz))
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).cast("bigint").alias("topups"),
                F.coalesce(F.sum("recharge_amount"), F.lit(0)).cast("bigint").alias("topup_sales"),
                F.countDistinct("customer_id").cast("bigint").alias("paying_customers")))
    plays = (billing.filter(is_live() & report_play())
             .withColumn("local_day", local_day("created_at", tz))
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).cast("bigint").alias("plays"),
                  F.sum("amount").cast("bigint").alias("play_revenue")))
    p, b = pay.alias("p"), plays.alias("b")
    cond = (F.col("p.center_code").eqNullSafe(F.col("b.center_code"))
            & (F.col("p.local_day") == F.col("b.local_day")))
    out = p.join(b, cond, "full_outer")
    return out.select(
        F.coalesce("p.center_code", "b.center_code").alias("center_code"),
        F.coalesce("p.local_day", "b.local_day").alias("local_day"),
        F.coalesce("topups", F.lit(0)).cast("bigint").alias("topups"),
        F.coalesce("topup_sales", F.lit(0)).cast("bigint").alias("topup_sales"),
        F.coalesce("paying_customers", F.lit(0)).cast("bigint").alias("paying_customers"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("play_revenue", F.lit(0)).cast("bigint").alias("play_revenue"))


def approx_daily_customers(payments: DataFrame, tz: str = VENUE_TZ,
                           lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct paying customers per venue and local day.

    Uses mergeable HyperLogLog sketches: each task builds one sketch per
    group and only sketches cross the shuffle, never (group, customer)
    pairs.  Null customer ids are not counted.
    """
    return (payments.filter(is_live())
            .withColumn("local_day", local_day("created_at", tz))
            .groupBy("center_code", "local_day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .cast("bigint").alias("customers")))


def game_refund_rates(billing: DataFrame, start, end, tz: str = VENUE_TZ) -> DataFrame:
    """Per game name: plays, refunded plays, refund rate and refunded amount.

    Refunds are requested when a machine misbehaves, so a high rate points at
    a game that needs service.  Plays are live rows with a game name (top-ups
    excluded) created on local days ``start``..``end``.
    """
    refunded = F.coalesce(F.col("is_refund") == "YES", F.lit(False))
    plays = billing.filter(on_days("created_at", start, end, tz) & is_live() & game_play())
    per = plays.groupBy("log_game").agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.count(F.when(refunded, F.lit(1))).cast("bigint").alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("amount"))), F.lit(0)).cast("bigint")
        .alias("refunded_amount"))
    return per.withColumn("refund_rate", F.col("refunded").cast("double") / F.col("plays"))


def last_activity(billing: DataFrame, payments: DataFrame, before) -> DataFrame:
    """Latest live play or top-up of each customer strictly before ``before``."""
    def acts(df):
        return (df.filter(is_live() & (F.col("created_at") < F.lit(before)))
                .select("customer_id", "created_at"))
    return (acts(billing).unionByName(acts(payments)).groupBy("customer_id")
            .agg(F.max("created_at").alias("last_activity")))


def dormant_balances(customers: DataFrame, billing: DataFrame, payments: DataFrame, as_of,
                     days: int = 30, tz: str = VENUE_TZ) -> DataFrame:
    """Outstanding prepaid balances per venue, and the part held on dormant cards.

    A card with a positive wallet (main + bonus) is dormant when it had no
    live play or top-up in the ``days`` local days up to and including
    ``as_of``.  One row per ``center_code`` of the customer.
    """
    d = as_date(as_of)
    until = local_midnight(d + timedelta(days=1), tz)
    since = local_midnight(d - timedelta(days=days - 1), tz)
    wallets = (customers.groupBy("id")
               .agg(F.min(F.struct("center_code", "balance_main", "balance_bonus")).alias("c"))
               .select("id", "c.center_code",
                       (F.col("c.balance_main") + F.coalesce("c.balance_bonus", F.lit(0)))
                       .alias("balance"))
               .filter(F.col("balance") > 0))
    seen = last_activity(billing, payments, until)
    j = wallets.join(seen, wallets["id"] == seen["customer_id"], "left")
    dormant = F.col("last_activity").isNull() | (F.col("last_activity") < F.lit(since))
    return j.groupBy("center_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("cards"),
        F.sum("balance").cast("bigint").alias("outstanding"),
        F.count(F.when(dormant, F.lit(1))).cast("bigint").alias("dormant_cards"),
        F.coalesce(F.sum(F.when(dormant, F.col("balance"))), F.lit(0)).cast("bigint")
        .alias("dormant_outstanding"))


def hourly_tap_load(taps: DataFrame, devices: DataFrame, tz: str = VENUE_TZ) -> DataFrame:
    """Reader load: taps and distinct cards per venue and local hour of day.

    Well-formed taps (resends once) are attributed to the venue of the
    lowest-id device with their MAC; taps of unknown readers form the venue
    ``UNKNOWN``.
    """
    valid = parse_taps(distinct_events(taps)).filter(F.col("valid"))
    venue = broadcast_bounded(lowest_id_per_key(devices.select("id", "device_mac",
                                                                "center_code"), "device_mac")
                              .select("device_mac", "center_code"))
    hour = F.floor(F.pmod(F.unix_seconds("ts") + F.lit(offset_seconds(tz)), F.lit(86400))
                   / 3600).cast("int")
    return (valid.join(venue, "device_mac", "left")
            .select(F.coalesce("center_code", F.lit("UNKNOWN")).alias("center_code"),
                    hour.alias("local_hour"), "rfid")
            .groupBy("center_code", "local_hour")
            .agg(F.count(F.lit(1)).cast("bigint").alias("taps"),
                 F.countDistinct("rfid").cast("bigint").alias("cards")))


def refunds_by_staff(billing: DataFrame, start, end, tz: str = VENUE_TZ) -> DataFrame:
    """Refund audit: per staff member, refunds granted, amount and customers.

    Counts live refunded rows whose refund time falls on a local day of the
    range; ``refund_by`` is compared exactly (null is its own group).
    """
    rows = billing.filter(is_live() & (F.col("is_refund") == "YES")
                          & on_days("refund_at", start, end, tz))
    return rows.groupBy("refund_by").agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"))


def package_mix(payments: DataFrame, start, end, tz: str = VENUE_TZ) -> DataFrame:
    """Top-up mix per venue: count and revenue per top-up amount, and its share
    of the venue's top-up revenue over local days ``start``..``end``.

    The share is a window over the small per-(venue, amount) aggregate.
    """
    live = payments.filter(on_days("created_at", start, end, tz) & is_live()
                           & F.col("recharge_amount").isNotNull())
    per = (live.groupBy("center_code", F.col("recharge_amount").alias("amount"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("topups"),
                F.sum("recharge_amount").cast("bigint").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("center_code"))
    return per.withColumn("share", F.when(total > 0, F.col("revenue") / total * 100.0))
