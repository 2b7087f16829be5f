"""Customer reports, histories, profiles and lookups.

A lookup of one card or phone in the till becomes a join of a whole table of
keys against the customer snapshot.  Customers are never broadcast: the
snapshot grows with the business.  Per-customer figures are hash
aggregates (``max_by`` / ``min_by`` with a struct ordering key), which combine
map-side, so a very busy card costs one partial row per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwallet.functions.joins import lowest_id_per_key
from arcwallet.functions.periods import VENUE_TZ, as_date, local_midnight, on_days
from arcwallet.functions.plays import history_play, is_live

VIP_MIN_AMOUNT = 3000
HIGH_VALUE = 5000
PREMIUM = 10000
NO_GAMES = "No games played"


def customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct customer ids, so that repeated snapshot rows never multiply."""
    return customers.select(F.col("id").alias("customer_id")).distinct()


def payment_history(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Live payments of known customers with description and status labels."""
    live = payments.filter(is_live())
    known = live.join(customer_ids(customers), "customer_id", "left_semi")
    amt = F.col("recharge_amount")
    return (known.select(
        "id", "customer_id", "created_at", "recharge_amount",
        F.when(amt > 0, F.concat(F.lit("Package Recharge - Rs "), amt.cast("string")))
        .otherwise(F.lit("Payment")).alias("description"),
        F.when(F.col("is_deleted") == "YES", F.lit("DELETED"))
        .otherwise(F.lit("COMPLETED")).alias("status")))


def billing_history(billing: DataFrame, customers: DataFrame) -> DataFrame:
    """Live billing rows of known customers."""
    return (billing.filter(is_live())
            .join(customer_ids(customers), "customer_id", "left_semi")
            .select("id", "customer_id", "log_game", "amount", "is_refund", "created_at"))


def game_history(billing: DataFrame, customers: DataFrame) -> DataFrame:
    """Plays of known customers with status, tickets won and refundability."""
    plays = (billing.filter(is_live() & history_play())
             .join(customer_ids(customers), "customer_id", "left_semi"))
    refunded = F.coalesce(F.col("is_refund") == "YES", F.lit(False))
    return plays.select(
        "id", "customer_id", "log_game", "amount", "created_at",
        F.when(refunded, F.lit("REFUNDED")).otherwise(F.lit("COMPLETED")).alias("status"),
        F.when(F.col("token_earn") > 0, F.col("token_earn")).otherwise(F.lit(0))
        .cast("bigint").alias("tokens"),
        (~refunded).alias("refundable"))


def active_customers(customers: DataFrame) -> DataFrame:
    """Customers whose status is exactly ``ACTIVE``, by name."""
    return (customers.filter(F.col("status") == "ACTIVE")
            .select("id", "name", "rfid").orderBy("name", "id"))


def low_balance_customers(customers: DataFrame, minimum: int = 100) -> DataFrame:
    """Customers with ``balance_main < minimum``, lowest first."""
    return (customers.filter(F.col("balance_main") < F.lit(minimum))
            .select("id", "name", "balance_main", "balance_bonus")
            .orderBy("balance_main", "id"))


def customers_by_status(customers: DataFrame) -> DataFrame:
    """Customer count per stored status value (null is its own group)."""
    return (customers.groupBy("status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def last_game_played(billing: DataFrame) -> DataFrame:
    """Per customer, the game of the latest live, unrefunded history play."""
    plays = billing.filter(is_live() & (F.col("is_refund") == "NO") & history_play())
    return (plays.groupBy("customer_id")
            .agg(F.max_by("log_game", F.struct("created_at", "id")).alias("last_game")))


def customer_profiles(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Balance, tickets, VIP label, last activity and last game per customer."""
    one = (customers.groupBy("id")
           .agg(F.min(F.struct("balance_main", "balance_bonus", "total_token", "is_vip",
                               "last_activity")).alias("c"))
           .select("id", "c.*"))
    last = last_game_played(billing)
    return (one.join(last, one["id"] == last["customer_id"], "left")
            .select("id",
                    (F.col("balance_main") + F.coalesce("balance_bonus", F.lit(0)))
                    .cast("bigint").alias("total_balance"),
                    F.coalesce("total_token", F.lit(0)).cast("bigint").alias("tickets"),
                    F.when(F.col("is_vip") == 1, F.lit("VIP Customer"))
                    .otherwise(F.lit("Regular")).alias("label"),
                    "last_activity",
                    F.coalesce("last_game", F.lit(NO_GAMES)).alias("last_game")))


def resolve_customers(keys: DataFrame, customers: DataFrame, key_col: str = "key") -> DataFrame:
    """Match trimmed, non-blank keys on phone first, then on card id.

    Each match is the lowest-id customer with exactly that phone (or rfid).
    Both maps are de-duplicated per key before joining, so a shared phone
    never multiplies a key.
    """
    k = (keys.select(F.trim(F.col(key_col)).alias("lookup_key"))
         .filter(F.col("lookup_key").isNotNull() & (F.col("lookup_key") != ""))
         .distinct())
    by_phone = lowest_id_per_key(customers.select("id", "phone"), "phone")
    by_rfid = lowest_id_per_key(customers.select("id", "rfid"), "rfid")
    return (k.join(by_phone.select(F.col("phone").alias("lookup_key"),
                                   F.col("id").alias("phone_id")), "lookup_key", "left")
            .join(by_rfid.select(F.col("rfid").alias("lookup_key"),
                                 F.col("id").alias("rfid_id")), "lookup_key", "left")
            .select("lookup_key", F.coalesce("phone_id", "rfid_id").alias("customer_id")))


def customer_lookup(keys: DataFrame, customers: DataFrame, billing: DataFrame,
                    key_col: str = "key") -> DataFrame:
    """Resolved keys with the profile of the matched customer."""
    resolved = resolve_customers(keys, customers, key_col)
    profiles = customer_profiles(customers, billing)
    return (resolved.join(profiles, resolved["customer_id"] == profiles["id"], "left")
            .select("lookup_key", "customer_id", "total_balance", "tickets", "label",
                    "last_game"))


def customer_report(payments: DataFrame, start, end, as_of,
                    tz: str = VENUE_TZ) -> DataFrame:
    """Per paying customer: spend, first and last payment, latest details, flags.

    The latest payment by ``(created_at, id)`` supplies name, phone, balances
    and the VIP flag.  Segment flags: high value (> 5000), premium (> 10000),
    active (paid since local midnight of ``as_of - 7``) and new (first payment
    in the range since local midnight of ``as_of - 30``).
    """
    d = as_date(as_of)
    live = payments.filter(on_days("created_at", start, end, tz) & is_live())
    latest = F.max_by(F.struct("name", "phone", "pre_amount", "bonus_amount",
                               "recharge_amount"), F.struct("created_at", "id"))
    per = live.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("recharge_amount"), F.lit(0)).cast("bigint").alias("total_spent"),
        F.min("created_at").alias("first_payment"),
        F.max("created_at").alias("last_payment"),
        latest.alias("l"))
    report = per.select(
        "customer_id", "transactions", "total_spent", "first_payment", "last_payment",
        F.coalesce("l.name", F.lit("Unknown Customer")).alias("name"),
        F.col("l.phone").alias("phone"),
        F.col("l.pre_amount").cast("bigint").alias("main_balance"),
        F.col("l.bonus_amount").cast("bigint").alias("bonus_balance"),
        F.coalesce(F.col("l.recharge_amount") >= VIP_MIN_AMOUNT, F.lit(False)).alias("is_vip"))
    return customer_segments(report, d, tz)


def customer_segments(report: DataFrame, as_of, tz: str = VENUE_TZ) -> DataFrame:
    """Independent segment flags on the customer report."""
    d = as_date(as_of)
    active_from = local_midnight(d - timedelta(days=7), tz)
    new_from = local_midnight(d - timedelta(days=30), tz)
    return (report
            .withColumn("high_value", F.col("total_spent") > HIGH_VALUE)
            .withColumn("premium", F.col("total_spent") > PREMIUM)
            .withColumn("active", F.col("last_payment") >= F.lit(active_from))
            .withColumn("new", F.col("first_payment") >= F.lit(new_from)))


def customer_totals(report: DataFrame) -> DataFrame:
    """Footer of the customer report (mean spend is 0 when empty)."""
    n = F.count(F.lit(1)).cast("bigint")
    total = F.coalesce(F.sum("total_spent"), F.lit(0)).cast("bigint")
    return report.agg(
        n.alias("customers"),
        F.count(F.when(F.col("is_vip"), F.lit(1))).cast("bigint").alias("vip_customers"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        total.alias("total_spent"),
        F.when(n > 0, total.cast("double") / n.cast("double"))
        .otherwise(F.lit(0.0)).alias("mean_spent"))


def customer_spend(customers: DataFrame, payments: DataFrame, start, end,
                   tz: str = VENUE_TZ) -> DataFrame:
    """Registered customers' live payments in range, with contact details.

    One pass over live payments computes both the in-range figures and the
    all-time first payment (for the new-customer flag); the result joins the
    customer snapshot on ``id``.
    """
    in_range = on_days("created_at", start, end, tz)
    live = payments.filter(is_live())
    per = (live.groupBy("customer_id").agg(
        F.count(F.when(in_range, F.lit(1))).cast("bigint").alias("payments"),
        F.coalesce(F.sum(F.when(in_range, F.col("recharge_amount"))), F.lit(0))
        .cast("bigint").alias("total"),
        F.max(F.when(in_range, F.col("created_at"))).alias("last_payment"),
        F.min("created_at").alias("first_ever"))
        .filter(F.col("payments") > 0))
    lo_hi = on_days(F.col("first_ever"), start, end, tz)
    one = (customers.groupBy("id").agg(F.min(F.struct("name", "phone")).alias("c"))
           .select("id", "c.*"))
    return (per.join(one, per["customer_id"] == one["id"], "inner")
            .select("customer_id", "payments", "total", "last_payment", "name", "phone",
                    lo_hi.alias("is_new")))
