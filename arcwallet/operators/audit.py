"""Checks that look for fraud and booking errors: double registrations, copied
cards, and wallets that disagree with the ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwallet.functions.groups import linked_groups
from arcwallet.functions.joins import broadcast_bounded, lowest_id_per_key
from arcwallet.functions.plays import is_live
from arcwallet.functions.scan import DEFAULT_BLOCK_ROWS, with_previous
from arcwallet.operators.taps import distinct_events, parse_taps

PHONE_DIGITS = 10       # country codes and leading zeros are left out
TILL_SETUP = 1
WHITE_SPACE = r"[\s\x0B\p{Z}]+"


def customer_keys(customers: DataFrame) -> DataFrame:
    """``id``, ``kind`` and ``value`` of everything that tells a person: card, phone, email."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    email = F.lower(F.regexp_replace("email", rf"^{WHITE_SPACE}|{WHITE_SPACE}$", ""))
    found = F.map_from_arrays(
        F.array(F.lit("card"), F.lit("phone"), F.lit("email")),
        F.array("rfid", F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))), email))
    return customers.select("id", F.explode(found).alias("kind", "value")).where("value != ''")


def linked_customers(customers: DataFrame) -> DataFrame:
    """Group customers who share a card, phone or email, directly or through others.

    Phones are equal if their last ten digits are, emails whatever their case;
    empty values link nobody.  One row per customer: its group's lowest id, the
    group's size and its joint balance.  Everyone with the same key is linked to
    the lowest id that has it, so a key that thousands share makes thousands of
    links, not all pairs.
    """
    keys = customer_keys(customers)
    first = keys.groupBy("kind", "value").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = linked_groups(keys.withColumnRenamed("id", "a").join(first, ["kind", "value"]).select("a", "b"))
    own = customers.select("id", (F.col("balance_main") + F.coalesce("balance_bonus", F.lit(0))).alias("balance"))
    own = own.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group_id", F.coalesce("group", "id"))
    joint = own.groupBy("group_id").agg(F.count("*").alias("members"), F.sum("balance").cast("bigint").alias("group_balance"))
    return own.select("id", "group_id").join(joint, "group_id").select("id", "group_id", "members", "group_balance")


def cloned_cards(taps: DataFrame, devices: DataFrame, minutes: int = 30, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Taps of a card whose tap before was at another venue, ``minutes`` ago at most.

    Nobody gets from one venue to another so fast: the card was copied.  A tap's
    venue is that of its reader; taps without card or venue are left out.  The
    tap before is found across task borders, so a card with very many taps is
    spread over as many tasks as it needs.
    """
    venues = lowest_id_per_key(devices.where("status = 'ACTIVE'").select("id", "device_mac", "center_code"), "device_mac")
    placed = (parse_taps(distinct_events(taps)).where("valid")
              .join(broadcast_bounded(venues.select("device_mac", "center_code").where("center_code is not null")), "device_mac")
              .select("event_id", "rfid", "ts", "center_code"))
    moves = with_previous(placed, ["rfid"], ["ts", "event_id"], ["event_id", "ts", "center_code"], block_rows)
    return moves.where((F.col("center_code") != F.col("previous_center_code"))
                       & (F.col("ts") <= F.col("previous_ts") + F.expr(f"interval {int(minutes)} minutes")))


def bookings(ledger: DataFrame, *columns: str) -> DataFrame:
    """Live rows with ``columns``; of a retried booking (same guid) only the lowest id counts."""
    once = [F.col("guid"), F.when(F.col("guid").isNull(), F.col("id")).alias("own")]
    return (ledger.where(is_live()).groupBy(*once).agg(F.min_by(F.struct(*columns), "id").alias("row")).select("row.*"))


def wallet_reconciliation(customers: DataFrame, payments: DataFrame, billing: DataFrame) -> DataFrame:
    """Compare every wallet with what its top-ups and plays should have left in it.

    ``difference`` is the wallet less credits plus charges: above 0 a booking was
    lost or credited twice, below 0 money is missing.  Refunded plays charge
    nothing, and the till's own billing rows repeat its payments.  Customer ids
    that only the ledgers know are listed as not registered.  All three tables
    are added up in one aggregate, so none is joined with another.
    """
    def amounts(rows: DataFrame, wallet: Column | None = None, credits: Column | None = None, charges: Column | None = None) -> DataFrame:
        return rows.select("customer_id", *(F.lit(None).cast("bigint").alias(n) if c is None else c.cast("bigint").alias(n)
                                            for n, c in (("wallet", wallet), ("credits", credits), ("charges", charges))))

    held = amounts(customers.withColumnRenamed("id", "customer_id"), wallet=F.col("balance_main") + F.coalesce("balance_bonus", F.lit(0)))
    paid = amounts(bookings(payments, "customer_id", "main_amount", "bonus_amount"), credits=F.col("main_amount") + F.col("bonus_amount"))
    played = bookings(billing, "customer_id", "amount", "setup_id", "is_refund").where(
        (F.col("setup_id") != TILL_SETUP) & ~F.coalesce(F.col("is_refund") == "YES", F.lit(False)))
    total = (held.unionAll(paid).unionAll(amounts(played, charges=F.col("amount"))).groupBy("customer_id")
             .agg(F.max("wallet").alias("wallet"), F.coalesce(F.sum("credits"), F.lit(0)).alias("credits"), F.coalesce(F.sum("charges"), F.lit(0)).alias("charges")))
    return total.select("customer_id", F.col("wallet").isNotNull().alias("registered"), "credits", "charges", "wallet",
                        (F.col("wallet") - F.col("credits") + F.col("charges")).alias("difference"))
