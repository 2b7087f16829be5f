"""Refund report: refunded plays in a period and their footer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwallet.functions.joins import broadcast_bounded
from arcwallet.functions.periods import VENUE_TZ, as_date, local_midnight, on_days
from arcwallet.functions.plays import is_live, refundable_play
from arcwallet.functions.scan import DEFAULT_BLOCK_ROWS, blocks_for, running_sums
from arcwallet.session import checkpoint_root

LARGE_REFUND = 1000


def refund_report(billing: DataFrame, start, end, as_of, tz: str = VENUE_TZ) -> DataFrame:
    """Live refunded rows whose refund time or creation time is in range.

    The disjunction cannot prune on either column alone, so it is one pass
    over the live refunded rows.  Large: amount > 1000; recent: refunded at
    or after local midnight of ``as_of - 1``.  Newest refund first.
    """
    recent_from = local_midnight(as_date(as_of) - timedelta(days=1), tz)
    rows = billing.filter(is_live() & (F.col("is_refund") == "YES")
                          & (on_days("refund_at", start, end, tz)
                             | on_days("created_at", start, end, tz)))
    return (rows.select("id", "customer_id", "amount", "created_at", "refund_at", "refund_by",
                        (F.col("amount") > LARGE_REFUND).alias("is_large"),
                        F.coalesce(F.col("refund_at") >= F.lit(recent_from),
                                   F.lit(False)).alias("is_recent"))
            .orderBy(F.col("refund_at").desc_nulls_last(), F.col("created_at").desc()))


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Count, distinct customers, total and mean refunded amount (one row)."""
    n = F.count(F.lit(1)).cast("bigint")
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint")
    return refunds.agg(n.alias("refunds"),
                       F.countDistinct("customer_id").cast("bigint").alias("customers"),
                       total.alias("total"),
                       F.when(n > 0, total.cast("double") / n.cast("double"))
                       .otherwise(F.lit(0.0)).alias("mean"))


def refund_decisions(requests: DataFrame, billing: DataFrame, customers: DataFrame,
                     block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide staff refund requests and sequence the credits per customer.

    Only the earliest request per billing id (by ``ts, event_id``) can apply,
    and only to a live, unrefunded play.  A customer's applied refunds credit
    the full amount to main in ``(ts, event_id)`` order, starting from the
    main balance of the lowest customers row with that id (0 if missing).
    Returns ``(applied, not_applied)``; the latter lists every other request
    with a reason, whether its billing row is ``known`` and whether it is
    ``repeated`` (an earlier request names the same row).  Refunded rows are no longer
    refundable, so applying the same requests again changes nothing.

    Billing is read once, for the requested rows alone.
    """
    checkpoint_root(requests.sparkSession)
    first = requests.groupBy("billing_id").agg(F.min_by("event_id", F.struct("ts", "event_id")).alias("_first"))
    named = broadcast_bounded(first.withColumnRenamed("billing_id", "id"))
    plays = (billing.where("id is not null").join(named, "id")
             .select(F.col("id").alias("billing_id"), "customer_id", "amount", F.coalesce(
                 is_live() & (F.col("is_refund") == "NO") & refundable_play(), F.lit(False)).alias("_ok")))
    matched = (requests.join(first, "billing_id").join(plays, "billing_id", "left")
               .withColumn("known", F.col("_ok").isNotNull()).withColumn("repeated", F.col("event_id") != F.col("_first"))
               .withColumn("_ok", F.coalesce("_ok", F.lit(False)) & ~F.col("repeated")).checkpoint(eager=True))
    reason = (F.when(F.col("repeated"), "REPEATED").when(~F.col("known"), "UNKNOWN_BILLING").otherwise("NOT_REFUNDABLE"))
    not_applied = matched.where("not _ok").select("event_id", "ts", "billing_id", "refund_by", "known", "repeated", reason.alias("reason"))
    good = matched.where("_ok").select("billing_id", "event_id", "ts", "refund_by", "customer_id", "amount")
    opening = (customers.groupBy("id")
               .agg(F.min_by("balance_main", F.col("id")).alias("main0"),
                    F.min_by("balance_bonus", F.col("id")).alias("bonus0"))
               .withColumnRenamed("id", "customer_id"))
    good = good.join(opening, "customer_id", "left")
    blocked, split = blocks_for(good, ["customer_id"], "ts", "blk",
                                block_rows or DEFAULT_BLOCK_ROWS)
    seq = running_sums(blocked, ["customer_id"], "blk", ["ts", "event_id"],
                       {"prior": "amount"}, inclusive=False, one_block=not split)
    applied = (seq.withColumn("main_before", (F.coalesce("main0", F.lit(0)) + F.col("prior"))
                              .cast("bigint"))
               .withColumn("main_after", (F.col("main_before") + F.col("amount")).cast("bigint"))
               .select("billing_id", "customer_id", "amount", F.col("ts").alias("refund_at"),
                       "refund_by", "main_before", "main_after", "bonus0", "event_id"))
    return applied, not_applied


def refunded_billing(billing: DataFrame, applied: DataFrame) -> DataFrame:
    """Billing rows with applied refunds marked, timed and balanced."""
    a = applied.select(F.col("billing_id").alias("_bid"), F.col("refund_at").alias("_at"),
                       F.col("refund_by").alias("_by"), F.col("main_before").alias("_mb"),
                       F.col("main_after").alias("_ma"), F.col("bonus0").alias("_bonus"))
    j = billing.join(a, billing["id"] == F.col("_bid"), "left")
    hit = F.col("_bid").isNotNull()
    bonus = F.coalesce(F.col("_bonus"), F.lit(0))
    changed = {"is_refund": F.lit("YES"), "refund_at": F.col("_at"), "refund_by": F.col("_by"),
               "customer_main_balance_before_refund": F.col("_mb"),
               "customer_main_balance_after_refund": F.col("_ma"),
               "customer_bonus_balance_before_refund": bonus,
               "customer_bonus_balance_after_refund": bonus}
    return j.select(*[F.when(hit, changed[c]).otherwise(F.col(c)).alias(c) if c in changed
                      else F.col(c) for c in billing.columns])


def refunded_customers(customers: DataFrame, applied: DataFrame) -> DataFrame:
    """Customer snapshot with each customer's refunds credited to main."""
    credit = (applied.groupBy("customer_id")
              .agg(F.sum("amount").cast("bigint").alias("_credit"),
                   F.max("refund_at").alias("_at")))
    j = customers.join(credit, customers["id"] == credit["customer_id"], "left")
    hit = F.col("_credit").isNotNull()
    return (j.withColumn("balance_main", F.when(hit, F.col("balance_main") + F.col("_credit"))
                         .otherwise(F.col("balance_main")))
            .withColumn("updated_at_dt", F.when(hit, F.col("_at")).otherwise(F.col("updated_at_dt")))
            .select(*customers.columns))
