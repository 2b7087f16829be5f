"""Debits of approved plays: main balance first, never below -1, bonus pays the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcwallet.functions.scan import DEFAULT_BLOCK_SECONDS, running_sum_and_max, time_block

def debit_wallets(plays: DataFrame, customers: DataFrame,
                  block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Charge approved plays in ``(created_at, id)`` order per customer.

    ``plays`` has ``id, customer_id, price, created_at``.  Each charge sets
    ``main' = max(main - price, -1)`` and lets the bonus pay the rest.  The
    whole sequence has a closed form: with ``P`` the running price sum and
    ``M`` its running maximum, ``main_k = max(main0 - P_k, M_k - P_k - 1)`` and
    ``bonus_k = main0 + bonus0 - P_k - main_k``, so it is a running sum and
    a running maximum computed in time blocks (no per-customer sequential
    pass).  Plays of unknown customers are skipped.
    """
    opening = (customers.groupBy("id")
               .agg(F.min_by(F.struct("balance_main", "balance_bonus"), F.col("id")).alias("c"))
               .select(F.col("id").alias("customer_id"),
                       F.col("c.balance_main").alias("main0"),
                       F.coalesce(F.col("c.balance_bonus"), F.lit(0)).cast("bigint").alias("bonus0")))
    p = (plays.join(opening, "customer_id", "inner")
         .withColumn("blk", time_block("created_at", block_seconds)))
    m = running_sum_and_max(p, ["customer_id"], "blk", ["created_at", "id"], "price",
                            "P", "M", "M_prev")

    def main_at(total_price, running_max):
        return F.greatest(F.col("main0") - total_price, running_max - total_price - F.lit(1))
    prev_P = F.col("P") - F.col("price")
    out = (m.withColumn("main_after", main_at(F.col("P"), F.col("M")))
           .withColumn("bonus_after", F.col("main0") + F.col("bonus0") - F.col("P")
                       - F.col("main_after"))
           .withColumn("main_before", F.when(F.col("M_prev").isNull(), F.col("main0"))
                       .otherwise(main_at(prev_P, F.col("M_prev"))))
           .withColumn("bonus_before", F.col("main0") + F.col("bonus0") - prev_P
                       - F.col("main_before"))
           .withColumn("main_debited", F.col("main_before") - F.col("main_after"))
           .withColumn("bonus_debited", F.col("bonus_before") - F.col("bonus_after")))
    return out.select("id", "customer_id", "main_before", "bonus_before", "main_debited",
                      "bonus_debited", "main_after", "bonus_after")
