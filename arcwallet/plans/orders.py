"""Runnable order checks: card keys, validation, pricing and tax."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwallet.operators import orders as od
from arcwallet.operators.taps import distinct_events
from arcwallet.sources.tables import load

DISTINCT_ORDERS_SQL = "(SELECT DISTINCT ON (event_id) * FROM recharge_orders ORDER BY event_id)"
# Card number from scanner digits, in SQL.
CARD_NUMBER_SQL = "TRY_CAST(NULLIF(regexp_replace(card_scan, '[^0-9]', '', 'g'), '') AS BIGINT)"
# White space (ASCII and Unicode separators) at either end of a name, in SQL.
NAME_EDGE_SPACE_SQL = r"'^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$'"


def _orders(spark, tables_dir):
    return distinct_events(load(spark, tables_dir, "recharge_orders"))


def normalize_cards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return od.normalize_cards(_orders(spark, tables_dir)).select("event_id", "rfid", "low32")


NORMALIZE_CARDS_SQL = f"""
SELECT event_id, '{{' || upper(hex(n)) || '}}' AS rfid,
       lpad(upper(hex(n & 4294967295)), 8, '0') AS low32
FROM (SELECT event_id, {CARD_NUMBER_SQL} AS n FROM {DISTINCT_ORDERS_SQL})
"""


def tax_breakdown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return od.tax_breakdown(load(spark, tables_dir, "payments"))


TAX_BREAKDOWN_SQL = """
SELECT id, CAST(round(recharge_amount::DECIMAL(38,10) / 1.18, 2) AS DECIMAL(18,2)) AS base,
       CAST(round(CAST(round(recharge_amount::DECIMAL(38,10) / 1.18, 2) AS DECIMAL(18,2)) * 0.18, 2)
            AS DECIMAL(18,2)) AS tax,
       recharge_amount AS total,
       CAST(round(recharge_amount * 0.18, 2) AS DECIMAL(18,2)) AS tax_on_gross
FROM payments WHERE recharge_amount IS NOT NULL
"""


def validate_recharges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return od.validate_recharges(_orders(spark, tables_dir)).select("event_id", "accepted",
                                                                    "reason")


VALIDATE_RECHARGES_SQL = f"""
SELECT event_id, reason IS NULL AS accepted, reason FROM (
  SELECT event_id,
         CASE WHEN {CARD_NUMBER_SQL} IS NULL THEN 'NO_CARD'
              WHEN name IS NULL OR regexp_replace(name, {NAME_EDGE_SPACE_SQL}, '', 'g') = '' THEN 'NO_NAME'
              WHEN package_amount IS NULL AND COALESCE(amount <= 0, TRUE) THEN 'NO_AMOUNT'
         END AS reason
  FROM {DISTINCT_ORDERS_SQL})
"""


def price_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (od.price_orders(_orders(spark, tables_dir), load(spark, tables_dir, "packages"))
            .select("event_id", "amount", "bonus", "credit"))


PRICE_ORDERS_SQL = f"""
WITH o AS {DISTINCT_ORDERS_SQL},
     p AS (SELECT amount, arg_min(bonus_amount, id) AS bonus FROM packages GROUP BY amount)
SELECT event_id,
       CASE WHEN o.package_amount IS NOT NULL THEN o.package_amount ELSE o.amount END AS amount,
       CASE WHEN o.package_amount IS NOT NULL THEN COALESCE(p.bonus, 0) ELSE 0 END AS bonus,
       CASE WHEN o.package_amount IS NOT NULL THEN o.package_amount + COALESCE(p.bonus, 0)
            ELSE o.amount END AS credit
FROM o LEFT JOIN p ON p.amount = o.package_amount
"""
