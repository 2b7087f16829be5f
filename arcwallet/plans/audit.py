"""Runnable checks for fraud and booking errors, each with its result in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwallet.operators import audit
from arcwallet.plans.taps import DISTINCT_TAPS_SQL, MAC_SQL, RFID_SQL
from arcwallet.sources.tables import load


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.linked_customers(load(spark, tables_dir, "customers"))


LINKED_CUSTOMERS_SQL = r"""
WITH RECURSIVE
  k AS (SELECT id, 'card' AS kind, rfid AS value FROM customers WHERE rfid <> ''
        UNION ALL SELECT id, 'phone', right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM customers
                  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
        UNION ALL SELECT id, 'email', lower(trim(email)) FROM customers WHERE trim(email) <> ''),
  links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM k x JOIN k y ON x.kind = y.kind AND x.value = y.value),
  reach AS (SELECT id AS a, id AS b FROM customers
            UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
  g AS (SELECT a AS id, min(b) AS group_id FROM reach GROUP BY a)
SELECT id, group_id, count(*) OVER w AS members,
       CAST(sum(balance_main + COALESCE(balance_bonus, 0)) OVER w AS BIGINT) AS group_balance
FROM g JOIN customers USING (id) WINDOW w AS (PARTITION BY group_id)
"""


def cloned_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.cloned_cards(load(spark, tables_dir, "taps"), load(spark, tables_dir, "devices"))


CLONED_CARDS_SQL = f"""
WITH d AS (SELECT device_mac, arg_min({{'c': center_code}}, id).c AS center_code FROM devices
           WHERE status = 'ACTIVE' GROUP BY device_mac),
     t AS (SELECT event_id, ts, {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac FROM {DISTINCT_TAPS_SQL}),
     p AS (SELECT event_id, rfid, ts, center_code, lag(event_id) OVER w AS previous_event_id,
                  lag(ts) OVER w AS previous_ts, lag(center_code) OVER w AS previous_center_code
           FROM t JOIN d USING (device_mac) WHERE rfid IS NOT NULL AND center_code IS NOT NULL
           WINDOW w AS (PARTITION BY rfid ORDER BY ts, event_id))
SELECT * FROM p WHERE center_code <> previous_center_code AND ts <= previous_ts + INTERVAL 30 MINUTE
"""


def wallet_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.wallet_reconciliation(load(spark, tables_dir, "customers"), load(spark, tables_dir, "payments"),
                                       load(spark, tables_dir, "billing"))


_ONCE_SQL = "is_deleted = 'NO' QUALIFY guid IS NULL OR id = min(id) OVER (PARTITION BY guid)"

WALLET_RECONCILIATION_SQL = f"""
WITH p AS (SELECT customer_id, CAST(sum(main_amount + bonus_amount) AS BIGINT) AS credits
           FROM (SELECT * FROM payments WHERE {_ONCE_SQL}) GROUP BY 1),
     b AS (SELECT customer_id, CAST(sum(amount) AS BIGINT) AS charges
           FROM (SELECT * FROM billing WHERE {_ONCE_SQL})
           WHERE setup_id <> 1 AND is_refund IS DISTINCT FROM 'YES' GROUP BY 1),
     c AS (SELECT id AS customer_id, balance_main + COALESCE(balance_bonus, 0) AS wallet FROM customers)
SELECT customer_id, wallet IS NOT NULL AS registered, COALESCE(credits, 0) AS credits, COALESCE(charges, 0) AS charges,
       wallet, wallet - COALESCE(credits, 0) + COALESCE(charges, 0) AS difference
FROM c FULL JOIN p USING (customer_id) FULL JOIN b USING (customer_id)
"""
