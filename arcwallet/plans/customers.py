"""Runnable customer reports, histories, profiles and till lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.operators import customers as cust
from arcwallet.plans.games import HISTORY_PLAY_SQL
from arcwallet.plans.sales import IN_RANGE_SQL
from arcwallet.plans.window import DEFAULT_WINDOW, ReportWindow
from arcwallet.sources.tables import load


def customers_by_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.customers_by_status(load(spark, tables_dir, "customers"))


CUSTOMERS_BY_STATUS_SQL = "SELECT status, COUNT(*) AS customers FROM customers GROUP BY status"


def active_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.active_customers(load(spark, tables_dir, "customers"))


ACTIVE_CUSTOMERS_SQL = "SELECT id, name, rfid FROM customers WHERE status = 'ACTIVE'"


def low_balance_customers_report(spark: SparkSession, tables_dir: str,
                                 minimum: int = 100) -> DataFrame:
    return cust.low_balance_customers(load(spark, tables_dir, "customers"), minimum)


LOW_BALANCE_CUSTOMERS_SQL = """
SELECT id, name, balance_main, balance_bonus FROM customers WHERE balance_main < 100
"""


def payment_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.payment_history(load(spark, tables_dir, "payments"),
                                load(spark, tables_dir, "customers"))


PAYMENT_HISTORY_SQL = """
SELECT id, customer_id, created_at, recharge_amount,
       CASE WHEN recharge_amount > 0
            THEN 'Package Recharge - Rs ' || CAST(recharge_amount AS VARCHAR)
            ELSE 'Payment' END AS description,
       'COMPLETED' AS status
FROM payments
WHERE is_deleted = 'NO' AND customer_id IN (SELECT id FROM customers)
"""


def billing_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.billing_history(load(spark, tables_dir, "billing"),
                                load(spark, tables_dir, "customers"))


BILLING_HISTORY_SQL = """
SELECT id, customer_id, log_game, amount, is_refund, created_at FROM billing
WHERE is_deleted = 'NO' AND customer_id IN (SELECT id FROM customers)
"""


def game_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.game_history(load(spark, tables_dir, "billing"),
                             load(spark, tables_dir, "customers"))


GAME_HISTORY_SQL = f"""
SELECT id, customer_id, log_game, amount, created_at,
       CASE WHEN is_refund = 'YES' THEN 'REFUNDED' ELSE 'COMPLETED' END AS status,
       CAST(CASE WHEN token_earn > 0 THEN token_earn ELSE 0 END AS BIGINT) AS tokens,
       NOT COALESCE(is_refund = 'YES', FALSE) AS refundable
FROM billing
WHERE is_deleted = 'NO' AND {HISTORY_PLAY_SQL} AND customer_id IN (SELECT id FROM customers)
"""

# Latest live, unrefunded history play per customer.
_LAST_GAME_SQL = f"""
SELECT customer_id, arg_max(log_game, (created_at, id)) AS last_game FROM billing
WHERE is_deleted = 'NO' AND is_refund = 'NO' AND {HISTORY_PLAY_SQL}
GROUP BY customer_id
"""


def customer_profiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.customer_profiles(load(spark, tables_dir, "customers"),
                                  load(spark, tables_dir, "billing"))


CUSTOMER_PROFILES_SQL = f"""
SELECT c.id, CAST(c.balance_main + COALESCE(c.balance_bonus, 0) AS BIGINT) AS total_balance,
       CAST(COALESCE(c.total_token, 0) AS BIGINT) AS tickets,
       CASE WHEN c.is_vip = 1 THEN 'VIP Customer' ELSE 'Regular' END AS label,
       c.last_activity, COALESCE(l.last_game, 'No games played') AS last_game
FROM customers c LEFT JOIN ({_LAST_GAME_SQL}) l ON l.customer_id = c.id
"""


def customer_lookup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the phone numbers given on till orders to customer profiles."""
    keys = load(spark, tables_dir, "recharge_orders").select(F.col("phone").alias("key"))
    return cust.customer_lookup(keys, load(spark, tables_dir, "customers"),
                                load(spark, tables_dir, "billing"))


CUSTOMER_LOOKUP_SQL = f"""
WITH k AS (SELECT DISTINCT trim(phone) AS lookup_key FROM recharge_orders
           WHERE phone IS NOT NULL AND trim(phone) <> ''),
     m AS (
       SELECT k.lookup_key,
              COALESCE((SELECT min(id) FROM customers c WHERE c.phone = k.lookup_key),
                       (SELECT min(id) FROM customers c WHERE c.rfid = k.lookup_key))
                AS customer_id
       FROM k)
SELECT m.lookup_key, m.customer_id,
       CAST(c.balance_main + COALESCE(c.balance_bonus, 0) AS BIGINT) AS total_balance,
       CASE WHEN c.id IS NOT NULL THEN CAST(COALESCE(c.total_token, 0) AS BIGINT) END AS tickets,
       CASE WHEN c.id IS NULL THEN NULL WHEN c.is_vip = 1 THEN 'VIP Customer'
            ELSE 'Regular' END AS label,
       CASE WHEN c.id IS NULL THEN NULL ELSE COALESCE(l.last_game, 'No games played') END
         AS last_game
FROM m LEFT JOIN customers c ON c.id = m.customer_id
       LEFT JOIN ({_LAST_GAME_SQL}) l ON l.customer_id = c.id
"""


def customer_spend_report(spark: SparkSession, tables_dir: str,
                          window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return (cust.customer_spend(load(spark, tables_dir, "customers"),
                                load(spark, tables_dir, "payments"),
                                window.start, window.end, window.tz)
            .orderBy(F.col("total").desc(), "customer_id"))


CUSTOMER_SPEND_SQL = f"""
WITH live AS (SELECT * FROM payments WHERE is_deleted = 'NO'),
     firsts AS (SELECT customer_id, min(created_at) AS first_ever FROM live GROUP BY 1),
     r AS (SELECT customer_id, COUNT(*) AS payments,
                  CAST(COALESCE(SUM(recharge_amount), 0) AS BIGINT) AS total,
                  max(created_at) AS last_payment
           FROM live WHERE {IN_RANGE_SQL} GROUP BY 1)
SELECT r.customer_id, r.payments, r.total, r.last_payment, c.name, c.phone,
       (f.first_ever >= TIMESTAMPTZ '2024-01-31 18:30:00+00'
        AND f.first_ever < TIMESTAMPTZ '2024-03-31 18:30:00+00') AS is_new
FROM r JOIN customers c ON c.id = r.customer_id JOIN firsts f ON f.customer_id = r.customer_id
"""


def _report(spark, tables_dir, window):
    return cust.customer_report(load(spark, tables_dir, "payments"), window.start, window.end,
                                window.as_of, window.tz)


def customer_report_rows(spark: SparkSession, tables_dir: str,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per paying customer: spend, first and last payment, details, segments."""
    return _report(spark, tables_dir, window).orderBy(F.col("total_spent").desc(),
                                                      "customer_id")


def customer_report(spark: SparkSession, tables_dir: str,
                    window: ReportWindow = DEFAULT_WINDOW) -> tuple[DataFrame, DataFrame]:
    rows = _report(spark, tables_dir, window)
    return rows, cust.customer_totals(rows)


_CUSTOMER_ROWS_SQL = f"""
SELECT customer_id, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(recharge_amount), 0) AS BIGINT) AS total_spent,
       min(created_at) AS first_payment, max(created_at) AS last_payment,
       arg_max({{'name': name, 'phone': phone, 'pre': pre_amount, 'bonus': bonus_amount,
                 'amt': recharge_amount}}, (created_at, id)) AS l
FROM payments WHERE is_deleted = 'NO' AND {IN_RANGE_SQL}
GROUP BY customer_id
"""

CUSTOMER_REPORT_SQL = f"""
SELECT customer_id, transactions, total_spent, first_payment, last_payment,
       COALESCE(l.name, 'Unknown Customer') AS name, l.phone AS phone,
       CAST(l.pre AS BIGINT) AS main_balance, CAST(l.bonus AS BIGINT) AS bonus_balance,
       COALESCE(l.amt >= 3000, FALSE) AS is_vip,
       total_spent > 5000 AS high_value, total_spent > 10000 AS premium,
       last_payment >= TIMESTAMPTZ '2024-03-04 18:30:00+00' AS active,
       first_payment >= TIMESTAMPTZ '2024-02-10 18:30:00+00' AS new
FROM ({_CUSTOMER_ROWS_SQL})
"""


def customer_totals_report(spark: SparkSession, tables_dir: str,
                           window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return cust.customer_totals(_report(spark, tables_dir, window))


CUSTOMER_TOTALS_SQL = f"""
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE COALESCE(l.amt >= 3000, FALSE))
         AS vip_customers,
       CAST(COALESCE(SUM(transactions), 0) AS BIGINT) AS transactions,
       CAST(COALESCE(SUM(total_spent), 0) AS BIGINT) AS total_spent,
       CASE WHEN COUNT(*) > 0 THEN COALESCE(SUM(total_spent), 0)::DOUBLE / COUNT(*) ELSE 0.0 END
         AS mean_spent
FROM ({_CUSTOMER_ROWS_SQL})
"""
