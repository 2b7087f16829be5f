"""Runnable multi-venue summaries and the table loader check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.operators import venues
from arcwallet.plans.games import REPORT_PLAY_SQL
from arcwallet.plans.sales import IN_RANGE_SQL, LOCAL_DAY_SQL
from arcwallet.plans.taps import DISTINCT_TAPS_SQL, MAC_SQL, RFID_SQL
from arcwallet.plans.window import DEFAULT_WINDOW, ReportWindow
from arcwallet.sources.tables import load, table_row_counts


def venue_daily_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venues.venue_daily_summary(load(spark, tables_dir, "payments"),
                                      load(spark, tables_dir, "billing"))


VENUE_DAILY_SUMMARY_SQL = f"""
WITH p AS (SELECT center_code, {LOCAL_DAY_SQL} AS local_day, COUNT(*) AS topups,
                  CAST(COALESCE(SUM(recharge_amount), 0) AS BIGINT) AS topup_sales,
                  COUNT(DISTINCT customer_id) AS paying_customers
           FROM payments WHERE is_deleted = 'NO' GROUP BY 1, 2),
     b AS (SELECT center_code, {LOCAL_DAY_SQL} AS local_day, COUNT(*) AS plays,
                  CAST(SUM(amount) AS BIGINT) AS play_revenue
           FROM billing WHERE is_deleted = 'NO' AND {REPORT_PLAY_SQL} GROUP BY 1, 2)
SELECT COALESCE(p.center_code, b.center_code) AS center_code,
       COALESCE(p.local_day, b.local_day) AS local_day,
       COALESCE(p.topups, 0) AS topups, COALESCE(p.topup_sales, 0) AS topup_sales,
       COALESCE(p.paying_customers, 0) AS paying_customers,
       COALESCE(b.plays, 0) AS plays, COALESCE(b.play_revenue, 0) AS play_revenue
FROM p FULL OUTER JOIN b ON p.center_code IS NOT DISTINCT FROM b.center_code
                        AND p.local_day = b.local_day
"""


def approx_daily_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venues.approx_daily_customers(load(spark, tables_dir, "payments"))


def load_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the seven ledger and master tables, typed-loaded."""
    return table_row_counts(spark, tables_dir)


LOAD_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'billing', COUNT(*) FROM billing
UNION ALL SELECT 'games', COUNT(*) FROM games
UNION ALL SELECT 'setups', COUNT(*) FROM setups
UNION ALL SELECT 'devices', COUNT(*) FROM devices
UNION ALL SELECT 'packages', COUNT(*) FROM packages
"""


def game_refund_rates_report(spark: SparkSession, tables_dir: str,
                             window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Refund rate per game over the report window, highest rate first."""
    return (venues.game_refund_rates(load(spark, tables_dir, "billing"), window.start,
                                     window.end, window.tz)
            .select("log_game", "plays", "refunded", "refund_rate", "refunded_amount")
            .orderBy(F.col("refund_rate").desc(), "log_game"))


GAME_REFUND_RATES_SQL = f"""
SELECT log_game, COUNT(*) AS plays, COUNT(*) FILTER (WHERE is_refund = 'YES') AS refunded,
       (COUNT(*) FILTER (WHERE is_refund = 'YES'))::DOUBLE / COUNT(*) AS refund_rate,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_refund = 'YES'), 0) AS BIGINT)
         AS refunded_amount
FROM billing
WHERE is_deleted = 'NO' AND log_game IS NOT NULL AND log_game <> ''
  AND lower(log_game) NOT LIKE '%recharge%' AND lower(log_game) NOT LIKE '%package%'
  AND {IN_RANGE_SQL}
GROUP BY log_game
"""


def dormant_balances_report(spark: SparkSession, tables_dir: str,
                            window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Outstanding and dormant prepaid balances per venue as of the window's date."""
    return venues.dormant_balances(load(spark, tables_dir, "customers"),
                                   load(spark, tables_dir, "billing"),
                                   load(spark, tables_dir, "payments"), window.as_of, 30,
                                   window.tz)


DORMANT_BALANCES_SQL = """
WITH w AS (SELECT id, min({'c': center_code, 'm': balance_main, 'b': balance_bonus}) AS c
           FROM customers GROUP BY id),
     bal AS (SELECT id, c.c AS center_code, c.m + COALESCE(c.b, 0) AS balance FROM w
             WHERE c.m + COALESCE(c.b, 0) > 0),
     act AS (SELECT customer_id, max(created_at) AS last_activity FROM (
               SELECT customer_id, created_at FROM billing WHERE is_deleted = 'NO'
               UNION ALL SELECT customer_id, created_at FROM payments WHERE is_deleted = 'NO')
             WHERE created_at < TIMESTAMPTZ '2024-03-12 18:30:00+00' GROUP BY customer_id)
SELECT center_code, COUNT(*) AS cards, CAST(SUM(balance) AS BIGINT) AS outstanding,
       COUNT(*) FILTER (WHERE last_activity IS NULL
                        OR last_activity < TIMESTAMPTZ '2024-02-11 18:30:00+00') AS dormant_cards,
       CAST(COALESCE(SUM(balance) FILTER (WHERE last_activity IS NULL
                        OR last_activity < TIMESTAMPTZ '2024-02-11 18:30:00+00'), 0) AS BIGINT)
         AS dormant_outstanding
FROM bal LEFT JOIN act ON act.customer_id = bal.id
GROUP BY center_code
"""


def hourly_tap_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps and distinct cards per venue and local hour of day."""
    return venues.hourly_tap_load(load(spark, tables_dir, "taps"),
                                  load(spark, tables_dir, "devices"))


HOURLY_TAP_LOAD_SQL = f"""
WITH t AS (SELECT ts, {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac FROM {DISTINCT_TAPS_SQL}),
     v AS (SELECT * FROM t WHERE rfid IS NOT NULL AND device_mac IS NOT NULL),
     d AS (SELECT device_mac, arg_min(center_code, id) AS center_code FROM devices
           WHERE device_mac IS NOT NULL GROUP BY device_mac)
SELECT COALESCE(d.center_code, 'UNKNOWN') AS center_code,
       CAST(floor(((CAST(floor(epoch(v.ts)) AS BIGINT) + 19800) % 86400) / 3600) AS INTEGER) AS local_hour,
       COUNT(*) AS taps, COUNT(DISTINCT v.rfid) AS cards
FROM v LEFT JOIN d ON d.device_mac = v.device_mac
GROUP BY 1, 2
"""


def refunds_by_staff_report(spark: SparkSession, tables_dir: str,
                            window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Refunds granted per staff member over the report window."""
    return (venues.refunds_by_staff(load(spark, tables_dir, "billing"), window.start, window.end,
                                    window.tz)
            .orderBy(F.col("amount").desc(), "refund_by"))


REFUNDS_BY_STAFF_SQL = """
SELECT refund_by, COUNT(*) AS refunds, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS amount,
       COUNT(DISTINCT customer_id) AS customers
FROM billing
WHERE is_deleted = 'NO' AND is_refund = 'YES'
  AND refund_at >= TIMESTAMPTZ '2024-01-31 18:30:00+00'
  AND refund_at < TIMESTAMPTZ '2024-03-31 18:30:00+00'
GROUP BY refund_by
"""


def package_mix_report(spark: SparkSession, tables_dir: str,
                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Top-up count, revenue and revenue share per venue and amount."""
    return (venues.package_mix(load(spark, tables_dir, "payments"), window.start, window.end,
                               window.tz)
            .orderBy("center_code", F.col("revenue").desc(), "amount"))


PACKAGE_MIX_SQL = f"""
WITH per AS (SELECT center_code, recharge_amount AS amount, COUNT(*) AS topups,
                    CAST(SUM(recharge_amount) AS BIGINT) AS revenue
             FROM payments
             WHERE is_deleted = 'NO' AND recharge_amount IS NOT NULL AND {IN_RANGE_SQL}
             GROUP BY 1, 2)
SELECT center_code, amount, topups, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY center_code) > 0
            THEN revenue::DOUBLE / SUM(revenue) OVER (PARTITION BY center_code) * 100 END AS share
FROM per
"""
