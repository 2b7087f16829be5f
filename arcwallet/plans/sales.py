"""Runnable top-up sales reports over a folder of venue tables.

Each runner takes ``(spark, tables_dir)`` and returns the report DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.operators import sales
from arcwallet.plans.window import DEFAULT_WINDOW, ReportWindow
from arcwallet.sources.tables import load

# Local day at +05:30 and the Feb-Mar 2024 local-day range, in SQL.
LOCAL_DAY_SQL = "CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE)"
IN_RANGE_SQL = ("created_at >= TIMESTAMPTZ '2024-01-31 18:30:00+00' "
                "AND created_at < TIMESTAMPTZ '2024-03-31 18:30:00+00'")


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "payments")


def daily_sales_report(spark: SparkSession, tables_dir: str,
                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Transactions and top-up sales per local day, newest first."""
    return (sales.daily_sales(_payments(spark, tables_dir), window.start, window.end, window.tz)
            .orderBy(F.col("local_day").desc()))


DAILY_SALES_SQL = f"""
SELECT {LOCAL_DAY_SQL} AS local_day, COUNT(*) AS transactions,
       CAST(SUM(recharge_amount) AS BIGINT) AS sales
FROM payments WHERE is_deleted = 'NO' AND {IN_RANGE_SQL}
GROUP BY 1
"""


def sales_report_rows(spark: SparkSession, tables_dir: str,
                      window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Daily sales with week-on-week change, trend and calendar flags."""
    return (sales.sales_week_over_week(_payments(spark, tables_dir), window.start,
                                       window.end, window.as_of, window.tz)
            .orderBy(F.col("local_day").desc()))


def sales_report(spark: SparkSession, tables_dir: str,
                 window: ReportWindow = DEFAULT_WINDOW) -> tuple[DataFrame, DataFrame]:
    """The daily sales report: its rows and its footer of totals."""
    rows = sales_report_rows(spark, tables_dir, window)
    return rows, sales.sales_totals(rows)


SALES_REPORT_SQL = f"""
WITH d AS (
  SELECT {LOCAL_DAY_SQL} AS local_day, COUNT(*) AS transactions,
         CAST(SUM(recharge_amount) AS BIGINT) AS sales
  FROM payments
  WHERE is_deleted = 'NO'
    AND created_at >= TIMESTAMPTZ '2024-01-24 18:30:00+00'
    AND created_at < TIMESTAMPTZ '2024-03-31 18:30:00+00'
  GROUP BY 1)
SELECT c.local_day, c.transactions, c.sales, p.sales AS prev_sales,
       CASE WHEN p.sales > 0 AND c.sales IS NOT NULL
            THEN (c.sales - p.sales)::DOUBLE / p.sales::DOUBLE * 100 END AS pct_change,
       CASE WHEN p.sales > 0 AND c.sales IS NOT NULL THEN
              CASE WHEN c.sales > p.sales THEN 'up' WHEN c.sales < p.sales THEN 'down'
                   ELSE 'flat' END
            ELSE 'none' END AS trend,
       dayofweek(c.local_day) IN (0, 6) AS is_weekend,
       c.local_day = DATE '2024-03-12' AS is_today,
       c.local_day = DATE '2024-03-11' AS is_yesterday
FROM d c LEFT JOIN d p ON p.local_day = c.local_day - INTERVAL 7 DAY
WHERE c.local_day >= DATE '2024-02-01'
"""


def sales_totals_report(spark: SparkSession, tables_dir: str,
                        window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Footer of the daily sales report."""
    daily = sales.daily_sales(_payments(spark, tables_dir), window.start, window.end, window.tz)
    return sales.sales_totals(daily)


SALES_TOTALS_SQL = f"""
SELECT COUNT(DISTINCT {LOCAL_DAY_SQL}) AS days, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(recharge_amount), 0) AS BIGINT) AS revenue
FROM payments WHERE is_deleted = 'NO' AND {IN_RANGE_SQL}
"""


def sales_kpis_report(spark: SparkSession, tables_dir: str,
                      window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return sales.sales_kpis(_payments(spark, tables_dir), window.as_of, window.tz)


def _sum_on(days_sql: str) -> str:
    return f"CAST(COALESCE(SUM(recharge_amount) FILTER (WHERE d {days_sql}), 0) AS BIGINT)"


SALES_KPIS_SQL = f"""
WITH p AS (SELECT {LOCAL_DAY_SQL} AS d, recharge_amount FROM payments WHERE is_deleted = 'NO')
SELECT {_sum_on("= DATE '2024-03-12'")} AS today,
       {_sum_on("= DATE '2024-03-11'")} AS yesterday,
       {_sum_on("BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'")} AS week_to_date,
       {_sum_on("BETWEEN DATE '2024-03-03' AND DATE '2024-03-09'")} AS last_week,
       {_sum_on("BETWEEN DATE '2024-03-01' AND DATE '2024-03-12'")} AS month_to_date,
       {_sum_on("BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'")} AS last_month,
       {_sum_on("= DATE '2024-03-05'")} AS same_weekday_last_week
FROM p
"""


def customer_kpis_report(spark: SparkSession, tables_dir: str,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return sales.customer_kpis(_payments(spark, tables_dir), window.as_of, window.tz)


CUSTOMER_KPIS_SQL = f"""
WITH p AS (SELECT {LOCAL_DAY_SQL} AS d, customer_id FROM payments WHERE is_deleted = 'NO')
SELECT COUNT(DISTINCT customer_id) FILTER (WHERE d = DATE '2024-03-12') AS today,
       COUNT(DISTINCT customer_id) FILTER (WHERE d = DATE '2024-03-11') AS yesterday,
       COUNT(DISTINCT customer_id) FILTER (WHERE d BETWEEN DATE '2024-03-01' AND DATE '2024-03-12')
         AS month_to_date,
       COUNT(DISTINCT customer_id) FILTER (WHERE d BETWEEN DATE '2024-02-01' AND DATE '2024-02-29')
         AS last_month
FROM p
"""


def projected_sales_report(spark: SparkSession, tables_dir: str,
                           window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return sales.projected_sales(_payments(spark, tables_dir), window.as_of, window.tz)


PROJECTED_SALES_SQL = f"""
WITH m AS (
  SELECT CAST(COALESCE(SUM(recharge_amount), 0) AS BIGINT) AS month_to_date
  FROM payments WHERE is_deleted = 'NO'
    AND {LOCAL_DAY_SQL} BETWEEN DATE '2024-03-01' AND DATE '2024-03-12')
SELECT month_to_date, month_to_date::DOUBLE / 12.0 * 31.0 AS projected FROM m
"""


def collected_by_day_report(spark: SparkSession, tables_dir: str,
                            window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return (sales.collected_by_day(_payments(spark, tables_dir), window.start, window.end,
                                   window.tz).orderBy("local_day"))


COLLECTED_BY_DAY_SQL = f"""
SELECT {LOCAL_DAY_SQL} AS local_day,
       CAST(SUM(collect_amount_from_customer) AS BIGINT) AS collected
FROM payments WHERE is_deleted = 'NO' AND {IN_RANGE_SQL}
GROUP BY 1
"""


def vip_sales_report(spark: SparkSession, tables_dir: str,
                     window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return sales.vip_sales(_payments(spark, tables_dir), window.as_of, window.tz)


VIP_SALES_SQL = f"""
SELECT CAST(COALESCE(SUM(recharge_amount) FILTER (WHERE recharge_amount >= 3000), 0) AS BIGINT)
         AS vip_revenue,
       COUNT(*) FILTER (WHERE recharge_amount >= 3000) AS vip_cards,
       CAST(COALESCE(SUM(recharge_amount) FILTER (WHERE recharge_amount < 3000), 0) AS BIGINT)
         AS other_revenue
FROM payments WHERE is_deleted = 'NO' AND {LOCAL_DAY_SQL} = DATE '2024-03-12'
"""


def vip_breakdown_report(spark: SparkSession, tables_dir: str,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return (sales.vip_breakdown(_payments(spark, tables_dir), window.as_of, window.tz)
            .orderBy("amount"))


VIP_BREAKDOWN_SQL = f"""
SELECT recharge_amount AS amount,
       CASE recharge_amount WHEN 3000 THEN 'Rs 3,000 Cards' WHEN 5000 THEN 'Rs 5,000 Cards'
            ELSE 'Rs ' || CAST(recharge_amount AS VARCHAR) || ' Cards' END AS label,
       COUNT(*) AS cards, CAST(recharge_amount * COUNT(*) AS BIGINT) AS revenue
FROM payments
WHERE is_deleted = 'NO' AND {LOCAL_DAY_SQL} = DATE '2024-03-12' AND recharge_amount >= 3000
GROUP BY recharge_amount
"""


def payments_in_range_report(spark: SparkSession, tables_dir: str,
                             window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return (sales.payments_in_range(_payments(spark, tables_dir), window.start, window.end,
                                    window.tz)
            .select("id", "customer_id", "recharge_amount", "created_at"))


PAYMENTS_IN_RANGE_SQL = f"""
SELECT id, customer_id, recharge_amount, created_at
FROM payments WHERE is_deleted = 'NO' AND {IN_RANGE_SQL}
"""


def dashboard_refresh(spark: SparkSession, tables_dir: str,
                      window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """The dashboard row for ``window.as_of`` from one scan of payments."""
    return sales.dashboard(_payments(spark, tables_dir), window.as_of, window.tz)


def customer_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of paying customers by month, and how many of each came back."""
    return sales.customer_retention(load(spark, tables_dir, "payments"))


CUSTOMER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {LOCAL_DAY_SQL}) AS DATE) AS month
           FROM payments WHERE is_deleted = 'NO'),
     c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS customers, s.n AS cohort_size, count(*) / s.n AS retention
FROM c JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS n FROM c GROUP BY 1) s USING (cohort_month)
GROUP BY 1, 2, s.n
"""


def period_summary_report(spark: SparkSession, tables_dir: str, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Totals of all reports for today, yesterday, this month and last month."""
    return sales.period_summary(load(spark, tables_dir, "payments"), load(spark, tables_dir, "billing"), window.as_of, window.tz)


_REFUND_DAY_SQL = LOCAL_DAY_SQL.replace("created_at", "refund_at")
PERIOD_SUMMARY_SQL = f"""
WITH r(period, first_day, last_day) AS (
       VALUES ('today', DATE '2024-03-12', DATE '2024-03-12'), ('yesterday', DATE '2024-03-11', DATE '2024-03-11'),
              ('thisMonth', DATE '2024-03-01', DATE '2024-03-12'), ('lastMonth', DATE '2024-02-01', DATE '2024-02-29')),
     p AS (SELECT period, count(*) AS transactions, sum(recharge_amount) AS sales, count(DISTINCT customer_id) AS customers
           FROM r JOIN payments ON {LOCAL_DAY_SQL} BETWEEN first_day AND last_day WHERE is_deleted = 'NO' GROUP BY 1),
     g AS (SELECT period, count(*) AS sessions, sum(amount) AS play_revenue
           FROM r JOIN billing ON {LOCAL_DAY_SQL} BETWEEN first_day AND last_day
           WHERE is_deleted = 'NO' AND is_refund = 'NO' AND log_game <> '' AND log_game NOT ILIKE '%recharge%'
             AND log_game NOT ILIKE '%package%' GROUP BY 1),
     f AS (SELECT period, count(*) AS refunds, sum(amount) AS refunded
           FROM r JOIN billing ON {LOCAL_DAY_SQL} BETWEEN first_day AND last_day
                               OR {_REFUND_DAY_SQL} BETWEEN first_day AND last_day
           WHERE is_deleted = 'NO' AND is_refund = 'YES' GROUP BY 1)
SELECT period, first_day, last_day, COALESCE(transactions, 0) AS transactions, CAST(COALESCE(sales, 0) AS BIGINT) AS sales,
       COALESCE(customers, 0) AS customers, COALESCE(sessions, 0) AS sessions,
       CAST(COALESCE(play_revenue, 0) AS BIGINT) AS play_revenue, COALESCE(refunds, 0) AS refunds,
       CAST(COALESCE(refunded, 0) AS BIGINT) AS refunded
FROM r LEFT JOIN p USING (period) LEFT JOIN g USING (period) LEFT JOIN f USING (period)
"""
