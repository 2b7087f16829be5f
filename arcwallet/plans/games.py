"""Runnable billing, game and refund reports over a folder of venue tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.operators import billing as bill
from arcwallet.operators import games, refunds
from arcwallet.plans.sales import IN_RANGE_SQL
from arcwallet.plans.window import DEFAULT_WINDOW, ReportWindow
from arcwallet.sources.tables import load

UTC_DAY_SQL = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"
# Ranking play, report play and history play, in SQL.
RANK_PLAY_SQL = ("(log_game IS NOT NULL AND lower(log_game) NOT LIKE '%recharge%' "
                 "AND lower(log_game) NOT LIKE '%package%' AND lower(log_game) NOT LIKE '%vip%')")
REPORT_PLAY_SQL = ("(log_game IS NOT NULL AND log_game <> '' "
                   "AND lower(log_game) NOT LIKE '%recharge%' "
                   "AND lower(log_game) NOT LIKE '%package%' AND is_refund = 'NO')")
HISTORY_PLAY_SQL = ("(log_game IS NOT NULL AND log_game NOT LIKE '%Recharge%' "
                    "AND log_game NOT LIKE '%Package%')")


def _billing(spark, tables_dir):
    return load(spark, tables_dir, "billing")


def billing_kpis_report(spark: SparkSession, tables_dir: str,
                        window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bill.billing_kpis(_billing(spark, tables_dir), window.as_of)


def _bsum(days_sql: str) -> str:
    return f"CAST(COALESCE(SUM(amount) FILTER (WHERE d {days_sql}), 0) AS BIGINT)"


BILLING_KPIS_SQL = f"""
WITH b AS (SELECT {UTC_DAY_SQL} AS d, amount FROM billing WHERE is_deleted = 'NO')
SELECT {_bsum("= DATE '2024-03-12'")} AS today,
       {_bsum("= DATE '2024-03-11'")} AS yesterday,
       {_bsum("BETWEEN DATE '2024-03-11' AND DATE '2024-03-17'")} AS this_week,
       {_bsum("BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'")} AS last_week,
       {_bsum("BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'")} AS this_month,
       {_bsum("BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'")} AS last_month,
       {_bsum("= DATE '2024-03-05'")} AS same_weekday_last_week,
       {_bsum("BETWEEN DATE '2024-03-01' AND DATE '2024-03-12'")}::DOUBLE / 12.0 * 31.0
         AS projected
FROM b
"""


def billing_customer_kpis_report(spark: SparkSession, tables_dir: str,
                                 window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bill.billing_customer_kpis(_billing(spark, tables_dir), window.as_of)


BILLING_CUSTOMER_KPIS_SQL = f"""
WITH b AS (SELECT {UTC_DAY_SQL} AS d, customer_id FROM billing WHERE is_deleted = 'NO')
SELECT COUNT(DISTINCT customer_id) FILTER (WHERE d = DATE '2024-03-12') AS today,
       COUNT(DISTINCT customer_id) FILTER (WHERE d = DATE '2024-03-11') AS yesterday,
       COUNT(DISTINCT customer_id) FILTER (WHERE d BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
         AS this_month,
       COUNT(DISTINCT customer_id) FILTER (WHERE d BETWEEN DATE '2024-02-01' AND DATE '2024-02-29')
         AS last_month
FROM b
"""


def billed_by_day_report(spark: SparkSession, tables_dir: str,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bill.billed_by_day(_billing(spark, tables_dir), window.start, window.end).orderBy("day")


BILLED_BY_DAY_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, CAST(SUM(amount) AS BIGINT) AS billed
FROM billing
WHERE is_deleted = 'NO' AND {UTC_DAY_SQL} BETWEEN DATE '2024-02-01' AND DATE '2024-03-31'
GROUP BY 1
"""


def play_revenue_report(spark: SparkSession, tables_dir: str,
                        window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bill.play_revenue(_billing(spark, tables_dir), window.as_of)


PLAY_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS revenue FROM billing
WHERE is_deleted = 'NO' AND {RANK_PLAY_SQL} AND {UTC_DAY_SQL} = DATE '2024-03-12'
"""


def top_games_report(spark: SparkSession, tables_dir: str,
                     window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bill.top_games(_billing(spark, tables_dir), window.as_of, days=1, k=5)


TOP_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, log_game) AS INTEGER) AS rank,
       log_game, revenue
FROM (SELECT log_game, CAST(SUM(amount) AS BIGINT) AS revenue FROM billing
      WHERE is_deleted = 'NO' AND {RANK_PLAY_SQL}
        AND created_at >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
      GROUP BY log_game HAVING SUM(amount) > 0)
ORDER BY revenue DESC, log_game LIMIT 5
"""


def lowest_games_report(spark: SparkSession, tables_dir: str,
                        window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return bill.lowest_games(_billing(spark, tables_dir), window.as_of, days=30, k=5)


LOWEST_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue, log_game) AS INTEGER) AS rank,
       log_game, revenue
FROM (SELECT log_game, CAST(SUM(amount) AS BIGINT) AS revenue FROM billing
      WHERE is_deleted = 'NO' AND {RANK_PLAY_SQL}
        AND created_at >= TIMESTAMPTZ '2024-02-11 00:00:00+00'
      GROUP BY log_game HAVING SUM(amount) > 0)
ORDER BY revenue, log_game LIMIT 5
"""


def recent_billing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (bill.recent_billing(_billing(spark, tables_dir), 50)
            .select("id", "customer_id", "log_game", "amount", "created_at"))


RECENT_BILLING_SQL = """
SELECT id, customer_id, log_game, amount, created_at FROM billing
WHERE is_deleted = 'NO' ORDER BY created_at DESC, id DESC LIMIT 50
"""


def classify_billing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bill.classify_billing(_billing(spark, tables_dir))


CLASSIFY_BILLING_SQL = f"""
SELECT id, COALESCE({RANK_PLAY_SQL}, FALSE) AS rank_play,
       COALESCE({REPORT_PLAY_SQL}, FALSE) AS report_play,
       COALESCE({HISTORY_PLAY_SQL}, FALSE) AS history_play
FROM billing
"""


def billing_in_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lo = datetime(2024, 3, 1, tzinfo=timezone.utc)
    hi = datetime(2024, 3, 7, 23, 59, 59, 999999, tzinfo=timezone.utc)
    return (bill.billing_in_range(_billing(spark, tables_dir), lo, hi)
            .select("id", "customer_id", "amount", "log_game", "is_deleted", "created_at"))


BILLING_IN_RANGE_SQL = """
SELECT id, customer_id, amount, log_game, is_deleted, created_at FROM billing
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00'
                     AND TIMESTAMPTZ '2024-03-07 23:59:59.999999+00'
"""


def _game_report(spark, tables_dir, window):
    return games.game_revenue_report(_billing(spark, tables_dir), load(spark, tables_dir, "setups"),
                                     load(spark, tables_dir, "games"), window.start, window.end,
                                     window.tz)


def game_report_rows(spark: SparkSession, tables_dir: str,
                     window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Sessions, revenue, share and tier per (game, device type, price)."""
    return (games.game_performance(_game_report(spark, tables_dir, window))
            .orderBy(F.col("revenue").desc(), "game_name", "device_type", "price"))


def game_report(spark: SparkSession, tables_dir: str,
                window: ReportWindow = DEFAULT_WINDOW) -> tuple[DataFrame, DataFrame]:
    """The game report rows and their footer."""
    report = _game_report(spark, tables_dir, window)
    return games.game_performance(report), games.game_totals(report)


_GAME_GROUPS_SQL = f"""
SELECT g.game_name, s.device_type, s.amount AS price, COUNT(*) AS sessions,
       CAST(SUM(b.amount) AS BIGINT) AS revenue
FROM billing b LEFT JOIN setups s ON b.setup_id = s.id LEFT JOIN games g ON s.game_id = g.id
WHERE b.is_deleted = 'NO' AND {REPORT_PLAY_SQL.replace('log_game', 'b.log_game').replace(
    'is_refund', 'b.is_refund')}
  AND b.created_at >= TIMESTAMPTZ '2024-01-31 18:30:00+00'
  AND b.created_at < TIMESTAMPTZ '2024-03-31 18:30:00+00'
GROUP BY g.game_name, s.device_type, s.amount
"""

GAME_REPORT_SQL = f"""
WITH r AS ({_GAME_GROUPS_SQL}), t AS (SELECT SUM(revenue) AS total FROM r)
SELECT COALESCE(game_name, 'Unknown Game') AS game_name,
       COALESCE(device_type, 'Unknown Device') AS device_type,
       CAST(COALESCE(price, 0) AS BIGINT) AS price, sessions, revenue,
       revenue::DOUBLE / sessions AS revenue_per_session,
       CASE WHEN t.total > 0 THEN revenue::DOUBLE / t.total * 100 END AS share,
       CASE WHEN t.total IS NULL OR t.total <= 0 THEN 'Average'
            WHEN revenue::DOUBLE / t.total * 100 >= 80 THEN 'Top Performer'
            WHEN revenue::DOUBLE / t.total * 100 >= 50 THEN 'Good'
            WHEN revenue::DOUBLE / t.total * 100 <= 20 THEN 'Needs Attention'
            ELSE 'Average' END AS tier
FROM r, t
"""


def game_totals_report(spark: SparkSession, tables_dir: str,
                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return games.game_totals(_game_report(spark, tables_dir, window))


GAME_TOTALS_SQL = f"""
WITH r AS ({_GAME_GROUPS_SQL})
SELECT COUNT(*) AS games, CAST(COALESCE(SUM(sessions), 0) AS BIGINT) AS sessions,
       CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS revenue,
       CASE WHEN COUNT(*) > 0 THEN COALESCE(SUM(revenue), 0)::DOUBLE / COUNT(*) ELSE 0.0 END
         AS mean_revenue
FROM r
"""


def lookup_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = games.game_names_in_billing(_billing(spark, tables_dir))
    return (games.lookup_games(keys, load(spark, tables_dir, "games"), on="name",
                               key_col="log_game")
            .select("log_game", "game_id", "status"))


LOOKUP_GAMES_SQL = """
WITH k AS (SELECT DISTINCT log_game FROM billing WHERE log_game IS NOT NULL),
     g AS (SELECT game_name, min(id) AS game_id FROM games GROUP BY game_name)
SELECT k.log_game, g.game_id, games.status
FROM k LEFT JOIN g ON g.game_name = k.log_game LEFT JOIN games ON games.id = g.game_id
"""


def game_catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.game_catalog(load(spark, tables_dir, "games"))


GAME_CATALOG_SQL = "SELECT id, game_name, status FROM games"


def package_catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.package_catalog(load(spark, tables_dir, "packages"))


PACKAGE_CATALOG_SQL = "SELECT id, amount, bonus_amount FROM packages"


def _refunds(spark, tables_dir, window):
    return refunds.refund_report(_billing(spark, tables_dir), window.start, window.end,
                                 window.as_of, window.tz)


def refund_report_rows(spark: SparkSession, tables_dir: str,
                       window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Refunded plays in the window, flagged large or recent."""
    return _refunds(spark, tables_dir, window)


def refund_report(spark: SparkSession, tables_dir: str,
                  window: ReportWindow = DEFAULT_WINDOW) -> tuple[DataFrame, DataFrame]:
    rows = _refunds(spark, tables_dir, window)
    return rows, refunds.refund_totals(rows)


_REFUND_ROWS_SQL = f"""
SELECT id, customer_id, amount, created_at, refund_at, refund_by
FROM billing
WHERE is_deleted = 'NO' AND is_refund = 'YES'
  AND ((refund_at >= TIMESTAMPTZ '2024-01-31 18:30:00+00'
        AND refund_at < TIMESTAMPTZ '2024-03-31 18:30:00+00') OR ({IN_RANGE_SQL}))
"""

REFUND_REPORT_SQL = f"""
SELECT id, customer_id, amount, created_at, refund_at, refund_by, amount > 1000 AS is_large,
       COALESCE(refund_at >= TIMESTAMPTZ '2024-03-10 18:30:00+00', FALSE) AS is_recent
FROM ({_REFUND_ROWS_SQL})
"""


def refund_totals_report(spark: SparkSession, tables_dir: str,
                         window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    return refunds.refund_totals(_refunds(spark, tables_dir, window))


REFUND_TOTALS_SQL = f"""
SELECT COUNT(*) AS refunds, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS total,
       CASE WHEN COUNT(*) > 0 THEN COALESCE(SUM(amount), 0)::DOUBLE / COUNT(*) ELSE 0.0 END AS mean
FROM ({_REFUND_ROWS_SQL})
"""

