"""Runnable master-data jobs: customer upserts, balance overwrites, game merges.

Each job builds the new snapshot, writes it to a new folder (``out_dir``, or one
of its own; snapshots are never updated in place) and returns what it wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from arcwallet.operators import masterdata as md
from arcwallet.session import fresh_run_dir
from arcwallet.sources.ledger import write_once
from arcwallet.sources.tables import load


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None) -> DataFrame:
    path = out_dir or fresh_run_dir(spark, "snapshot")
    write_once(df, path)
    return spark.read.parquet(path)


def customer_upsert_job(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """New customer snapshot after staff edits and creations."""
    snap = md.upsert_customers(load(spark, tables_dir, "customers"),
                               load(spark, tables_dir, "customer_updates"))
    return _written(spark, snap, out_dir)


def customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_upsert_job(spark, tables_dir).select(
        "id", "rfid", "name", "phone", "balance_main", "balance_bonus", "status", "updated_by")


def upserted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact details, defaults and audit stamps of the customers after staff edits."""
    return customer_upsert_job(spark, tables_dir).select(
        "id", "dob", "email", "payment_mode", "created_at", "updated_at_dt", "is_vip", "card_sno", "is_first_punch_done",
        "is_free_time", "is_sync", "center_code")


_LATEST_CHANGE_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                             ORDER BY ts DESC, change_id DESC) AS rn
               FROM customer_updates) WHERE rn = 1
"""

CUSTOMER_UPSERT_SQL = f"""
WITH l AS ({_LATEST_CHANGE_SQL})
SELECT c.id, c.rfid,
       CASE WHEN l.customer_id IS NULL THEN c.name ELSE l.name END AS name,
       CASE WHEN l.customer_id IS NULL THEN c.phone ELSE l.phone END AS phone,
       CASE WHEN l.customer_id IS NULL THEN c.balance_main
            ELSE COALESCE(l.balance_main, c.balance_main) END AS balance_main,
       CASE WHEN l.customer_id IS NULL THEN c.balance_bonus ELSE l.balance_bonus END
         AS balance_bonus,
       CASE WHEN l.customer_id IS NULL THEN c.status ELSE l.status END AS status,
       CASE WHEN l.customer_id IS NULL THEN c.updated_by ELSE l.updated_by END AS updated_by
FROM customers c LEFT JOIN l ON l.customer_id = c.id
UNION ALL
SELECT l.customer_id, l.rfid, l.name, l.phone, COALESCE(l.balance_main, 0), l.balance_bonus,
       l.status, l.updated_by
FROM l WHERE l.customer_id NOT IN (SELECT id FROM customers)
"""


def balance_overwrite_job(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Customer snapshot after the balance changes in ``customer_updates``."""
    snap = md.set_balances(load(spark, tables_dir, "customers"),
                           load(spark, tables_dir, "customer_updates"))
    return _written(spark, snap, out_dir)


def balance_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_overwrite_job(spark, tables_dir).select(
        "id", "balance_main", "balance_bonus", "updated_at_dt")


BALANCE_OVERWRITE_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                               ORDER BY ts DESC, change_id DESC) AS rn
                 FROM customer_updates WHERE balance_main IS NOT NULL) WHERE rn = 1)
SELECT c.id, COALESCE(l.balance_main, c.balance_main) AS balance_main,
       CASE WHEN l.balance_bonus IS NOT NULL THEN l.balance_bonus ELSE c.balance_bonus END
         AS balance_bonus,
       CASE WHEN l.customer_id IS NOT NULL THEN l.ts ELSE c.updated_at_dt END AS updated_at_dt
FROM customers c LEFT JOIN l ON l.customer_id = c.id
"""


def validate_games_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.game_change_checks(load(spark, tables_dir, "game_changes")).select(
        "change_id", "name_ok", "status_ok", "valid")


VALIDATE_GAMES_SQL = """
SELECT change_id, name_ok, status_ok, name_ok AND status_ok AS valid FROM (
  SELECT change_id,
         COALESCE(length(trim(game_name)) BETWEEN 1 AND 100, FALSE) AS name_ok,
         COALESCE(status IN ('ACTIVE', 'INACTIVE'), FALSE) AS status_ok
  FROM game_changes WHERE action IN ('CREATE', 'UPDATE'))
"""


def game_merge_job(spark: SparkSession, tables_dir: str,
                   out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """New games snapshot and the rejected changes with their errors."""
    out_dir = out_dir or fresh_run_dir(spark, "game-merge")
    snap, rejected = md.merge_games(load(spark, tables_dir, "games"),
                                    load(spark, tables_dir, "game_changes"))
    return _written(spark, snap, f"{out_dir}/games"), _written(spark, rejected, f"{out_dir}/rejected")


def game_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and status of all games after the admins' changes."""
    return game_merge_job(spark, tables_dir)[0].select("id", "game_name", "status", "updated_by").orderBy("id")


def merged_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit stamps and defaults of all games after the admins' changes."""
    return game_merge_job(spark, tables_dir)[0].select("id", "created_at", "updated_at", "updated_at_dt", "updated_at_unixtime", "is_sync", "center_code")


def refused_game_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game changes that failed validation, with what to correct."""
    return game_merge_job(spark, tables_dir)[1]


def package_merge_job(spark: SparkSession, packages: DataFrame, changes: DataFrame, at: datetime, by: str,
                      out_dir: str | None = None) -> DataFrame:
    """New packages snapshot after additions and bonus changes."""
    merged = md.merge_packages(packages, changes, at=at, by=by)
    return _written(spark, merged.drop("is_new"), out_dir)


UPSERTED_CUSTOMERS_SQL = f"""
WITH l AS ({_LATEST_CHANGE_SQL})
SELECT COALESCE(c.id, l.customer_id) AS id, CASE WHEN l.customer_id IS NULL THEN c.dob ELSE l.dob END AS dob,
       CASE WHEN l.customer_id IS NULL THEN c.email ELSE l.email END AS email,
       CASE WHEN l.customer_id IS NULL THEN c.payment_mode ELSE l.payment_mode END AS payment_mode,
       CASE WHEN c.id IS NULL THEN l.ts ELSE c.created_at END AS created_at, COALESCE(l.ts, c.updated_at_dt) AS updated_at_dt,
       COALESCE(c.is_vip, 0) AS is_vip, COALESCE(c.card_sno, 0) AS card_sno, COALESCE(c.is_first_punch_done, 0) AS is_first_punch_done,
       CASE WHEN c.id IS NULL THEN 'NO' ELSE c.is_free_time END AS is_free_time, COALESCE(c.is_sync, 0) AS is_sync,
       CASE WHEN c.id IS NULL THEN 'CENTER_1' ELSE c.center_code END AS center_code
FROM customers c FULL JOIN l ON l.customer_id = c.id
"""

REFUSED_GAME_CHANGES_SQL = r"""
SELECT * FROM (
  SELECT change_id, action, game_id, game_name, status, updated_by,
         CASE WHEN n = '' THEN 'Game name is required' WHEN length(n) > 100 THEN 'Game name must be less than 100 characters' END AS name_error,
         CASE WHEN s = '' THEN 'Status is required' WHEN status NOT IN ('ACTIVE', 'INACTIVE')
              THEN 'Status must be either ACTIVE or INACTIVE' END AS status_error
  FROM (SELECT *, COALESCE(regexp_replace(game_name, '^\s+|\s+$', '', 'g'), '') AS n,
               COALESCE(regexp_replace(status, '^\s+|\s+$', '', 'g'), '') AS s FROM game_changes WHERE action IN ('CREATE', 'UPDATE')))
WHERE name_error IS NOT NULL OR status_error IS NOT NULL
"""
