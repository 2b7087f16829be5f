"""Runnable wallet jobs: tap settlement and play debits.

``tap_settlement_job`` writes three outputs under a new run folder:
``decisions`` (one row per distinct tap, with the reader reply),
``billing`` (one play row per approved tap) and ``customers`` (the closing
wallet snapshot).  The intermediate settlement is checkpointed to the
session's checkpoint folder, which cuts its lineage so that a lost executor
does not recompute the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.operators import taps as tp
from arcwallet.operators.settlement import closing_wallets, play_billing_rows, settle_taps
from arcwallet.plans.taps import DISTINCT_TAPS_SQL, MAC_SQL, READERS_SQL, RFID_SQL, WALLETS_SQL
from arcwallet.session import checkpoint_root, fresh_run_dir
from arcwallet.sources.ledger import write_once
from arcwallet.sources.tables import conform, load

DECISION_COLUMNS = ["event_id", "rfid", "device_mac", "decision", "price", "balance_before",
                    "main_after", "bonus_after", "response"]


def _readers(spark, tables_dir):
    return tp.reader_map(load(spark, tables_dir, "devices"), load(spark, tables_dir, "setups"),
                         load(spark, tables_dir, "games"))


def settle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled taps (checkpointed): decisions plus balances and reader details."""
    checkpoint_root(spark)
    settled = settle_taps(load(spark, tables_dir, "taps"),
                                 load(spark, tables_dir, "customers"), _readers(spark, tables_dir))
    return settled.checkpoint(eager=True)


def tap_settlement_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write decisions, play billing rows and closing wallets under ``out_dir``."""
    settled = settle(spark, tables_dir)
    paths = {k: f"{out_dir}/{k}" for k in ("decisions", "billing", "customers")}
    write_once(settled.select(*DECISION_COLUMNS), paths["decisions"])
    write_once(conform(play_billing_rows(settled), "billing", keep=["event_id", "main_debited", "bonus_debited"]), paths["billing"])
    write_once(closing_wallets(load(spark, tables_dir, "customers"), settled),
               paths["customers"])
    return paths


def _outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    paths = tap_settlement_job(spark, tables_dir, fresh_run_dir(spark, "tap-settlement"))
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def tap_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle all taps; one decision per distinct tap, with the reply to its reader."""
    return _outputs(spark, tables_dir)["decisions"]


def settled_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle all taps; the play billing rows written for approved ones."""
    return _outputs(spark, tables_dir)["billing"].select(
        "event_id", "customer_id", "rfid", "setup_id", "created_at", "log_game", "pre_amount", "amount", "post_amount",
        "main_debited", "bonus_debited")


def settled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle all taps; the wallets afterwards and the number of plays charged to each."""
    out = _outputs(spark, tables_dir)
    plays = out["billing"].groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("plays"))
    return (out["customers"].join(plays, "id", "left")
            .select("id", "balance_main", "balance_bonus", F.coalesce("plays", F.lit(0)).alias("plays")))


# Sequential settlement stated directly: a recursive walk over each card's
# taps, carrying main and bonus and applying the debit rule step by step.
_SETTLED_SQL = f"""
WITH RECURSIVE
  t AS (SELECT event_id, ts, {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac FROM {DISTINCT_TAPS_SQL}),
  j AS (SELECT t.*, w.customer_id, w.main0, w.bonus0, r.price, r.setup_id, r.game_name,
               (t.rfid IS NULL OR t.device_mac IS NULL OR w.customer_id IS NULL
                OR NOT COALESCE(r.device_ok, FALSE)) AS error
        FROM t LEFT JOIN ({WALLETS_SQL}) w ON w.rfid = t.rfid
               LEFT JOIN ({READERS_SQL}) r ON r.device_mac = t.device_mac),
  ok AS (SELECT *, row_number() OVER (PARTITION BY rfid ORDER BY ts, event_id) AS rn
         FROM j WHERE NOT error),
  walk AS (
    SELECT rfid, rn, event_id, price, main0 + bonus0 AS bal_before, main0 AS main_before,
           main0 + bonus0 >= price AS approved,
           CASE WHEN main0 + bonus0 >= price THEN greatest(main0 - price, -1) ELSE main0 END
             AS main_after,
           CASE WHEN main0 + bonus0 >= price
                THEN main0 + bonus0 - price - greatest(main0 - price, -1) ELSE bonus0 END
             AS bonus_after
    FROM ok WHERE rn = 1
    UNION ALL
    SELECT o.rfid, o.rn, o.event_id, o.price, w.main_after + w.bonus_after, w.main_after,
           w.main_after + w.bonus_after >= o.price,
           CASE WHEN w.main_after + w.bonus_after >= o.price
                THEN greatest(w.main_after - o.price, -1) ELSE w.main_after END,
           CASE WHEN w.main_after + w.bonus_after >= o.price
                THEN w.main_after + w.bonus_after - o.price - greatest(w.main_after - o.price, -1)
                ELSE w.bonus_after END
    FROM walk w JOIN ok o ON o.rfid = w.rfid AND o.rn = w.rn + 1)
"""

TAP_SETTLEMENT_SQL = _SETTLED_SQL + """
SELECT j.event_id, j.rfid, j.device_mac,
       CASE WHEN j.error THEN 'ERROR' WHEN w.approved THEN 'APPROVED' ELSE 'DECLINED' END
         AS decision,
       w.price, w.bal_before AS balance_before, w.main_after, w.bonus_after,
       CASE WHEN j.error THEN '@ERROR'
            WHEN w.approved THEN '(@0' || CASE WHEN w.bal_before < 0 THEN '-' ELSE '' END
                                  || printf('%03d', abs(w.bal_before)) || ')'
            ELSE '<@' || CASE WHEN w.bal_before < 0 THEN '-' ELSE '' END
                      || printf('%03d', abs(w.bal_before)) || '>' END AS response
FROM j LEFT JOIN walk w ON w.event_id = j.event_id
"""

SETTLED_PLAYS_SQL = _SETTLED_SQL + """
SELECT event_id, customer_id, j.rfid, setup_id, ts AS created_at, game_name AS log_game, bal_before AS pre_amount, w.price AS amount,
       bal_before - w.price AS post_amount, main_before - main_after AS main_debited, bal_before - main_before - bonus_after AS bonus_debited
FROM j JOIN walk w USING (event_id) WHERE approved
"""

SETTLED_CUSTOMERS_SQL = _SETTLED_SQL + """
, last AS (SELECT customer_id AS id, count(*) AS plays, arg_max(main_after, rn) AS m, arg_max(bonus_after, rn) AS b
           FROM j JOIN walk w USING (event_id) WHERE approved GROUP BY 1)
SELECT id, COALESCE(m, balance_main) AS balance_main, COALESCE(b, balance_bonus) AS balance_bonus, COALESCE(plays, 0) AS plays
FROM customers LEFT JOIN last USING (id)
"""
