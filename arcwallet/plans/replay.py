"""Runnable wallet replay: top-ups, refunds and taps in order per card.

``replay_wallets_job`` writes two outputs: ``decisions`` (one row per distinct
tap, accepted top-up and applied refund) and ``wallets`` (the closing wallets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.operators import orders as od
from arcwallet.operators import refunds as rf
from arcwallet.operators import taps as tp
from arcwallet.operators import replay as rp
from arcwallet.session import checkpoint_root, fresh_run_dir
from arcwallet.sources.ledger import write_once
from arcwallet.sources.tables import load


def replay_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = load(spark, tables_dir, "customers")
    accepted, _ = od.recharge_credits(load(spark, tables_dir, "recharge_orders"), customers,
                                      load(spark, tables_dir, "packages"))
    applied, _ = rf.refund_decisions(load(spark, tables_dir, "refund_requests"),
                                     load(spark, tables_dir, "billing"), customers)
    readers = tp.reader_map(load(spark, tables_dir, "devices"), load(spark, tables_dir, "setups"),
                            load(spark, tables_dir, "games"))
    return rp.wallet_events(load(spark, tables_dir, "taps"), accepted, applied, customers,
                                readers)


def replay_wallets_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write every decision and the closing wallets under ``out_dir``."""
    checkpoint_root(spark)
    decisions = rp.replay_wallets(replay_events(spark, tables_dir)).checkpoint(eager=True)
    kind = (F.when(F.col("kind") == rp.TOPUP, "TOPUP")
            .when(F.col("kind") == rp.REFUND, "REFUND").otherwise("TAP"))
    paths = {k: f"{out_dir}/{k}" for k in ("decisions", "wallets")}
    write_once(decisions.withColumn("kind", kind), paths["decisions"])
    write_once(rp.replay_closing_wallets(decisions, load(spark, tables_dir, "customers")), paths["wallets"])
    return paths


def replay_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wallet event with its decision and the wallet before and after.

    The closing wallets are written beside the decisions, in a new run folder.
    """
    paths = replay_wallets_job(spark, tables_dir, fresh_run_dir(spark, "wallet-replay"))
    return spark.read.parquet(paths["decisions"])


def replay_closing_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all wallet events; every wallet after its last one."""
    paths = replay_wallets_job(spark, tables_dir, fresh_run_dir(spark, "wallet-replay"))
    return spark.read.parquet(paths["wallets"])
