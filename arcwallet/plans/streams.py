"""Runnable streaming jobs over a folder of tables.

Each runner streams one table's Parquet files into a new run folder under
the session's checkpoint folder with an ``availableNow`` trigger (process
what is there, then stop) and returns the written result.  Production use
starts the same streams with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwallet.operators import taps as tp
from arcwallet.session import fresh_run_dir
from arcwallet.sources.tables import load, stream_path
from arcwallet.plans.sales import LOCAL_DAY_SQL
from arcwallet.plans.settlement import DECISION_COLUMNS
from arcwallet.plans.taps import DISTINCT_TAPS_SQL, MAC_SQL, RFID_SQL
from arcwallet.streaming import landing, sales, settlement


def tap_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the taps table through the landing stream; return the clean taps."""
    run = fresh_run_dir(spark, "tap-landing")
    q = landing.start_tap_landing(spark, stream_path(tables_dir, "taps"), f"{run}/out",
                                  f"{run}/checkpoint")
    q.awaitTermination()
    return landing.read_landed(spark, f"{run}/out", "clean")


def daily_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day, per-customer sales kept by the streaming aggregation."""
    run = fresh_run_dir(spark, "daily-sales")
    q = sales.start_daily_sales(spark, stream_path(tables_dir, "payments"), f"{run}/out",
                                f"{run}/checkpoint", processing_time=None)
    q.awaitTermination()
    return sales.current_daily_sales(spark, f"{run}/out")


def tap_stream_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tap decisions from the streaming settlement with per-card state."""
    run = fresh_run_dir(spark, "tap-settlement")
    readers = tp.reader_map(load(spark, tables_dir, "devices"), load(spark, tables_dir, "setups"),
                            load(spark, tables_dir, "games"))
    q = settlement.start_tap_settlement(spark, stream_path(tables_dir, "taps"),
                                        load(spark, tables_dir, "customers"), readers,
                                        f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return settlement.read_decisions(spark, f"{run}/out").select(*DECISION_COLUMNS)


TAP_LANDING_SQL = f"""
SELECT event_id, ts, rfid, device_mac, device_ip,
       CAST((ts AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS local_day
FROM (SELECT event_id, ts, {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac, device_ip
      FROM {DISTINCT_TAPS_SQL})
WHERE rfid IS NOT NULL AND device_mac IS NOT NULL
"""

DAILY_SALES_STREAM_SQL = f"""
SELECT {LOCAL_DAY_SQL} AS local_day, customer_id, COUNT(*) AS transactions,
       CAST(SUM(recharge_amount) AS BIGINT) AS sales
FROM payments WHERE is_deleted = 'NO' GROUP BY 1, 2
"""
