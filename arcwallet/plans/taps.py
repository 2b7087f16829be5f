"""Runnable reader-tap reports: parsing, reader map, authorisation, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwallet.operators import taps as tp
from arcwallet.sources.tables import load

# Card id and reader MAC inside a message (see ``arcwallet.functions.cards``).
RFID_SQL = r"NULLIF(regexp_extract(message, '^[^{}]*(\{[^}]*\})', 1), '')"
MAC_SQL = r"NULLIF(regexp_extract(message, '^[^<>]*<([^>]+)>', 1), '')"
DISTINCT_TAPS_SQL = "(SELECT DISTINCT ON (event_id) * FROM taps ORDER BY event_id)"


def parse_taps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tp.parse_taps(tp.distinct_events(load(spark, tables_dir, "taps")))
    return t.select("event_id", "rfid", "device_mac", "valid")


PARSE_TAPS_SQL = f"""
SELECT event_id, rfid, device_mac, rfid IS NOT NULL AND device_mac IS NOT NULL AS valid
FROM (SELECT event_id, {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac FROM {DISTINCT_TAPS_SQL})
"""


def known_cards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.known_cards(load(spark, tables_dir, "taps"), load(spark, tables_dir, "customers"))


KNOWN_CARDS_SQL = f"""
WITH c AS (SELECT DISTINCT {RFID_SQL} AS rfid FROM taps)
SELECT rfid, rfid IN (SELECT rfid FROM customers WHERE rfid IS NOT NULL) AS registered
FROM c WHERE rfid IS NOT NULL
"""


def resolve_devices_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.resolve_devices(load(spark, tables_dir, "devices"), load(spark, tables_dir, "setups"),
                              load(spark, tables_dir, "games"))


RESOLVE_DEVICES_SQL = """
SELECT d.id, d.device_mac, d.setup_id, s.amount AS price, s.device_type, s.game_id, g.game_name
FROM devices d LEFT JOIN setups s ON s.id = d.setup_id LEFT JOIN games g ON g.id = s.game_id
WHERE d.status = 'ACTIVE'
"""


def _readers(spark, tables_dir):
    return tp.reader_map(load(spark, tables_dir, "devices"), load(spark, tables_dir, "setups"),
                         load(spark, tables_dir, "games"))


def authorize_taps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.authorize_taps(load(spark, tables_dir, "taps"), load(spark, tables_dir, "customers"),
                             _readers(spark, tables_dir))


# Reader map in SQL: lowest-id ACTIVE device per MAC, its setup and game.
READERS_SQL = """
SELECT d.device_mac, s.amount AS price, s.id AS setup_id, g.game_name,
       s.id IS NOT NULL AND g.id IS NOT NULL AS device_ok
FROM (SELECT device_mac, arg_min(setup_id, id) AS setup_id FROM devices
      WHERE status = 'ACTIVE' AND device_mac IS NOT NULL GROUP BY device_mac) d
LEFT JOIN (SELECT DISTINCT ON (id) * FROM setups ORDER BY id) s ON s.id = d.setup_id
LEFT JOIN (SELECT DISTINCT ON (id) * FROM games ORDER BY id) g ON g.id = s.game_id
"""
WALLETS_SQL = """
SELECT rfid, arg_min(id, id) AS customer_id, arg_min(balance_main, id) AS main0,
       COALESCE(arg_min(balance_bonus, id), 0) AS bonus0
FROM customers WHERE rfid IS NOT NULL GROUP BY rfid
"""

AUTHORIZE_TAPS_SQL = f"""
WITH t AS (SELECT event_id, {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac FROM {DISTINCT_TAPS_SQL}),
     j AS (SELECT t.event_id, w.customer_id, CAST(w.main0 + w.bonus0 AS BIGINT) AS balance,
                  r.price,
                  (t.rfid IS NULL OR t.device_mac IS NULL OR w.customer_id IS NULL
                   OR NOT COALESCE(r.device_ok, FALSE)) AS error
           FROM t LEFT JOIN ({WALLETS_SQL}) w ON w.rfid = t.rfid
                  LEFT JOIN ({READERS_SQL}) r ON r.device_mac = t.device_mac)
SELECT event_id,
       CASE WHEN error THEN 'ERROR' WHEN balance >= price THEN 'APPROVED' ELSE 'DECLINED' END
         AS decision,
       CASE WHEN error THEN NULL ELSE price END AS price, balance
FROM j
"""


def device_tap_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tp.device_tap_counts(load(spark, tables_dir, "taps"),
                                load(spark, tables_dir, "customers"),
                                load(spark, tables_dir, "devices"))


DEVICE_TAP_COUNTS_SQL = f"""
WITH t AS (SELECT {RFID_SQL} AS rfid, {MAC_SQL} AS device_mac FROM {DISTINCT_TAPS_SQL}),
     v AS (SELECT * FROM t WHERE rfid IS NOT NULL AND device_mac IS NOT NULL)
SELECT v.device_mac, COUNT(*) AS taps, COUNT(DISTINCT v.rfid) AS distinct_cards,
       COUNT(*) FILTER (WHERE v.rfid NOT IN (SELECT rfid FROM customers WHERE rfid IS NOT NULL))
         AS unknown_card_taps,
       (SELECT arg_min(status, id) FROM devices d WHERE d.device_mac = v.device_mac)
         AS device_status
FROM v GROUP BY v.device_mac
"""
