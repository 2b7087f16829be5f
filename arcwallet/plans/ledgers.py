"""Runnable ledger jobs: checkout of top-up orders, refunds and ledger appends.

Each job writes its outputs under ``out_dir``; the runners run a job in a new
folder and return one of its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwallet.functions.periods import local_day
from arcwallet.operators import orders as od
from arcwallet.operators import refunds as rf
from arcwallet.plans.orders import CARD_NUMBER_SQL, DISTINCT_ORDERS_SQL, NAME_EDGE_SPACE_SQL
from arcwallet.plans.sales import LOCAL_DAY_SQL
from arcwallet.session import checkpoint_root, fresh_run_dir
from arcwallet.sources.ledger import append_ledger, write_once
from arcwallet.sources.tables import conform, load

CHECKOUT_COLUMNS = ["event_id", "rfid", "is_new", "amount", "bonus", "pre_main", "post_main",
                    "gst_base", "gst"]
REFUND_COLUMNS = ["billing_id", "customer_id", "amount", "refund_at", "refund_by",
                  "main_before", "main_after"]


def _checkout(spark, tables_dir):
    return od.recharge_credits(load(spark, tables_dir, "recharge_orders"),
                               load(spark, tables_dir, "customers"),
                               load(spark, tables_dir, "packages"))


def recharge_checkout_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write accepted and rejected orders, billing and payment rows, and the new customers.

    The two ledgers hold rows in their tables' form, with ``event_id`` beside them.
    """
    checkpoint_root(spark)
    accepted, rejected = _checkout(spark, tables_dir)
    accepted = accepted.checkpoint(eager=True)
    paths = {k: f"{out_dir}/{k}" for k in ("accepted", "rejected", "billing", "payments", "customers")}
    write_once(accepted.select(*CHECKOUT_COLUMNS), paths["accepted"])
    write_once(rejected.select("event_id", "ts", "card_scan", "rfid", "reason"), paths["rejected"])
    for name, rows in (("billing", od.topup_billing_rows(accepted)), ("payments", od.topup_payment_rows(accepted))):
        append_ledger(spark, conform(rows, name, keep=["event_id"]).withColumn("local_day", local_day("created_at")), paths[name])
    write_once(od.apply_recharges(load(spark, tables_dir, "customers"), accepted),
               paths["customers"])
    return paths


def _read(spark: SparkSession, paths: dict[str, str], *names: str) -> list[DataFrame]:
    return [spark.read.parquet(paths[name]) for name in names]


def _check_out_all(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return _read(spark, recharge_checkout_job(spark, tables_dir, fresh_run_dir(spark, "checkout")), *names)


def recharge_checkout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check out all top-up orders; one row per accepted order with the main balance around it."""
    return _check_out_all(spark, tables_dir, "accepted")[0]


def checkout_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check out all top-up orders; customers afterwards.  ``existing_id`` is null for new ones."""
    after, = _check_out_all(spark, tables_dir, "customers")
    known = load(spark, tables_dir, "customers").select("id", F.col("id").alias("existing_id"))
    return after.join(known, "id", "left").select("existing_id", "rfid", "name", "dob", "email", "phone", "payment_mode",
                                                  "balance_main", "balance_bonus", "status", "is_vip")


def checkout_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check out all top-up orders; the billing and the payment row written for each."""
    billing, payments = _check_out_all(spark, tables_dir, "billing", "payments")
    shared = ["pre_amount", "amount", "post_amount", "created_at", "name", "email", "phone"]
    rows = (billing.select("event_id", F.lit("billing").alias("ledger"), "rfid", *shared, "setup_id", "log_game")
            .unionByName(payments.withColumn("amount", F.col("recharge_amount"))
                         .select("event_id", F.lit("payment").alias("ledger"), "rfid", *shared, "bonus_amount", "gst_amount", "payment_mode"),
                         allowMissingColumns=True))
    return rows


_CHECKOUT_SQL = f"""
WITH n AS (SELECT *, {CARD_NUMBER_SQL} AS num FROM {DISTINCT_ORDERS_SQL}),
     v AS (SELECT *, '{{' || upper(hex(num)) || '}}' AS rfid FROM n
           WHERE num IS NOT NULL AND name IS NOT NULL
             AND regexp_replace(name, {NAME_EDGE_SPACE_SQL}, '', 'g') <> ''
             AND (package_amount IS NOT NULL OR amount > 0)),
     p AS (SELECT amount, arg_min(bonus_amount, id) AS bonus FROM packages GROUP BY amount),
     pr AS (SELECT v.event_id, v.ts, v.rfid, v.name, v.email, v.phone, v.payment_mode, v.dob,
                   CASE WHEN v.package_amount IS NOT NULL THEN v.package_amount ELSE v.amount END
                     AS amt,
                   CASE WHEN v.package_amount IS NOT NULL THEN COALESCE(p.bonus, 0) ELSE 0 END
                     AS bonus
            FROM v LEFT JOIN p ON p.amount = v.package_amount),
     w AS (SELECT rfid, arg_min(balance_main, id) AS main0, min(id) AS cid FROM customers
           WHERE rfid IS NOT NULL GROUP BY rfid),
     s AS (SELECT pr.*, w.cid, w.main0,
                  COALESCE(SUM(amt + bonus) OVER (PARTITION BY pr.rfid ORDER BY ts, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
                  row_number() OVER (PARTITION BY pr.rfid ORDER BY ts, event_id) AS rn
           FROM pr LEFT JOIN w ON w.rfid = pr.rfid)
"""

RECHARGE_CHECKOUT_SQL = _CHECKOUT_SQL + """
SELECT event_id, rfid, cid IS NULL AND rn = 1 AS is_new, amt AS amount, bonus,
       CAST(COALESCE(main0, 0) + prior AS BIGINT) AS pre_main,
       CAST(COALESCE(main0, 0) + prior + amt + bonus AS BIGINT) AS post_main,
       CAST(round(amt::DECIMAL(38,10) / 1.18, 2) AS DECIMAL(18,2)) AS gst_base,
       CAST(round(CAST(round(amt::DECIMAL(38,10) / 1.18, 2) AS DECIMAL(18,2)) * 0.18, 2)
            AS DECIMAL(18,2)) AS gst
FROM s
"""

CHECKOUT_LEDGER_SQL = f"""
WITH o AS ({RECHARGE_CHECKOUT_SQL}), d AS (SELECT * FROM {DISTINCT_ORDERS_SQL})
SELECT event_id, ledger, rfid, pre_main AS pre_amount, o.amount, post_main AS post_amount, ts AS created_at, name, email, phone,
       CASE WHEN ledger = 'billing' THEN 1 END AS setup_id,
       CASE WHEN ledger = 'billing' THEN 'Package Recharge - Rs ' || o.amount END AS log_game,
       CASE WHEN ledger = 'payment' THEN bonus END AS bonus_amount, CASE WHEN ledger = 'payment' THEN gst END AS gst_amount,
       CASE WHEN ledger = 'payment' THEN payment_mode END AS payment_mode
FROM o JOIN d USING (event_id), (VALUES ('billing'), ('payment')) l(ledger)
"""

CHECKOUT_CUSTOMERS_SQL = _CHECKOUT_SQL + """
, l AS (SELECT rfid, any_value(cid) AS cid, sum(amt + bonus) AS credit,
               arg_max({'name': name, 'email': email, 'phone': phone, 'mode': payment_mode, 'dob': dob}, (ts, event_id)) AS o
        FROM s GROUP BY rfid)
SELECT c.id AS existing_id, COALESCE(c.rfid, l.rfid) AS rfid, CASE WHEN l.rfid IS NULL THEN c.name ELSE o.name END AS name,
       CASE WHEN l.rfid IS NULL THEN c.dob ELSE COALESCE(strftime(o.dob, '%d-%b-%Y'), '') END AS dob,
       CASE WHEN l.rfid IS NULL THEN c.email ELSE o.email END AS email,
       CASE WHEN l.rfid IS NULL THEN c.phone ELSE o.phone END AS phone,
       CASE WHEN l.rfid IS NULL THEN c.payment_mode ELSE o.mode END AS payment_mode,
       CAST(COALESCE(c.balance_main, 0) + COALESCE(credit, 0) AS BIGINT) AS balance_main,
       CASE WHEN c.id IS NULL THEN 0 ELSE c.balance_bonus END AS balance_bonus,
       CASE WHEN c.id IS NULL THEN 'ACTIVE' ELSE c.status END AS status, COALESCE(c.is_vip, 0) AS is_vip
FROM customers c FULL JOIN l ON l.cid = c.id
"""


def _refunds(spark, tables_dir):
    return rf.refund_decisions(load(spark, tables_dir, "refund_requests"),
                               load(spark, tables_dir, "billing"),
                               load(spark, tables_dir, "customers"))


def refund_processing_job(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the refunds, the updated billing and customers, and the requests not applied."""
    checkpoint_root(spark)
    applied, not_applied = _refunds(spark, tables_dir)
    applied = applied.checkpoint(eager=True)
    paths = {k: f"{out_dir}/{k}" for k in ("refunds", "not_applied", "billing", "customers")}
    write_once(applied.select(*REFUND_COLUMNS), paths["refunds"])
    write_once(not_applied, paths["not_applied"])
    write_once(rf.refunded_billing(load(spark, tables_dir, "billing"), applied), paths["billing"])
    write_once(rf.refunded_customers(load(spark, tables_dir, "customers"), applied),
               paths["customers"])
    return paths


def _refund_all(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return _read(spark, refund_processing_job(spark, tables_dir, fresh_run_dir(spark, "refunds")), *names)


def refund_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all refund requests; one row per refunded play with the main balance around it."""
    return _refund_all(spark, tables_dir, "refunds")[0]


def refunded_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all refund requests; the billing rows afterwards."""
    billing, = _refund_all(spark, tables_dir, "billing")
    return billing.select("id", "is_refund", "refund_at", "refund_by", F.col("customer_main_balance_before_refund").alias("main_before"),
                          F.col("customer_main_balance_after_refund").alias("main_after"))


def refunded_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all refund requests; the wallets afterwards and the number of refunds to each."""
    customers, refunds = _refund_all(spark, tables_dir, "customers", "refunds")
    count = refunds.groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("refunds"))
    return customers.join(count, "id", "left").select("id", F.coalesce("refunds", F.lit(0)).alias("refunds"), "balance_main", "balance_bonus")


def refused_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all refund requests; those that could not be applied."""
    return _refund_all(spark, tables_dir, "not_applied")[0].select("event_id", "ts", "billing_id", "refund_by", "known", "repeated")


_REFUNDED_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY billing_id
                                                      ORDER BY ts, event_id) AS rn
                          FROM refund_requests) WHERE rn = 1),
     b AS (SELECT id, customer_id, amount FROM billing
           WHERE is_deleted = 'NO' AND is_refund = 'NO' AND log_game IS NOT NULL
             AND log_game <> '' AND log_game NOT LIKE '%Recharge%'
             AND log_game NOT LIKE '%Package%'),
     a AS (SELECT f.billing_id, b.customer_id, b.amount, f.ts, f.refund_by, f.event_id
           FROM f JOIN b ON b.id = f.billing_id),
     c AS (SELECT id, arg_min(balance_main, id) AS main0 FROM customers GROUP BY id),
     s AS (SELECT a.*, COALESCE(c.main0, 0)
                  + COALESCE(SUM(a.amount) OVER (PARTITION BY a.customer_id ORDER BY a.ts, a.event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS main_before
           FROM a LEFT JOIN c ON c.id = a.customer_id)
"""

REFUND_PROCESSING_SQL = _REFUNDED_SQL + """
SELECT billing_id, customer_id, amount, ts AS refund_at, refund_by,
       CAST(main_before AS BIGINT) AS main_before,
       CAST(main_before + amount AS BIGINT) AS main_after
FROM s
"""

REFUNDED_BILLING_SQL = _REFUNDED_SQL + """
SELECT id, CASE WHEN s.billing_id IS NULL THEN is_refund ELSE 'YES' END AS is_refund,
       CASE WHEN s.billing_id IS NULL THEN refund_at ELSE s.ts END AS refund_at,
       CASE WHEN s.billing_id IS NULL THEN b.refund_by ELSE s.refund_by END AS refund_by,
       CAST(COALESCE(main_before, customer_main_balance_before_refund) AS BIGINT) AS main_before,
       CAST(COALESCE(main_before + s.amount, customer_main_balance_after_refund) AS BIGINT) AS main_after
FROM billing b LEFT JOIN s ON s.billing_id = b.id
"""

REFUNDED_CUSTOMERS_SQL = _REFUNDED_SQL + """
SELECT c.id, count(s.billing_id) AS refunds, CAST(balance_main + COALESCE(sum(s.amount), 0) AS BIGINT) AS balance_main, balance_bonus
FROM customers c LEFT JOIN s ON s.customer_id = c.id GROUP BY c.id, balance_main, balance_bonus
"""

REFUSED_REFUNDS_SQL = _REFUNDED_SQL + """
SELECT event_id, ts, billing_id, refund_by, billing_id IN (SELECT id FROM billing) AS known,
       event_id NOT IN (SELECT event_id FROM f) AS repeated
FROM refund_requests WHERE event_id NOT IN (SELECT event_id FROM s)
"""


def ledger_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the payments table as one batch to a new, empty ledger.

    The ledger is written under the session's checkpoint folder, partitioned
    by local day; the kept rows are read back from it.
    """
    path = fresh_run_dir(spark, "payments-ledger")
    batch = (load(spark, tables_dir, "payments")
             .select("id", "guid", "customer_id", "recharge_amount", "created_at")
             .withColumn("local_day", local_day("created_at")))
    append_ledger(spark, batch, path)
    return (spark.read.parquet(path)
            .select("id", "guid", "customer_id", "recharge_amount", "created_at",
                    F.col("local_day").cast("date").alias("local_day")))


LEDGER_APPEND_SQL = f"""
SELECT id, guid, customer_id, recharge_amount, created_at, {LOCAL_DAY_SQL} AS local_day
FROM payments p
WHERE guid IS NULL OR id = (SELECT min(id) FROM payments q WHERE q.guid = p.guid)
"""
