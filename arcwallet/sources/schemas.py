"""Fixed schemas of the venue tables, with the model default of each column.

A default is used only when a column is absent from the stored file; values
that are present (nulls, untrimmed text) pass through unchanged.  Money is in
whole rupees as ``bigint`` so that sums cannot overflow.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampType()
DATE = T.DateType()
GST = T.DecimalType(18, 2)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    default: Any = None


# Audit columns shared by customers, payments, billing, games and packages.
AUDIT = [
    Col("id", LONG),
    Col("is_sync", INT, 0),
    Col("cloud_id", LONG),
    Col("origin_local_id", LONG),
    Col("center_key", STR, ""),
    Col("updated_at_unixtime", LONG, 0),
    Col("updated_at_dt", TS),
    Col("updated_by", STR, "-"),
]
AUDIT_TAIL = [
    Col("created_at", TS),
    Col("updated_at", TS),
    Col("center_code", STR, "CENTER_1"),
]

TABLE_COLUMNS: dict[str, list[Col]] = {
    "customers": AUDIT + [
        Col("guid", STR), Col("rfid", STR), Col("name", STR), Col("dob", STR),
        Col("email", STR), Col("phone", STR), Col("payment_mode", STR, "CASH"),
        Col("balance_main", LONG, 0), Col("balance_bonus", LONG),
        Col("status", STR), Col("last_activity", TS),
        Col("is_first_punch_done", INT, 0), Col("is_free_time", STR, "NO"),
        Col("free_time_start", INT), Col("free_time_end", INT),
        Col("game_id", STR), Col("user", STR), Col("is_new", INT),
        Col("total_token", LONG),
        Col("restrict_single_punch_for_free_time", INT, 0),
        Col("location", STR), Col("card_sno", INT, 0), Col("is_vip", INT, 0),
    ] + AUDIT_TAIL,
    "payments": AUDIT + [
        Col("customer_id", LONG, 0), Col("rfid", STR), Col("guid", STR),
        Col("pre_amount", LONG, 0), Col("recharge_amount", LONG),
        Col("discount_percent_on_bill", INT, 0),
        Col("discount_amount_on_bill", LONG, 0),
        Col("collect_amount_from_customer", LONG, 0),
        Col("bonus_amount", LONG, 0), Col("main_amount", LONG, 0),
        Col("post_amount", LONG, 0), Col("name", STR), Col("email", STR),
        Col("phone", STR), Col("is_deleted", STR, "NO"),
        Col("payment_mode", STR, "CASH"), Col("user", STR), Col("gst_amount", GST),
        Col("is_return_as_full", INT, 0), Col("wa_response", STR),
    ] + AUDIT_TAIL,
    "billing": AUDIT + [
        Col("guid", STR), Col("rfid", STR), Col("setup_id", LONG, 0),
        Col("customer_id", LONG, 0), Col("pre_amount", LONG, 0),
        Col("amount", LONG, 0), Col("post_amount", LONG, 0),
        Col("log_device_ip", STR), Col("log_game", STR), Col("name", STR),
        Col("email", STR), Col("phone", STR), Col("is_deleted", STR, "NO"),
        Col("created_at_unix", LONG), Col("token_earn", LONG),
        Col("customer_main_amount_used", LONG, 0),
        Col("customer_bonus_amount_used", LONG, 0),
        Col("is_refund", STR, "NO"),
        Col("customer_main_balance_before_refund", LONG, 0),
        Col("customer_bonus_balance_before_refund", LONG, 0),
        Col("customer_main_balance_after_refund", LONG, 0),
        Col("customer_bonus_balance_after_refund", LONG, 0),
        Col("refund_at", TS), Col("refund_by", STR, "--"),
        Col("card_type", STR, "--"),
    ] + AUDIT_TAIL,
    "games": AUDIT + [
        Col("game_name", STR), Col("status", STR, "ACTIVE"),
    ] + AUDIT_TAIL,
    "packages": AUDIT + [
        Col("amount", LONG, 0), Col("bonus_amount", LONG, 0),
    ] + AUDIT_TAIL,
    "setups": [
        Col("id", LONG), Col("amount", LONG, 0), Col("device_type", STR),
        Col("game_id", LONG), Col("center_code", STR, "CENTER_1"),
    ],
    "devices": [
        Col("id", LONG), Col("device_mac", STR), Col("setup_id", LONG),
        Col("center_code", STR, "CENTER_1"), Col("status", STR),
    ],
    # Event inputs: one row per reader datagram, till order, refund request
    # or staff/admin change.  ``event_id``/``change_id`` and ``ts`` order them.
    "taps": [
        Col("event_id", LONG), Col("ts", TS), Col("message", STR),
        Col("device_ip", STR),
    ],
    "recharge_orders": [
        Col("event_id", LONG), Col("ts", TS), Col("card_scan", STR),
        Col("name", STR), Col("email", STR), Col("phone", STR), Col("dob", DATE),
        Col("payment_mode", STR), Col("package_amount", LONG), Col("amount", LONG),
        Col("center_code", STR, "CENTER_1"),
    ],
    "refund_requests": [
        Col("event_id", LONG), Col("ts", TS), Col("billing_id", LONG),
        Col("refund_by", STR),
    ],
    "customer_updates": [
        Col("change_id", LONG), Col("ts", TS), Col("customer_id", LONG),
        Col("rfid", STR), Col("name", STR), Col("dob", STR), Col("email", STR),
        Col("phone", STR), Col("payment_mode", STR), Col("balance_main", LONG),
        Col("balance_bonus", LONG), Col("status", STR), Col("updated_by", STR),
    ],
    "game_changes": [
        Col("change_id", LONG), Col("ts", TS), Col("action", STR),
        Col("game_id", LONG), Col("game_name", STR), Col("status", STR),
        Col("updated_by", STR),
    ],
}

# The seven ledger and master tables (the event inputs are listed after them).
LEDGER_AND_MASTER = ("customers", "payments", "billing", "games", "setups",
                     "devices", "packages")


def schema_of(name: str) -> T.StructType:
    """The ``StructType`` of a table; every field is nullable on read."""
    return T.StructType([T.StructField(c.name, c.dtype, True)
                         for c in TABLE_COLUMNS[name]])


def model_defaults(name: str) -> dict[str, Any]:
    """Default of every column of table ``name`` that has one."""
    return {c.name: c.default for c in TABLE_COLUMNS[name] if c.default is not None}
