"""Each report runner agrees with its SQL statement over the sf0.01 sample tables."""

from __future__ import annotations

import pytest

from arcwallet.plans import audit as pa
from arcwallet.plans import customers as pc
from arcwallet.plans import games as pg
from arcwallet.plans import ledgers as pl
from arcwallet.plans import masterdata as pm
from arcwallet.plans import orders as po
from arcwallet.plans import sales as ps
from arcwallet.plans import settlement as st
from arcwallet.plans import taps as pt
from arcwallet.plans import venues as pv
from tests.conftest import sample_dir
from tests.oracle import assert_same

CASES = [
    ("vip_breakdown", ps.vip_breakdown_report, ps.VIP_BREAKDOWN_SQL,
     ["amount", "label", "cards", "revenue"]),
    ("billing_kpis", pg.billing_kpis_report, pg.BILLING_KPIS_SQL,
     ["today", "yesterday", "this_week", "last_week", "this_month", "last_month",
      "same_weekday_last_week", "projected"]),
    ("billing_customer_kpis", pg.billing_customer_kpis_report, pg.BILLING_CUSTOMER_KPIS_SQL,
     ["today", "yesterday", "this_month", "last_month"]),
    ("billed_by_day", pg.billed_by_day_report, pg.BILLED_BY_DAY_SQL, ["day", "billed"]),
    ("play_revenue", pg.play_revenue_report, pg.PLAY_REVENUE_SQL, ["revenue"]),
    ("daily_sales", ps.daily_sales_report, ps.DAILY_SALES_SQL,
     ["local_day", "transactions", "sales"]),
    ("customers_by_status", pc.customers_by_status_report, pc.CUSTOMERS_BY_STATUS_SQL,
     ["status", "customers"]),
    ("top_games", pg.top_games_report, pg.TOP_GAMES_SQL, ["rank", "log_game", "revenue"]),
    ("lowest_games", pg.lowest_games_report, pg.LOWEST_GAMES_SQL, ["rank", "log_game", "revenue"]),
    ("recent_billing", pg.recent_billing_report, pg.RECENT_BILLING_SQL,
     ["id", "customer_id", "log_game", "amount", "created_at"]),
    ("load_tables", pv.load_tables_report, pv.LOAD_TABLES_SQL, ["table_name", "row_count"]),
    ("customer_upsert", pm.customer_upsert, pm.CUSTOMER_UPSERT_SQL,
     ["id", "rfid", "name", "phone", "balance_main", "balance_bonus", "status", "updated_by"]),
    ("balance_overwrite", pm.balance_overwrite, pm.BALANCE_OVERWRITE_SQL,
     ["id", "balance_main", "balance_bonus", "updated_at_dt"]),
    ("authorize_taps", pt.authorize_taps_report, pt.AUTHORIZE_TAPS_SQL,
     ["event_id", "decision", "price", "balance"]),
    ("price_orders", po.price_orders_report, po.PRICE_ORDERS_SQL,
     ["event_id", "amount", "bonus", "credit"]),
    ("lookup_games", pg.lookup_games_report, pg.LOOKUP_GAMES_SQL,
     ["log_game", "game_id", "status"]),
    ("customer_spend", pc.customer_spend_report, pc.CUSTOMER_SPEND_SQL,
     ["customer_id", "payments", "total", "last_payment", "name", "phone", "is_new"]),
    ("customer_profiles", pc.customer_profiles_report, pc.CUSTOMER_PROFILES_SQL,
     ["id", "total_balance", "tickets", "label", "last_activity", "last_game"]),
    ("sales_kpis", ps.sales_kpis_report, ps.SALES_KPIS_SQL,
     ["today", "yesterday", "week_to_date", "last_week", "month_to_date", "last_month",
      "same_weekday_last_week"]),
    ("customer_kpis", ps.customer_kpis_report, ps.CUSTOMER_KPIS_SQL,
     ["today", "yesterday", "month_to_date", "last_month"]),
    ("projected_sales", ps.projected_sales_report, ps.PROJECTED_SALES_SQL,
     ["month_to_date", "projected"]),
    ("collected_by_day", ps.collected_by_day_report, ps.COLLECTED_BY_DAY_SQL,
     ["local_day", "collected"]),
    ("vip_sales", ps.vip_sales_report, ps.VIP_SALES_SQL,
     ["vip_revenue", "vip_cards", "other_revenue"]),
    ("classify_billing", pg.classify_billing_report, pg.CLASSIFY_BILLING_SQL,
     ["id", "rank_play", "report_play", "history_play"]),
    ("payments_in_range", ps.payments_in_range_report, ps.PAYMENTS_IN_RANGE_SQL,
     ["id", "customer_id", "recharge_amount", "created_at"]),
    ("billing_in_range", pg.billing_in_range_report, pg.BILLING_IN_RANGE_SQL,
     ["id", "customer_id", "amount", "log_game", "is_deleted", "created_at"]),
    ("payment_history", pc.payment_history_report, pc.PAYMENT_HISTORY_SQL,
     ["id", "customer_id", "created_at", "recharge_amount", "description", "status"]),
    ("billing_history", pc.billing_history_report, pc.BILLING_HISTORY_SQL,
     ["id", "customer_id", "log_game", "amount", "is_refund", "created_at"]),
    ("game_history", pc.game_history_report, pc.GAME_HISTORY_SQL,
     ["id", "customer_id", "log_game", "amount", "created_at", "status", "tokens",
      "refundable"]),
    ("active_customers", pc.active_customers_report, pc.ACTIVE_CUSTOMERS_SQL,
     ["id", "name", "rfid"]),
    ("low_balance_customers", pc.low_balance_customers_report, pc.LOW_BALANCE_CUSTOMERS_SQL,
     ["id", "name", "balance_main", "balance_bonus"]),
    ("known_cards", pt.known_cards_report, pt.KNOWN_CARDS_SQL, ["rfid", "registered"]),
    ("resolve_devices", pt.resolve_devices_report, pt.RESOLVE_DEVICES_SQL,
     ["id", "device_mac", "setup_id", "price", "device_type", "game_id", "game_name"]),
    ("sales_report", ps.sales_report_rows, ps.SALES_REPORT_SQL,
     ["local_day", "transactions", "sales", "prev_sales", "pct_change", "trend", "is_weekend",
      "is_today", "is_yesterday"]),
    ("customer_report", pc.customer_report_rows, pc.CUSTOMER_REPORT_SQL,
     ["customer_id", "transactions", "total_spent", "first_payment", "last_payment", "name",
      "phone", "main_balance", "bonus_balance", "is_vip", "high_value", "premium", "active",
      "new"]),
    ("game_report", pg.game_report_rows, pg.GAME_REPORT_SQL,
     ["game_name", "device_type", "price", "sessions", "revenue", "revenue_per_session",
      "share", "tier"]),
    ("refund_report", pg.refund_report_rows, pg.REFUND_REPORT_SQL,
     ["id", "customer_id", "amount", "created_at", "refund_at", "refund_by", "is_large",
      "is_recent"]),
    ("customer_lookup", pc.customer_lookup_report, pc.CUSTOMER_LOOKUP_SQL,
     ["lookup_key", "customer_id", "total_balance", "tickets", "label", "last_game"]),
    ("venue_daily_summary", pv.venue_daily_summary_report, pv.VENUE_DAILY_SUMMARY_SQL,
     ["center_code", "local_day", "topups", "topup_sales", "paying_customers", "plays",
      "play_revenue"]),
    ("device_tap_counts", pt.device_tap_counts_report, pt.DEVICE_TAP_COUNTS_SQL,
     ["device_mac", "taps", "distinct_cards", "unknown_card_taps", "device_status"]),
    ("game_catalog", pg.game_catalog_report, pg.GAME_CATALOG_SQL, ["id", "game_name", "status"]),
    ("package_catalog", pg.package_catalog_report, pg.PACKAGE_CATALOG_SQL,
     ["id", "amount", "bonus_amount"]),
    ("parse_taps", pt.parse_taps_report, pt.PARSE_TAPS_SQL,
     ["event_id", "rfid", "device_mac", "valid"]),
    ("normalize_cards", po.normalize_cards_report, po.NORMALIZE_CARDS_SQL,
     ["event_id", "rfid", "low32"]),
    ("tax_breakdown", po.tax_breakdown_report, po.TAX_BREAKDOWN_SQL,
     ["id", "base", "tax", "total", "tax_on_gross"]),
    ("validate_recharges", po.validate_recharges_report, po.VALIDATE_RECHARGES_SQL,
     ["event_id", "accepted", "reason"]),
    ("validate_games", pm.validate_games_report, pm.VALIDATE_GAMES_SQL,
     ["change_id", "name_ok", "status_ok", "valid"]),
    ("sales_totals", ps.sales_totals_report, ps.SALES_TOTALS_SQL,
     ["days", "transactions", "revenue"]),
    ("refund_totals", pg.refund_totals_report, pg.REFUND_TOTALS_SQL,
     ["refunds", "customers", "total", "mean"]),
    ("customer_totals", pc.customer_totals_report, pc.CUSTOMER_TOTALS_SQL,
     ["customers", "vip_customers", "transactions", "total_spent", "mean_spent"]),
    ("game_totals", pg.game_totals_report, pg.GAME_TOTALS_SQL,
     ["games", "sessions", "revenue", "mean_revenue"]),
    ("game_refund_rates", pv.game_refund_rates_report, pv.GAME_REFUND_RATES_SQL,
     ["log_game", "plays", "refunded", "refund_rate", "refunded_amount"]),
    ("dormant_balances", pv.dormant_balances_report, pv.DORMANT_BALANCES_SQL,
     ["center_code", "cards", "outstanding", "dormant_cards", "dormant_outstanding"]),
    ("hourly_tap_load", pv.hourly_tap_load_report, pv.HOURLY_TAP_LOAD_SQL,
     ["center_code", "local_hour", "taps", "cards"]),
    ("refunds_by_staff", pv.refunds_by_staff_report, pv.REFUNDS_BY_STAFF_SQL,
     ["refund_by", "refunds", "amount", "customers"]),
    ("package_mix", pv.package_mix_report, pv.PACKAGE_MIX_SQL,
     ["center_code", "amount", "topups", "revenue", "share"]),
    ("linked_customers", pa.linked_customers, pa.LINKED_CUSTOMERS_SQL, ["id", "group_id", "members", "group_balance"]),
    ("cloned_cards", pa.cloned_cards, pa.CLONED_CARDS_SQL,
     ["event_id", "rfid", "ts", "center_code", "previous_event_id", "previous_ts", "previous_center_code"]),
    ("wallet_reconciliation", pa.wallet_reconciliation, pa.WALLET_RECONCILIATION_SQL,
     ["customer_id", "registered", "credits", "charges", "wallet", "difference"]),
    ("customer_retention", ps.customer_retention_report, ps.CUSTOMER_RETENTION_SQL,
     ["cohort_month", "month", "months_since", "customers", "cohort_size", "retention"]),
    ("period_summary", ps.period_summary_report, ps.PERIOD_SUMMARY_SQL,
     ["period", "first_day", "last_day", "transactions", "sales", "customers", "sessions", "play_revenue", "refunds", "refunded"]),
    ("refused_game_changes", pm.refused_game_changes, pm.REFUSED_GAME_CHANGES_SQL,
     ["change_id", "action", "game_id", "game_name", "status", "updated_by", "name_error", "status_error"]),
    ("upserted_customers", pm.upserted_customers, pm.UPSERTED_CUSTOMERS_SQL,
     ["id", "dob", "email", "payment_mode", "created_at", "updated_at_dt", "is_vip", "card_sno", "is_first_punch_done",
      "is_free_time", "is_sync", "center_code"]),
]


# ``odd`` is a small copy of the tables with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck_for, folder, name, fn, sql, columns):
    df = fn(spark, sample_dir(folder))
    assert_same(df, duck_for(folder), sql, columns)


JOB_CASES = [
    ("recharge_checkout", pl.recharge_checkout, pl.RECHARGE_CHECKOUT_SQL, pl.CHECKOUT_COLUMNS),
    ("refund_processing", pl.refund_processing, pl.REFUND_PROCESSING_SQL, pl.REFUND_COLUMNS),
    ("ledger_append", pl.ledger_append, pl.LEDGER_APPEND_SQL,
     ["id", "guid", "customer_id", "recharge_amount", "created_at", "local_day"]),
    ("tap_settlement", st.tap_settlement, st.TAP_SETTLEMENT_SQL, st.DECISION_COLUMNS),
    ("settled_plays", st.settled_plays, st.SETTLED_PLAYS_SQL, None),
    ("settled_customers", st.settled_customers, st.SETTLED_CUSTOMERS_SQL, None),
    ("checkout_customers", pl.checkout_customers, pl.CHECKOUT_CUSTOMERS_SQL, None),
    ("checkout_ledger", pl.checkout_ledger, pl.CHECKOUT_LEDGER_SQL, None),
    ("refunded_billing", pl.refunded_billing, pl.REFUNDED_BILLING_SQL, None),
    ("refunded_customers", pl.refunded_customers, pl.REFUNDED_CUSTOMERS_SQL, None),
    ("refused_refunds", pl.refused_refunds, pl.REFUSED_REFUNDS_SQL, None),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,fn,sql,columns", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_matches_sql(spark, duck_for, folder, name, fn, sql, columns):
    df = fn(spark, sample_dir(folder))
    assert_same(df, duck_for(folder), sql, columns)
