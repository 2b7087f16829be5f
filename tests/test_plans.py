"""Physical plans: filters reach the scan, dimensions are broadcast, one scan per dashboard."""

from __future__ import annotations

import re

from arcwallet.plans import games as pg
from arcwallet.plans import sales as ps
from tests.conftest import sample_dir


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def operators(text: str, name: str) -> int:
    """Number of operator detail sections named ``name`` in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}", text, flags=re.M))


def test_period_filter_and_projection_reach_the_scan(spark, capsys):
    text = plan_text(ps.daily_sales_report(spark, sample_dir("sf0.01")), capsys)
    assert "GreaterThanOrEqual(created_at,2024-01-31 18:30:00.0)" in text
    assert "LessThan(created_at,2024-03-31 18:30:00.0)" in text
    assert "EqualTo(is_deleted,NO)" in text
    assert "ReadSchema: struct<recharge_amount:bigint,created_at:timestamp,is_deleted:string>" \
        in text


def test_dashboard_scans_payments_once(spark, capsys):
    text = plan_text(ps.dashboard_refresh(spark, sample_dir("sf0.01")), capsys)
    assert operators(text, "Scan parquet") == 1


def test_game_dimensions_are_broadcast(spark, capsys):
    text = plan_text(pg.game_report_rows(spark, sample_dir("sf0.01")), capsys)
    assert operators(text, "BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
