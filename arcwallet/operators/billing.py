"""Billing ledger figures: billed amounts, play revenue and game rankings.

Billing days here are UTC calendar dates of ``created_at`` (the billing
figures compare stored time with the server date), so ``tz`` defaults to
``UTC``.  Billing weeks start on Monday and "this" week and month are whole
calendar periods.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.functions.periods import (
    as_date, days_in_month, local_day, local_midnight, month_end, month_start,
    on_days, prev_month_range, week_start)
from arcwallet.functions.plays import history_play, is_live, rank_play, report_play

BILLING_TZ = "UTC"


def _between(col, first, last):
    return (col >= F.lit(as_date(first))) & (col <= F.lit(as_date(last)))


def billing_periods(as_of) -> dict[str, tuple]:
    d = as_date(as_of)
    monday = week_start(d, "monday")
    return {
        "today": (d, d),
        "yesterday": (d - timedelta(days=1), d - timedelta(days=1)),
        "this_week": (monday, monday + timedelta(days=6)),
        "last_week": (monday - timedelta(days=7), monday - timedelta(days=1)),
        "this_month": (month_start(d), month_end(d)),
        "last_month": prev_month_range(d),
        "same_weekday_last_week": (d - timedelta(days=7), d - timedelta(days=7)),
    }


def _live_days(billing: DataFrame, ranges, tz: str) -> DataFrame:
    first = min(r[0] for r in ranges)
    last = max(r[1] for r in ranges)
    return (billing.filter(on_days("created_at", first, last, tz) & is_live())
            .withColumn("day", local_day("created_at", tz)))


def billing_kpis(billing: DataFrame, as_of, tz: str = BILLING_TZ,
                 by: list[str] | None = None) -> DataFrame:
    """Billed amounts for the dashboard periods plus the month projection."""
    d = as_date(as_of)
    periods = billing_periods(d)
    live = _live_days(billing, periods.values(), tz)
    day, amt = F.col("day"), F.col("amount")

    def s(cond):
        return F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)).cast("bigint")
    mtd = s(_between(day, month_start(d), d))
    projected = (mtd.cast("double") if d.day == 1 else
                 mtd.cast("double") / F.lit(float(d.day)) * F.lit(float(days_in_month(d))))
    return live.groupBy(*(by or [])).agg(
        *[s(_between(day, a, b)).alias(n) for n, (a, b) in periods.items()],
        projected.alias("projected"))


def billing_customer_kpis(billing: DataFrame, as_of, tz: str = BILLING_TZ,
                          by: list[str] | None = None) -> DataFrame:
    """Distinct billed customers today, yesterday, this month and last month."""
    p = billing_periods(as_of)
    names = ["today", "yesterday", "this_month", "last_month"]
    live = _live_days(billing, [p[n] for n in names], tz)
    keys = list(by or [])
    per_customer = live.groupBy(*keys, "customer_id").agg(
        *[F.max(_between(F.col("day"), *p[n]).cast("int")).alias(n) for n in names])
    return per_customer.groupBy(*keys).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def billed_by_day(billing: DataFrame, start, end, tz: str = BILLING_TZ,
                  by: list[str] | None = None) -> DataFrame:
    """Live billed amount per day (top-ups and refunded plays included)."""
    return (billing.filter(on_days("created_at", start, end, tz) & is_live())
            .groupBy(*(by or []), local_day("created_at", tz).alias("day"))
            .agg(F.sum("amount").cast("bigint").alias("billed")))


def play_revenue(billing: DataFrame, as_of, tz: str = BILLING_TZ,
                 by: list[str] | None = None) -> DataFrame:
    """Revenue of ranking plays created on ``as_of`` (refunded plays count)."""
    d = as_date(as_of)
    plays = billing.filter(on_days("created_at", d, d, tz) & is_live() & rank_play())
    return plays.groupBy(*(by or [])).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("revenue"))


def _ranked_games(billing: DataFrame, since: datetime, k: int, ascending: bool,
                  by: list[str] | None = None) -> DataFrame:
    keys = list(by or [])
    revenue = (billing.filter((F.col("created_at") >= F.lit(since)) & is_live() & rank_play())
               .groupBy(*keys, "log_game")
               .agg(F.sum("amount").cast("bigint").alias("revenue"))
               .filter(F.col("revenue") > 0))
    order = [F.col("revenue").asc() if ascending else F.col("revenue").desc(),
             F.col("log_game").asc()]
    if keys:
        # One ranking per venue: a window over the small (venue, game) aggregate.
        ranked = revenue.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        return ranked.filter(F.col("rank") <= k).select(*keys, "rank", "log_game", "revenue")
    top = revenue.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so an unpartitioned window over it is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "log_game", "revenue")


def top_games(billing: DataFrame, as_of, days: int = 1, k: int = 5,
              tz: str = BILLING_TZ, by: list[str] | None = None) -> DataFrame:
    """The ``k`` highest-revenue games since midnight of ``as_of - days``
    (per ``by`` group, for example per venue, when given)."""
    since = local_midnight(as_date(as_of) - timedelta(days=days), tz)
    return _ranked_games(billing, since, k, ascending=False, by=by)


def lowest_games(billing: DataFrame, as_of, days: int = 30, k: int = 5,
                 tz: str = BILLING_TZ, by: list[str] | None = None) -> DataFrame:
    """The ``k`` lowest-revenue games played since midnight of ``as_of - days``
    (per ``by`` group when given)."""
    since = local_midnight(as_date(as_of) - timedelta(days=days), tz)
    return _ranked_games(billing, since, k, ascending=True, by=by)


def recent_billing(billing: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` live billing rows (top-k, not a full sort)."""
    return (billing.filter(is_live())
            .orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n))


def classify_billing(billing: DataFrame) -> DataFrame:
    """Flags of each billing row under the ranking, report and history rules."""
    return billing.select("id", rank_play().alias("rank_play"),
                          report_play().alias("report_play"),
                          history_play().alias("history_play"))


def billing_in_range(billing: DataFrame, lo, hi) -> DataFrame:
    """Rows created between two instants, both inclusive, deleted rows kept."""
    def ts(v):
        if isinstance(v, datetime):
            return v if v.tzinfo else v.replace(tzinfo=timezone.utc)
        return datetime.fromisoformat(str(v)).replace(tzinfo=timezone.utc)
    return (billing.filter((F.col("created_at") >= F.lit(ts(lo)))
                           & (F.col("created_at") <= F.lit(ts(hi))))
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))
