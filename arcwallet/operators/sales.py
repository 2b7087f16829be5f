"""Top-up sales: dashboard figures and the daily sales report.

All of these read the ``payments`` ledger, keep live rows only and group by
local day.  Every dashboard figure is computed in a single conditional
aggregate over one pruned, range-filtered scan, instead of one query per
figure.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcwallet.functions.periods import (
    VENUE_TZ, as_date, days_in_month, local_day, month_start,
    on_days, period_range, prev_month_range, week_start)
from arcwallet.functions.plays import is_live, report_play

VIP_MIN_AMOUNT = 3000


def _between(day_col: Column, first, last) -> Column:
    return (day_col >= F.lit(as_date(first))) & (day_col <= F.lit(as_date(last)))


def _sum_if(cond: Column, value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0)).cast("bigint")


def sales_periods(as_of) -> dict[str, tuple]:
    """Inclusive local-day ranges of the dashboard's sales periods.

    Payment weeks start on Sunday; "to date" periods end at ``as_of``.
    """
    d = as_date(as_of)
    sunday = week_start(d, "sunday")
    return {
        "today": (d, d),
        "yesterday": (d - timedelta(days=1), d - timedelta(days=1)),
        "week_to_date": (sunday, d),
        "last_week": (sunday - timedelta(days=7), sunday - timedelta(days=1)),
        "month_to_date": (month_start(d), d),
        "last_month": prev_month_range(d),
        "same_weekday_last_week": (d - timedelta(days=7), d - timedelta(days=7)),
    }


def _live_window(payments: DataFrame, ranges, tz: str) -> DataFrame:
    """Live payments inside the union of ``ranges``, with their local day."""
    first = min(r[0] for r in ranges)
    last = max(r[1] for r in ranges)
    return (payments.filter(on_days("created_at", first, last, tz) & is_live())
            .withColumn("local_day", local_day("created_at", tz)))


def sales_kpis(payments: DataFrame, as_of, tz: str = VENUE_TZ,
               by: list[str] | None = None) -> DataFrame:
    """Sums of ``recharge_amount`` for the seven dashboard periods.

    One row, or one row per ``by`` group (for example per venue).
    """
    periods = sales_periods(as_of)
    live = _live_window(payments, periods.values(), tz)
    day = F.col("local_day")
    return live.groupBy(*(by or [])).agg(
        *[_sum_if(_between(day, a, b), "recharge_amount").alias(name)
          for name, (a, b) in periods.items()])


def customer_kpis(payments: DataFrame, as_of, tz: str = VENUE_TZ,
                  by: list[str] | None = None) -> DataFrame:
    """Distinct paying customers today, yesterday, month to date, last month.

    Computed as per-customer flags first, then sums of the flags: one
    shuffle by customer with map-side combining, with no expanded copy of the
    input per distinct count.
    """
    p = sales_periods(as_of)
    names = ["today", "yesterday", "month_to_date", "last_month"]
    live = _live_window(payments, [p[n] for n in names], tz)
    day = F.col("local_day")
    keys = list(by or [])
    per_customer = live.groupBy(*keys, "customer_id").agg(
        *[F.max(_between(day, *p[n]).cast("int")).alias(n) for n in names])
    return per_customer.groupBy(*keys).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def projected_sales(payments: DataFrame, as_of, tz: str = VENUE_TZ,
                    by: list[str] | None = None) -> DataFrame:
    """Month-to-date sales and the month projected from them (one row per group)."""
    d = as_date(as_of)
    live = payments.filter(on_days("created_at", month_start(d), d, tz) & is_live())
    mtd = F.coalesce(F.sum("recharge_amount"), F.lit(0)).cast("bigint")
    return (live.groupBy(*(by or [])).agg(mtd.alias("month_to_date"))
            .withColumn("projected", _projection(F.col("month_to_date"), d)))


def _projection(mtd: Column, as_of) -> Column:
    d = as_date(as_of)
    if d.day == 1:
        return mtd.cast("double")
    return mtd.cast("double") / F.lit(float(d.day)) * F.lit(float(days_in_month(d)))


def collected_by_day(payments: DataFrame, start, end, tz: str = VENUE_TZ,
                     by: list[str] | None = None) -> DataFrame:
    """Cash collected (``collect_amount_from_customer``) per local day."""
    return (payments.filter(on_days("created_at", start, end, tz) & is_live())
            .groupBy(*(by or []), local_day("created_at", tz).alias("local_day"))
            .agg(F.sum("collect_amount_from_customer").cast("bigint").alias("collected")))


def vip_sales(payments: DataFrame, as_of, tz: str = VENUE_TZ,
              by: list[str] | None = None) -> DataFrame:
    """Today's VIP revenue and card count (>= 3000) and smaller top-up revenue."""
    d = as_date(as_of)
    live = payments.filter(on_days("created_at", d, d, tz) & is_live())
    amt = F.col("recharge_amount")
    return live.groupBy(*(by or [])).agg(
        _sum_if(amt >= VIP_MIN_AMOUNT, amt).alias("vip_revenue"),
        F.count(F.when(amt >= VIP_MIN_AMOUNT, F.lit(1))).cast("bigint").alias("vip_cards"),
        _sum_if(amt < VIP_MIN_AMOUNT, amt).alias("other_revenue"))


def vip_label(amount: Column) -> Column:
    """Display label of a VIP card amount.

    The two standard cards read ``Rs 3,000 Cards`` and ``Rs 5,000 Cards``;
    other amounts are written in plain digits.
    """
    return (F.when(amount == 3000, F.lit("Rs 3,000 Cards"))
            .when(amount == 5000, F.lit("Rs 5,000 Cards"))
            .otherwise(F.concat(F.lit("Rs "), amount.cast("string"), F.lit(" Cards"))))


def vip_breakdown(payments: DataFrame, as_of, tz: str = VENUE_TZ) -> DataFrame:
    """Today's VIP cards per amount with label, count and revenue."""
    d = as_date(as_of)
    live = payments.filter(on_days("created_at", d, d, tz) & is_live()
                           & (F.col("recharge_amount") >= VIP_MIN_AMOUNT))
    return (live.groupBy(F.col("recharge_amount").alias("amount"))
            .agg(F.count(F.lit(1)).alias("cards"))
            .select("amount", vip_label(F.col("amount")).alias("label"),
                    F.col("cards").cast("bigint").alias("cards"),
                    (F.col("amount") * F.col("cards")).cast("bigint").alias("revenue")))


def payments_in_range(payments: DataFrame, start, end, tz: str = VENUE_TZ) -> DataFrame:
    """Live payments made on local days ``start``..``end``, newest first."""
    return (payments.filter(on_days("created_at", start, end, tz) & is_live())
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


def daily_sales(payments: DataFrame, start, end, tz: str = VENUE_TZ,
                by: list[str] | None = None) -> DataFrame:
    """Transactions and ``recharge_amount`` sum per local day (and ``by`` keys).

    Days without live payments are absent; a day whose amounts are all null
    has a null sum.
    """
    keys = list(by or [])
    return (payments.filter(on_days("created_at", start, end, tz) & is_live())
            .groupBy(*keys, local_day("created_at", tz).alias("local_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"),
                 F.sum("recharge_amount").cast("bigint").alias("sales")))


def sales_week_over_week(payments: DataFrame, start, end, as_of,
                         tz: str = VENUE_TZ, by: list[str] | None = None) -> DataFrame:
    """Daily sales with the change from the same day one week earlier.

    The earlier day may precede ``start``, so days are aggregated from
    ``start - 7``; the comparison is a self-join of the small per-day table on
    ``day = earlier day + 7`` (calendar days, so gaps are handled correctly).
    """
    keys = list(by or [])
    first = as_date(start)
    extended = daily_sales(payments, first - timedelta(days=7), end, tz, keys)
    cur = extended.filter(F.col("local_day") >= F.lit(first)).alias("cur")
    prev = extended.select(*keys, F.date_add("local_day", 7).alias("local_day"),
                           F.col("sales").alias("prev_sales")).alias("prev")
    joined = cur.join(prev, on=keys + ["local_day"], how="left")
    sales, prev_sales = F.col("sales"), F.col("prev_sales")
    pct = F.when(prev_sales.isNotNull() & (prev_sales > 0) & sales.isNotNull(),
                 (sales - prev_sales).cast("double") / prev_sales.cast("double") * 100.0)
    d = as_date(as_of)
    dow = F.dayofweek("local_day")
    return (joined.select(*keys, "local_day", "transactions", "sales", "prev_sales",
                          pct.alias("pct_change"))
            .withColumn("trend", F.when(F.col("pct_change") > 0, "up")
                        .when(F.col("pct_change") < 0, "down")
                        .when(F.col("pct_change") == 0, "flat").otherwise("none"))
            .withColumn("is_weekend", dow.isin(1, 7))
            .withColumn("is_today", F.col("local_day") == F.lit(d))
            .withColumn("is_yesterday", F.col("local_day") == F.lit(d - timedelta(days=1))))


def sales_totals(daily: DataFrame) -> DataFrame:
    """Footer of the daily report: days with sales, transactions, revenue."""
    return daily.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("revenue"))


def _growth(now: Column, base: Column) -> Column:
    """Percent growth truncated toward zero; 0 unless the base is positive."""
    ratio = ((now - base) * 100).cast("double") / base.cast("double")
    return F.when(base > 0, F.when(ratio >= 0, F.floor(ratio)).otherwise(F.ceil(ratio))
                  ).otherwise(F.lit(0)).cast("bigint")


def dashboard(payments: DataFrame, as_of, tz: str = VENUE_TZ,
              by: list[str] | None = None) -> DataFrame:
    """The dashboard row: period sales, customer counts, projection, VIP split,
    seven growth rates and three averages, from one scan of ``payments``.

    One row, or one row per ``by`` group (for example per venue).
    """
    keys = list(by or [])
    d = as_date(as_of)
    periods = sales_periods(d)
    cust_names = ["today", "yesterday", "month_to_date", "last_month"]
    live = _live_window(payments, periods.values(), tz)
    day, amt = F.col("local_day"), F.col("recharge_amount")
    today = _between(day, d, d)
    # Stage 1: per customer, sales per period and "paid in period" flags.
    per_customer = live.groupBy(*keys, "customer_id").agg(
        *[_sum_if(_between(day, a, b), amt).alias(f"s_{n}")
          for n, (a, b) in periods.items()],
        *[F.max(_between(day, *periods[n]).cast("int")).alias(f"c_{n}")
          for n in cust_names],
        _sum_if(today & (amt >= VIP_MIN_AMOUNT), amt).alias("vip_revenue"),
        F.count(F.when(today & (amt >= VIP_MIN_AMOUNT), F.lit(1))).alias("vip_cards"),
        _sum_if(today & (amt < VIP_MIN_AMOUNT), amt).alias("other_revenue"))
    # Stage 2: one row.
    total = per_customer.groupBy(*keys).agg(
        *[F.coalesce(F.sum(f"s_{n}"), F.lit(0)).cast("bigint").alias(f"{n}_sales")
          for n in periods],
        *[F.coalesce(F.sum(f"c_{n}"), F.lit(0)).cast("bigint").alias(f"{n}_customers")
          for n in cust_names],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("vip_revenue", "vip_cards", "other_revenue")])
    c = F.col
    return total.select(
        "*",
        _projection(c("month_to_date_sales"), d).alias("projected_sales"),
    ).select(
        "*",
        _growth(c("today_sales"), c("yesterday_sales")).alias("sales_growth"),
        _growth(c("week_to_date_sales"), c("last_week_sales")).alias("weekly_growth"),
        _growth(c("today_sales"), c("same_weekday_last_week_sales")).alias("same_weekday_growth"),
        _growth(c("month_to_date_sales"), c("last_month_sales")).alias("month_over_month_growth"),
        _growth(c("projected_sales"), c("last_month_sales")).alias("projected_vs_last_month"),
        _growth(c("today_customers"), c("yesterday_customers")).alias("daily_customer_growth"),
        _growth(c("month_to_date_customers"), c("last_month_customers")).alias("monthly_customer_growth"),
        F.floor(c("month_to_date_sales") / F.lit(days_in_month(d))).cast("bigint").alias("average_daily_sales"),
        F.floor(c("week_to_date_sales") / F.lit(7)).cast("bigint").alias("average_weekly_sales"),
        F.floor(c("month_to_date_sales") / F.lit(d.day)).cast("bigint").alias("average_monthly_sales"),
    )


def kpis_from_daily(daily: DataFrame, as_of) -> DataFrame:
    """Dashboard period sales, customer counts and projection from a
    per-day, per-customer sales table (``local_day, customer_id,
    transactions, sales``) such as the one the daily sales stream keeps.

    The table is already aggregated by day and customer, so a dashboard
    refresh reads it instead of the payment ledger.  Gives the columns of
    ``sales_kpis``, the four customer counts (``*_customers``) and
    ``projected``.
    """
    d = as_date(as_of)
    periods = sales_periods(d)
    cust_names = ["today", "yesterday", "month_to_date", "last_month"]
    day = F.col("local_day")
    first = min(r[0] for r in periods.values())
    rows = daily.filter((day >= F.lit(first)) & (day <= F.lit(d)))
    per_customer = rows.groupBy("customer_id").agg(
        *[_sum_if(_between(day, a, b), "sales").alias(n) for n, (a, b) in periods.items()],
        *[F.max(_between(day, *periods[n]).cast("int")).alias(f"c_{n}") for n in cust_names])
    out = per_customer.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in periods],
        *[F.coalesce(F.sum(f"c_{n}"), F.lit(0)).cast("bigint").alias(f"{n}_customers")
          for n in cust_names])
    return out.withColumn("projected", _projection(F.col("month_to_date"), d))


def customer_retention(payments: DataFrame, tz: str = VENUE_TZ) -> DataFrame:
    """Share of each month's new paying customers who top up again in later months.

    A customer belongs to the cohort of the month of its first live payment.
    One row per cohort and month in which any of it paid.  Payments are read
    once: each customer's months are gathered as a set, which has no more
    members than the ledger has months.
    """
    month = F.trunc(local_day("created_at", tz), "month")
    months = payments.where(is_live()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    paid = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
            .groupBy("cohort_month", "month").agg(F.count("*").alias("customers")))
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("month"))     # all pay in their own month
    return (paid.withColumn("cohort_size", size)
            .select("cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")))


SUMMARY_PERIODS = {"today": "today", "yesterday": "yesterday", "thisMonth": "this_month", "lastMonth": "last_month"}


def period_summary(payments: DataFrame, billing: DataFrame, as_of, tz: str = VENUE_TZ) -> DataFrame:
    """Totals of top-ups, plays and refunds for today, yesterday, this month and last month.

    Always four rows.  Periods overlap, so a row counts in each that it falls in;
    a refund counts where the play or its refund does.  Each ledger is read once,
    and only from the first day of last month on.
    """
    ranges = {name: period_range(preset, as_of) for name, preset in SUMMARY_PERIODS.items()}
    first, last = min(r[0] for r in ranges.values()), max(r[1] for r in ranges.values())

    def periods(*times: str) -> Column:
        inside = [F.when(reduce(or_, (on_days(t, *days, tz) for t in times)), F.lit(name)) for name, days in ranges.items()]
        return F.explode(F.array_compact(F.array(*inside))).alias("period")

    paid = (payments.where(is_live() & on_days("created_at", first, last, tz)).select(periods("created_at"), "customer_id", "recharge_amount")
            .groupBy("period", "customer_id").agg(F.count("*").alias("n"), F.sum("recharge_amount").alias("s"))
            .groupBy("period").agg(F.sum("n").alias("transactions"), F.sum("s").alias("sales"), F.count("*").alias("customers")))
    billed = billing.where(is_live() & (on_days("created_at", first, last, tz) | on_days("refund_at", first, last, tz)))
    refunded = F.col("is_refund") == "YES"
    rows = billed.where(report_play() | refunded).select("amount", refunded.alias("refund"), "created_at",
                                                         F.when(refunded, F.col("refund_at")).alias("refund_at"))
    billed = (rows.select(periods("created_at", "refund_at"), "amount", "refund").groupBy("period")
              .agg(F.count_if(~F.col("refund")).alias("sessions"), F.sum(F.when(~F.col("refund"), F.col("amount"))).alias("play_revenue"),
                   F.count_if("refund").alias("refunds"), F.sum(F.when(F.col("refund"), F.col("amount"))).alias("refunded")))
    every = F.array(*(F.struct(F.lit(n).alias("period"), F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for n, (a, b) in ranges.items()))
    counts = ["transactions", "sales", "customers", "sessions", "play_revenue", "refunds", "refunded"]
    return (payments.sparkSession.range(1).select(F.inline(every)).join(paid, "period", "left").join(billed, "period", "left")
            .select("period", "first_day", "last_day", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)))
