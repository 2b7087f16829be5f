"""Top-up orders: card keys, validation, pricing and tax.

Till orders name a package (which brings a bonus credit) or a plain amount
(which never does, even if it equals a package price).  Double submissions
share an ``event_id`` and are dropped by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcwallet.functions.cards import card_key, card_low32, card_number
from arcwallet.functions.joins import broadcast_bounded, lowest_id_per_key
from arcwallet.functions.scan import DEFAULT_BLOCK_ROWS, blocks_for, running_sums
from arcwallet.operators.taps import distinct_events, opening_wallets

GST_RATE_PERCENT = 18
# White space (ASCII and Unicode separators) removed around names before the
# "name given" check.
_EDGE_SPACE = r"^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$"


def normalize_cards(scans: DataFrame, col: str = "card_scan") -> DataFrame:
    """Add ``rfid`` (``{HEX}``) and ``low32`` join keys from scanner text."""
    n = card_number(F.col(col))
    return scans.withColumn("rfid", card_key(n)).withColumn("low32", card_low32(n))


def _half_up_div(num: Column, den: int) -> Column:
    """Integer division rounded half away from zero (exact, no floating point)."""
    q = F.call_function("div", F.abs(num) * 2 + F.lit(den), F.lit(2 * den))
    return F.when(num < 0, -q).otherwise(q)


def tax_columns(amount: Column, rate_percent: int = GST_RATE_PERCENT) -> dict[str, Column]:
    """Base, tax and gross-rate tax of a tax-inclusive whole-rupee amount.

    base = round(amount / (1 + rate), 2), tax = round(base * rate, 2) and
    tax_on_gross = round(amount * rate, 2), all rounded half up, computed in
    exact integer paise.
    """
    a = amount.cast("bigint")
    base_paise = _half_up_div(a * 100 * 100, 100 + rate_percent)
    tax_paise = _half_up_div(base_paise * rate_percent, 100)
    gross_tax_paise = a * rate_percent
    dec = "decimal(18,2)"
    return {
        "base": (base_paise.cast("decimal(20,0)") / 100).cast(dec),
        "tax": (tax_paise.cast("decimal(20,0)") / 100).cast(dec),
        "tax_on_gross": (gross_tax_paise.cast("decimal(20,0)") / 100).cast(dec),
    }


def tax_breakdown(rows: DataFrame, amount_col: str = "recharge_amount",
                  rate_percent: int = GST_RATE_PERCENT) -> DataFrame:
    """Split tax-inclusive amounts into base and tax (rows with an amount)."""
    t = tax_columns(F.col(amount_col), rate_percent)
    return (rows.filter(F.col(amount_col).isNotNull())
            .select("id", t["base"].alias("base"), t["tax"].alias("tax"),
                    F.col(amount_col).cast("bigint").alias("total"),
                    t["tax_on_gross"].alias("tax_on_gross")))


def name_given(col: Column) -> Column:
    return F.coalesce(F.regexp_replace(col, _EDGE_SPACE, "") != F.lit(""), F.lit(False))


def rejection_reason(card: Column, name: Column, package_amount: Column,
                     amount: Column) -> Column:
    """First failing check of an order: NO_CARD, NO_NAME or NO_AMOUNT."""
    has_amount = package_amount.isNotNull() | F.coalesce(amount > 0, F.lit(False))
    return (F.when(card.isNull(), F.lit("NO_CARD"))
            .when(~name_given(name), F.lit("NO_NAME"))
            .when(~has_amount, F.lit("NO_AMOUNT")))


def validate_recharges(orders: DataFrame) -> DataFrame:
    """Add ``rfid``, ``accepted`` and ``reason`` to each order."""
    o = normalize_cards(orders)
    reason = rejection_reason(F.col("rfid"), F.col("name"), F.col("package_amount"),
                              F.col("amount"))
    return o.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def price_orders(orders: DataFrame, packages: DataFrame) -> DataFrame:
    """Amount, bonus and credit of each order.

    A named package takes the bonus of the lowest-id package with exactly
    that amount (0 if none); a plain amount gets no bonus.
    """
    bonus = broadcast_bounded(
        lowest_id_per_key(packages.select("id", "amount", "bonus_amount"), "amount")
        .select(F.col("amount").alias("_pkg"), F.col("bonus_amount").alias("_pkg_bonus")))
    o = orders.join(bonus, orders["package_amount"] == bonus["_pkg"], "left")
    is_pkg = F.col("package_amount").isNotNull()
    amount = F.when(is_pkg, F.col("package_amount")).otherwise(F.col("amount"))
    bonus_c = F.when(is_pkg, F.coalesce("_pkg_bonus", F.lit(0))).otherwise(F.lit(0))
    return (o.withColumn("order_amount", F.col("amount"))
            .withColumn("bonus", bonus_c.cast("bigint"))
            .withColumn("amount", amount.cast("bigint"))
            .withColumn("credit", (F.col("amount") + F.col("bonus")).cast("bigint"))
            .drop("_pkg", "_pkg_bonus"))


def recharge_credits(orders: DataFrame, customers: DataFrame, packages: DataFrame,
                     block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate, price and sequence top-up orders per card.

    Returns ``(accepted, rejected)``.  Accepted orders carry ``rfid``,
    ``customer_id`` (null for a card without customer), ``is_new`` (the first
    order of such a card), ``amount``, ``bonus``, ``pre_main``, ``post_main``
    and tax columns.  Orders of a card apply in ``(ts, event_id)`` order: the
    main balance before an order is the opening balance (0 for a new card)
    plus the credits of its earlier orders, a running sum computed in
    per-card time blocks so that a busy card is not one task.
    """
    checked = validate_recharges(distinct_events(orders))
    rejected = checked.filter(~F.col("accepted"))
    priced = price_orders(checked.filter(F.col("accepted")), packages)
    wallets = opening_wallets(customers).select("rfid", "customer_id", "main0")
    joined = priced.join(wallets, "rfid", "left")
    blocked, split = blocks_for(joined, ["rfid"], "ts", "blk", block_rows or DEFAULT_BLOCK_ROWS)
    seq = running_sums(blocked, ["rfid"], "blk", ["ts", "event_id"],
                       {"prior_credit": "credit", "prior_orders": F.lit(1)}, inclusive=False,
                       one_block=not split)
    tax = tax_columns(F.col("amount"))
    accepted = (seq
                .withColumn("is_new", F.col("customer_id").isNull() & (F.col("prior_orders") == 0))
                .withColumn("pre_main", (F.coalesce("main0", F.lit(0)) + F.col("prior_credit"))
                            .cast("bigint"))
                .withColumn("post_main", (F.col("pre_main") + F.col("credit")).cast("bigint"))
                .withColumn("gst_base", tax["base"]).withColumn("gst", tax["tax"])
                .drop("blk", "n_blocks", "prior_credit"))
    return accepted, rejected


def _event_key(kind: str) -> tuple:
    """Row id and guid derived from the event id, so reruns give the same keys."""
    return (F.abs(F.xxhash64(F.lit(kind), F.col("event_id"))),
            F.sha2(F.concat(F.lit(kind + ":"), F.col("event_id").cast("string")), 256))


def topup_billing_rows(accepted: DataFrame) -> DataFrame:
    """One billing row per top-up: setup 1, amount without bonus."""
    rid, guid = _event_key("topup-billing")
    return accepted.select(
        rid.alias("id"), guid.alias("guid"), "event_id", "rfid",
        F.lit(1).cast("bigint").alias("setup_id"),
        F.coalesce("customer_id", customer_key(F.col("rfid"))).alias("customer_id"),
        F.col("pre_main").alias("pre_amount"), "amount", F.col("post_main").alias("post_amount"),
        F.concat(F.lit("Package Recharge - Rs "), F.col("amount").cast("string")).alias("log_game"),
        "name", "email", "phone", F.lit("NO").alias("is_deleted"),
        F.lit("NO").alias("is_refund"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at_dt"), "center_code")


def topup_payment_rows(accepted: DataFrame) -> DataFrame:
    """One payment row per top-up, with bonus and tax (discounts are 0)."""
    rid, guid = _event_key("payment")
    return accepted.select(
        rid.alias("id"), guid.alias("guid"), "event_id",
        F.coalesce("customer_id", customer_key(F.col("rfid"))).alias("customer_id"), "rfid",
        F.col("pre_main").alias("pre_amount"), F.col("amount").alias("recharge_amount"),
        F.lit(0).alias("discount_percent_on_bill"),
        F.lit(0).cast("bigint").alias("discount_amount_on_bill"),
        F.col("amount").alias("collect_amount_from_customer"),
        F.col("bonus").alias("bonus_amount"), F.col("credit").alias("main_amount"),
        F.col("post_main").alias("post_amount"), "name", "email", "phone",
        F.lit("NO").alias("is_deleted"), "payment_mode",
        F.col("gst").alias("gst_amount"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at_dt"), "center_code")


def customer_key(rfid: Column) -> Column:
    """Id of a customer created from a card: derived from the card id."""
    return F.abs(F.xxhash64(F.lit("customer"), rfid))


def apply_recharges(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Customer snapshot after the accepted top-ups.

    Each card's latest order supplies the contact details (blanks included)
    and the main balance grows by all its credits; cards without a customer
    get a new ACTIVE, non-VIP customer with bonus 0.
    """
    per_card = (accepted.groupBy("rfid").agg(
        F.sum("credit").cast("bigint").alias("_credit"),
        F.max_by(F.struct("name", "email", "phone", "dob", "payment_mode", "ts", "center_code"),
                 F.struct("ts", "event_id")).alias("_o"),
        F.min("ts").alias("_first_ts"), F.first("customer_id", ignorenulls=True).alias("_cid")))
    dob = F.date_format(F.col("_o.dob"), "dd-MMM-yyyy")
    existing = per_card.filter(F.col("_cid").isNotNull())
    j = customers.join(existing.withColumnRenamed("rfid", "_rfid"),
                       customers["id"] == F.col("_cid"), "left")
    hit = F.col("_cid").isNotNull()

    def upd(c, v):
        return F.when(hit, v).otherwise(F.col(c)).alias(c)
    changed = {"name": F.col("_o.name"), "email": F.col("_o.email"), "phone": F.col("_o.phone"),
               "dob": F.coalesce(dob, F.lit("")), "payment_mode": F.col("_o.payment_mode"),
               "balance_main": F.col("balance_main") + F.col("_credit"),
               "updated_at_dt": F.col("_o.ts"), "updated_by": F.lit("SYSTEM")}
    updated = j.select(*[upd(c, changed[c]) if c in changed else F.col(c)
                         for c in customers.columns])
    new = per_card.filter(F.col("_cid").isNull())
    values = {f.name: F.lit(None).cast(f.dataType) for f in customers.schema.fields}
    values.update({
        "id": customer_key(F.col("rfid")), "rfid": F.col("rfid"), "name": F.col("_o.name"),
        "email": F.col("_o.email"), "phone": F.col("_o.phone"),
        "dob": F.coalesce(dob, F.lit("")), "payment_mode": F.col("_o.payment_mode"),
        "balance_main": F.col("_credit"), "balance_bonus": F.lit(0), "status": F.lit("ACTIVE"),
        "created_at": F.col("_first_ts"), "updated_at_dt": F.col("_o.ts"),
        "updated_by": F.lit("SYSTEM"), "is_sync": F.lit(0), "is_first_punch_done": F.lit(0),
        "is_free_time": F.lit("NO"), "total_token": F.lit(0), "location": F.lit(""),
        "card_sno": F.lit(0), "is_vip": F.lit(0), "updated_at_unixtime": F.lit(0),
        "restrict_single_punch_for_free_time": F.lit(0), "center_code": F.col("_o.center_code"),
        "center_key": F.lit(""),
        "guid": F.sha2(F.concat(F.lit("customer:"), F.col("rfid")), 256),
    })
    created = new.select(*[values[f.name].cast(f.dataType).alias(f.name)
                           for f in customers.schema.fields])
    return updated.unionByName(created)
